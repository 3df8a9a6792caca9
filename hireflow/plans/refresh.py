"""The end-to-end refresh: load the three sources, rebuild and top up the unified
table, publish the report views, and return the daily salary report.

The order is the order of the data: the loads feed the rebuild, the rebuild
feeds the top-up, the top-up feeds the reports. What can stop a refresh (unreadable feed
dates, and salary text of rows that the top-up adds) is checked before it writes, so
a failing refresh leaves all tables as they were.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import fresh_dir, read_table, stored, table_path
from hireflow.operators import reports, unify
from hireflow.plans import ingest
from hireflow.plans.reports import create_report_views
from hireflow.sinks.tables import exists, write_table

log = logging.getLogger(__name__)


def refresh(spark: SparkSession, responses: DataFrame, tables_dir: str, out: str) -> str:
    """Load ``responses`` into the staging tables of ``tables_dir`` and build the unified
    table from them, all under ``out``; returns the path of the unified table.

    With ``out`` equal to ``tables_dir`` the staging tables grow where they are, and runs
    that they already hold are left out."""
    found = {}
    for name, load in ingest.LOADS.items():
        new = ingest.pending(spark, responses, f"{out}/runs", name) if ingest.same_folder(out, tables_dir) else responses
        found[name] = load(new, ingest.staged(spark, tables_dir, name))
    return save_all(spark, found, tables_dir, out)


def save_all(spark: SparkSession, found: dict[str, ingest.Load], tables_dir: str, out: str) -> str:
    """Check and write the loads of the three staging tables, and build the unified table from
    them; returns its path."""
    search, feed, paged = (load.table for load in found.values())
    unify.check_rebuild(feed)
    unify.check_top_up(paged, unify.rebuild(search, feed))

    search, feed, paged = (ingest.save(spark, load, name, tables_dir, out) for name, load in found.items())
    base = unify.rebuild(search, feed)
    return write_table(base.unionByName(unify.added_rows(paged, base)), table_path(out, "unified_postings"))


def refresh_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """Run the whole refresh on the tables in ``tables_dir``; write the three staging
    tables, their run reports and the unified table under ``out_dir``; publish the
    report views over the new unified table; return its daily salary report.

    The loads can go on from ``out_dir`` once new responses have landed there."""
    out = out_dir or fresh_dir(spark, "refresh")
    unified = refresh(spark, read_table(spark, tables_dir, "api_responses"), tables_dir, out)
    create_report_views(spark, unified, keyword)
    log.info("refresh wrote %s and published the report views", out)
    return reports.daily_salary_stats(spark.read.parquet(unified), keyword)


def catch_up_by_month(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      keyword: str = reports.DEFAULT_KEYWORD, schema: str = "default") -> DataFrame:
    """Refresh month by month with all polls that have landed in ``tables_dir``. A run belongs
    to the month in which the last of its responses was fetched.

    The first month reads the staging tables in ``tables_dir``; from then on they grow in
    ``out_dir``. The report views are stored in the catalog ``schema``. Each finished month is
    recorded in ``out_dir/months``, so the same call after a stop goes on with the first
    month that is open. Returns the runs of every month and the row counts after it."""
    out = out_dir or fresh_dir(spark, "catch_up")
    responses = read_table(spark, tables_dir, "api_responses").where(F.col("source").isin("search", "feed", "paged"))
    month = F.trunc(F.max("fetched_at").cast("date"), "month")
    months = stored(responses.groupBy("run_id").agg(month.alias("month")))
    counts = {row.month: row["count"] for row in months.groupBy("month").count().collect()}  # one row a month
    record = f"{out}/months"
    done = {row.month for row in spark.read.parquet(record).select("month").collect()} if exists(spark, record) else set()
    still_open = sorted(counts.keys() - done)
    decoded = ingest.decode_by_month(responses, months.where(F.col("month").isin(still_open))) if still_open else {}
    for month in still_open:
        log.info("catching up on %s", month)
        before, found = out if done else tables_dir, {}
        for name, load in ingest.DECODED_LOADS.items():
            new = [rows.where(F.col("month") == month).drop("month") for rows in decoded[name]]
            if ingest.same_folder(out, before):
                new = [ingest.pending(spark, rows, f"{out}/runs", name) for rows in new]
            found[name] = load(*new, ingest.staged(spark, before, name))
        unified = save_all(spark, found, before, out)
        create_report_views(spark, unified, keyword, schema)
        rows = [read_table(spark, out, f"{name}_postings").count() for name in ("search", "feed", "paged", "unified")]
        write_table(spark.createDataFrame([(month, counts[month], *rows)], MONTHS), record, mode="append")
        done.add(month)
    return spark.read.parquet(record) if counts else spark.createDataFrame([], MONTHS)


MONTHS = "month date, runs long, search_rows long, feed_rows long, paged_rows long, unified_rows long"
