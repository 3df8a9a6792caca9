"""Jobs that build, top up and check the unified postings table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hireflow.config import fresh_dir, read_table, stored, table_path
from hireflow.operators import reports, unify
from hireflow.plans.reports import drop_views
from hireflow.schemas import STAGING, UNIFIED_POSTINGS
from hireflow.sinks.jdbc import read_from_database
from hireflow.sinks.tables import append_aligned, write_table

log = logging.getLogger(__name__)


def rebuild_unified(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop the report views, check the feed dates, and write the rebuilt unified
    table (search and feed staging rows) to ``out_dir``; then, since a rebuild drops every
    paged row, add the rows of a top-up with the whole paged staging table.

    Returns the rebuilt rows, without those of the top-up.
    """
    search = read_table(spark, tables_dir, "search_postings")
    feed = read_table(spark, tables_dir, "feed_postings")
    paged = read_table(spark, tables_dir, "paged_postings")
    drop_views(spark)
    unify.check_rebuild(feed)
    unify.check_top_up(paged, unify.rebuild(search, feed))
    out = table_path(out_dir or fresh_dir(spark, "rebuild_unified"), "unified_postings")
    write_table(unify.rebuild(search, feed), out)
    rebuilt = spark.read.parquet(out)  # reads the files that are there now, not those added next
    append_counted(unify.added_rows(paged, rebuilt), out)
    return rebuilt


def append_counted(added: DataFrame, path: str) -> int:
    """Append ``added`` to the table at ``path``; returns the rows added, counted while writing."""
    seen = Observation("added_rows")
    append_aligned(added.observe(seen, F.count(F.lit(1)).alias("added")), path, UNIFIED_POSTINGS)
    n = int(seen.get.get("added", 0))
    log.info("top-up added %d rows to %s", n, path)
    return n


def top_up_unified(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add every paged staging row whose url the unified table lacks; returns the table
    with the added rows.

    Only the added rows are written: to the unified table itself if ``out_dir`` is
    ``tables_dir``, else to a table ``unified_postings_added`` in ``out_dir``. The salary check runs
    first, so bad salary text on a row that would be added fails the job with nothing written.
    """
    paged = read_table(spark, tables_dir, "paged_postings")
    unified = read_table(spark, tables_dir, "unified_postings")
    unify.check_top_up(paged, unified)
    return unify.align_unified(unified).unionByName(
        add_to_unified(spark, unify.added_rows(paged, unified), tables_dir, out_dir or fresh_dir(spark, "top_up_unified")))


def add_to_unified(spark: SparkSession, added: DataFrame, tables_dir: str, out: str) -> DataFrame:
    """Append rows to the unified table if ``out`` is the folder that holds it, else write them
    to a table of their own in ``out``. Returns the rows, which may depend on the table."""
    added = stored(unify.align_unified(added))
    here = table_path(out, "unified_postings") == table_path(tables_dir, "unified_postings")
    append_counted(added, table_path(out, "unified_postings" if here else "unified_postings_added"))
    return added


def import_postings_from_database(spark: SparkSession, out_dir: str, url: str, table: str, column: str | None = None,
                                  lower: float | dt.date | None = None, upper: float | dt.date | None = None, parts: int = 8,
                                  properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the unified table in ``out_dir`` with a database table of the same columns, read
    over the JDBC connection ``url`` in ``parts`` ranges of ``column`` at once. The bounds only
    decide how evenly the rows are divided, not which rows arrive."""
    rows = read_from_database(spark, url, table, properties, column, lower, upper, parts)
    write_table(unify.align_unified(rows), table_path(out_dir, "unified_postings"))
    return read_table(spark, out_dir, "unified_postings")


def paged_rows_with_new_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged staging rows a top-up would add: url in no unified row."""
    return unify.rows_with_new_url(read_table(spark, tables_dir, "paged_postings"),
                                   read_table(spark, tables_dir, "unified_postings"))


def paged_salary_text_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged rows whose salary text is not a number, and whether they block a top-up."""
    return unify.salary_text_violations(read_table(spark, tables_dir, "paged_postings"),
                                        read_table(spark, tables_dir, "unified_postings"))


def feed_date_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed staging rows whose date text would fail a rebuild."""
    return unify.feed_date_violations(read_table(spark, tables_dir, "feed_postings"))


def daily_salary_stats_after_top_up(spark: SparkSession, tables_dir: str,
                                    keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """The salary report as it reads after a top-up, computed without writing."""
    paged = read_table(spark, tables_dir, "paged_postings")
    unified = read_table(spark, tables_dir, "unified_postings")
    unify.check_top_up(paged, unified)
    return reports.daily_salary_stats(unify.top_up(paged, unified), keyword)


def all_sources_salary_stats(spark: SparkSession, tables_dir: str,
                             keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """The salary report over a rebuild of the search and feed tables topped up with
    the paged table, in one job and without writing."""
    search = read_table(spark, tables_dir, "search_postings")
    feed = read_table(spark, tables_dir, "feed_postings")
    paged = read_table(spark, tables_dir, "paged_postings")
    unify.check_rebuild(feed)
    base = unify.rebuild(search, feed)
    unify.check_top_up(paged, base)
    return reports.daily_salary_stats(unify.top_up(paged, base), keyword)


def _checked_staging(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three staging tables, after the checks of a rebuild and its top-up."""
    search, feed, paged = (read_table(spark, tables_dir, f"{name}_postings") for name in ("search", "feed", "paged"))
    unify.check_rebuild(feed)
    unify.check_top_up(paged, unify.rebuild(search, feed))
    return search, feed, paged


def daily_salary_stats_by_source(spark: SparkSession, tables_dir: str,
                                 keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """The salary report over all three sources, split by source as their scales differ."""
    return reports.daily_salary_stats_by_source(unify.unified_by_source(*_checked_staging(spark, tables_dir)), keyword)


def duplicate_postings_across_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose url another source holds too, before a top-up drops paged ones."""
    return unify.duplicate_postings_across_sources(
        *(read_table(spark, tables_dir, f"{name}_postings") for name in ("search", "feed", "paged")))


def merge_postings_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings of all three sources, those that share a url merged into one."""
    return unify.merge_by_url(*(read_table(spark, tables_dir, f"{name}_postings") for name in ("search", "feed", "paged")))


def preview_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a rebuild and top-up would change in the stored unified table; writes nothing to it."""
    search, feed, paged = _checked_staging(spark, tables_dir)
    after = unify.top_up(paged, unify.rebuild(search, feed))
    return unify.changed_copies(read_table(spark, tables_dir, "unified_postings"), after)


def staging_not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every required staging column, zero counts included.

    One aggregate per table, so each table is scanned once for all its columns."""
    parts = []
    for name, spec in STAGING.items():
        table = read_table(spark, tables_dir, name)
        counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec["required"]])
        stacked = ", ".join(f"'{c}', `{c}`" for c in spec["required"])
        parts.append(counts.selectExpr(f"stack({len(spec['required'])}, {stacked}) AS (column_name, null_count)")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("null_count").cast("bigint").alias("null_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL of the unification jobs, for checking them with an independent
# engine over the same tables registered as views under their names.
_FEED_TS = """CASE
    WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_posted AS TIMESTAMP)
    WHEN regexp_full_match(substr(date_posted, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(substr(date_posted, 1, 19), '%Y-%m-%dT%H:%M:%S') END"""

_PAGED_SALARY = """CASE WHEN salary <> ''
    AND regexp_full_match(trim(salary, E' \\t\\n\\r\\f\\v'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(trim(salary, E' \\t\\n\\r\\f\\v') AS DOUBLE))
    THEN try_cast(trim(salary, E' \\t\\n\\r\\f\\v') AS DOUBLE) END"""

REBUILD_UNIFIED_SQL = f"""
SELECT id, job_title AS title, company_name, job_url AS url, job_type, region, salary,
       CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS tags, "timestamp" AS date_posted
FROM search_postings
UNION ALL
SELECT CAST(id AS VARCHAR), title, company_name, url, job_type, region, CAST(NULL AS DOUBLE),
       category, tags, {_FEED_TS}
FROM feed_postings
"""

_ADDED_PAGED = f"""
SELECT CAST(NULL AS VARCHAR) AS id, title, company_name, url, job_type, location AS region,
       {_PAGED_SALARY} AS salary, category, tags, CAST(date_posted AS TIMESTAMP) AS date_posted
FROM paged_postings p
WHERE NOT EXISTS (SELECT 1 FROM unified_postings u WHERE u.url = p.url)
"""

TOP_UP_UNIFIED_SQL = f"""
SELECT * FROM unified_postings
UNION ALL
{_ADDED_PAGED}
"""

PAGED_ROWS_WITH_NEW_URL_SQL = """
SELECT * FROM paged_postings p
WHERE NOT EXISTS (SELECT 1 FROM unified_postings u WHERE u.url = p.url)
"""

PAGED_SALARY_TEXT_VIOLATIONS_SQL = f"""
SELECT id, slug, salary,
       NOT EXISTS (SELECT 1 FROM unified_postings u WHERE u.url = p.url) AS blocks_top_up
FROM paged_postings p
WHERE salary IS NOT NULL AND salary <> '' AND ({_PAGED_SALARY}) IS NULL
"""

FEED_DATE_VIOLATIONS_SQL = f"""
SELECT id, date_posted FROM feed_postings
WHERE date_posted IS NOT NULL AND ({_FEED_TS}) IS NULL
"""

_SALARY_STATS_OVER = """
SELECT CAST(date_posted AS DATE) AS posting_date, count(*) AS job_count,
       max(salary) AS max_salary, min(salary) AS min_salary,
       avg(salary) AS avg_salary, stddev_samp(salary) AS salary_stddev
FROM ({rows}) t
WHERE lower(title) LIKE '%data engineer%' AND salary IS NOT NULL
GROUP BY 1 ORDER BY posting_date ASC NULLS LAST
"""

DAILY_SALARY_STATS_AFTER_TOP_UP_SQL = _SALARY_STATS_OVER.format(rows=TOP_UP_UNIFIED_SQL)

_ALL_SOURCES = f"""
WITH base AS ({REBUILD_UNIFIED_SQL})
SELECT * FROM base
UNION ALL
SELECT CAST(NULL AS VARCHAR), title, company_name, url, job_type, location, {_PAGED_SALARY},
       category, tags, CAST(date_posted AS TIMESTAMP)
FROM paged_postings p WHERE NOT EXISTS (SELECT 1 FROM base u WHERE u.url = p.url)
"""

ALL_SOURCES_SALARY_STATS_SQL = _SALARY_STATS_OVER.format(rows=_ALL_SOURCES)

DAILY_SALARY_STATS_BY_SOURCE_SQL = f"""
SELECT CAST(date_posted AS DATE) AS posting_date, source, count(*) AS job_count,
       max(salary) AS max_salary, min(salary) AS min_salary,
       avg(salary) AS avg_salary, stddev_samp(salary) AS salary_stddev
FROM (
  SELECT 'search' AS source, job_title AS title, salary, "timestamp" AS date_posted FROM search_postings
  UNION ALL
  SELECT 'paged', title, {_PAGED_SALARY}, CAST(date_posted AS TIMESTAMP) FROM paged_postings p
  WHERE NOT EXISTS (SELECT 1 FROM search_postings s WHERE s.job_url = p.url)
    AND NOT EXISTS (SELECT 1 FROM feed_postings f WHERE f.url = p.url)) t
WHERE lower(title) LIKE '%data engineer%' AND salary IS NOT NULL
GROUP BY 1, 2 ORDER BY posting_date ASC NULLS LAST, source
"""

DUPLICATE_POSTINGS_ACROSS_SOURCES_SQL = """
WITH held AS (
  SELECT 'search' AS source, id, job_url AS url FROM search_postings
  UNION ALL SELECT 'feed', CAST(id AS VARCHAR), url FROM feed_postings
  UNION ALL SELECT 'paged', CAST(id AS VARCHAR), url FROM paged_postings),
shared AS (SELECT url, count(DISTINCT source) AS source_count FROM held GROUP BY url HAVING count(DISTINCT source) > 1)
SELECT source, id, url, source_count FROM held JOIN shared USING (url)
"""

PREVIEW_REBUILD_SQL = f"""
SELECT id, title, company_name, url, job_type, region, salary, category, tags, date_posted,
       count(*) FILTER (WHERE old) AS stored_copies, count(*) FILTER (WHERE NOT old) AS rebuilt_copies
FROM (SELECT *, true AS old FROM unified_postings UNION ALL SELECT *, false FROM ({_ALL_SOURCES}))
GROUP BY id, title, company_name, url, job_type, region, salary, category, tags, date_posted
HAVING count(*) FILTER (WHERE old) <> count(*) FILTER (WHERE NOT old)
"""

STAGING_NOT_NULL_VIOLATIONS_SQL = """
SELECT 'search_postings' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE job_title IS NULL) AS job_title,
         count(*) FILTER (WHERE company_name IS NULL) AS company_name,
         count(*) FILTER (WHERE job_url IS NULL) AS job_url FROM search_postings
) UNPIVOT (n FOR c IN (id, job_title, company_name, job_url))
UNION ALL
SELECT 'feed_postings', 'id', count(*) FILTER (WHERE id IS NULL) FROM feed_postings
UNION ALL
SELECT 'paged_postings' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE slug IS NULL) AS slug,
         count(*) FILTER (WHERE company_name IS NULL) AS company_name,
         count(*) FILTER (WHERE title IS NULL) AS title, count(*) FILTER (WHERE url IS NULL) AS url
  FROM paged_postings
) UNPIVOT (n FOR c IN (id, slug, company_name, title, url))
"""


def create_staging_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the three staging tables and the unified table under ``out_dir`` from their
    declared schemas where absent, leaving existing ones untouched; report for each
    table whether it was created and how many rows it holds now.

    ``tables_dir`` is accepted for a uniform job signature; nothing is read from it."""
    from hireflow.sinks.tables import create_staging_tables as create
    root = out_dir or fresh_dir(spark, "staging_tables")
    created = create(spark, root)
    parts = [spark.read.parquet(f"{root}/{name}.parquet").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.lit(flag).alias("created"), "row_count")
             for name, flag in created.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
