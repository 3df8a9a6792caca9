"""What changed over many polls: versions of a posting, and polls that loaded nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSIONED = ("job_title", "company_name", "job_url", "salary", "timestamp")


def posting_history(records: DataFrame) -> DataFrame:
    """Every version of each posting in records (id, run_id, pos and the versioned columns).

    Records of an id that follow each other with equal values are one version; values that
    return after a change are a new one. The last version of an id is the current one."""
    order = Window.partitionBy("id").orderBy("run_id", "pos")
    values = F.struct(*VERSIONED)
    changed = (~values.eqNullSafe(F.lag(values).over(order))).cast("long")
    numbered = (records.select("id", "run_id", "pos", values.alias("values"), changed.alias("changed"))
                .withColumn("version", F.sum("changed").over(order)))
    versions = numbered.groupBy("id", "version").agg(
        F.first("values").alias("values"), F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"), F.count(F.lit(1)).alias("records"))
    later = F.lead("version").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "values.*", "first_run_id", "last_run_id", "records",
                           later.isNull().alias("is_current"))


def outages(runs: DataFrame) -> DataFrame:
    """Every stretch of a request's runs that loaded nothing, with the time of its first run
    and of the request's next run (null if there is none). runs has one row (request_id,
    source, run_id, outcome, started) for each run; the order is that of run_id."""
    order = Window.partitionBy("request_id").orderBy("run_id")
    loaded = F.col("outcome") == "loaded"
    marked = runs.select("*", F.lead("started").over(order).alias("next_started"),
                         F.count_if(loaded).over(order).alias("loaded_before"))
    return marked.where(~loaded).groupBy("request_id", "loaded_before").agg(
        F.min("source").alias("source"), F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("failed_runs"), F.min_by("started", "run_id").alias("failed_from"),
        F.max_by("next_started", "run_id").alias("resumed_at")).drop("loaded_before")


def request_yield(requests: DataFrame, polls: DataFrame, found: DataFrame) -> DataFrame:
    """What each request contributes. polls has one row (request_id, run_id) for each poll, and
    found the url of each record with its run_id.

    A posting is a distinct url. found_first counts those that the request's polls showed
    before any other's, and found_only those that no other request shows."""
    seen = (found.where(F.col("url").isNotNull()).join(polls, "run_id")
            .groupBy("url", "request_id").agg(F.min("run_id").alias("first")))
    by_url = seen.groupBy("url").agg(F.min_by("request_id", "first").alias("finder"), F.count(F.lit(1)).alias("requests"))
    own = F.col("finder") == F.col("request_id")
    postings = seen.join(by_url, "url").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(own).alias("found_first"), F.count_if(F.col("requests") == 1).alias("found_only"))
    counted = polls.groupBy("request_id").agg(F.count(F.lit(1)).alias("polls"))
    names = ("polls", "postings", "found_first", "found_only")
    return (requests.select("request_id").join(counted, "request_id", "left").join(postings, "request_id", "left")
            .select("request_id", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in names]))
