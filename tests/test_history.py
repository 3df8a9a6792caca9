from pyspark.sql import functions as F

from hireflow.operators import history
from hireflow.plans import ingest


def test_values_that_return_are_a_new_version(spark):
    # Invented postings: "a" changes its salary and back, "b" is listed twice in one run.
    rows = [("a", 1, 0, 10.0), ("a", 2, 0, 10.0), ("a", 4, 0, None), ("a", 5, 0, None), ("a", 9, 0, 10.0),
            ("b", 3, 0, None), ("b", 3, 1, None)]
    records = spark.createDataFrame(rows, "id string, run_id long, pos int, salary double").select(
        "*", *[F.lit("x").alias(name) for name in ("job_title", "company_name", "job_url")],
        F.lit(None).cast("timestamp_ntz").alias("timestamp"))
    found = history.posting_history(records).orderBy("id", "version")
    assert [(r.id, r.version, r.salary, r.first_run_id, r.last_run_id, r.records, r.is_current) for r in found.collect()] == [
        ("a", 1, 10.0, 1, 2, 2, False), ("a", 2, None, 4, 5, 2, False), ("a", 3, 10.0, 9, 9, 1, True),
        ("b", 1, None, 3, 3, 2, True)]


def test_current_versions_are_the_latest(spark, sf001):
    found = ingest.search_posting_history(spark, sf001).where("is_current")
    latest = ingest.search_latest_versions_job(spark, sf001)
    columns = ["id", *history.VERSIONED]
    assert sorted(map(str, found.select(*columns).collect())) == sorted(map(str, latest.select(*columns).collect()))


def test_outages_end_at_the_next_run_of_the_request(spark):
    # Invented runs of two requests; the second one never recovers.
    rows = [(1, "feed", 1, "loaded", 1), (1, "feed", 2, "skipped", 2), (2, "paged", 3, "lost", 3), (1, "feed", 4, "rejected", 9),
            (1, "feed", 5, "loaded", 5), (1, "feed", 6, "skipped", 6), (1, "feed", 7, "loaded", 7), (2, "paged", 8, "lost", 8)]
    runs = spark.createDataFrame(rows, "request_id long, source string, run_id long, outcome string, started long")
    found = history.outages(runs).orderBy("first_run_id").collect()
    assert [tuple(r) for r in found] == [(1, "feed", 2, 4, 2, 2, 5), (2, "paged", 3, 8, 2, 3, None), (1, "feed", 6, 6, 1, 6, 7)]


def test_outages_hold_every_run_that_was_not_loaded(spark, sf001):
    failed = ingest.ingest_load_counts(spark, sf001).where("outcome <> 'loaded'").count()
    assert (ingest.load_outages(spark, sf001).agg(F.sum("failed_runs")).first()[0] or 0) == failed
