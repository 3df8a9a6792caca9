import os

import pytest
from pyspark.sql import functions as F

from hireflow.operators import reports as ops
from hireflow.plans import reports, unified
from tests.oracle import assert_same_bag, duck

REPORT_CASES = [
    (reports.daily_job_count, reports.DAILY_JOB_COUNT_SQL),
    (reports.daily_remote_job_count, reports.DAILY_REMOTE_JOB_COUNT_SQL),
    (reports.daily_salary_stats, reports.DAILY_SALARY_STATS_SQL),
    (reports.daily_report_summary, reports.DAILY_REPORT_SUMMARY_SQL),
    (reports.keyword_daily_counts, reports.KEYWORD_DAILY_COUNTS_SQL),
    (reports.keyword_postings, reports.KEYWORD_POSTINGS_SQL),
    (reports.keyword_remote_postings, reports.KEYWORD_REMOTE_POSTINGS_SQL),
    (reports.keyword_salaried_postings, reports.KEYWORD_SALARIED_POSTINGS_SQL),
    (reports.top_employers, reports.TOP_EMPLOYERS_SQL),
    (reports.repeated_urls, reports.REPEATED_URLS_SQL),
    (reports.monthly_skill_demand, reports.MONTHLY_SKILL_DEMAND_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_bag(job(spark, tables).collect(), duck(tables, sql))


def test_day_order_nulls_last(spark, sf01):
    rows = reports.daily_salary_stats(spark, sf01).collect()
    days = [r.posting_date for r in rows]
    dated = [d for d in days if d is not None]
    assert dated == sorted(dated)
    assert None not in days[:len(dated)]


def test_keyword_rules(spark):
    # Invented titles covering the matching rules.
    rows = [("Data Engineering Lead", "EU (remote)", 1.0), ("Senior DATA ENGINEER", "REMOTE", None),
            ("Data-Engineer", "Remote", 2.0), ("Data Engıneer", "Remote", 3.0),
            ("Data Engineer", "Remote", 4.0), (None, "Remote", 5.0), ("data engineer", "Rеmote", 6.0),
            ("data engineer", None, 7.0)]
    df = spark.createDataFrame(rows, "title string, region string, salary double").withColumn(
        "date_posted", F.lit(None).cast("timestamp_ntz"))
    assert ops.keyword_postings(df).count() == 4
    assert ops.keyword_remote_postings(df).count() == 2
    assert ops.keyword_salaried_postings(df).count() == 3
    summary = ops.daily_report_summary(df).collect()
    assert [(r.job_count, r.remote_count, r.salaried_count) for r in summary] == [(4, 2, 3)]


def test_single_salary_has_null_stddev(spark):
    df = spark.createDataFrame([("Data Engineer", 10.0, "2026-01-01 00:00:00")],
                               "title string, salary double, date_posted string").withColumn(
        "date_posted", F.col("date_posted").cast("timestamp_ntz"))
    r = ops.daily_salary_stats(df).collect()[0]
    assert r.job_count == 1 and r.salary_stddev is None


UNIFY_CASES = [
    (unified.paged_rows_with_new_url, unified.PAGED_ROWS_WITH_NEW_URL_SQL),
    (unified.paged_salary_text_violations, unified.PAGED_SALARY_TEXT_VIOLATIONS_SQL),
    (unified.feed_date_violations, unified.FEED_DATE_VIOLATIONS_SQL),
    (unified.daily_salary_stats_after_top_up, unified.DAILY_SALARY_STATS_AFTER_TOP_UP_SQL),
    (unified.all_sources_salary_stats, unified.ALL_SOURCES_SALARY_STATS_SQL),
    (unified.daily_salary_stats_by_source, unified.DAILY_SALARY_STATS_BY_SOURCE_SQL),
    (unified.duplicate_postings_across_sources, unified.DUPLICATE_POSTINGS_ACROSS_SOURCES_SQL),
    (unified.preview_rebuild, unified.PREVIEW_REBUILD_SQL),
    (unified.staging_not_null_violations, unified.STAGING_NOT_NULL_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", UNIFY_CASES, ids=[c[0].__name__ for c in UNIFY_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unify_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same_bag(job(spark, tables).collect(), duck(tables, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_and_top_up_write_expected_tables(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    rebuilt = unified.rebuild_unified(spark, tables, f"{scratch}/rebuild")
    assert_same_bag(rebuilt.collect(), duck(tables, unified.REBUILD_UNIFIED_SQL))
    topped = unified.top_up_unified(spark, tables, f"{scratch}/top_up")
    assert_same_bag(topped.collect(), duck(tables, unified.TOP_UP_UNIFIED_SQL))


def test_views_publish_and_drop(spark, sf01):
    out = {r.view_name: r.row_count for r in reports.publish_report_views(spark, sf01).collect()}
    assert out["data_engineer_job_count_per_day"] == reports.daily_job_count(spark, sf01).count()
    assert out["data_engineer_salary_stats"] == reports.daily_salary_stats(spark, sf01).count()
    view_rows = spark.table("data_engineer_salary_stats").collect()
    assert view_rows == reports.daily_salary_stats(spark, sf01).collect()
    dropped = {r.view_name: r.dropped for r in reports.drop_report_views(spark, sf01).collect()}
    assert all(dropped.values())
    dropped = {r.view_name: r.dropped for r in reports.drop_report_views(spark, sf01).collect()}
    assert not any(dropped.values())


def test_stored_views_outlive_the_session(spark, sf01):
    spark.sql("CREATE SCHEMA IF NOT EXISTS jobs")
    reports.publish_report_views(spark, sf01, schema="jobs")
    rows = spark.newSession().table("jobs.data_engineer_job_count_per_day").collect()
    assert rows == reports.daily_job_count(spark, sf01).collect()
    assert reports.drop_views(spark, "jobs") == list(reports.VIEW_NAMES)
    assert reports.drop_views(spark, "jobs") == []


def test_top_up_appends_to_the_stored_table(spark, sf01, scratch):
    for name in ("paged_postings", "unified_postings"):
        spark.read.parquet(f"{sf01}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = set(os.listdir(f"{scratch}/unified_postings.parquet"))
    for _ in range(2):  # the second run adds nothing
        topped = unified.top_up_unified(spark, scratch, scratch)
        assert_same_bag(topped.collect(), duck(sf01, unified.TOP_UP_UNIFIED_SQL))
    assert before - {"_SUCCESS", "._SUCCESS.crc"} <= set(os.listdir(f"{scratch}/unified_postings.parquet"))


def test_top_employers_order(spark, sf01):
    rows = reports.top_employers(spark, sf01).collect()
    keys = [(-r.job_count, r.company_name) for r in rows]
    assert keys == sorted(keys) and len(rows) <= 20


def test_keyword_daily_counts_counts_a_title_under_each_keyword(spark):
    # Invented titles: the first matches two keywords, the second none, the third is null.
    df = spark.createDataFrame(
        [("Senior Data Engineer / Data Scientist", "2026-01-02 10:00:00"), ("Gardener", "2026-01-02 11:00:00"),
         (None, None), ("DATA SCIENTIST", None)], "title string, date_posted string").withColumn(
        "date_posted", F.col("date_posted").cast("timestamp_ntz"))
    got = [(r.keyword, str(r.posting_date), r.job_count) for r in ops.keyword_daily_counts(df).collect()]
    assert got == [("data engineer", "2026-01-02", 1), ("data scientist", "2026-01-02", 1),
                   ("data scientist", "None", 1)]
    with pytest.raises(ValueError):
        ops.keyword_daily_counts(df, ["a", "a"])
