import glob
import uuid

from hireflow.plans import activity, refresh, unified
from tests.oracle import assert_same_bag

RESPONSES = ("response_id bigint, request_id bigint, source string, run_id bigint, page int, url string, "
             "status int, fetched_at timestamp_ntz, body string")


def test_activity_log_appends_crlf_lines(spark, scratch):
    # Invented activity bodies, including a null activity and unusable bodies.
    rows = [(1, 1, "activity", 20, 1, "u", 200, None, '{"activity": "Plant a tree"}'),
            (2, 1, "activity", 10, 1, "u", 200, None, '{"activity": null}'),
            (3, 1, "activity", 30, 1, "u", 200, None, '{"type": "x"}'),
            (4, 1, "activity", 40, 1, "u", 503, None, '<html>oops</html>')]
    responses = spark.createDataFrame(rows, RESPONSES)
    log_dir = f"{scratch}/log"
    activity.append_activity_log(responses, log_dir)
    activity.append_activity_log(responses, log_dir)
    raw = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{log_dir}/*.txt")))
    assert raw.count(b"\r\n") == 4 and raw.endswith(b"\r\n")
    lines = sorted(r.line for r in activity.read_activity_log(spark, log_dir).collect())
    assert lines == ["Today you will: None"] * 2 + ["Today you will: Plant a tree"] * 2
    first = [f for f in sorted(glob.glob(f"{log_dir}/*.txt")) if open(f, "rb").read()][0]
    assert open(first, "rb").read().split(b"\r\n")[0] == b"Today you will: None"
    failed = {r.run_id: r.reason for r in activity.failed_activity_runs(responses).collect()}
    assert failed == {30: "no_activity", 40: "body"}


def test_refresh_all_equals_report_over_its_tables(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    report = refresh.refresh_all(spark, d, scratch).collect()
    days = [r.posting_date for r in report]
    assert [x for x in days if x is not None] == sorted(x for x in days if x is not None)
    # The same report computed by SQL from the staging tables the refresh wrote.
    expected = duck_dir(scratch, unified.ALL_SOURCES_SALARY_STATS_SQL)
    assert_same_bag([tuple(r) for r in report], expected)
    view = spark.table("data_engineer_salary_stats").collect()
    assert [tuple(r) for r in view] == [tuple(r) for r in report]
    # A second refresh over the same tables gives the same report.
    again = refresh.refresh_all(spark, d, f"{scratch}/again").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in report]


def duck_dir(folder, sql):
    import duckdb
    con = duckdb.connect()
    for name in ("search_postings", "feed_postings", "paged_postings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/**/*.parquet')")
    return con.execute(sql).fetchall()


def test_create_staging_tables_leaves_existing_ones(spark, data_root, scratch):
    first = {r.table_name: (r.created, r.row_count) for r in
             unified.create_staging_tables(spark, data_root, scratch).collect()}
    assert first == {n: (True, 0) for n in ("search_postings", "feed_postings", "paged_postings", "unified_postings")}
    spark.read.parquet(f"{data_root}/sf0.001/feed_postings.parquet").write.mode("append").parquet(
        f"{scratch}/feed_postings.parquet")
    second = {r.table_name: (r.created, r.row_count) for r in
              unified.create_staging_tables(spark, data_root, scratch).collect()}
    assert second["feed_postings"][0] is False and second["feed_postings"][1] > 0
    assert not any(created for created, _ in second.values())
