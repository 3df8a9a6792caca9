import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireflow.operators import reports, unify
from hireflow.plans import ingest
from tests import bruteforce as B

RESPONSES = ("response_id bigint, request_id bigint, source string, run_id bigint, page int, url string, "
             "status int, fetched_at timestamp_ntz, body string")

# Made-up search records: ids from a small pool so polls repeat jobs, and dirty values.
record = st.fixed_dictionaries({
    "jobId": st.one_of(st.integers(1, 6), st.none()),
    "jobTitle": st.sampled_from(["Data Engineer", "DATA ENGINEER II", None, "Analyst"]),
    "employerName": st.sampled_from(["Alder", "Birch"]),
    "jobUrl": st.sampled_from(["https://jobs.example/a", "https://jobs.example/b"]),
    "minimumSalary": st.sampled_from([0, 40000, 50000.5, None, "", "abc"]),
    "maximumSalary": st.sampled_from([60000, None, 0]),
    "date": st.sampled_from(["02/09/2024", "2/9/2024", "31/02/2024", "2024-09-02"]),
})
poll = st.tuples(st.sampled_from([200, 200, 200, 500]), st.lists(record, min_size=0, max_size=4))


def _frame(spark, polls):
    rows = [(i, 1, "search", 100 + i, 1, "u", status, None, json.dumps({"results": recs}))
            for i, (status, recs) in enumerate(polls)]
    return spark.createDataFrame(rows, RESPONSES), [dict(zip(("response_id", "request_id", "source", "run_id",
                                                              "page", "url", "status", "fetched_at", "body"), r))
                                                     for r in rows]


def _table(rows):
    return {r["id"]: tuple(r[c] for c in ("job_title", "salary", "timestamp")) for r in rows}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(poll, min_size=1, max_size=5))
def test_search_loads_follow_the_sequential_rules(spark, polls):
    df, raw = _frame(spark, polls)
    empty = spark.createDataFrame([], "id string, job_title string, company_name string, job_url string, "
                                      "job_type string, region string, salary double, timestamp timestamp_ntz")
    upserted, _ = B.search_upsert(raw, [])
    got = [r.asDict() for r in ingest.search_upsert(df, empty).table.collect()]
    assert _table(got) == _table(list(upserted.values()))
    strict, _ = B.search_strict(raw, [])
    got = [r.asDict() for r in ingest.search_strict_append(df, empty).table.collect()]
    assert _table(got) == _table(list(strict.values()))


def test_loads_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/sf0.01"
    resp = spark.read.parquet(f"{d}/api_responses.parquet")
    stored = spark.read.parquet(f"{d}/feed_postings.parquet")
    one = ingest.feed_new_postings(resp.coalesce(1), stored).table
    many = ingest.feed_new_postings(resp.repartition(7, F.rand(3)), stored.repartition(5)).table
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_insert_if_absent_and_top_up_are_idempotent(spark, data_root):
    d = f"{data_root}/sf0.01"
    resp = spark.read.parquet(f"{d}/api_responses.parquet")
    once = ingest.paged_new_postings(resp, spark.read.parquet(f"{d}/paged_postings.parquet")).table.cache()
    twice = ingest.paged_new_postings(resp, once).table
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    unified = spark.read.parquet(f"{d}/unified_postings.parquet")
    topped = unify.top_up(once, unified).cache()
    again = unify.top_up(once, topped)
    assert again.count() == topped.count()


def test_remote_and_salaried_never_exceed_all_matches(spark, data_root):
    for folder in ("sf0.01", "odd"):
        unified = spark.read.parquet(f"{data_root}/{folder}/unified_postings.parquet")
        for r in reports.daily_report_summary(unified).collect():
            assert r.remote_count <= r.job_count and r.salaried_count <= r.job_count


incidence_rows = st.lists(st.tuples(st.integers(1, 7), st.integers(1, 4), st.booleans()), min_size=1, max_size=14)


def _sequential_if_absent(rows):
    runs = sorted({r for r, _, _ in rows})
    held, accepted = set(), set()
    for run in runs:
        pairs = [(k, ok) for r, k, ok in rows if r == run]
        if all(ok or k in held for k, ok in pairs):
            accepted.add(run)
            held |= {k for k, _ in pairs}
    return accepted


def _sequential_first_come(rows):
    runs = sorted({r for r, _, _ in rows})
    taken, accepted = set(), set()
    for run in runs:
        keys = {k for r, k, _ in rows if r == run}
        if not keys & taken:
            accepted.add(run)
            taken |= keys
    return accepted


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(incidence_rows)
def test_run_resolution_matches_sequential_order(spark, rows):
    from hireflow.operators import loads
    # One (run, key) pair keeps its first flag, as the loads build it.
    seen, dedup = set(), []
    for r, k, ok in rows:
        if (r, k) not in seen:
            seen.add((r, k))
            dedup.append((r, k, ok))
    inc = spark.createDataFrame(dedup, "run_id bigint, key bigint, ok boolean")
    runs = inc.select("run_id").distinct()
    acc, rej = loads.if_absent_runs(inc, runs)
    got = {r.run_id for r in acc.collect()}
    assert got == _sequential_if_absent(dedup)
    assert got | {r.run_id for r in rej.collect()} == {r for r, _, _ in dedup}
    acc, _ = loads.first_come_runs(inc.select("run_id", "key"))
    assert {r.run_id for r in acc.collect()} == _sequential_first_come(dedup)
