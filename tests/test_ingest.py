import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hireflow.plans import ingest
from hireflow.schemas import API_RESPONSES
from hireflow.sources import responses as R
from tests import bruteforce as B
from tests.oracle import assert_same_bag, duck

FOLDERS = ["sf0.01", "odd", "sf0.1"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def _assert_tables_equal(spark_rows, expected: dict, key: str, columns):
    got = {r[key]: r.asDict() for r in spark_rows}
    assert len(got) == len(spark_rows), "key repeated in the loaded table"
    assert set(got) == set(expected)
    for k, row in expected.items():
        for c in columns:
            assert _same(got[k][c], row[c]), (k, c, got[k][c], row[c])


@pytest.fixture(scope="module")
def tables(data_root):
    return {f: f"{data_root}/{f}" for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_upsert_matches_sequential(spark, tables, folder, scratch):
    d = tables[folder]
    resp, stored = B.rows(d, "api_responses"), B.rows(d, "search_postings")
    expected, report = B.search_upsert(resp, stored)
    got = ingest.ingest_search_upsert(spark, d, scratch).collect()
    _assert_tables_equal(got, expected, "id", R.SEARCH_COLUMNS)
    runs = {r.run_id: (r.outcome, r.received, r.inserted, r.updated, r.skipped)
            for r in spark.read.parquet(f"{scratch}/runs").collect()}
    assert runs == report


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_upsert_is_idempotent(spark, tables, folder, scratch):
    d = tables[folder]
    once = ingest.search_upsert(spark.read.parquet(f"{d}/api_responses.parquet"),
                                spark.read.parquet(f"{d}/search_postings.parquet")).table
    twice = ingest.search_upsert(spark.read.parquet(f"{d}/api_responses.parquet"), once).table
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_strict_append_matches_sequential(spark, tables, folder, scratch):
    d = tables[folder]
    expected, accepted = B.search_strict(B.rows(d, "api_responses"), B.rows(d, "search_postings"))
    got = ingest.ingest_search_strict_append(spark, d, scratch).collect()
    _assert_tables_equal(got, expected, "id", R.SEARCH_COLUMNS)
    loaded = {r.run_id for r in spark.read.parquet(f"{scratch}/runs").where("outcome = 'loaded'").collect()}
    assert loaded == set(accepted)


def test_strict_append_from_empty_table_resolves_run_chains(spark, tables):
    d = tables["sf0.1"]
    resp = B.rows(d, "api_responses")
    expected, accepted = B.search_strict(resp, [])
    empty = spark.createDataFrame([], spark.read.parquet(f"{d}/search_postings.parquet").schema)
    load = ingest.search_strict_append(spark.read.parquet(f"{d}/api_responses.parquet"), empty)
    _assert_tables_equal(load.table.collect(), expected, "id", R.SEARCH_COLUMNS)
    assert {r.run_id for r in load.runs.where("outcome = 'loaded'").collect()} == set(accepted)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_insert_if_absent_matches_sequential(spark, tables, folder, scratch):
    d = tables[folder]
    expected, report, _ = B.feed_load(B.rows(d, "api_responses"), B.rows(d, "feed_postings"))
    got = ingest.ingest_feed_new_postings(spark, d, scratch).collect()
    _assert_tables_equal(got, expected, "id", R.FEED_COLUMNS)
    runs = {r.run_id: (r.outcome, r.received, r.inserted, r.updated, r.skipped)
            for r in spark.read.parquet(f"{scratch}/runs").collect()}
    assert runs == report


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_first_versions_match_empty_table_load(spark, tables, folder):
    d = tables[folder]
    expected, _, first_run = B.feed_load(B.rows(d, "api_responses"), [])
    got = ingest.feed_first_versions_job(spark, d).collect()
    _assert_tables_equal(got, expected, "id", R.FEED_COLUMNS)
    assert {r.id: r.first_run_id for r in got} == first_run


@pytest.mark.parametrize("keep_partial", [False, True])
@pytest.mark.parametrize("folder", FOLDERS)
def test_paged_load_matches_sequential(spark, tables, folder, keep_partial, scratch):
    d = tables[folder]
    stored = B.rows(d, "paged_postings")
    expected, report, order = B.paged_load(B.rows(d, "api_responses"), stored, keep_partial)
    job = ingest.ingest_paged_keep_partial_runs if keep_partial else ingest.ingest_paged_new_postings
    got = job(spark, d, scratch).collect()
    cols = [c for c in R.PAGED_COLUMNS]
    _assert_tables_equal(got, expected, "slug", cols)
    runs = {r.run_id: (r.outcome, r.received, r.inserted, r.updated, r.skipped)
            for r in spark.read.parquet(f"{scratch}/runs").collect()}
    assert runs == report
    # Generated ids: above every stored id, strictly increasing in load order, distinct.
    ids = {r.slug: r.id for r in got}
    top = max((s["id"] for s in stored), default=0)
    new_ids = [ids[slug] for _, slug in order]
    assert all(i > top for i in new_ids)
    assert new_ids == sorted(new_ids) and len(set(new_ids)) == len(new_ids)
    stored_ids = {s["slug"]: s["id"] for s in stored}
    assert all(ids[s] == i for s, i in stored_ids.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_paged_run_scan_matches_sequential(spark, tables, folder):
    d = tables[folder]
    expected = B.paged_scan(B.rows(d, "api_responses"))
    got = {r.run_id: r for r in ingest.paged_run_scan(spark, d).collect()}
    assert set(got) == set(expected)
    for run, (stop, reason, recs) in expected.items():
        r = got[run]
        assert (r.stop_page, r.stop_reason, r.lost, r.pages_read, r.records) == \
            (stop, reason, reason != "empty", stop - 1, len(recs))


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_search_records_matches_sequential(spark, tables, folder):
    d = tables[folder]
    expected = {}
    for r in B.by_source(B.rows(d, "api_responses"), "search"):
        reason, recs = B.search_run(r)
        if reason is None:
            for pos, x in enumerate(recs):
                expected[(r["run_id"], pos)] = B.search_map(x)
    got = {(r.run_id, r.pos): r.asDict() for r in ingest.decode_search_records(spark, d).collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        for c in R.SEARCH_COLUMNS:
            assert _same(got[k][c], row[c]), (k, c)


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_record_violations_match_rules(spark, tables, folder):
    d = tables[folder]
    expected = set()
    for r in B.by_source(B.rows(d, "api_responses"), "search"):
        body = B.parse(r["body"]) if r["status"] == 200 else None
        if isinstance(body, dict) and isinstance(body.get("results"), list):
            for pos, x in enumerate(body["results"]):
                jid = x.get("jobId") if isinstance(x, dict) else None
                for rule in B.search_rules(x):
                    expected.add((r["run_id"], pos, jid if B.is_int(jid) else None, rule))
    got = {tuple(r) for r in ingest.search_record_violations(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_counts_cover_every_run(spark, tables, folder):
    d = tables[folder]
    resp = B.rows(d, "api_responses")
    _, s = B.search_upsert(resp, B.rows(d, "search_postings"))
    _, f, _ = B.feed_load(resp, B.rows(d, "feed_postings"))
    _, p, _ = B.paged_load(resp, B.rows(d, "paged_postings"))
    expected = {**s, **f, **p}
    got = {r.run_id: (r.outcome, r.received, r.inserted, r.updated, r.skipped)
           for r in ingest.ingest_load_counts(spark, d).collect()}
    assert got == expected


def test_activity_objects(spark):
    # Invented activity bodies: good, null activity, absent key, not an object, broken.
    rows = [(1, 1, "activity", 10, 1, "u", 200, None, '{"activity": "Plant a tree", "type": "x"}'),
            (2, 1, "activity", 11, 1, "u", 500, None, '{"activity": null}'),
            (3, 1, "activity", 12, 1, "u", 200, None, '{"type": "x"}'),
            (4, 1, "activity", 13, 1, "u", 200, None, '["activity"]'),
            (5, 1, "activity", 14, 1, "u", 200, None, '{"activity": "Ünïcode ✓"')]
    df = spark.createDataFrame(rows, "response_id bigint, request_id bigint, source string, run_id bigint, "
                                     "page int, url string, status int, fetched_at timestamp_ntz, body string")
    got = {r.response_id: (r.parsed, r.has_activity, r.activity) for r in R.decode_activity_objects(df).collect()}
    assert got == {1: (True, True, "Plant a tree"), 2: (True, True, None), 3: (True, False, None),
                   4: (False, False, None), 5: (False, False, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_limit_results_per_request(spark, tables, folder):
    d = tables[folder]
    limits = {r["request_id"]: r["results_to_take"] for r in B.rows(d, "poll_requests")}
    expected = set()
    for r in B.by_source(B.rows(d, "api_responses"), "search"):
        body = B.parse(r["body"]) if r["status"] == 200 else None
        if isinstance(body, dict) and isinstance(body.get("results"), list):
            n = limits.get(r["request_id"])
            for pos, x in enumerate(body["results"]):
                if n is None or pos < n:
                    jid = x.get("jobId") if isinstance(x, dict) else None
                    expected.add((r["response_id"], r["run_id"], pos, jid if B.is_int(jid) else None))
    got = {tuple(r) for r in ingest.limit_results_per_request(spark, d).collect()}
    assert got == expected


def _records(d, source, field):
    """(run_id, pos, record) of every record in readable 200 responses of a source."""
    for r in B.by_source(B.rows(d, "api_responses"), source):
        body = B.parse(r["body"]) if r["status"] == 200 else None
        if isinstance(body, dict) and isinstance(body.get(field), list):
            yield from ((r["run_id"], pos, x) for pos, x in enumerate(body[field]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_key_conflicts_match_counts(spark, tables, folder):
    d = tables[folder]
    stored = {r["id"] for r in B.rows(d, "search_postings")}
    in_run = Counter((run, str(x["jobId"])) for run, _, x in _records(d, "search", "results")
                     if isinstance(x, dict) and B.is_int(x.get("jobId")))
    expected = {(run, key, n, key in stored) for (run, key), n in in_run.items() if n > 1 or key in stored}
    assert {tuple(r) for r in ingest.search_key_conflicts_job(spark, d).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_ids_match_first_occurrences(spark, tables, folder):
    d = tables[folder]
    stored, seen = {r["id"] for r in B.rows(d, "feed_postings")}, {}
    for run, pos, x in _records(d, "feed", "jobs"):
        if isinstance(x, dict) and B.is_int(x.get("id")):
            seen.setdefault(x["id"], []).append((run, pos))
    expected = {(key, key in stored, *min(places), len(places)) for key, places in seen.items()}
    assert {tuple(r) for r in ingest.feed_ids_new_or_known_job(spark, d).collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_latest_versions_match_empty_table_load(spark, tables, folder):
    d = tables[folder]
    expected, _ = B.search_upsert(B.rows(d, "api_responses"), [])
    _assert_tables_equal(ingest.search_latest_versions_job(spark, d).collect(), expected, "id", R.SEARCH_COLUMNS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_feed_records_matches_sequential(spark, tables, folder):
    d = tables[folder]
    expected = {(run, pos): x for run, pos, x in _records(d, "feed", "jobs")}
    got = {(r.run_id, r.pos): r for r in ingest.decode_feed_records(spark, d).collect()}
    assert {k: r.complete for k, r in got.items()} == {k: B.feed_complete(x) for k, x in expected.items()}
    for k, r in got.items():
        if r.complete:
            assert {c: r[c] for c in R.FEED_COLUMNS} == B.feed_map(expected[k])


@pytest.mark.parametrize("partial", [False, True])
@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_paged_records_matches_sequential(spark, tables, folder, partial):
    d = tables[folder]
    expected = [(run, B.paged_map(x) if B.paged_valid(x) else None)
                for run, (_, reason, records) in sorted(B.paged_scan(B.rows(d, "api_responses")).items())
                if partial or reason == "empty" for x in records]
    job = ingest.decode_paged_records_partial if partial else ingest.decode_paged_records
    got = [(r.run_id, {c: r[c] for c in R.PAGED_COLUMNS} if r.valid else None)
           for r in sorted(job(spark, d).collect(), key=lambda r: (r.run_id, r.page, r.pos))]
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_paged_ids_follow_load_order(spark, tables, folder):
    d = tables[folder]
    stored = B.rows(d, "paged_postings")
    _, _, order = B.paged_load(B.rows(d, "api_responses"), stored)
    top = max((s["id"] for s in stored), default=0)
    got = {tuple(r) for r in ingest.assign_paged_ids_job(spark, d).collect()}
    assert got == {(slug, top + n, run) for n, (run, slug) in enumerate(order, 1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_runs_are_listed_with_reasons(spark, tables, folder):
    d = tables[folder]
    resp = B.rows(d, "api_responses")
    expected = {}
    for r in B.by_source(resp, "search"):
        reason, _ = B.search_run(r)
        if reason:
            expected[r["run_id"]] = reason
    got = {r.run_id: r.reason for r in R.rejected_search_runs(spark.read.parquet(f"{d}/api_responses.parquet")).collect()}
    assert got == expected
    bad_feed = {r["run_id"] for r in B.by_source(resp, "feed") if r["status"] == 200
                and not (isinstance(B.parse(r["body"]), dict) and isinstance(B.parse(r["body"]).get("jobs"), list))}
    got = {r.run_id for r in R.rejected_feed_runs(spark.read.parquet(f"{d}/api_responses.parquet")).collect()}
    assert got == bad_feed


def test_append_aligned_matches_columns_by_name(spark, scratch):
    from hireflow.schemas import UNIFIED_POSTINGS
    from hireflow.sinks.tables import append_aligned
    path = f"{scratch}/unified"
    spark.createDataFrame([], UNIFIED_POSTINGS).write.parquet(path)
    rows = spark.createDataFrame([("https://jobs.example/x", "Data Engineer", 5.0)], "url string, title string, salary double")
    append_aligned(rows, path, UNIFIED_POSTINGS)
    got = spark.read.parquet(path).collect()
    assert len(got) == 1 and got[0].url == "https://jobs.example/x" and got[0].title == "Data Engineer"
    assert got[0].id is None and got[0].salary == 5.0


@pytest.mark.parametrize("job,sql", [(ingest.decode_activity_objects, ingest.DECODE_ACTIVITY_OBJECTS_SQL),
                                     (ingest.paged_run_scan, ingest.PAGED_RUN_SCAN_SQL)],
                         ids=["decode_activity_objects", "paged_run_scan"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_decoders_match_sql(spark, tables, folder, job, sql):
    d = tables[folder]
    assert_same_bag(job(spark, d).collect(), duck(d, sql))


def test_paged_run_with_no_page_one_stops_at_page_one(spark):
    # Made-up paged responses: run 7 landed only a page numbered 0, run 8 skips page 2.
    rows = [(1, 1, "paged", 7, 0, "u", 200, None, '{"data": [{"slug": "a"}]}'),
            (2, 1, "paged", 8, 1, "u", 200, None, '{"data": [{"slug": "b"}, {"slug": "c"}]}'),
            (3, 1, "paged", 8, 3, "u", 200, None, '{"data": [{"slug": "d"}]}')]
    df = spark.createDataFrame(rows, "response_id bigint, request_id bigint, source string, run_id bigint, "
                                     "page int, url string, status int, fetched_at timestamp_ntz, body string")
    got = {r.run_id: (r.stop_page, r.stop_reason, r.lost, r.records) for r in R.paged_run_scan(df).collect()}
    assert got == {7: (1, "missing", True, 0), 8: (2, "missing", True, 2)}


def test_paged_bodies_are_read_once_where_they_are(spark, scratch):
    body = '{"data": [{"slug": "a"}, {"slug": "b"}]}'  # made up for the test
    landed = [(1, 1, 1, body), (2, 1, 2, body), (3, 1, 4, body), (4, 2, 1, body), (5, 2, 2, '{"data": []}'), (6, 2, 2, body), (7, 3, 0, body),
              (8, None, 1, body), (9, 4, None, body), (10, 5, 1, body), (11, 5, 2, body), (12, 5, 2, body), (13, 5, 3, None)]
    rows = [(i, 1, "paged", run, page, "u", 200, None, text) for i, run, page, text in landed]
    spark.createDataFrame(rows, API_RESPONSES).write.parquet(f"{scratch}/api")
    responses = spark.read.parquet(f"{scratch}/api")
    scan = R.paged_run_scan(responses)
    assert scan._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.run_id: tuple(r)[1:] for r in scan.collect()} == {
        1: (3, "missing", True, 2, 4), 2: (2, "empty", False, 1, 2), 3: (1, "missing", True, 0, 0), None: (1, "missing", True, 0, 0),
        4: (1, "missing", True, 0, 0), 5: (3, "body", True, 2, 4)}
    records = R.paged_records(responses, keep_partial=True, scan=scan)
    assert "hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.run_id, r.page, r.slug) for r in records.collect()) == [
        (run, page, slug) for run, page in ((1, 1), (1, 2), (2, 1), (5, 1), (5, 2)) for slug in "ab"]
