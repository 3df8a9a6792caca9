"""Loads that go on from an earlier load end where one load of everything ends."""

import datetime as dt
import json

import pytest

from hireflow.config import stored
from hireflow.operators.unify import DataCheckFailed
from hireflow.plans import ingest, unified
from hireflow.schemas import API_RESPONSES, TABLES
from hireflow.sources import responses as R
from hireflow.streaming import jobs

# All response bodies in this module are made up for the tests.


def _response(number, source, run_id, body, page=1):
    return (number, 1, source, run_id, page, "https://jobs.example", 200, dt.datetime(2026, 1, 1), body)


def _search(run_id, title, *ids):
    records = [{"jobId": i, "jobTitle": title, "employerName": "A", "jobUrl": "u", "date": "1/2/2026"} for i in ids]
    return _response(run_id, "search", run_id, json.dumps({"results": records}))


def _page(run_id, page, *slugs):
    records = [{"slug": s, "company_name": "A", "title": s, "url": s, "description": "", "category": "", "tags": [],
                "job_type": "", "location": "", "remote": False, "date_posted": "2026-01-05", "salary": ""} for s in slugs]
    return _response(run_id * 100 + page, "paged", run_id, json.dumps({"data": records}), page)


def _land(spark, folder, rows, stored=None):
    """A tables folder with the given responses and, if given, stored tables from before."""
    spark.createDataFrame(rows, API_RESPONSES).write.mode("overwrite").parquet(f"{folder}/api_responses.parquet")
    if stored is None:
        for name, schema in TABLES.items():
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_three_search_loads_with_a_late_run(spark, scratch):
    runs = [_search(20, "new", 1, 2), _search(10, "old", 1, 3), _search(30, "newest", 2)]
    _land(spark, f"{scratch}/all", runs)
    whole = ingest.ingest_search_upsert(spark, f"{scratch}/all", f"{scratch}/whole")
    done, folder = None, f"{scratch}/t0"
    for n in range(1, 4):
        _land(spark, folder, runs[:n], stored=None if n == 1 else True)
        got = ingest.ingest_search_upsert(spark, folder, f"{scratch}/t{n}", done_runs=done)
        folder, done = f"{scratch}/t{n}", f"{scratch}/t{n}/runs"
    assert _rows(got, "id", "job_title") == _rows(whole, "id", "job_title") == [("1", "new"), ("2", "newest"), ("3", "old")]
    assert _rows(spark.read.parquet(done), "run_id", "outcome") == [(10, "loaded"), (20, "loaded"), (30, "loaded")]


@pytest.mark.parametrize("job", [ingest.ingest_paged_new_postings, ingest.ingest_paged_keep_partial_runs])
def test_paged_run_whose_stop_page_lands_later(spark, scratch, job):
    first, rest = [_page(5, 1, "a"), _page(6, 1, "b"), _page(6, 2)], [_page(5, 2, "c"), _page(5, 3)]
    _land(spark, f"{scratch}/t0", first)
    job(spark, f"{scratch}/t0", f"{scratch}/t1")
    _land(spark, f"{scratch}/t1", first + rest, stored=True)
    got = job(spark, f"{scratch}/t1", f"{scratch}/t2", done_runs=f"{scratch}/t1/runs")
    assert [slug for slug, in _rows(got, "slug")] == ["a", "b", "c"]


def test_stream_keeps_ids_when_a_run_is_late(spark, scratch):
    _land(spark, f"{scratch}/t", [])
    for n, rows in enumerate([[_page(5, 1, "a", "c"), _page(5, 2)], [_page(4, 1, "b", "c"), _page(4, 2)]]):
        spark.createDataFrame(rows, API_RESPONSES).coalesce(1).write.parquet(f"{scratch}/landing/batch={n}")
        got = jobs.stream_paged_new_postings(spark, f"{scratch}/t", state_dir=f"{scratch}/s", source_path=f"{scratch}/landing")
        ids = dict(_rows(got, "slug", "id"))
        assert ids == {"a": 1, "c": 2} | ({"b": 3} if n else {})


def test_stream_lists_rejected_runs(spark, scratch):
    _land(spark, f"{scratch}/t", [_search(1, "x", 7), _search(2, "x", 7)])
    jobs.stream_search_strict_append(spark, f"{scratch}/t", state_dir=f"{scratch}/s")
    assert _rows(spark.read.parquet(f"{scratch}/s/runs"), "run_id", "outcome") == [(1, "loaded"), (2, "rejected")]


def test_activity_body_after_white_space(spark):
    rows = [_response(i, "activity", i, b) for i, b in enumerate(['\n {"activity": "Read"}', "[1]", '"x"', "{", None])]
    got = R.decode_activity_objects(spark.createDataFrame(rows, API_RESPONSES))
    assert _rows(got, "response_id", "parsed") == [(0, True), (1, False), (2, False), (3, False), (4, False)]


def test_last_of_repeated_keys_counts(spark):
    body = '{"results": [{"jobId": 1, "jobTitle": "a", "jobTitle": "b", "employerName": "A", "jobUrl": "u", "date": "1/2/2026"}]}'
    got = R.search_records(spark.createDataFrame([_response(1, "search", 1, body)], API_RESPONSES))
    assert _rows(got, "id", "job_title") == [("1", "b")]


def test_unreadable_feed_date_stops_the_rebuild(spark, scratch):
    _land(spark, f"{scratch}/t", [])
    feed = spark.createDataFrame([(1, "t", "c", "j", "k", "u", "", "not a date", "r")], TABLES["feed_postings"])
    feed.write.mode("overwrite").parquet(f"{scratch}/t/feed_postings.parquet")
    with pytest.raises(DataCheckFailed):
        unified.rebuild_unified(spark, f"{scratch}/t", f"{scratch}/out")
    import os
    assert not os.path.exists(f"{scratch}/out")


def test_run_reports_need_no_second_look_at_the_records(spark, scratch):
    feed = json.dumps({"jobs": [{"id": i, "title": "t", "company_name": "A", "job_type": "", "category": "", "url": "u", "tags": [], "publication_date": "2026-01-05"} for i in (1, 2, 2)]})
    _land(spark, f"{scratch}/t", [_search(1, "old", 1, 2), _search(2, "new", 2, 3), _response(3, "search", None, _search(0, "x", 9)[-1]), _response(4, "feed", 4, feed),
                                  _response(5, "feed", None, feed), _page(6, 1, "a", "b", "a"), _page(6, 2), _page(7, 1, None, "c"), _page(7, 2)])
    responses = spark.read.parquet(f"{scratch}/t/api_responses.parquet")
    none = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    search = ingest.search_upsert(responses, none["search_postings"])
    rows, scan, records = (stored(found) for found in (R.feed_rows(responses), R.paged_run_scan(responses), R.paged_records(responses)))
    feed = ingest.insert_feed_rows(rows, none["feed_postings"])
    paged = ingest.insert_paged_records(scan, records, none["paged_postings"])
    assert not {*feed.runs.inputFiles()} & {*rows.inputFiles()}
    assert not {*paged.runs.inputFiles()} & {*records.inputFiles()}
    got = [{r.run_id: tuple(r)[2:] for r in load.runs.collect()} for load in (search, feed, paged)]
    assert got == [
        {1: ("loaded", None, 2, 2, 0, 0), 2: ("loaded", None, 2, 1, 1, 0), None: ("loaded", None, 0, 0, 0, 0)},
        {4: ("loaded", None, 3, 2, 0, 1), None: ("rejected", "malformed", 0, 0, 0, 0)},
        {6: ("loaded", None, 3, 2, 0, 1), 7: ("rejected", "malformed", 0, 0, 0, 0)}]
