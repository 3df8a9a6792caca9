"""Bodies and pages that are not what they seem. All of them are made up for the tests."""

import datetime as dt

import pytest

from hireflow.schemas import API_RESPONSES
from hireflow.sources import responses as R

GOOD = '{"jobId": 1, "jobTitle": "t", "employerName": "A", "jobUrl": "u", "date": "1/2/2026"}'
PAGE = '{"slug": "s", "company_name": "A", "title": "t", "url": "u"}'
FEED = '{"id": 1, "title": "t", "company_name": "A", "job_type": "", "category": "", "url": "u", "tags": [], "publication_date": ""}'


def _responses(spark, source, *bodies):
    rows = [(i, 1, source, i, 1, "https://jobs.example", 200, dt.datetime(2026, 1, 1), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, API_RESPONSES)


def _bodies(array):
    """One good body, and bodies that are no JSON object or hold more than one."""
    return [f" \n{array}\t ", f"{array} trailing", f"{array}{array}", f"{array},{array}", array.replace('"', "'"), f"[{array}]", f"{array}]", f"{array},0],[{array}", f"{array},0]", array[:-1], "", None]


@pytest.mark.parametrize("source, key, record, decode", [
    ("search", "results", GOOD, R.decode_search_records), ("feed", "jobs", FEED, R.decode_feed_records)])
def test_only_a_single_json_object_is_a_body(spark, source, key, record, decode):
    got = decode(_responses(spark, source, *_bodies(f'{{"{key}": [{record}]}}'))).collect()
    assert [(r.run_id, r.pos) for r in got] == [(0, 0)]


def test_paged_and_activity_bodies(spark):
    scan = R.paged_run_scan(_responses(spark, "paged", *_bodies(f'{{"data": [{PAGE}]}}'))).collect()
    assert {r.run_id: r.stop_reason for r in scan} == {0: "missing"} | dict.fromkeys(range(1, 12), "body")
    found = R.decode_activity_objects(_responses(spark, "activity", *_bodies('{"activity": "Read"}'))).collect()
    assert {r.run_id for r in found if r.parsed} == {0}


def test_text_that_holds_a_record_is_no_record(spark):
    quoted = '"' + GOOD.replace('"', '\\"') + '"'
    runs = _responses(spark, "search", f'{{"results": [{GOOD}]}}', f'{{"results": [{GOOD}, {quoted}]}}', '{"results": [null]}')
    assert [r.run_id for r in R.decode_search_records(runs).collect()] == [0]
