import json

from pyspark import cloudpickle

from hireflow.plans import fetch
from hireflow.sources import responses as R


class FakeTransport:
    """Answers requests from a dictionary of made-up bodies; no sockets are opened."""

    def __init__(self, pages):
        self.pages = pages

    def __call__(self, url, timeout):
        return self.pages.get(url, (404, "not found"))


cloudpickle.register_pickle_by_value(__import__(__name__))


def test_poll_follows_pages_until_the_stop_page(spark, scratch):
    base = "https://board.example/api"
    # Made-up API bodies for the test.
    pages = {
        f"{base}?page=1": (200, json.dumps({"data": [{"slug": "a"}, {"slug": "b"}]})),
        f"{base}?page=2": (200, json.dumps({"data": [{"slug": "c"}]})),
        f"{base}?page=3": (200, json.dumps({"data": []})),
        f"{base}?page=4": (200, json.dumps({"data": [{"slug": "never read"}]})),
        "https://feed.example/jobs": (503, "<html>busy</html>"),
    }
    requests = spark.createDataFrame(
        [(1, "paged", base, None, None, None, 60, True), (2, "feed", "https://feed.example/jobs", None, None, None, 30, True),
         (3, "search", "https://search.example/x", None, None, None, 60, False)],
        "request_id bigint, source string, url string, keywords string, location string, results_to_take int, "
        "interval_minutes int, active boolean")
    got = fetch.poll(requests, first_run_id=500, transport=FakeTransport(pages), tasks=2)
    rows = sorted((r.run_id, r.source, r.page, r.status) for r in got.collect())
    assert rows == [(500, "paged", 1, 200), (500, "paged", 2, 200), (500, "paged", 3, 200), (501, "feed", 1, 503)]
    scan = {r.run_id: (r.stop_page, r.stop_reason, r.records) for r in R.paged_run_scan(got).collect()}
    assert scan == {500: (3, "empty", 3)}


def test_poll_reads_a_long_board_to_its_end(spark):
    base, last = "https://long.example/api", 1200
    # Made-up API bodies for the test.
    pages = {f"{base}?page={n}": (200, json.dumps({"data": [{"slug": str(n)}]})) for n in range(1, last)}
    pages[f"{base}?page={last}"] = (200, json.dumps({"data": []}))
    requests = spark.createDataFrame([(1, "paged", base, True), (2, "paged", base, True)],
                                     "request_id bigint, source string, url string, active boolean")
    got = fetch.poll(requests, first_run_id=7, transport=FakeTransport(pages), tasks=2).cache()
    assert got.count() == got.select("response_id").distinct().count() == 2 * last
    assert {(r.stop_page, r.stop_reason, r.records) for r in R.paged_run_scan(got).collect()} == {(last, "empty", last - 1)}
