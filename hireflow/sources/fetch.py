"""Fetching the polled APIs on the executors and landing every response.

The requests of one poll (one row per request) are spread over tasks; each task
issues its requests with ``mapInArrow`` and emits one row per response, in the
layout of the responses table. A paged request is read page by page until a
page is empty or failed, all inside one task since the next page depends on the
last. Every response is landed as it came,
failures included; deciding what counts is the decoders' job, so a fetch can be
repeated or replayed without changing any rule.

The transport is a picklable callable ``(url, timeout) -> (status, body)``;
credentials belong inside it (for example in request headers), never in a
DataFrame column or a plan.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import urllib.error
import urllib.request

RESPONSES_DDL = ("response_id bigint, request_id bigint, source string, run_id bigint, page int, url string, "
                 "status int, fetched_at timestamp_ntz, body string")


class UrllibTransport:
    """HTTP GET with the standard library. ``headers`` may carry credentials."""

    def __init__(self, headers: dict[str, str] | None = None):
        self.headers = dict(headers or {})

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        request = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError) as err:
            return 0, str(err)


def page_url(url: str, page: int) -> str:
    return f"{url}{'&' if '?' in url else '?'}page={page}"


def _page_has_records(body: str) -> bool:
    try:
        data = json.loads(body).get("data")
    except (ValueError, AttributeError):
        return False
    return isinstance(data, list) and len(data) > 0


def response_id(run_id: int, page: int) -> int:
    """A number for one response; pages of different runs never share one."""
    return run_id << 32 | page


def fetch_batches(transport, timeout: float):
    """The mapInArrow function: request rows (request_id, source, url, run_id) in,
    response rows out. Each response is handed on before the next is requested."""
    def fetch(batches):
        import pyarrow as pa
        names = ("response_id", "request_id", "source", "run_id", "page", "url", "status", "fetched_at", "body")
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int32(),
                 pa.timestamp("us"), pa.string())
        for batch in batches:
            for request_id, source, url, run_id in zip(*(batch.column(c).to_pylist()
                                                         for c in ("request_id", "source", "url", "run_id"))):
                for page in itertools.count(1):
                    target = page_url(url, page) if source == "paged" else url
                    status, body = transport(target, timeout)
                    row = (response_id(run_id, page), request_id, source, run_id, page, target, status,
                           dt.datetime.now(), body)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=list(names))
                    if source != "paged" or status != 200 or not _page_has_records(body):
                        break
    return fetch
