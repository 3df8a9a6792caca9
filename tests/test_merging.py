"""Postings merged by url, and what each request finds, against plain versions."""

from collections import Counter, defaultdict

import pytest

from hireflow.operators import unify
from hireflow.plans import ingest, unified


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_postings_merge_by_url(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    read = lambda name: spark.read.parquet(f"{d}/{name}_postings.parquet")
    columns = ["title", "company_name", "job_type", "region", "salary", "category", "tags", "date_posted"]
    groups, want = defaultdict(list), Counter()
    paged = [r.id for r in read("paged").collect()]
    for place, (rows, ids) in enumerate([
            (unify.conform_feed(read("feed")).collect(), [r.id for r in read("feed").collect()]),
            (unify.conform_paged(read("paged")).collect(), paged),
            (unify.conform_search(read("search")).collect(), [r.id for r in read("search").collect()])]):
        for i, (row, number) in enumerate(zip(rows, ids)):
            groups[row.url or (place, i)].append((place, number, row))
    for members in groups.values():
        members.sort(key=lambda one: one[:2])
        first = [next((r[c] for *_, r in members if r[c] not in (None, "")), None) for c in columns]
        want[(members[0][2].url, *first, len(members), len({place for place, *_ in members}))] += 1
    assert Counter(map(tuple, unified.merge_postings_by_url(spark, d).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yield_of_each_request(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    request = {r.run_id: r.request_id for r in spark.read.parquet(f"{d}/api_responses.parquet").select("run_id", "request_id").collect()}
    seen = defaultdict(dict)
    for rows, url in ((ingest.decode_search_records, "job_url"), (ingest.decode_feed_records, "url"), (ingest.decode_paged_records, "url")):
        for r in rows(spark, d).select("run_id", url).collect():
            if r[url] is not None:
                own = seen[r[url]]
                own[request[r.run_id]] = min(r.run_id, own.get(request[r.run_id], r.run_id))
    polls = Counter(request.values())
    want = {r.request_id: (polls[r.request_id], sum(r.request_id in own for own in seen.values()), sum(min(own, key=own.get) == r.request_id for own in seen.values()),
                           sum([*own] == [r.request_id] for own in seen.values())) for r in spark.read.parquet(f"{d}/poll_requests.parquet").collect()}
    assert {r.request_id: tuple(r)[1:] for r in ingest.poll_request_yield(spark, d).collect()} == want
