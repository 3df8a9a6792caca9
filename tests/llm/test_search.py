"""Ranked search against a plain version. All texts are made up."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import numpy as np
import pytest

from hireflow.llm import search, text

TERMS = re.compile(search.TERM)


def _terms(content):
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), content or ""))


def _texts(count, seed=0):
    rng = random.Random(seed)
    return [" ".join(f"w{int(rng.paretovariate(0.5)) % 400}" for _ in range(rng.randrange(1, 80))) for _ in range(count)]


def _ranking(documents, queries, k):
    counted = [(name, Counter(_terms(content))) for name, content in documents]
    length = [sum(one.values()) for _, one in counted]
    held, total = sum(n > 0 for n in length), sum(length)
    for name, content in queries:
        score = Counter()
        for term in set(_terms(content)):
            having = [i for i, (_, one) in enumerate(counted) if one[term]]
            weight = math.floor(1000 * math.log((2 * held + 2) / (2 * len(having) + 1)))
            for i in having:
                found = counted[i][1][term]
                score[i] += weight * (10**9 * found // (1000 * found + 20 * (50 + 50 * length[i] * held // total)))
        best = sorted((-value, counted[i][0]) for i, value in score.items() if value > 0)[:k]
        yield from ((name, rank + 1, doc_id, -value) for rank, (value, doc_id) in enumerate(best))


ODD = [(900, None), (901, ""), (902, " .,\n"), (903, "É é W1 w1\x00w2 日本"), (904, "w1 " * 40_000), (905, "w7"), (905, "w7"), (906, "w7")]


@pytest.mark.parametrize("query_bytes", [1 << 20, 200])
def test_ranking_equals_a_plain_version(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    documents = [*enumerate(_texts(300)), *ODD]
    queries = [*enumerate(_texts(20, seed=1)), (50, "w7 W7 absent é"), (51, None), (52, "!"), (53, "日本")]
    table = spark.createDataFrame([*documents, (None, "w1")], "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS term").repartition(3)
    got = search.search_documents(table, spark.createDataFrame([*queries, (None, "w1")], "query_id long, text string"), 10)
    assert sorted(map(tuple, got.collect())) == sorted(_ranking(documents, queries, 10))


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, query_id long, text string") for rows in ([], [(1, 1, "w1")]))
    assert search.search_documents(none, one).collect() == search.search_documents(one, none).collect() == []


def test_skipped_blocks_change_nothing(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    unpacked = Counter()
    whole = search.Postings.unpack

    def unpack(self, blocks=None):
        unpacked["blocks"] += len(self.first) if blocks is None else len(blocks)
        return whole(self, blocks)

    monkeypatch.setattr(search.Postings, "unpack", unpack)
    texts, rng, listed = _texts(2_000, seed=3), random.Random(4), 0
    wanted = np.unique(text.hash_words(text.split_words(pa.array([" ".join(f"w{i}" for i in range(400))], pa.large_string()))))
    lists = search.index_shard(pa.array(texts, pa.large_string()), wanted, 2_000, 80_000)
    ends, blocks = np.append(0, np.cumsum(lists["found"])), np.append(0, np.cumsum(-(-lists["found"] // 4)))
    for _ in range(30):
        own = [search.Postings(lists["first"][blocks[i]:blocks[i + 1]], lists["best"][blocks[i]:blocks[i + 1]], lists["step"][ends[i]:ends[i + 1]], lists["value"][ends[i]:ends[i + 1]],
                               int(7_000 / math.log(2 + lists["found"][i]))) for i in rng.sample(range(len(lists["found"])), 12)]
        listed += sum(len(one.first) for one in own)
        score = Counter()
        for one in own:
            score.update(dict(zip(*map(np.ndarray.tolist, whole(one)))))
        rows, values = search.best_of_shard(own, 2_000, 5)
        best = sorted(score.items(), key=lambda pair: (-pair[1], pair[0]))[:5]
        assert sorted(zip(rows.tolist(), values.tolist()), key=lambda pair: (-pair[1], pair[0]))[:5] == best
    assert unpacked["blocks"] < listed
