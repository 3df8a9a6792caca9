"""Ranked search for the documents that match a query's terms best.

Documents are dealt into shards, each with an inverted index of the terms that the queries
hold. A term's list has its documents and their impacts (scores before the term's weight)
in packed blocks, with the largest impact of each. A query looks for documents in its
essential lists only, those whose bounds reach the score of its k-th best document so far.
The other lists can only raise documents found there, and one of their blocks is unpacked
only if its largest impact may lift such a document to the k-th best."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.config import stored
from hireflow.llm import text

#: Postings in a block; bytes of text and documents in a shard at most, unless one text is longer.
BLOCK, SHARD_BYTES, SHARD_ROWS = 64, 8 << 20, 1 << 16
#: Bytes of the queries that are searched for together, about.
QUERY_BYTES = 4 << 20
#: A term: a run of characters other than ASCII signs and white space.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_INDEX = "ids array<long>, term array<int>, found array<int>, first array<int>, best array<int>, step binary, value binary"
_RESULT = "query_id long, doc_id long, score long"


def count_terms(column: Column | str) -> Column:
    """How many terms a text has, repeats included; null has none."""
    return F.coalesce(F.regexp_count(column, F.lit(TERM)), F.lit(0)).cast("long")


def impacts(found: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What found occurrences of a term are worth in a document of length terms, in whole
    numbers: more occurrences add ever less, and a longer document counts less."""
    size = 50 + 50 * length * documents // max(terms, 1)
    return 1_000_000_000 * found // (1000 * found + 20 * size)


def index_shard(texts: pa.Array, wanted: np.ndarray, documents: int, terms: int) -> dict[str, np.ndarray]:
    """The lists of the wanted terms (ascending hashes) in some texts. A posting holds the
    distance of its document from the block's first one, and its impact."""
    words = text.split_words(texts, text.NOT_ALPHANUMERIC)
    length = np.bincount(words.row, minlength=len(texts))
    marks = text.hash_words(words)
    term = np.minimum(np.searchsorted(wanted, marks), max(len(wanted) - 1, 0))
    held = np.flatnonzero(wanted[term] == marks) if len(wanted) else np.zeros(0, np.int64)
    pairs, count = np.unique(term[held] * len(texts) + words.row[held], return_counts=True)
    term, row = np.divmod(pairs, len(texts))
    value = impacts(count, length[row], documents, terms)
    present, begins, found = np.unique(term, return_index=True, return_counts=True)
    place = np.arange(len(row)) - np.repeat(begins, found)
    heads = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(heads, append=len(row))
    best = np.maximum.reduceat(value, heads) if len(heads) else heads
    return {"term": present, "found": found, "first": row[heads], "best": best,
            "step": (row - np.repeat(row[heads], sizes)).astype(np.uint16), "value": value.astype(np.uint32)}


class Postings(NamedTuple):
    """One list of a shard; step and value are still packed."""

    first: np.ndarray
    best: np.ndarray
    step: np.ndarray
    value: np.ndarray
    weight: int

    def unpack(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all postings or of some blocks."""
        if blocks is None:
            at = np.arange(len(self.step))
        else:
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at = at[at < len(self.step)]
        return self.first[at // BLOCK] + self.step[at], self.value[at].astype(np.int64) * self.weight


def best_of_shard(lists: list[Postings], documents: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of at least those that are among the k best and reach least."""
    bounds = np.array([int(one.best.max()) * one.weight for one in lists])
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what a list and all after it can add
    scores = np.zeros(documents, np.int64)
    found = np.zeros(0, np.int64)
    for at, one in enumerate(lists[i] for i in order):
        if rest[at] >= least:  # essential: a document in no list before may still be among the best
            rows, values = one.unpack()
            found = np.concatenate([found, rows[scores[rows] == 0]])
            scores[rows] += values
        else:
            found = found[scores[found] + rest[at] >= least]
            block = np.searchsorted(one.first, found, "right") - 1
            hopeful = (block >= 0) & (scores[found] + one.best[block] * one.weight + rest[at + 1] >= least)
            rows, values = one.unpack(np.unique(block[hopeful]))
            scores[rows] += np.where(scores[rows] > 0, values, 0)
        if len(found) >= k:
            least = max(least, int(np.partition(scores[found], len(found) - k)[len(found) - k]))
    found = found[scores[found] >= least]
    return found, scores[found]


def _keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def _search(documents: DataFrame, queries: dict[int, np.ndarray], held: int, terms: int, k: int) -> DataFrame:
    """Search all documents for some queries, given as the hashes of their terms."""
    spark = documents.sparkSession
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *queries.values()]))
    vocabulary = spark.sparkContext.broadcast(wanted)  # at most the terms of QUERY_BYTES of text

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text.slices(batch["text"], SHARD_BYTES, SHARD_ROWS):
                lists = index_shard(part, vocabulary.value, held, terms)
                row = {name: [lists[name].tobytes() if name in ("step", "value") else lists[name].astype(np.int32)] for name in lists}
                yield pa.RecordBatch.from_pydict({"ids": [batch["doc_id"][first : first + len(part)].to_numpy()], **row})

    shards = stored(documents.mapInArrow(index, _INDEX))
    listed = shards.select(F.explode(F.arrays_zip("term", "found")).alias("one")).groupBy("one.term").agg(F.sum("one.found").alias("found"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * held + 2) / (2 * F.col("found") + 1)))
    weight = np.zeros(len(wanted), np.int64)
    for row in listed.select("term", rarity.alias("weight")).collect():  # one row for each wanted term
        weight[row.term] = row.weight
    asked = spark.sparkContext.broadcast({name: np.searchsorted(wanted, own) for name, own in queries.items()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = {name: (nothing, nothing) for name in asked.value}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch[name][row] for name in batch.schema.names}
                ids, term, found, first, top = (shard[name].values.to_numpy() for name in ("ids", "term", "found", "first", "best"))
                step, value = np.frombuffer(shard["step"].as_buffer(), np.uint16), np.frombuffer(shard["value"].as_buffer(), np.uint32)
                ends, blocks = np.append(0, np.cumsum(found)), np.append(0, np.cumsum(-(-found // BLOCK)))
                place = np.full(len(weight), -1)
                place[term] = np.arange(len(term))
                for name, own in asked.value.items():
                    held_here = place[own[weight[own] > 0]]
                    lists = [Postings(first[blocks[i] : blocks[i + 1]], top[blocks[i] : blocks[i + 1]].astype(np.int64), step[ends[i] : ends[i + 1]], value[ends[i] : ends[i + 1]], int(weight[term[i]])) for i in held_here[held_here >= 0]]
                    if lists:
                        before, scores = best[name]
                        rows, new = best_of_shard(lists, len(ids), k, int(scores[-1]) if len(scores) == k else 1)
                        best[name] = _keep_best(np.append(before, ids[rows]), np.append(scores, new), k)
        names = np.repeat(np.array([*best], np.int64), [len(ids) for ids, _ in best.values()])
        ids, scores = (np.concatenate([nothing, *(one[i] for one in best.values())]) for i in range(2))
        yield pa.RecordBatch.from_pydict({"query_id": names, "doc_id": ids, "score": scores})

    return shards.mapInArrow(search, _RESULT)


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The k documents of documents (doc_id, text) with the highest scores above 0 for each
    of queries (query_id, text), as (query_id, rank, doc_id, score), ties to the smaller
    doc_id.

    A score sums the weight of each distinct term of the query, higher for a rarer one, times
    its impact in the document. Case counts only beyond A-Z. Null and empty texts match
    nothing. Rows without an id are left out; repeated documents each count, and of queries
    that share an id the terms are taken together. Queries are read a few megabytes at a
    time, and all documents are searched for each such part."""
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    size = count_terms("text")
    held, terms = documents.agg(F.count_if(size > 0), F.coalesce(F.sum(size), F.lit(0))).first()
    queries = queries.select("query_id", "text").where("query_id IS NOT NULL AND text IS NOT NULL")
    parts = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    found = []
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part).collect()
        words = text.split_words(pa.array([row.text for row in rows], pa.large_string()), text.NOT_ALPHANUMERIC)
        marks, own = text.hash_words(words), np.array([row.query_id for row in rows], np.int64)[words.row]
        found.append(_search(documents, {int(name): np.unique(marks[own == name]) for name in np.unique(own)}, held, terms, k))
    top = found[0]
    for more in found[1:]:
        top = top.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
