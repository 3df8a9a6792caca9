"""Near copies among whole texts by 64-bit fingerprints.

Each fingerprint bit is the majority of that bit over the hashes of all runs of a few
words, so texts that share most runs differ in few bits. Fingerprints are found through
an inverted index over byte positions: two that differ in at most four bits hold equal
bytes at four of the eight positions at least, hence at one of 20 chosen triples of
positions. The members of a posting list are compared by the number of positions they
share, and those with enough by their bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.config import cut_lineage, stored
from hireflow.llm import text
from hireflow.llm.components import connected_components

WORDS = 4
BITS = 4
SEED = 42
_POSITIONS = 8
#: Triples of positions of which every four positions hold one: with the positions in
#: three classes, all of one class, or two of one and one of the next.
TRIPLES = [t for t in combinations(range(_POSITIONS), 3) if any([sum(p % 3 == c for p in t), sum(p % 3 == (c + 1) % 3 for p in t)] in ([3, 0], [2, 1]) for c in range(3))]
#: A posting list with more members is compared in parts of half as many.
LIST = 8_192
_SMALL = 8


def fingerprints(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit number; no words give zero."""
    out = np.zeros(len(texts), np.uint64)
    for first, part in text.slices(texts):
        found = text.split_words(part)
        if not len(found.start):
            continue
        sizes = found.end - found.start
        begins = np.cumsum(sizes + 1) - sizes - 1
        place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        joined = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
        joined[place + np.repeat(begins, sizes)] = text.LOWER[found.data[place + np.repeat(found.start, sizes)]]
        last = np.searchsorted(found.row, found.row, "right") - 1  # the text's last word
        number = np.arange(len(sizes))
        initial = np.searchsorted(found.row, found.row) == number
        whole = (number + words - 1 <= last) | initial
        end = (begins + sizes)[np.minimum(number + words - 1, last)][whole]
        data, digest = joined.tobytes(), xxhash.xxh64_intdigest
        hashes = np.array([digest(data[a:b], SEED) for a, b in zip(begins[whole].tolist(), end.tolist())], np.uint64)
        bounds = np.searchsorted(found.row[whole], np.arange(len(part) + 1))
        ones = np.zeros((len(part), 64), np.int64)
        for a in range(0, len(hashes), 1 << 17):  # bits take 64 bytes a hash
            bits = np.unpackbits(hashes[a : a + (1 << 17)].astype(">u8").view(np.uint8)).reshape(-1, 64)
            ones += text.row_sums(np.clip(bounds - a, 0, len(bits)), bits.astype(np.int32))
        majority = ones * 2 > np.diff(bounds)[:, None]
        out[first : first + len(part)] = np.packbits(majority, axis=1).view(">u8").ravel()
    return out.view(np.int64)


def near(one: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    """Whether fingerprints share the least number of positions and then differ in few bits."""
    apart = np.atleast_1d(one ^ other)
    shared = (apart.view(np.uint8).reshape(-1, _POSITIONS) == 0).sum(1)
    return (shared >= _POSITIONS - bits) & (np.bitwise_count(apart) <= bits)


def list_links(members: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members of one posting list just as all near pairs would. A
    member found near another isn't compared with later ones again except to look onwards
    from it, so a large group of near copies takes few comparisons."""
    left, right, open_, waiting = [], [], members, []
    while len(open_):
        if not waiting:
            waiting, open_ = [open_[0]], open_[1:]
        one = waiting.pop()
        found = near(one, open_, bits) if len(open_) else np.zeros(0, bool)
        if found.any():
            close = open_[found]
            left.append(np.full(len(close), one))
            right.append(close)
            waiting.extend(close)
            open_ = open_[~found]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _sorted_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole posting lists, as (list number, members), from rows sorted by list."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if batch["list"][0] != batch["list"][-1]:
            table = pa.Table.from_batches(held)
            lists = table["list"].to_numpy()
            cut = int(np.searchsorted(lists, lists[-1]))
            yield lists[:cut], table["fingerprint"].to_numpy()[:cut].view(np.uint64)
            held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table["list"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)


def link_lists(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within the posting lists of rows (list, fingerprint) sorted by list."""
    for lists, members in _sorted_lists(batches):
        starts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
        sizes = np.diff(np.append(starts, len(lists)))
        links = [list_links(members[a : a + n], bits) for a, n in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL])]
        small = np.repeat(sizes <= _SMALL, sizes)
        lists, members = lists[small], members[small]
        for step in range(1, _SMALL):
            pair = np.flatnonzero(lists[step:] == lists[:-step])
            pair = pair[near(members[pair], members[pair + step], bits)] if len(pair) else pair
            links.append((members[pair], members[pair + step]))
        left, right = (np.concatenate([link[i] for link in links]).view(np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])


def near_fingerprints(distinct: DataFrame, bits: int = BITS) -> DataFrame:
    """Links (a, b) that connect the distinct values of column fingerprint whenever two
    differ in at most bits (up to 4) bits."""
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(255) for p in range(_POSITIONS)]
    lists = [F.lit(n) * (1 << 24) + byte[a] * 65536 + byte[b] * 256 + byte[c] for n, (a, b, c) in enumerate(TRIPLES)]
    index = distinct.select("fingerprint", F.explode(F.array(*lists)).alias("list"))
    # A list that is too long for one task is dealt into parts, and each two parts meet in a task.
    long = index.groupBy("list").agg(F.ceil(F.count("*") * 2 / LIST).alias("parts")).where("parts > 2")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    split = index.join(long, "list").select("fingerprint", "list", "parts", part.alias("part"), other.alias("other"))
    meeting = F.xxhash64("list", F.least("part", "other"), F.greatest("part", "other"))
    dealt = index.join(long, "list", "left_anti").select("list", "fingerprint").union(split.select(meeting, "fingerprint"))
    ordered = dealt.repartition("list").sortWithinPartitions("list")
    return ordered.mapInArrow(lambda batches: link_lists(batches, bits), "a long, b long")


def add_fingerprint(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Add fingerprint (long) of the whole text; null counts as empty."""
    kept = [name for name in documents.columns if name.lower() != "fingerprint"]

    def found(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, words))

    return documents.select(*kept, F.arrow_udf(found, "long")("text").alias("fingerprint"))


def near_copies(documents: DataFrame, words: int = WORDS, bits: int = BITS) -> DataFrame:
    """The group of near copies of every document, as (doc_id, fingerprint, component_id).

    Fingerprints over runs of words words link two documents if they differ in at most
    bits bits; component_id is the smallest doc_id that links lead to, the document's own
    included. Equal texts share a fingerprint and so a group, as do all texts without
    words. Every row gets a row; a group whose ids are all null has a null component_id."""
    marked = cut_lineage(add_fingerprint(documents.select("doc_id", "text"), words).select("doc_id", "fingerprint"))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(near_fingerprints(distinct, bits))
    grouped = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    grouped = stored(grouped)
    least = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")))  # a table, so that Spark can split large groups
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, words: int = WORDS, bits: int = BITS) -> DataFrame:
    """documents without near copies: of each group the document of the smallest doc_id
    stays. Rows that share a doc_id count as one document and stay or go together; of a
    group without any id all rows stay."""
    gone = near_copies(documents, words, bits).where("doc_id > component_id OR doc_id IS NULL AND component_id IS NOT NULL")
    gone = gone.select(F.col("doc_id").alias("gone")).distinct()
    rows = documents.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_anti").select("row.*")
