"""Vectors compressed to one small code for each of their parts.

Every part position has a codebook. The nearest entry of a part is found without measuring
all entries: along each dimension the entries are sorted, and bit masks hold the entries up
to every place in that order. The distance to one entry is a radius that the nearest one
can't exceed. It cuts a range out of each dimension's order, and the masks of all ranges,
combined, leave the entries to be measured."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.config import stored
from hireflow.llm.topk import whole_numbers

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096.0
_TOGETHER = 8_192


class Order(NamedTuple):
    """A codebook's entries sorted along each dimension; bit e of masks[d, i] says that
    entry e is among the first i of dimension d."""

    entries: np.ndarray
    sorted: np.ndarray
    masks: np.ndarray


def sort_entries(entries: np.ndarray) -> Order:
    """Sort at most 64 entries (rows) along each dimension."""
    order = np.argsort(entries, axis=0, kind="stable")
    bits = np.uint64(1) << order.T.astype(np.uint64)
    masks = np.concatenate([np.zeros((entries.shape[1], 1), np.uint64), np.bitwise_or.accumulate(bits, axis=1)], axis=1)
    return Order(entries, np.take_along_axis(entries, order, 0).T, masks)


def nearest_entry(order: Order, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance, ties to the lower index."""
    # The entry that is nearest in the first dimension gives the radius.
    line = order.sorted[0]
    place = np.clip(np.searchsorted(line, points[:, 0]), 1, max(len(line) - 1, 1))
    left, right = line[place - 1], line[np.minimum(place, len(line) - 1)]
    place = np.minimum(np.where(points[:, 0] - left <= right - points[:, 0], place - 1, place), len(line) - 1)
    guess = np.log2((order.masks[0, place + 1] ^ order.masks[0, place]).astype(np.float64)).astype(np.int64)
    best = ((points - order.entries[guess]) ** 2).sum(1)
    radius = np.ceil(np.sqrt(best.astype(np.float64))).astype(np.int64) + 1  # rounded up
    within = np.full(len(points), ~np.uint64(0))
    for d, line in enumerate(order.sorted):
        low, high = np.searchsorted(line, points[:, d] - radius, "left"), np.searchsorted(line, points[:, d] + radius, "right")
        within &= order.masks[d, high] ^ order.masks[d, low]
    found = guess
    for entry, values in enumerate(order.entries):
        rows = np.flatnonzero(within >> np.uint64(entry) & np.uint64(1))
        apart = ((points[rows] - values) ** 2).sum(1)
        nearer = (apart < best[rows]) | ((apart == best[rows]) & (entry < found[rows]))
        best[rows[nearer]], found[rows[nearer]] = apart[nearer], entry
    return found, best


def _parts(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Vectors as (row, part, position), some thousand at a time."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, PARTS, width)
    for first in range(0, len(x), _TOGETHER):
        yield x[first : first + _TOGETHER]


def sum_parts(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each codebook entry how many parts are nearest to it and, position by position,
    their sum, as (part, entry, count, sums). Each task hands on one row for an entry."""
    width = codebooks.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = [sort_entries(entries) for entries in codebooks]
        count, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for x in _parts(batch["vector"], width):
                for part, order in enumerate(orders):
                    found, _ = nearest_entry(order, x[:, part])
                    count[part] += np.bincount(found, minlength=len(order.entries))
                    np.add.at(sums[part], found, x[:, part])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "count": count[part, entry], "sums": list(sums[part, entry])})

    local = vectors.select("vector").mapInArrow(add, "part long, entry long, count long, sums array<long>")
    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])
    return local.groupBy("part", "entry").agg(F.sum("count").alias("count"), total.alias("sums"))


class Compressed(NamedTuple):
    """rows: the columns of the vectors with codes (array of int) and error (long).
    codebooks: (part, entry, position)."""

    rows: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES, scale: float = SCALE) -> Compressed:
    """Code every row of vectors (vec_id, embedding, other columns) by codebooks learned from
    all of them. Components enter as floor(scale * x); error is the squared distance
    between a vector and its entries.

    The codebooks start as the parts of the vectors with the smallest ids, at most 64. Each
    round moves an entry to the mean, rounded down, of the parts that are nearest to it; an
    entry without parts stays. Rows whose vector is null, empty or holds null or
    non-finite components are left out, and so are those whose length differs from the
    first vector's. Repeated rows each count. The length must be a multiple of eight.
    Columns named codes, error or vector are replaced."""
    spark = vectors.sparkSession
    kept = [name for name in vectors.columns if name.lower() not in ("codes", "error", "vector")]
    usable = stored(vectors.select(*kept, whole_numbers(F.col("embedding"), scale).alias("vector")).where("vector IS NOT NULL"))
    first = [row.vector for row in usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    length = len(first[0]) if first else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of length {length} can't be cut into {PARTS} equal parts")
    width = length // PARTS
    usable = usable.where(F.size("vector") == length)
    codebooks = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2).copy()
    if first:
        for _ in range(rounds):
            for row in sum_parts(usable, codebooks).collect():  # one row for each entry
                codebooks[row.part, row.entry] = np.array(row.sums) // row["count"]

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        orders = [sort_entries(entries) for entries in codebooks]
        for batch in batches:
            found = [[nearest_entry(order, x[:, part]) for part, order in enumerate(orders)] for x in _parts(batch, width)]
            chosen = np.concatenate([np.stack([entry for entry, _ in parts], 1) for parts in found] or [np.zeros((0, PARTS), np.int64)])
            error = np.concatenate([sum(apart for _, apart in parts) for parts in found] or [np.zeros(0, np.int64)])
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(chosen) + 1) * PARTS, pa.int32()), pa.array(chosen.ravel(), pa.int32()))
            yield pa.StructArray.from_arrays([listed, pa.array(error, pa.int64())], ["codes", "error"])

    coded = F.arrow_udf(code, "codes array<int>, error long")("vector")
    return Compressed(usable.select(*kept, coded.alias("_coded")).select(*kept, "_coded.codes", "_coded.error"), codebooks)


def hex_code(codes: Column | str) -> Column:
    """Codes as text, two hex digits each."""
    return F.array_join(F.transform(codes, lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
