"""Exact search for the largest inner products in three phases.

A vector is scored in two halves, so that each query has a list of half scores for each
half and block of rows. Phase one gathers the best few of every list, with their whole
scores; the k-th best of those is a safe lower bound. Phase two sends each query's cutoff,
half of that bound, back to all blocks: a row whose half scores both stay below it cannot
reach the bound. Phase three scores exactly the rows that have a half at the cutoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.config import cut_lineage

#: Rows and queries that meet in one task at most.
ROWS, QUERIES = 8_192, 2_048
_RESULT = "query_id long, vec_id long, score long"
_EXACT = 2.0**53


def whole_numbers(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component; null if a component is null or not finite, or
    if there is none."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def numbers(count: int) -> Column:
    """An array of 0, 1, ... below count."""
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers: in floating point where that is exact."""
    bound = np.abs(rows).max(initial=0) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    if bound < _EXACT:
        return (rows.astype(np.float64) @ queries.astype(np.float64).T).astype(np.int64)
    return rows @ queries.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Row indices of the k largest scores, ties to the smaller id."""
    if len(scores) > k:
        chosen = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best rows of a block for each query: found from its cutoff if it has one, else
    from the k best of each half."""
    empty = np.zeros(0, np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(empty, empty, empty)]
    if rows.num_rows and queries.num_rows:
        width = len(rows["vector"][0])
        ids, names = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        x, y = matrix(rows["vector"], width), matrix(queries["vector"], width)
        middle = (width + 1) // 2
        halves = [products(x[:, part], y[:, part]) for part in (slice(0, middle), slice(middle, width))]
        cutoff = queries["cutoff"].to_numpy(zero_copy_only=False) if "cutoff" in queries.column_names else None
        for i, name in enumerate(names):
            if cutoff is None or np.isnan(cutoff[i]):
                listed = np.unique(np.concatenate([_best(half[:, i], ids, k) for half in halves]))
            else:
                listed = np.flatnonzero((halves[0][:, i] >= cutoff[i]) | (halves[1][:, i] >= cutoff[i]))
            score = halves[0][listed, i] + halves[1][listed, i]
            best = _best(score, ids[listed], k)
            found.append((np.full(len(best), name), ids[listed][best], score[best]))
    columns = [np.concatenate([part[i] for part in found]) for i in range(3)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k largest inner products of each query with all other rows of vectors (vec_id,
    embedding), as (query_id, rank, vec_id, score), ties to the smaller vec_id.

    Components enter as floor(scale * x). is_query, a condition on vec_id, chooses the
    queries. Rows without vec_id, or whose vector is null, empty or holds null or
    non-finite components, take no part; nor do pairs of different length. Of rows that
    share a vec_id the largest vector counts. Fewer candidates give fewer rows."""
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    usable = cut_lineage(usable.groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("width", F.size("vector")))
    # Of equal vectors only the k + 1 with the smallest ids can be in a result.
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = usable.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    queries = usable.where(is_query)
    size = {name: max(1, -(-frame.count() // most)) for name, frame, most in (("rows", rows, ROWS), ("queries", queries, QUERIES))}
    row_block = F.pmod(F.xxhash64("vec_id"), F.lit(size["rows"])).alias("row_block")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(size["queries"])).alias("query_block")
    spread_rows = rows.select("*", row_block, F.explode(numbers(size["queries"])).alias("query_block"))

    # A block returns one more row than asked for, as the query itself may be among them.
    def search(asked: DataFrame) -> DataFrame:
        spread = asked.select("*", query_block, F.explode(numbers(size["rows"])).alias("row_block"))
        spread = spread.toDF(*spread.columns)  # own columns, as both sides come from one table
        keys = ("width", "row_block", "query_block")
        met = spread_rows.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(lambda a, b: _search(a, b, k + 1), _RESULT)
        return met.where("query_id <> vec_id")

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bound = search(queries).withColumn("n", F.row_number().over(by_score)).where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), (F.col("score") / 2).alias("cutoff"))
    found = search(queries.join(bound, "vec_id", "left"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
