"""Approximate nearest neighbours over shards of vectors, each with its own graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.config import cut_lineage
from hireflow.llm import graph
from hireflow.llm.topk import matrix, numbers

#: Distinct vectors in a shard and queries that meet it in one task, about. A shard is copied
#: for every so many queries.
SHARD, QUERIES = 4_096, 16_384
BEAM = 128
_LONGS, _DOUBLES = pa.list_(pa.int64()), pa.list_(pa.float64())


def usable_vector(vector: Column) -> Column:
    """The vector as doubles; null if it is empty or zero or holds null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), F.transform(vector, lambda x: x.cast("double")))


def build_index(vectors: DataFrame, copies: int = 11) -> DataFrame:
    """A graph for each shard of vectors (vec_id, vector), as rows (width, shard, vector,
    ids, edges, entry, place). Edges are places in the shard. Equal vectors are one point,
    which keeps the smallest copies ids. Vectors of different length have own shards."""
    same = Window.partitionBy("vector").orderBy("vec_id")
    first = vectors.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= copies)
    points = cut_lineage(first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("width", F.size("vector")))
    shards = max(1, -(-points.count() // SHARD))

    def link(shard: pa.Table) -> pa.Table:
        x = matrix(shard["vector"], len(shard["vector"][0])).astype(np.float32)
        edges, entry = graph.build(x)
        linked = pa.FixedSizeListArray.from_arrays(pa.array(edges.ravel()), graph.DEGREE).cast(_LONGS)
        place = np.arange(len(x))
        columns = {"vector": shard["vector"].cast(_DOUBLES), "ids": shard["ids"].cast(_LONGS), "edges": linked, "entry": place == entry, "place": place}
        return pa.table({"width": shard["width"], "shard": shard["shard"], **columns})

    sharded = points.select("width", F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "vector", "ids")
    return cut_lineage(sharded.groupBy("width", "shard").applyInArrow(link, "width int, shard long, vector array<double>, ids array<long>, edges array<long>, entry boolean, place long"))


def search_index(index: DataFrame, queries: DataFrame, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The k nearest rows found for each of queries (vec_id, vector) other than itself, as
    (query_id, rank, vec_id, score). A beam search runs in every shard; score is the
    Euclidean distance, in double precision; ties go to the smaller vec_id."""

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": np.zeros(0, np.int64), "ids": pa.array([], _LONGS), "score": np.zeros(0)}
        if shard.num_rows and asked.num_rows:
            shard = shard.sort_by("place")
            x, q = (matrix(side["vector"], len(side["vector"][0])) for side in (shard, asked))
            entry = int(np.flatnonzero(shard["entry"].to_numpy())[0])
            near = np.concatenate([graph.beam_search(x.astype(np.float32), matrix(shard["edges"], graph.DEGREE), entry, q[a : a + 256].astype(np.float32), beam)[0] for a in range(0, len(q), 256)])
            row, column = np.nonzero(near[:, : 2 * k + 1] >= 0)
            point = near[row, column]
            score = np.sqrt(((x[point] - q[row]) ** 2).sum(1))
            found = {"query_id": asked["vec_id"].to_numpy()[row], "ids": shard["ids"].combine_chunks().take(pa.array(point)).cast(_LONGS), "score": score}
        return pa.table(found)

    shards = index.select("width", "shard").distinct()
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks := max(1, -(-queries.count() // QUERIES)))).alias("block")
    spread = queries.select("vec_id", "vector", F.size("vector").alias("width"), block).join(shards, "width")
    keys = ("width", "shard", "block")
    met = index.select("*", F.explode(numbers(blocks)).alias("block")).groupBy(*keys).cogroup(spread.toDF(*spread.columns).groupBy(*keys))
    found = met.applyInArrow(search, "query_id long, ids array<long>, score double")
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, beam: int = BEAM) -> DataFrame:
    """Index all rows of vectors (vec_id, embedding) and search those where is_query, a
    condition on vec_id, holds. Rows without vec_id, or whose vector is null, empty, zero
    or holds null or non-finite components, take no part; nor do pairs of different
    length. Of rows that share a vec_id the largest vector counts."""
    usable = vectors.select("vec_id", usable_vector(F.col("embedding")).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    usable = cut_lineage(usable.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    return search_index(build_index(usable, k + 1), usable.where(is_query), k, beam)
