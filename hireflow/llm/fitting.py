"""Fit a model on a bounded sample in one task and apply it to every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Model = dict[str, np.ndarray]


def held_out(parts: int, part: int) -> Callable[[Column], Column]:
    """A condition on doc_id: true for the fixed part of all ids kept out of fitting."""
    return lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def labelled_rows(documents: DataFrame, labels: DataFrame, name: str, usable: Callable[[Column], Column] | None, most: int, each: int | None = None, **inputs: Column | str) -> DataFrame:
    """At most `most` labelled documents as (doc_id, label, inputs...), chosen by a hash
    of doc_id. Of repeated documents or labels of one doc_id the smallest counts. With
    `each`, every label gets an equal share, up to so many documents or all that it has."""
    allowed = usable(F.col("doc_id")) if usable else F.lit(True)
    chosen = (
        labels.where(F.col(name).isNotNull() & F.col("doc_id").isNotNull() & allowed)
        .groupBy("doc_id")
        .agg(F.min(name).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if each:  # first twice a label's share from 64 parts of its rows, as a label can have most rows
        part = F.pmod(F.hash("doc_id"), F.lit(64))
        for keys, share in ((["label", part], each // 32 + 1), (["label"], each)):
            chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= share)
        order = [F.col("rank"), *order]
    chosen = chosen.orderBy(*order).limit(most).select("doc_id", "label")
    columns = [(F.col(value) if isinstance(value, str) else value).alias(key) for key, value in inputs.items()]
    return (
        documents.select("doc_id", F.struct(*columns).alias("inputs"))
        .join(F.broadcast(chosen), "doc_id")  # at most `most` pairs of numbers
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("doc_id", "label", "inputs.*")
    )


def fitted(sample: DataFrame, learn: Callable[[pa.Table], Model]) -> Broadcast:
    """Run learn on a bounded sample, as one task that gets the rows in order of
    doc_id, and make the arrays that it returns available to all tasks."""
    empty = sample.limit(0).toArrow()

    def rows(model: Model) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"name": list(model), "kind": [a.dtype.str for a in model.values()], "shape": [list(a.shape) for a in model.values()], "data": [a.tobytes() for a in model.values()]},
            pa.schema([("name", pa.string()), ("kind", pa.string()), ("shape", pa.list_(pa.int64())), ("data", pa.binary())]),
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield rows(learn(pa.Table.from_batches(held).sort_by("doc_id")))

    found = sample.repartition(1).mapInArrow(task, "name string, kind string, shape array<long>, data binary").collect()
    found = found or [SimpleNamespace(**row) for row in rows(learn(empty)).to_pylist()]
    model = {row.name: np.frombuffer(bytes(row.data), row.kind).reshape(row.shape) for row in found}
    return sample.sparkSession.sparkContext.broadcast(model)


def apply_model(model: Broadcast, score: Callable[..., np.ndarray | pa.Array], kind: str) -> Callable[..., Column]:
    """A column function that calls score(model, inputs...) on Arrow batches. It is
    marked as not deterministic so that a filter on its result doesn't run it twice."""

    def batches(inputs: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in inputs:
            found = score(model.value, *columns)
            yield found if isinstance(found, pa.Array) else pa.array(found)

    return F.arrow_udf(batches, kind).asNondeterministic()
