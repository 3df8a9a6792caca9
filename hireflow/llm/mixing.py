"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.config import cut_lineage
from hireflow.operators.loads import assign_increasing_ids

#: A maximal run of characters other than space, tab and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
_UNIT = 1 << 53


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Give each row of sizes (source, source_size) its weight and its target size.

    Sources get the weights in turn, in code point order with null last. They share the
    total size by weight, but none gets more than most times its own size: what exceeds
    that is shared again by weight among the others, until no target is too large."""
    ranked = assign_increasing_ids(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"], start=-1, id_col="_rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = cut_lineage(ranked.select("source", "source_size", weight.alias("weight")))
    ceiling = most * F.col("source_size")
    share = 0.0  # size per unit of weight
    while True:
        full = ceiling <= share * F.col("weight")
        left = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, ceiling).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        again = (left.total - left.given) / left.weight if left.weight else share
        if again <= share:
            return ranked.withColumn("target", F.least(ceiling, share * F.col("weight")))
        share = again


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 17, seeds: int = 16) -> DataFrame:
    """Give every row of documents the number of times (copies) that the mix repeats it.

    The size of a text is its number of words; null has none. A source's rate is its
    target size, as in source_targets, over its size. Each row is taken floor(rate) times,
    and once more if a number drawn from a hash of a seed, doc_id and text is below the
    rest, so a rerun takes the same rows and no row is taken more than most times, rounded
    up. Each source uses the one of its seeds whose draw comes closest to the target.
    Equal rows draw the same number. Adds size, source_size, target and copies, which
    replace columns of these names; a source without words has target 0."""
    made = ("size", "source_size", "target", "copies")
    kept = [name for name in documents.columns if name.lower() not in made]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64("doc_id", "text")
    narrow = cut_lineage(documents.select("source", size.alias("size"), key.alias("_key")))
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    same = F.col("source").eqNullSafe(F.col("_source"))
    tried = [F.struct(F.abs(F.sum(F.col("size") * copies(F.lit(s))) - F.first("target")), F.lit(s).alias("seed")) for s in range(seed, seed + seeds)]
    best = narrow.join(targets, same).groupBy("_source", "source_size", "target").agg(F.array_min(F.array(*tried))["seed"].alias("_seed"))
    sized = documents.select(F.struct(*kept).alias("row"), "source", size.alias("size"), key.alias("_key"))
    return sized.join(best, same).select("row.*", "size", "source_size", "target", copies(F.col("_seed")).alias("copies"))


def copies(seed: Column) -> Column:
    """How often a row with _key, source_size and target is taken."""
    rate = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    drawn = F.pmod(F.xxhash64(seed, F.col("_key")), F.lit(_UNIT)) / _UNIT
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).cast("long")


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as copies says, without the added columns."""
    kept = [name for name in mixed.columns if name not in ("size", "source_size", "target", "copies")]
    return mixed.where("copies > 0").select(*kept, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")
