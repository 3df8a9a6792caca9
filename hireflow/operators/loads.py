"""Keyed loads of decoded records into staging tables.

Three load rules, all expressed as joins and aggregations:

* **upsert** (search): a run is accepted or rejected on its own; every key
  takes its last record by (run_id, pos). ``max_by`` runs as a partial
  aggregate, so a key repeated in a third of all records costs one row per
  map task before the shuffle.
* **strict append** (search): a run is accepted only if none of its keys is
  stored or taken by an earlier accepted run; accepted runs insert all records.
* **insert if absent** (feed, paged): records whose key is stored or was seen
  earlier are skipped unread; a run is rejected when a record it would insert
  is malformed. The first record per new key wins.

For the last two, whether a run is accepted depends on which earlier runs were
accepted. That is resolved in rounds over the narrow (run_id, key) incidence
table: each round decides every run whose earlier competitors are decided,
and the earliest open run is always decided, so the loop ends. Each round is
two aggregations and a join on the key, and cuts its lineage in the shared
checkpoint folder. No pairs of runs are ever formed, so a key present in many
runs costs one row per run, not one per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.config import cut_lineage


def latest_per_key(records: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The last record of each key by ``order`` (all columns of it, nulls included)."""
    kept = records.groupBy(key).agg(
        F.max_by(F.struct(*columns, *[F.col(c).alias(f"_o_{c}") for c in order]),
                 F.struct(*order)).alias("_r"))
    return kept.select(key, *[F.col(f"_r.{c}").alias(c) for c in columns if c != key],
                       *[F.col(f"_r._o_{c}").alias(c) for c in order])


def first_per_key(records: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The first record of each key by ``order``."""
    kept = records.groupBy(key).agg(
        F.min_by(F.struct(*columns, *[F.col(c).alias(f"_o_{c}") for c in order]),
                 F.struct(*order)).alias("_r"))
    return kept.select(key, *[F.col(f"_r.{c}").alias(c) for c in columns if c != key],
                       *[F.col(f"_r._o_{c}").alias(c) for c in order])


def known_keys(stored: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Which keys of ``records``, a table of known size, the stored table holds. If the records
    are few, Spark broadcasts their keys, and the stored rows, of which only the key is read,
    stay where they are."""
    return stored.select(key).join(records.select(key), key, "left_semi").distinct()


class ConstraintViolation(RuntimeError):
    """Raised when rows about to be written break a required-column constraint."""


def check_not_null(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Raise when any of ``columns`` is null in ``df``; one aggregate over all columns."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    broken = {c: counts[c] for c in columns if counts[c]}
    if broken:
        raise ConstraintViolation(f"{what}: null values in required columns {broken}")


def upsert(stored: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is not in ``latest``, plus ``latest``; by column name."""
    cols = stored.columns
    kept = stored.join(latest.select(key), on=key, how="left_anti")
    return kept.unionByName(latest.select(*cols))


PIECES_PER_COMPACTION = 16


def _round_loop(incidence: DataFrame, step) -> tuple[DataFrame, DataFrame]:
    """Run ``step`` over the open runs until every run is decided.

    ``step(open_incidence, accepted_runs)`` returns (run_id, verdict) for each
    open run, verdict null while undecided. Each round's verdicts (one row per
    open run) are written to the shared checkpoint folder, so the decided set is a
    flat union of stored pieces: plans stay small however many rounds run, and a
    lost executor only redoes the current round. Returns (accepted run ids,
    rejected run ids).
    """
    spark = incidence.sparkSession
    empty = spark.createDataFrame([], "run_id bigint, verdict string")
    pieces: list[DataFrame] = []

    def decided() -> DataFrame:
        out = empty
        for p in pieces:
            out = out.unionByName(p)
        return out

    while True:
        done = decided()
        open_inc = incidence.join(done.select("run_id"), "run_id", "left_anti")
        accepted = done.where(F.col("verdict") == "accepted").select("run_id")
        verdict = cut_lineage(step(open_inc, accepted))
        pieces.append(verdict.where(F.col("verdict").isNotNull()))
        if verdict.where(F.col("verdict").isNull()).isEmpty():
            break
        if len(pieces) >= PIECES_PER_COMPACTION:
            pieces = [cut_lineage(decided())]
    done = decided()
    return (done.where(F.col("verdict") == "accepted").select("run_id"),
            done.where(F.col("verdict") == "rejected").select("run_id"))


def first_come_runs(incidence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict-append resolution over distinct (run_id, key) rows of otherwise valid runs.

    A run is accepted when no earlier accepted run holds any of its keys. Each
    round first rejects runs holding a key of an accepted earlier run, then
    accepts runs whose every earlier competitor is now rejected. Returns
    (accepted run ids, rejected run ids).
    """
    incidence = cut_lineage(incidence.select("run_id", "key").distinct())

    def step(open_inc: DataFrame, accepted: DataFrame) -> DataFrame:
        taken = (incidence.join(accepted, "run_id", "left_semi")
                 .join(open_inc.select("key").distinct(), "key", "left_semi")
                 .groupBy("key").agg(F.min("run_id").alias("taken_by")))
        blocked = (open_inc.join(taken, "key").where(F.col("taken_by") < F.col("run_id"))
                   .select("run_id").distinct())
        alive = open_inc.join(blocked, "run_id", "left_anti")
        earliest = alive.groupBy("key").agg(F.min("run_id").alias("first_open"))
        waiting = (alive.join(earliest, "key").groupBy("run_id")
                   .agg(F.max(F.col("first_open") < F.col("run_id")).alias("waiting")))
        return (blocked.select("run_id", F.lit("rejected").alias("verdict"))
                .unionByName(waiting.select("run_id", F.when(~F.col("waiting"), F.lit("accepted"))
                                            .cast("string").alias("verdict"))))

    return _round_loop(incidence, step)


def if_absent_runs(incidence: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert-if-absent resolution.

    ``incidence``: distinct (run_id, key, ok) rows, one per key a run would insert
    if the key were new (its first record in the run, keys already stored
    removed), ``ok`` telling whether that record is well formed. ``runs``: the
    run ids that may be accepted. A run is rejected when, for some key whose
    record in it is malformed, no earlier accepted run holds the key. Returns
    (accepted run ids, rejected run ids).

    Runs without a malformed new record are accepted outright; a malformed record
    whose key such a run held earlier is settled at once, and one whose key no
    earlier run holds at all rejects its run at once. Only runs waiting on earlier
    undecided runs are resolved in rounds, so the common case costs one pass.
    """
    incidence = incidence.join(runs.select("run_id"), "run_id", "left_semi")
    keys = incidence.select("run_id", "key")
    problems = incidence.where(~F.col("ok")).select("run_id", "key")
    clean = runs.select("run_id").join(problems.select("run_id").distinct(), "run_id", "left_anti")
    # For each key the first run that has it, and the first clean one.
    holders = (keys.join(clean.withColumn("clean", F.lit(True)), "run_id", "left").groupBy("key")
               .agg(F.min("run_id").alias("first_any"), F.min(F.when(F.col("clean"), F.col("run_id"))).alias("held_by")))
    unresolved = (problems.join(holders, "key")
                  .where(F.col("held_by").isNull() | (F.col("held_by") > F.col("run_id")))
                  .select("run_id", "key", (F.col("first_any") >= F.col("run_id")).alias("alone")))
    unresolved = cut_lineage(unresolved)
    failed = unresolved.where("alone").select("run_id").distinct()
    waiting = unresolved.where(~F.col("alone")).select("run_id", "key").join(failed, "run_id", "left_anti")
    settled = (runs.select("run_id").join(unresolved.select("run_id").distinct(), "run_id", "left_anti"))
    if waiting.isEmpty():
        return settled, failed
    keys = cut_lineage(keys.join(failed, "run_id", "left_anti"))

    def step(open_inc: DataFrame, accepted: DataFrame) -> DataFrame:
        acc_all = accepted.unionByName(settled)
        held = (keys.join(acc_all, "run_id", "left_semi")
                .groupBy("key").agg(F.min("run_id").alias("held_by")))
        undecided = open_inc.select("run_id").distinct()
        live = (keys.join(acc_all.unionByName(undecided), "run_id", "left_semi")
                .groupBy("key").agg(F.min("run_id").alias("first_live")))
        j = open_inc.join(held, "key", "left").join(live, "key", "left")
        resolved = F.coalesce(F.col("held_by") < F.col("run_id"), F.lit(False))
        unheld = ~resolved & ~F.coalesce(F.col("first_live") < F.col("run_id"), F.lit(False))
        per_run = j.groupBy("run_id").agg(F.max(unheld).alias("failed"), F.min(resolved).alias("all_resolved"))
        return per_run.select("run_id", F.when(F.col("failed"), F.lit("rejected"))
                              .when(F.col("all_resolved"), F.lit("accepted")).alias("verdict"))

    accepted, rejected = _round_loop(cut_lineage(waiting), step)
    return settled.unionByName(accepted), failed.unionByName(rejected)


def assign_increasing_ids(df: DataFrame, order: Sequence[str], start: int, id_col: str = "id") -> DataFrame:
    """Give each row an id above ``start``, strictly increasing in ``order``, without gaps.

    Rows are range-partitioned and sorted by ``order``; each partition's rows are
    numbered locally and shifted by the number of rows in earlier partitions. Only
    the per-partition counts (one row per partition) meet on one node.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, 1)
    # Numbered once and cut from the lineage: the range bounds come from a sample of
    # rows whose order after a shuffle can differ between computations, so the pass
    # that counts partitions and the pass that numbers rows must read one result.
    ordered = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_local", F.monotonically_increasing_id()
                                      - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    offsets = offsets.withColumn("_start", F.lit(int(start)).cast("bigint"))
    # One row per partition (``n`` rows): a broadcast of known, small size.
    out = ordered.join(F.broadcast(offsets), "_pid")
    return (out.withColumn(id_col, F.col("_start") + F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset", "_start"))
