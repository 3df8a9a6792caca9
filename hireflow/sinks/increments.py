"""Tables that loads change where they are, writing only what is new or different.

An insert-only table holds the rows of each load in a folder of its own (``load=N``), so a
load that is run again after a stop replaces what it had written and nothing else. A table
whose rows are replaced is divided into buckets by a hash of its key; a load writes only
the buckets in which a row changes."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import stored
from hireflow.sinks.tables import exists, write_table

ROWS_PER_BUCKET = 1_000_000


def read_loads(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The rows of all loads, or of those with a number below ``before``."""
    table = spark.read.parquet(path)
    return table if before is None or "load" not in table.columns else table.where(F.col("load") < before)


def write_load(df: DataFrame, path: str, number: int) -> None:
    """Write the rows of one load, in place of what it wrote before."""
    write_table(df, f"{path}/load={number}")


def last_load(spark: SparkSession, path: str) -> int | None:
    """The number of the latest load at ``path``, even if it has no rows; null if there is none."""
    files = spark.read.parquet(path).inputFiles() if exists(spark, path) else []
    return max((int(number) for file in files for number in re.findall(r"/load=(\d+)/", file)), default=None)


def _bucket(key: str, count: int) -> Column:
    """The bucket of a key. Its name tells how many there are, so that a later load
    divides its rows alike."""
    return F.concat_ws("-of-", F.pmod(F.xxhash64(key), F.lit(count)), F.lit(count))


def _write_buckets(df: DataFrame, path: str, replace: str) -> None:
    """Write rows with their bucket in place of the whole table (static) or of the same
    buckets (dynamic)."""
    (df.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy("bucket").parquet(path))


def write_buckets(df: DataFrame, path: str, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Write a whole new table in buckets of about ``rows_per_bucket`` rows."""
    _write_buckets(df.withColumn("bucket", _bucket(key, max(1, -(-df.count() // rows_per_bucket)))), path, "static")


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, key: str) -> DataFrame:
    """Put ``rows``, one for each key, in the place of the rows with their keys in a table in
    buckets, or add them. Buckets in which no row differs are neither rewritten nor, but for
    the comparison of the keys at hand, read. Returns (key, known) of the changed rows."""
    table = spark.read.parquet(path)
    held = table.select("bucket").first()
    count = int(held.bucket.rpartition("-")[2]) if held else 1
    columns = [name for name in table.columns if name != "bucket"]
    rows = stored(rows.select(*columns).withColumn("bucket", _bucket(key, count)))
    before = table.join(rows.select("bucket", key), ["bucket", key], "left_semi")
    before = before.select("bucket", key, F.struct(*columns).alias("_before"))
    changed = stored(rows.join(before, ["bucket", key], "left").where(~F.struct(*columns).eqNullSafe(F.col("_before")))
                     .select(*columns, "bucket", F.col("_before").isNotNull().alias("known")))
    touched = [row.bucket for row in changed.select("bucket").distinct().collect()]  # at most one row a bucket
    if touched:
        kept = table.where(F.col("bucket").isin(touched)).join(changed.select(key), key, "left_anti")
        _write_buckets(kept.unionByName(changed.drop("known")), path, "dynamic")
    return changed.select(key, "known")
