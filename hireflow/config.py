"""Where a job keeps its lineage cuts and default outputs.

Jobs that need durable intermediate results (iterative loads, stream state,
outputs written when the caller names no path) use the shared folder the
cluster names in ``spark.checkpoint.dir``, or the warehouse if that is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared folder for intermediate data: ``spark.checkpoint.dir``, or
    a folder in the shared warehouse (``spark.sql.warehouse.dir``) if that is unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/hireflow/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used between rounds of iterative jobs so that a lost executor recomputes
    from the last round, not from the start, and so that plans stay small.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str | None = None, by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to a new folder and read it again. Without a path the
    folder is made in the shared folder. Rows are kept apart by the few values of the column
    ``by``, so that reading those of one value leaves the others unread.

    This cuts the lineage as ``cut_lineage`` does. Later steps read only the columns they
    need, and as the table's size is known and its rows are not tied to a partitioning,
    Spark can broadcast it if it is small and split its frequent keys in a join. Use
    ``cut_lineage`` where the order or partitions of the rows must stay."""
    path = path or fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table (a Parquet file or folder named ``<name>.parquet``), without the
    columns that only tell in which part of the folder a row is."""
    return spark.read.parquet(table_path(tables_dir, name)).drop("load", "bucket")
