"""Writing tables: whole-table writes, appends aligned by name, create-if-absent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.schemas import TABLES


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a table as Parquet at ``path``. A job writes each result to a new path,
    never over the path it reads: Parquet has no transaction to protect a reader."""
    df.write.mode(mode).parquet(path)
    return path


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name and type; missing ones become typed nulls."""
    present = set(df.columns)
    return df.select([(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def append_aligned(df: DataFrame, path: str, schema: T.StructType) -> str:
    """Append rows to a table, matching columns by name (never by position)."""
    return write_table(align_to(df, schema), path, mode="append")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # the reader raises when the folder is absent or empty
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists there.
    Returns True when it was created."""
    if exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def create_staging_tables(spark: SparkSession, root: str) -> dict[str, bool]:
    """Create the three staging tables and the unified table under ``root`` when absent."""
    return {name: create_if_absent(spark, f"{root.rstrip('/')}/{name}.parquet", schema)
            for name, schema in TABLES.items()}
