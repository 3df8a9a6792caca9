"""File sinks: CSV folders and append-only text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV as spreadsheet tools read it: quotes doubled inside quoted fields and blanks
# at the ends of fields kept. Spark writes an empty text as an empty quoted field
# ("") and a null as nothing, and reads them back the same way.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite the CSV folder at ``path`` with ``df``; returns the number of rows written,
    counted while writing."""
    seen = Observation("csv_rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(seen.get.get("rows", 0))


# Read-side null marker. The reader maps an unquoted empty field to this marker and
# a quoted empty field to '', then turns the marker into null; the default marker
# '' would turn both into null.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back as strings (fields may span lines);
    an empty quoted field reads as '' and an empty unquoted one as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue=READ_NULL_MARKER, emptyValue="")
            .schema(schema).csv(path))


def append_text_lines(df: DataFrame, path: str, column: str = "line", order: str | None = None) -> None:
    """Append one line per row to the text log folder at ``path``, each ending in CR LF.

    With ``order`` the lines of this append are written in that column's order."""
    out = df.orderBy(order) if order else df
    out.select(column).write.mode("append").option("lineSep", "\r\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text log folder (files at any depth), without their CR LF."""
    return (spark.read.option("lineSep", "\r\n").option("recursiveFileLookup", "true")
            .text(path).withColumnRenamed("value", "line"))
