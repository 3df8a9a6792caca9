"""Listing pages saved as files, read into the layout of the listing_pages table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_saved_pages(spark: SparkSession, path: str, site: str | None = None) -> DataFrame:
    """One row per saved HTML file under ``path`` (files at any depth), as
    (page_id, site, url, status, fetched_at, html).

    Each file is read whole (``wholetext``), so a page is never split across rows.
    ``url`` is the file's path, ``page_id`` a 64-bit hash of it, ``status`` 200 and
    ``fetched_at`` null. Relative links resolve against the file path, so pass pages
    saved with their original urls through the table form when links matter. (The
    file name comes from ``input_file_name``: selecting the ``_metadata`` column
    makes the text reader split files into lines again.)
    """
    pages = (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
             .select(F.input_file_name().alias("url"), F.col("value").alias("html")))
    return pages.select(F.xxhash64("url").alias("page_id"), F.lit(site).cast("string").alias("site"), "url",
                        F.lit(200).alias("status"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                        "html")
