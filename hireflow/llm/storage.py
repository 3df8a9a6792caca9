"""Tables that live only while an operator runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hireflow.config import fresh_dir, stored


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a function that stores a DataFrame as `stored` does, but in a new folder that is
    removed at the end. What outlives the block must be stored elsewhere before."""
    folder, numbers = fresh_dir(spark, "temporary"), count()
    try:
        yield lambda df: stored(df, f"{folder}/{next(numbers)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
