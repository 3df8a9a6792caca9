"""Polling the APIs: issue the active requests on the executors and land the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.config import read_table
from hireflow.sinks.tables import write_table
from hireflow.sources import fetch as FETCH

try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(FETCH)
except (ImportError, AttributeError, ValueError):
    # Without by-value shipping the executors import the module themselves.
    pass


def poll(requests: DataFrame, first_run_id: int, transport=None, timeout: float = 10.0,
         tasks: int | None = None) -> DataFrame:
    """Responses of one poll of the active requests, in the responses-table layout.

    Each request becomes one run, numbered from ``first_run_id`` in request order.
    ``tasks`` bounds how many requests are in flight at once. The result should be
    written once (``land_poll``): reading it again would fetch again."""
    spark = requests.sparkSession
    active = requests.where(F.col("active")).select("request_id", "source", "url")
    numbered = active.withColumn(
        "run_id", F.lit(first_run_id).cast("bigint") + F.row_number().over(Window.orderBy("request_id")) - 1)
    n = tasks or spark.sparkContext.defaultParallelism
    return (numbered.repartition(n)
            .mapInArrow(FETCH.fetch_batches(transport or FETCH.UrllibTransport(), timeout),
                        FETCH.RESPONSES_DDL))


def land_poll(spark: SparkSession, tables_dir: str, landing_dir: str, first_run_id: int, transport=None,
              timeout: float = 10.0, tasks: int | None = None) -> DataFrame:
    """Poll the active requests of ``poll_requests`` once and append the responses to
    the landing folder; returns the landed rows of this poll."""
    requests = read_table(spark, tables_dir, "poll_requests")
    responses = poll(requests, first_run_id, transport, timeout, tasks)
    write_table(responses, landing_dir, mode="append")
    return spark.read.parquet(landing_dir).where(F.col("run_id") >= first_run_id)
