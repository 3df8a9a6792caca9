"""The activity job: one line per landed activity response appended to a text log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import fresh_dir, read_table
from hireflow.sinks.files import append_text_lines, read_text_lines
from hireflow.sinks.tables import write_table
from hireflow.sources import responses as R

log = logging.getLogger(__name__)

LINE_PREFIX = "Today you will: "


def activity_lines(responses: DataFrame) -> DataFrame:
    """(run_id, line) for each activity response whose body is an object with an
    'activity' key; a null activity reads 'None'."""
    decoded = R.decode_activity_objects(responses)
    return (decoded.where(F.col("parsed") & F.col("has_activity"))
            .select("run_id", F.concat(F.lit(LINE_PREFIX), F.coalesce(F.col("activity"), F.lit("None"))).alias("line")))


def failed_activity_runs(responses: DataFrame) -> DataFrame:
    """Activity runs that give no line: the body is not an object with an 'activity' key."""
    decoded = R.decode_activity_objects(responses)
    return (decoded.where(~(F.col("parsed") & F.col("has_activity")))
            .select("run_id", "response_id", F.when(~F.col("parsed"), F.lit("body"))
                    .otherwise(F.lit("no_activity")).alias("reason")))


def append_activity_log(responses: DataFrame, log_dir: str) -> DataFrame:
    """Append the activity lines of ``responses`` to the text log at ``log_dir`` in run_id
    order, each ending in CR LF. Returns the lines appended."""
    lines = activity_lines(responses)
    append_text_lines(lines, log_dir, order="run_id")
    return lines


def ingest_activity_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append a line per landed activity response to ``out_dir/activity_log`` and list the
    failed runs in ``out_dir/failed_runs``. Returns (run_id, line) of the appended lines."""
    out = out_dir or fresh_dir(spark, "activity")
    responses = read_table(spark, tables_dir, "api_responses")
    write_table(failed_activity_runs(responses), f"{out}/failed_runs")
    lines = append_activity_log(responses, f"{out}/activity_log")
    log.info("activity log appended at %s/activity_log", out)
    return lines


def read_activity_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every line of an activity log folder, without its line end."""
    return read_text_lines(spark, log_dir)
