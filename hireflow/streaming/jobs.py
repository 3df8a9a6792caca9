"""Incremental loads with Structured Streaming.

Landed responses (or staging rows) are read as a file stream with ``foreachBatch``. Each
stream owns a folder in which micro-batch N writes what it decodes as ``<kind>/epoch=N``. A
replayed micro-batch overwrites its own rows, so every record counts once.

Keyed loads depend on the order of runs, and runs can land late. So micro-batches only
collect records with their run, and the rules of the load settle each key when the table is
read, over all records so far. No watermark is used, as the loads never drop late runs. Of
a record that can't be inserted any more, because its key is stored or an earlier run that
is sure to be accepted holds it, only key and place are kept.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hireflow.config import fresh_dir, read_table, stored, table_path
from hireflow.operators import loads, unify
from hireflow.plans import activity, ingest
from hireflow.schemas import API_RESPONSES, PAGED_POSTINGS, TABLES
from hireflow.sinks.tables import align_to, exists, write_table
from hireflow.sources import responses as R

log = logging.getLogger(__name__)

LINES = T.StructType().add("run_id", "long").add("line", "string")


class Batches:
    """What the micro-batches of one stream wrote, by kind."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, kind: str, epoch: int) -> None:
        write_table(df, f"{self.root}/{kind}/epoch={epoch}")

    def read(self, kind: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """All rows of a kind with their epoch, or those of the micro-batches before one."""
        schema = T.StructType([*schema.fields]).add("epoch", "long")
        if not exists(self.spark, f"{self.root}/{kind}"):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{kind}")
        return rows if before is None else rows.where(F.col("epoch") < before)


@dataclass
class KeyedLoad:
    """A stream that loads responses into a table with ``base`` as its rows from before.

    ``decode`` turns the responses of a micro-batch into rows, and ``settle`` gives the load
    of all rows so far."""

    batches: Batches
    base: DataFrame
    decode: Callable[[DataFrame], DataFrame]
    settle: Callable[[DataFrame, DataFrame], ingest.Load]

    def rows(self, before: int | None = None) -> DataFrame:
        empty = self.batches.spark.createDataFrame([], API_RESPONSES)
        return self.batches.read("rows", self.decode(empty).schema, before).drop("epoch")

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Store what one micro-batch brings."""
        self.batches.write(self.decode(batch), "rows", epoch)

    def load(self) -> ingest.Load:
        """The load of all that has landed."""
        return self.settle(self.rows(), self.base)


class FeedLoad(KeyedLoad):
    """Inserts the first record of each new id."""

    def apply(self, batch: DataFrame, epoch: int) -> None:
        earlier = self.rows(before=epoch)
        sure = earlier.groupBy("run_id").agg(F.min(F.coalesce("complete", F.lit(False))).alias("sure")).where("sure")
        held = earlier.join(sure, "run_id", "left_semi").groupBy("id").agg(F.min("run_id").alias("held"))
        rows = stored(self.decode(batch))
        self.batches.write(without_losers(rows, held, self.base, "id", [c for c in R.FEED_COLUMNS if c != "id"]), "rows", epoch)


class PagedLoad(KeyedLoad):
    """Inserts the first record of each new slug. A run counts once its stop page has landed.
    A slug keeps the id that it gets when it is first inserted."""

    PAGES = T.StructType().add("run_id", "long").add("page", "integer").add("response_id", "long").add("kind", "string").add("n", "long")
    IDS = T.StructType().add("slug", "string").add("id", "long")

    def counted(self, before: int | None = None) -> tuple[DataFrame, DataFrame]:
        """The scan of all runs so far, and their records."""
        pages = self.batches.read("pages", self.PAGES, before).drop("epoch")
        scan = stored(R.scan_pages(pages))
        return scan, R.counted_records(self.rows(before), pages, scan)

    def apply(self, batch: DataFrame, epoch: int) -> None:
        _, earlier = self.counted(before=epoch)
        sure = earlier.groupBy("run_id").agg(F.min("valid").alias("sure")).where("sure")
        held = earlier.join(sure, "run_id", "left_semi").groupBy("slug").agg(F.min("run_id").alias("held"))
        rows = stored(self.decode(batch))
        payload = [c for c in R.PAGED_COLUMNS if c != "slug"]
        self.batches.write(without_losers(rows, held, self.base, "slug", payload), "rows", epoch)
        self.batches.write(R.paged_page_rows(batch), "pages", epoch)
        # Number the slugs that are new now, from their places alone.
        scan, records = self.counted(before=epoch + 1)
        places = records.select(*ingest.PAGED_ORDER, "slug", "valid", *[F.lit(None).alias(c) for c in payload])
        found = ingest.insert_paged_records(scan, places, self.base, number=False).inserted
        ids = self.batches.read("ids", self.IDS, epoch)
        start = ids.select("id").union(self.base.select("id")).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        new = found.select("slug", *ingest.PAGED_ORDER).join(ids, "slug", "left_anti")
        self.batches.write(loads.assign_increasing_ids(new, ingest.PAGED_ORDER, start).select("slug", "id"), "ids", epoch)

    def load(self) -> ingest.Load:
        scan, records = self.counted()
        found = ingest.insert_paged_records(scan, records, self.base, number=False)
        inserted = found.inserted.join(self.batches.read("ids", self.IDS).drop("epoch"), "slug")
        table = align_to(self.base, PAGED_POSTINGS).unionByName(align_to(inserted, PAGED_POSTINGS))
        return replace(found, inserted=inserted, table=table)


def without_losers(rows: DataFrame, held: DataFrame, base: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """``rows`` without the payload of those that can't be inserted: their key is in ``base``,
    or in ``held`` (key, held) with an earlier run."""
    known = loads.known_keys(base, rows, key).withColumn("held", F.lit(None).cast("long"))
    known = known.unionByName(held.join(rows.select(key), key, "left_semi")).withColumn("_known", F.lit(True))
    first = known.groupBy(key).agg(F.min(F.struct("held", "_known")).alias("_first"))  # a null comes first
    lost = F.col("_first").isNotNull() & (F.col("_first.held").isNull() | (F.col("_first.held") < F.col("run_id")))
    return rows.join(first, key, "left").select(*[F.when(~lost, F.col(c)).alias(c) if c in payload else c for c in rows.columns])


def _run_stream(batches: Batches, source_path: str, schema: T.StructType, batch_fn: Callable[[DataFrame, int], None],
                max_files_per_trigger: int | None = None, trigger: dict | None = None) -> None:
    """Apply ``batch_fn`` to all files at ``source_path``, now and, with a trigger such as
    ``{"processingTime": "30 minutes"}``, as they arrive."""
    reader = batches.spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_path).writeStream.foreachBatch(batch_fn)
             .option("checkpointLocation", f"{batches.root}/_checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()


def _stream_load(spark: SparkSession, tables_dir: str, name: str, kind: type[KeyedLoad], decode: Callable[[DataFrame], DataFrame],
                 settle: Callable[..., ingest.Load], state_dir: str | None, source_path: str | None, **kw) -> DataFrame:
    """Run a keyed stream, then write its run report to ``runs`` in its folder. Returns the
    table as it is then; with a trigger that goes on, the same call later gives it anew."""
    batches = Batches(spark, state_dir or fresh_dir(spark, f"stream_{name}"))
    keyed = kind(batches, read_table(spark, tables_dir, name), decode, settle)
    _run_stream(batches, source_path or table_path(tables_dir, "api_responses") + "*", API_RESPONSES, keyed.apply, **kw)
    load = keyed.load()
    loads.check_not_null(load.inserted, load.required, f"{name} rows to insert")
    write_table(load.runs, f"{batches.root}/runs")
    return load.table


def stream_search_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         source_path: str | None = None, **kw) -> DataFrame:
    """Upsert landed search polls into the search staging table as they arrive."""
    return _stream_load(spark, tables_dir, "search_postings", KeyedLoad, R.search_rows, ingest.upsert_rows, state_dir, source_path, **kw)


def stream_search_strict_append(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                source_path: str | None = None, **kw) -> DataFrame:
    """Strictly append each landed search poll to the search staging table as it arrives."""
    return _stream_load(spark, tables_dir, "search_postings", KeyedLoad, R.search_rows, ingest.append_rows, state_dir, source_path, **kw)


def stream_feed_new_postings(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                             source_path: str | None = None, **kw) -> DataFrame:
    """Insert new feed postings from landed feed polls as they arrive."""
    return _stream_load(spark, tables_dir, "feed_postings", FeedLoad, R.feed_rows, ingest.insert_feed_rows, state_dir, source_path, **kw)


def stream_paged_new_postings(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                              source_path: str | None = None, **kw) -> DataFrame:
    """Insert new paged postings from landed paged polls as they arrive; a run waits
    until its stop page has landed."""
    return _stream_load(spark, tables_dir, "paged_postings", PagedLoad, R.all_paged_records, ingest.insert_paged_records, state_dir,
                        source_path, **kw)


def stream_unified_top_up(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                          source_path: str | None = None, **kw) -> DataFrame:
    """Append paged staging rows with urls new to the unified table as they arrive.

    Of rows that share a new url only the one of smallest id is added. A micro-batch stores
    the rows that it adds, or that take the place of a row of larger id. Returns the
    unified table with the added rows. Salary text that is no number on one of them raises
    here, not in a micro-batch: a row of smaller id may still take its place."""
    batches = Batches(spark, state_dir or fresh_dir(spark, "stream_top_up"))
    columns = PAGED_POSTINGS.fieldNames()

    def apply(batch: DataFrame, epoch: int) -> None:
        unified = read_table(spark, tables_dir, "unified_postings")
        fresh = unify.rows_with_new_url(batch.select(*columns), unified)
        first = loads.first_per_key(fresh, "url", ["id"], [c for c in columns if c != "id"]).select(*columns)
        earlier = batches.read("rows", PAGED_POSTINGS).where(F.col("epoch") < epoch)
        held = earlier.groupBy("url").agg(F.min("id").alias("held"))
        batches.write(first.join(held, "url", "left").where("held IS NULL OR id < held").select(*columns), "rows", epoch)

    _run_stream(batches, source_path or table_path(tables_dir, "paged_postings") + "*", PAGED_POSTINGS, apply, **kw)
    rows = loads.first_per_key(batches.read("rows", PAGED_POSTINGS), "url", ["id"], [c for c in columns if c != "id"]).select(*columns)
    unified = read_table(spark, tables_dir, "unified_postings")
    unify.check_top_up(rows, unified)
    return unify.top_up(rows, unified)


def stream_activity_log(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        source_path: str | None = None, log_dir: str | None = None, **kw) -> DataFrame:
    """Append one line per newly landed activity response to the text log as it arrives.

    Each micro-batch writes its lines to its own folder of the log, and a run already
    written is never written again. Returns (run_id, line) of every line written."""
    batches = Batches(spark, state_dir or fresh_dir(spark, "stream_activity"))
    log_dir = log_dir or f"{batches.root}/activity_log"

    def apply(batch: DataFrame, epoch: int) -> None:
        done = batches.read("lines", LINES).where(F.col("epoch") < epoch)
        new = activity.activity_lines(batch).dropDuplicates(["run_id"]).join(done, "run_id", "left_anti")
        batches.write(new, "lines", epoch)
        lines = batches.read("lines", LINES).where(F.col("epoch") == epoch).orderBy("run_id").select("line")
        lines.write.mode("overwrite").option("lineSep", "\r\n").text(f"{log_dir}/epoch={epoch}")

    _run_stream(batches, source_path or table_path(tables_dir, "api_responses") + "*", API_RESPONSES, apply, **kw)
    return batches.read("lines", LINES).drop("epoch")
