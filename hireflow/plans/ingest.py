"""Loading landed API responses into the staging tables.

Each load is a function from (responses, stored table) to a ``Load``: the new
staging table, the rows to insert and a per-run report. Job functions read the
stored tables, run the load, and write the new table and the report to a new
folder, or only what changes to the folder they read.

Run outcomes in the report: ``loaded`` (accepted), ``skipped`` (a feed run with
a failed status, silently ignored), ``lost`` (a search run with a failed status
or unreadable body, or a paged run whose stop page failed) and ``rejected`` (a
malformed record, an unreadable feed body, or a key rule broken).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import fresh_dir, read_table, stored as store, table_path
from hireflow.operators import history, loads
from hireflow.schemas import FEED_POSTINGS, PAGED_POSTINGS, SEARCH_POSTINGS, TABLES
from hireflow.sinks import increments
from hireflow.sinks.tables import align_to, exists
from hireflow.sources import responses as R

log = logging.getLogger(__name__)

@dataclass
class Load:
    """Result of a load: the new table, the per-run report, the inserted (or upserted)
    rows, and for insert-if-absent loads the records skipped because their key was
    known."""
    table: DataFrame
    runs: DataFrame
    inserted: DataFrame
    skipped: DataFrame | None = None
    required: tuple[str, ...] = ()
    versions: DataFrame | None = None


def _report(source: str, runs: DataFrame, inserted: DataFrame, upsert: bool = False) -> DataFrame:
    """Assemble the per-run report from the runs, with their outcome and the records received,
    and the number inserted by run (missing counts are 0). An upsert updates with all records
    that it doesn't insert. Records without a run count for none."""
    out = runs.join(inserted, "run_id", "left")
    loaded = (F.col("outcome") == "loaded") & F.col("run_id").isNotNull()
    rec = F.when(loaded, F.coalesce(F.col("received"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    ins = F.when(loaded, F.coalesce(F.col("inserted"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    upd = rec - ins if upsert else F.lit(0).cast("bigint")
    return out.select(F.lit(source).alias("source"), "run_id", "outcome", "reason",
                      rec.alias("received"), ins.alias("inserted"), upd.alias("updated"),
                      (rec - ins - upd).alias("skipped"))


# --- search: upsert -----------------------------------------------------------

def search_upsert(responses: DataFrame, stored: DataFrame, versions: DataFrame | None = None) -> Load:
    """Upsert accepted search runs: each id takes its last record by (run_id, pos).

    ``versions`` (id, run_id) tells which run gave each stored record; a record of an
    earlier run that lands late doesn't replace it. Without it stored records are older."""
    return upsert_rows(store(R.search_rows(responses)), stored, versions)


def upsert_rows(rows: DataFrame, stored: DataFrame, versions: DataFrame | None = None) -> Load:
    """``search_upsert`` of decoded responses, as ``search_rows`` gives them."""
    runs = R.search_verdicts(rows)
    recs = R.search_records(None, rows=rows)
    # Which record counts is found from ids and places alone; then only those are read whole.
    at = F.struct("run_id", "pos")
    seen = store(recs.groupBy("id").agg(F.min(at).alias("first"), F.max(at).alias("last")))
    newest = seen.select("id", F.col("last.run_id").alias("run_id"))
    chosen = seen.select("id", "last.*")
    if versions is not None:
        held = versions.join(newest.select("id"), "id", "left_semi").groupBy("id").agg(F.max("run_id").alias("held"))
        chosen = store(chosen.join(held, "id", "left").where("held IS NULL OR run_id > held").drop("held"))
    latest = store(loads.latest_per_key(recs.join(chosen, ["id", "run_id", "pos"], "left_semi"), "id", ["run_id", "pos"],
                                        R.SEARCH_COLUMNS))
    stored = align_to(stored, SEARCH_POSTINGS)
    table = loads.upsert(stored, align_to(latest, SEARCH_POSTINGS), "id")
    inserted = (seen.join(loads.known_keys(stored, seen, "id"), "id", "left_anti")
                .groupBy(F.col("first.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("inserted")))
    verdicts = runs.select("run_id", F.when(F.col("reason").isNull(), F.lit("loaded"))
                           .when(F.col("reason") == "malformed", F.lit("rejected"))
                           .otherwise(F.lit("lost")).alias("outcome"), "reason", "received")
    report = _report("search", verdicts, inserted, upsert=True)
    return Load(table, report, latest, required=("id", "job_title", "company_name", "job_url"), versions=newest)


def search_latest_versions(responses: DataFrame) -> DataFrame:
    """Upsert state from an empty table: last record per id with the run that gave it."""
    recs = R.search_records(responses)
    latest = loads.latest_per_key(recs, "id", ["run_id", "pos"], R.SEARCH_COLUMNS)
    return latest.select(*R.SEARCH_COLUMNS, F.col("run_id").alias("last_run_id"))


# --- search: strict append ----------------------------------------------------

def search_strict_append(responses: DataFrame, stored: DataFrame) -> Load:
    """Strict append: a run inserts all its records or nothing. It is rejected on a
    failed status, unreadable body, malformed record, an id repeated in the run, an
    id already stored, or an id inserted by an earlier accepted run."""
    return append_rows(store(R.search_rows(responses)), stored)


def append_rows(rows: DataFrame, stored: DataFrame) -> Load:
    """``search_strict_append`` of decoded responses, as ``search_rows`` gives them."""
    runs = R.search_verdicts(rows)
    recs = R.search_records(None, rows=rows)
    stored = align_to(stored, SEARCH_POSTINGS)
    repeated = (recs.groupBy("run_id", "id").count().where(F.col("count") > 1)
                .select("run_id").distinct().withColumn("dup", F.lit(True)))
    hit = (recs.select("run_id", "id").join(loads.known_keys(stored, recs, "id"), "id", "left_semi")
           .select("run_id").distinct().withColumn("hit", F.lit(True)))
    checked = (runs.select("run_id", "received", "reason").join(repeated, "run_id", "left").join(hit, "run_id", "left")
               .select("run_id", "received", F.coalesce(
                   F.col("reason"),
                   F.when(F.col("dup"), F.lit("repeated_id")),
                   F.when(F.col("hit"), F.lit("stored_id"))).alias("reason")))
    candidates = checked.where(F.col("reason").isNull()).select("run_id")
    incidence = (recs.join(candidates, "run_id", "left_semi")
                 .select("run_id", F.col("id").alias("key")))
    accepted, conflicted = loads.first_come_runs(incidence)
    inserted = store(recs.join(accepted, "run_id", "left_semi"))
    table = stored.unionByName(align_to(inserted, SEARCH_POSTINGS))
    verdicts = (checked.join(accepted.withColumn("acc", F.lit(True)), "run_id", "left")
                .select("run_id", "received",
                        F.when(F.col("acc"), F.lit("loaded"))
                        .when(F.col("reason").isin("status", "body"), F.lit("lost"))
                        .otherwise(F.lit("rejected")).alias("outcome"),
                        F.when(F.col("acc"), F.lit(None).cast("string"))
                        .otherwise(F.coalesce(F.col("reason"), F.lit("taken_id"))).alias("reason")))
    counts = inserted.groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted"))
    report = _report("search", verdicts, counts)
    return Load(table, report, inserted, required=("id", "job_title", "company_name", "job_url"))


def search_key_conflicts(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Per readable 200 search run and id: records in the run and whether the id is
    stored; only ids repeated in the run or stored are listed."""
    recs = R.search_records(responses, accepted_only=False).where(F.col("id").isNotNull())
    per = recs.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("in_run"))
    known = stored.select("id").where(F.col("id").isNotNull()).distinct().withColumn("stored", F.lit(True))
    out = per.join(known, "id", "left").select(
        "run_id", "id", "in_run", F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))
    return out.where((F.col("in_run") > 1) | F.col("stored"))


# --- feed: insert if absent ---------------------------------------------------

def feed_new_postings(responses: DataFrame, stored: DataFrame) -> Load:
    """Insert feed records whose id is not stored; the first record per new id wins.
    A run is rejected when a record it would insert is incomplete."""
    return insert_feed_rows(store(R.feed_rows(responses)), stored)


def insert_feed_rows(rows: DataFrame, stored: DataFrame) -> Load:
    """``feed_new_postings`` of decoded responses, as ``feed_rows`` gives them."""
    runs = store(R.feed_verdicts(rows))
    recs = R.feed_records(None, rows=rows).where(F.col("run_missing_id") == 0)
    stored = align_to(stored, FEED_POSTINGS)
    # What is inserted is found from ids and places alone; then only those records are read whole.
    seen = store(recs.groupBy("run_id", "id").agg(F.min("pos").alias("pos"), F.min_by("complete", "pos").alias("ok")))
    fresh = store(seen.join(loads.known_keys(stored, seen, "id"), "id", "left_anti"))
    candidates = runs.where(F.col("reason").isNull()).select("run_id")
    accepted, rejected = loads.if_absent_runs(fresh.select("run_id", F.col("id").alias("key"), "ok"), candidates)
    first = store(fresh.join(accepted, "run_id", "left_semi").groupBy("id").agg(F.min(F.struct("run_id", "pos")).alias("at"))
                  .select("id", "at.*"))
    inserted = store(loads.first_per_key(recs.join(first, ["id", "run_id", "pos"], "left_semi"), "id", ["run_id", "pos"],
                                         R.FEED_COLUMNS))
    table = stored.unionByName(align_to(inserted, FEED_POSTINGS))
    verdicts = (runs.select("run_id", "reason", "received")
                .join(accepted.withColumn("acc", F.lit(True)), "run_id", "left")
                .select("run_id", "received",
                        F.when(F.col("acc"), F.lit("loaded"))
                        .when(F.col("reason") == "status", F.lit("skipped"))
                        .otherwise(F.lit("rejected")).alias("outcome"),
                        F.when(F.col("acc"), F.lit(None).cast("string"))
                        .otherwise(F.coalesce(F.col("reason"), F.lit("malformed"))).alias("reason")))
    ins = first.groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted"))
    skipped = (recs.select("run_id", "pos", "id").join(accepted, "run_id", "left_semi")
               .join(first.select("run_id", "pos"), ["run_id", "pos"], "left_anti"))
    return Load(table, _report("feed", verdicts, ins), inserted, skipped, required=("id",))


def feed_first_versions(responses: DataFrame) -> DataFrame:
    """Insert-if-absent state from an empty table, with the run of each kept record."""
    spark = responses.sparkSession
    empty = spark.createDataFrame([], FEED_POSTINGS)
    load = feed_new_postings(responses, empty)
    return load.inserted.select(*R.FEED_COLUMNS, F.col("run_id").alias("first_run_id"))


def feed_ids_new_or_known(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct integer ids of readable 200 feed runs: known or not, first occurrence, count."""
    recs = R.feed_records(responses).where(F.col("id").isNotNull())
    per = recs.groupBy("id").agg(F.min(F.struct("run_id", "pos")).alias("first"),
                                 F.count(F.lit(1)).alias("occurrences"))
    known = stored.select("id").distinct().withColumn("known", F.lit(True))
    return (per.join(known, "id", "left")
            .select("id", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
                    F.col("first.run_id").alias("first_run_id"), F.col("first.pos").alias("first_pos"),
                    "occurrences"))


# --- paged: insert if absent with generated ids -------------------------------

PAGED_ORDER = ["run_id", "page", "pos"]


def paged_new_postings(responses: DataFrame, stored: DataFrame, keep_partial: bool = False,
                       number: bool = True) -> Load:
    """Insert paged records with unseen slugs, giving them increasing ids after the
    stored maximum in load order (run_id, page, pos).

    A run whose stop page failed is lost, unless ``keep_partial`` keeps the pages
    before it. A run is rejected when a record it would insert is invalid. Without
    ``number`` the new postings get no ids, which suffices for the report.
    """
    scan = store(R.paged_run_scan(responses))
    recs = store(R.paged_records(responses, keep_partial=keep_partial, scan=scan))
    return insert_paged_records(scan, recs, stored, keep_partial, number)


def insert_paged_records(scan: DataFrame, recs: DataFrame, stored: DataFrame, keep_partial: bool = False,
                         number: bool = True) -> Load:
    """``paged_new_postings`` of decoded responses, as ``paged_run_scan`` and
    ``paged_records`` give them."""
    stored = align_to(stored, PAGED_POSTINGS)
    # What is inserted is found, and numbered, from slugs and places alone; then only those
    # records are read whole.
    at = F.struct("page", "pos")
    seen = store(recs.groupBy("run_id", "slug").agg(F.min(at).alias("at"), F.min_by("valid", at).alias("ok")))
    unknown = store(seen.join(loads.known_keys(stored, seen, "slug"), "slug", "left_anti"))  # null slugs are never known
    fresh = unknown.where(F.col("slug").isNotNull())
    null_slug = unknown.where(F.col("slug").isNull()).select("run_id")
    usable = scan if keep_partial else scan.where(~F.col("lost"))
    candidates = store(usable.select("run_id").join(null_slug, "run_id", "left_anti"))
    accepted, rejected = loads.if_absent_runs(fresh.select("run_id", F.col("slug").alias("key"), "ok"), candidates)
    first = (fresh.join(accepted, "run_id", "left_semi").groupBy("slug")
             .agg(F.min(F.struct("run_id", "at.page", "at.pos")).alias("at")).select("slug", "at.*"))
    if number:
        start = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        first = loads.assign_increasing_ids(first, PAGED_ORDER, start)
    first = store(first)
    columns = [*(["id"] if number else []), *R.PAGED_COLUMNS]
    inserted = store(loads.first_per_key(recs.join(first, ["slug", *PAGED_ORDER]), "slug", PAGED_ORDER, columns))
    table = stored.unionByName(align_to(inserted, PAGED_POSTINGS))
    verdicts = (scan.select("run_id", "lost", "stop_reason", F.col("records").alias("received"))
                .join(accepted.withColumn("acc", F.lit(True)), "run_id", "left")
                .select("run_id", "received",
                        F.when(F.col("acc"), F.lit("loaded"))
                        .when(F.col("lost") & F.lit(not keep_partial), F.lit("lost"))
                        .otherwise(F.lit("rejected")).alias("outcome"),
                        # A run kept in part is loaded again once more of its pages land.
                        F.when(F.col("acc"), F.when(F.col("stop_reason") == "missing", F.lit("missing")))
                        .when(F.col("lost") & F.lit(not keep_partial), F.col("stop_reason"))
                        .otherwise(F.lit("malformed")).alias("reason")))
    ins = first.groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted"))
    skipped = (recs.select(*PAGED_ORDER, "slug").join(accepted, "run_id", "left_semi")
               .join(first.select(*PAGED_ORDER), PAGED_ORDER, "left_anti"))
    return Load(table, _report("paged", verdicts, ins), inserted, skipped,
                required=("id", "slug", "company_name", "title", "url"))


def assign_paged_ids(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """The ids the paged load gives its new postings: (slug, id, run_id)."""
    return paged_new_postings(responses, stored).inserted.select("slug", "id", "run_id")


# --- jobs -----------------------------------------------------------------------

def save(spark: SparkSession, load: Load, name: str, tables_dir: str, out: str, done_runs: str | None = None) -> DataFrame:
    """Check the rows to insert, then write the table, the skipped keys and, last, the run
    report: a load counts once it is in the report. Returns the new table.

    With ``out`` equal to ``tables_dir``, a folder that loads have written, only new and
    changed rows are written there, and ``changes`` lists them. Else the folder gets the whole table, and the report also
    lists the runs of earlier loads (``done_runs``), so that it is all that later loads need."""
    loads.check_not_null(load.inserted, load.required, f"{name} rows to insert")
    path, report = table_path(out, name), f"{out}/runs/table={name}"
    here = same_folder(out, tables_dir)
    number = next_load(spark, out, name) if here else 0
    runs, versions = load.runs, load.versions
    if done_runs and not here:
        earlier = _report_of(spark, done_runs, name)
        runs = earlier.join(runs.select("run_id"), "run_id", "left_anti").select(*runs.columns).unionByName(runs)
        versions = versions if versions is None else versions.unionByName(_versions(spark, done_runs))
    if here:
        runs = store(runs)  # before the table changes that it is compared with
    layout = "load" if versions is None else "bucket"
    if here and layout not in spark.read.parquet(path).columns:
        raise ValueError(f"{path} was written by another kind of load: load it into a new folder first")
    if load.skipped is not None:
        increments.write_load(load.skipped, f"{out}/skipped_known_keys/table={name}", number)
    if versions is not None:
        increments.write_load(versions, f"{out}/versions", number)
    if not here:
        increments.write_buckets(load.table, path, "id") if layout == "bucket" else increments.write_load(load.table, path, 0)
    else:
        changed = load.inserted.withColumn("known", F.lit(False))
        if layout == "bucket":
            changed = load.inserted.join(increments.replace_rows(spark, path, load.inserted, "id"), "id")
        else:
            increments.write_load(align_to(load.inserted, TABLES[name]), path, number)
        change = F.when(F.col("known"), F.lit("updated")).otherwise(F.lit("inserted"))
        posting = F.col("slug" if name == "paged_postings" else "id").cast("string")
        increments.write_load(changed.select(F.lit(name.partition("_")[0]).alias("source"), posting.alias("posting"),
                                             change.alias("change"), "run_id"), f"{out}/changes/table={name}", number)
    increments.write_load(runs, report, number)
    log.info("%s: load %d wrote %s and the run report", name, number, path)
    return align_to(read_table(spark, out, name), TABLES[name])


def same_folder(one: str, other: str) -> bool:
    return one.rstrip("/") == other.rstrip("/")


def next_load(spark: SparkSession, folder: str, name: str) -> int:
    """The number that the next load of a table in a folder gets. A load that was stopped
    before its end has its number given again, and its rows replaced."""
    last = increments.last_load(spark, f"{folder}/runs/table={name}")
    if last is None:
        raise ValueError(f"no load has written {table_path(folder, name)}: load it into a new folder first")
    return last + 1


def _report_of(spark: SparkSession, runs: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{runs.rstrip('/')}/table={name}")


def _versions(spark: SparkSession, runs: str) -> DataFrame:
    return spark.read.parquet(f"{runs.rstrip('/').rpartition('/')[0]}/versions").select("id", "run_id")


def pending(spark: SparkSession, responses: DataFrame, done_runs: str | None, name: str) -> DataFrame:
    """Responses of runs not yet loaded, when a run report of earlier loads is given. A
    run whose stop page hadn't landed then is still to be loaded."""
    if not done_runs:
        return responses
    done = _report_of(spark, done_runs, name).where("NOT (reason <=> 'missing')").select("run_id")
    return responses.join(done, "run_id", "left_anti")


def staged(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A staging table as its last finished load left it."""
    before = increments.last_load(spark, f"{tables_dir}/runs/table={name}")
    table = increments.read_loads(spark, table_path(tables_dir, name), None if before is None else before + 1)
    return align_to(table, TABLES[name])


def _ingest(spark: SparkSession, name: str, load: Callable[..., Load], tables_dir: str, out_dir: str | None,
            done_runs: str | None, landed: str | None = None) -> DataFrame:
    """Load what has landed in ``landed``, by default ``tables_dir``, since the loads that
    ``done_runs`` lists. If ``out_dir`` is ``tables_dir``, those are the loads that it holds."""
    out = out_dir or fresh_dir(spark, f"ingest_{name}")
    done_runs = f"{tables_dir}/runs" if same_folder(out, tables_dir) else done_runs
    responses = pending(spark, read_table(spark, landed or tables_dir, "api_responses"), done_runs, name)
    known = [_versions(spark, done_runs)] if done_runs and load is search_upsert else []
    return save(spark, load(responses, staged(spark, tables_dir, name), *known), name, tables_dir, out, done_runs)


def ingest_search_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         done_runs: str | None = None) -> DataFrame:
    """Upsert landed search polls into the search staging table; returns the new table.
    ``done_runs`` is the ``runs`` folder that the load before this one wrote. With
    ``out_dir`` equal to ``tables_dir`` only parts of the table that change are written."""
    return _ingest(spark, "search_postings", search_upsert, tables_dir, out_dir, done_runs)


def ingest_search_strict_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                done_runs: str | None = None) -> DataFrame:
    """Strictly append landed search polls; returns the new table."""
    return _ingest(spark, "search_postings", search_strict_append, tables_dir, out_dir, done_runs)


def ingest_feed_new_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             done_runs: str | None = None) -> DataFrame:
    """Insert new feed postings from landed feed polls; returns the new table. With
    ``out_dir`` equal to ``tables_dir`` only the new rows are written."""
    return _ingest(spark, "feed_postings", feed_new_postings, tables_dir, out_dir, done_runs)


def ingest_paged_new_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              done_runs: str | None = None) -> DataFrame:
    """Insert new paged postings from landed paged polls; returns the new table. With
    ``out_dir`` equal to ``tables_dir`` only the new rows are written."""
    return _ingest(spark, "paged_postings", paged_new_postings, tables_dir, out_dir, done_runs)


def ingest_paged_keep_partial_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   done_runs: str | None = None) -> DataFrame:
    """As the paged load, but a run stopped by a failed page keeps its earlier pages."""
    return _ingest(spark, "paged_postings", partial(paged_new_postings, keep_partial=True), tables_dir, out_dir, done_runs)


LOADS = {"search_postings": search_upsert, "feed_postings": feed_new_postings, "paged_postings": paged_new_postings}
DECODED_LOADS = {"search_postings": upsert_rows, "feed_postings": insert_feed_rows, "paged_postings": insert_paged_records}


def decode_by_month(responses: DataFrame, months: DataFrame) -> dict[str, list[DataFrame]]:
    """What the responses of the runs in ``months`` (run_id, month) hold for each staging
    table, as ``DECODED_LOADS`` take it, with the month of its run. However many months there
    are, every body is decoded once, all of them at the same time."""
    responses = responses.join(months, "run_id", "left_semi")

    def by_month(rows: DataFrame) -> DataFrame:
        return store(rows.join(months, "run_id"), by="month")

    scan = by_month(R.paged_run_scan(responses))
    return {"search_postings": [by_month(R.search_rows(responses))], "feed_postings": [by_month(R.feed_rows(responses))],
            "paged_postings": [scan, by_month(R.paged_records(responses, scan=scan))]}


def adopt_tables(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Copy the three staging tables to ``out``, stored so that loads can change them there."""
    no_runs = spark.createDataFrame([], "source string, run_id long, outcome string, reason string, received long, inserted long, updated long, skipped long")
    for name in LOADS:
        table, path = staged(spark, tables_dir, name), table_path(out, name)
        if name == "search_postings":
            increments.write_load(spark.createDataFrame([], "id string, run_id long"), f"{out}/versions", 0)
            increments.write_buckets(table, path, "id")
        else:
            increments.write_load(table, path, 0)
        increments.write_load(no_runs, f"{out}/runs/table={name}", 0)


def ingest_changes_only(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load what has landed in ``tables_dir`` into the three staging tables in ``out_dir``, and
    write only rows that are new or changed. Returns one row for each of them: source, posting
    (its id or slug), change and the run that gave its values.

    ``out_dir`` may be ``tables_dir`` if loads have written it. A folder without tables
    starts with those of ``tables_dir``."""
    out = out_dir or fresh_dir(spark, "changes")
    if not exists(spark, f"{out}/runs/table=paged_postings"):
        adopt_tables(spark, tables_dir, out)
    found = []
    for name, load in LOADS.items():
        number = next_load(spark, out, name)
        _ingest(spark, name, load, out, out, None, tables_dir)
        found.append(spark.read.parquet(f"{out}/changes/table={name}/load={number}"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def ingest_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run of the three loads: outcome and records received, inserted, updated, skipped."""
    resp = read_table(spark, tables_dir, "api_responses")
    parts = [search_upsert(resp, read_table(spark, tables_dir, "search_postings")).runs,
             feed_new_postings(resp, read_table(spark, tables_dir, "feed_postings")).runs,
             paged_new_postings(resp, read_table(spark, tables_dir, "paged_postings"), number=False).runs]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "run_id", "outcome", "received", "inserted", "updated", "skipped")


def load_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each polled request, every stretch of polls that loaded nothing."""
    started = (read_table(spark, tables_dir, "api_responses").groupBy("source", "run_id")
               .agg(F.min("request_id").alias("request_id"), F.min("fetched_at").alias("started")))
    runs = ingest_load_counts(spark, tables_dir).select("source", "run_id", "outcome")
    return history.outages(runs.join(started, ["source", "run_id"])).select(
        "request_id", "source", "first_run_id", "last_run_id", "failed_runs", "failed_from", "resumed_at")


def poll_request_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each polled request finds, finds first, and alone finds."""
    responses = read_table(spark, tables_dir, "api_responses")
    found = (R.decode_search_records(responses).select("run_id", F.col("job_url").alias("url"))
             .unionByName(R.decode_feed_records(responses).select("run_id", "url"))
             .unionByName(R.decode_paged_records(responses).select("run_id", "url")))
    polls = responses.select("request_id", "run_id").distinct()
    return history.request_yield(read_table(spark, tables_dir, "poll_requests"), polls, found)


# Query-shaped wrappers over the stored tables.

def search_posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each search posting over all landed polls."""
    return history.posting_history(decode_search_records(spark, tables_dir))


def decode_search_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised search rows of accepted runs with (run_id, pos)."""
    return R.decode_search_records(read_table(spark, tables_dir, "api_responses"))


def decode_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed staging rows of readable 200 feed runs, with a completeness flag."""
    return R.decode_feed_records(read_table(spark, tables_dir, "api_responses"))


def decode_paged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged staging rows up to each run's stop page; lost runs give none."""
    return R.decode_paged_records(read_table(spark, tables_dir, "api_responses"))


def decode_paged_records_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged staging rows up to each run's stop page, lost runs included."""
    return R.decode_paged_records_partial(read_table(spark, tables_dir, "api_responses"))


def paged_run_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop page, reason and records read of every paged run."""
    return R.paged_run_scan(read_table(spark, tables_dir, "api_responses"))


def decode_activity_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity text of each landed activity response."""
    return R.decode_activity_objects(read_table(spark, tables_dir, "api_responses"))


def limit_results_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search records within each request's result limit."""
    return R.limit_results_per_request(read_table(spark, tables_dir, "api_responses"),
                                       read_table(spark, tables_dir, "poll_requests"))


def search_record_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken rule of every search record in readable 200 runs."""
    return R.search_record_violations(read_table(spark, tables_dir, "api_responses"))


def search_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that would make a strict append of a search poll fail."""
    return search_key_conflicts(read_table(spark, tables_dir, "api_responses"),
                                read_table(spark, tables_dir, "search_postings"))


def search_latest_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each search job id over all landed polls."""
    return search_latest_versions(read_table(spark, tables_dir, "api_responses"))


def feed_first_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First version of each feed job id over all landed polls."""
    return feed_first_versions(read_table(spark, tables_dir, "api_responses"))


def feed_ids_new_or_known_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ids split into stored and new, with first occurrence and count."""
    return feed_ids_new_or_known(read_table(spark, tables_dir, "api_responses"),
                                 read_table(spark, tables_dir, "feed_postings"))


def assign_paged_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids given to the new paged postings of the landed polls."""
    return assign_paged_ids(read_table(spark, tables_dir, "api_responses"),
                            read_table(spark, tables_dir, "paged_postings"))


# Reference SQL of two decoders, for checking them with an independent engine over
# the same tables registered as views under their names.
DECODE_ACTIVITY_OBJECTS_SQL = """
WITH a AS (
  SELECT response_id, run_id, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed
  FROM api_responses WHERE source = 'activity')
SELECT response_id, run_id, parsed,
       CASE WHEN parsed THEN json_exists(body, '$.activity') ELSE false END AS has_activity,
       CASE WHEN parsed THEN body->>'$.activity' END AS activity
FROM a
"""

PAGED_RUN_SCAN_SQL = """
WITH landed AS (
  SELECT run_id, page, response_id,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'body'
              WHEN json_type(body) <> 'OBJECT' THEN 'body'
              WHEN coalesce(json_type(body, '$.data'), 'NULL') = 'NULL' THEN 'empty'
              WHEN json_type(body, '$.data') <> 'ARRAY' THEN 'body'
              WHEN json_array_length(body, '$.data') = 0 THEN 'empty'
              ELSE 'ok' END AS kind,
         CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
              THEN CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 0 END
              ELSE 0 END AS n
  FROM api_responses WHERE source = 'paged'),
pages AS (SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY response_id) = 1),
counted AS (SELECT * FROM pages WHERE page >= 1),
candidates AS (
  SELECT run_id, page AS p FROM counted WHERE kind <> 'ok'
  UNION ALL
  SELECT c.run_id, c.page + 1 FROM counted c
  WHERE NOT EXISTS (SELECT 1 FROM counted d WHERE d.run_id = c.run_id AND d.page = c.page + 1)
  UNION ALL
  SELECT DISTINCT run_id, 1 FROM pages p
  WHERE NOT EXISTS (SELECT 1 FROM counted d WHERE d.run_id = p.run_id AND d.page = 1)),
stops AS (SELECT run_id, min(p) AS stop_page FROM candidates GROUP BY run_id)
SELECT s.run_id, CAST(s.stop_page AS INTEGER) AS stop_page, coalesce(k.kind, 'missing') AS stop_reason,
       coalesce(k.kind, 'missing') <> 'empty' AS lost, CAST(s.stop_page - 1 AS INTEGER) AS pages_read,
       CAST(coalesce((SELECT sum(n) FROM counted x WHERE x.run_id = s.run_id AND x.page < s.stop_page), 0) AS BIGINT)
         AS records
FROM stops s LEFT JOIN counted k ON k.run_id = s.run_id AND k.page = s.stop_page
"""
