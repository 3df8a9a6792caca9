"""Decoding landed API responses into records.

A landed response is one row of the responses table: ``response_id``,
``request_id``, ``source``, ``run_id`` (one poll of one request), ``page``,
``status`` and the raw ``body``. Decoding is distributed: each body is parsed
once into a VARIANT where it is read, and its records are exploded into rows,
whose field tests run as code-generated column expressions. A run's verdict over its records is a
window over run_id, each group being one response.

Sources by shape:

* search: one response per run, records under ``results``; a run is lost on a
  non-200 status, a body that is not an object with a ``results`` array, or any
  malformed record.
* feed: one response per run, records under ``jobs``; a non-200 run is skipped
  silently, a bad body rejects the run.
* paged: a run is pages 1, 2, ... up to its stop page; records under ``data``.
* activity: one bare JSON object per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.config import stored
from hireflow.functions import json as J
from hireflow.functions.columns import day_first_date, salary_midpoint, year_first_date
from hireflow.schemas import FEED_RECORD, PAGED_RECORD, SEARCH_RECORD

def of_source(responses: DataFrame, source: str) -> DataFrame:
    """The responses of one source."""
    J.keep_last_of_repeated_keys(responses.sparkSession)
    return responses.where(F.col("source") == source)


def _array(key: str) -> Column:
    """The records of a body that is a JSON object with an array under ``key``, else null."""
    return J.array_field(J.json_object("body"), key)


# --- search -----------------------------------------------------------------

def _search_record(v: Column) -> Column:
    """One search record (parsed VARIANT) as a struct of mapped fields and broken rules,
    read with the declared search record schema."""
    rec = J.decode(v, SEARCH_RECORD)
    lo_set, hi_set = J.truthy(v, "minimumSalary"), J.truthy(v, "maximumSalary")
    bad_salary = lo_set & hi_set & (rec["minimumSalary"].isNull() | rec["maximumSalary"].isNull())
    day = day_first_date(F.when(J.is_string(v, "date"), rec["date"]))
    rules = F.array_compact(F.array(
        F.when(J.null_or_absent(v, "jobId"), F.lit("missing_jobId")),
        F.when(J.null_or_absent(v, "jobTitle"), F.lit("missing_jobTitle")),
        F.when(J.null_or_absent(v, "employerName"), F.lit("missing_employerName")),
        F.when(J.null_or_absent(v, "jobUrl"), F.lit("missing_jobUrl")),
        F.when(F.coalesce(bad_salary, F.lit(False)), F.lit("bad_salary")),
        F.when(day.isNull(), F.lit("bad_date")),
    ))
    return F.struct(
        rec["jobId"].alias("job_id"),
        J.text(v, "jobId").alias("id"),
        rec["jobTitle"].alias("job_title"),
        rec["employerName"].alias("company_name"),
        rec["jobUrl"].alias("job_url"),
        F.lit("Full-time").alias("job_type"),
        F.lit("Europe").alias("region"),
        salary_midpoint(rec["minimumSalary"], rec["maximumSalary"]).alias("salary"),
        day.cast("timestamp_ntz").alias("timestamp"),
        rules.alias("rules"),
    )


SEARCH_COLUMNS = ["id", "job_title", "company_name", "job_url", "job_type", "region", "salary", "timestamp"]


def search_rows(responses: DataFrame) -> DataFrame:
    """Every search response with its records, in one pass over the bodies.

    One row per record of a readable 200 response, and one row with a null ``pos``
    for a response without records (failed status, unreadable body, empty array).
    Columns: run_id, response_id, status, body_ok, pos, job_id, the mapped
    columns, rules (broken rules) and run_malformed (malformed records in the run,
    a window over run_id: one shuffle, each group one response).
    """
    rows = (of_source(responses, "search")
            .select("run_id", "response_id", "status", _array("results").alias("records"))
            .select("run_id", "response_id", "status", F.col("records").isNotNull().alias("body_ok"),
                    F.posexplode_outer(F.when(F.col("status") == 200, F.col("records"))).alias("pos", "v"))
            .withColumn("pos", F.col("pos").cast("int"))
            .select("run_id", "response_id", "status", "body_ok", "pos", _search_record(F.col("v")).alias("r"))
            .select("run_id", "response_id", "status", "body_ok", "pos", "r.job_id",
                    *[F.col(f"r.{c}").alias(c) for c in SEARCH_COLUMNS],
                    F.when(F.col("pos").isNotNull(), F.col("r.rules")).alias("rules")))
    malformed = F.count_if(F.coalesce(F.size("rules"), F.lit(0)) > 0).over(Window.partitionBy("run_id"))
    return rows.withColumn("run_malformed", malformed)


def search_records(responses: DataFrame, accepted_only: bool = True, rows: DataFrame | None = None) -> DataFrame:
    """Records of search responses with status 200 and a readable body.

    Columns: run_id, response_id, pos, job_id, the mapped columns, rules and
    run_malformed. With ``accepted_only`` only runs without a malformed record are
    kept. ``rows`` may pass an already computed ``search_rows`` of the responses.
    """
    rows = search_rows(responses) if rows is None else rows
    recs = rows.where(F.col("pos").isNotNull()).drop("status", "body_ok")
    return recs.where(F.col("run_malformed") == 0) if accepted_only else recs


def search_verdicts(rows: DataFrame) -> DataFrame:
    """Per search run from ``search_rows``: received, the number of its records, and reason,
    which is null when it is accepted, else 'status', 'body' or 'malformed'."""
    per_run = rows.groupBy("run_id").agg(
        F.min_by(F.struct("response_id", "status", "body_ok"), F.col("response_id")).alias("r"),
        F.max("run_malformed").alias("malformed"), F.count("pos").alias("received"))
    return per_run.select(
        "run_id", "r.response_id", "r.status", "malformed", "received",
        F.when(F.col("r.status") != 200, F.lit("status"))
        .when(~F.col("r.body_ok"), F.lit("body"))
        .when(F.col("malformed") > 0, F.lit("malformed")).alias("reason"))


def decode_search_records(responses: DataFrame) -> DataFrame:
    """Normalised search staging rows of accepted runs, one per record, with (run_id, pos)."""
    return search_records(responses).select("run_id", "pos", *SEARCH_COLUMNS)


def rejected_search_runs(responses: DataFrame) -> DataFrame:
    """Search runs that give no rows, with the reason."""
    return search_verdicts(search_rows(responses)).where(F.col("reason").isNotNull()).drop("received")


def search_record_violations(responses: DataFrame) -> DataFrame:
    """One row per malformed record and broken rule of search runs with a readable body."""
    recs = (of_source(responses, "search").where(F.col("status") == 200)
            .select("run_id", F.posexplode(_array("results")).alias("pos", "v"))
            .withColumn("pos", F.col("pos").cast("int"))
            .select("run_id", "pos", _search_record(F.col("v")).alias("r")))
    return recs.select("run_id", "pos", "r.job_id", F.explode("r.rules").alias("rule"))


# --- feed -------------------------------------------------------------------

FEED_COLUMNS = ["id", "title", "company_name", "job_type", "category", "url", "tags", "date_posted", "region"]
FEED_REQUIRED_KEYS = ("title", "company_name", "job_type", "category", "url", "tags", "publication_date")


def _feed_record(v: Column) -> Column:
    """One feed record (parsed VARIANT) as a struct of mapped fields, read with the
    declared feed record schema, and whether it is complete."""
    rec = J.decode(v, FEED_RECORD)
    complete = rec["id"].isNotNull() & rec["tags"].isNotNull()
    for key in FEED_REQUIRED_KEYS:
        complete = complete & J.present(v, key)
    return F.struct(
        rec["id"].alias("id"),
        rec["title"].alias("title"),
        rec["company_name"].alias("company_name"),
        rec["job_type"].alias("job_type"),
        rec["category"].alias("category"),
        rec["url"].alias("url"),
        F.array_join(rec["tags"], ",").alias("tags"),
        rec["publication_date"].alias("date_posted"),
        F.when(J.present(v, "candidate_required_location"), rec["candidate_required_location"])
         .otherwise(F.lit("Unknown")).alias("region"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def feed_rows(responses: DataFrame) -> DataFrame:
    """Every feed response with its records, in one pass over the bodies.

    One row per record of a readable 200 response, and one row with a null ``pos``
    for a response without records. Columns: run_id, response_id, status, body_ok,
    pos, the mapped columns, complete, and run_missing_id (records of the run
    without an integer id, a window count over run_id)."""
    rows = (of_source(responses, "feed")
            .select("run_id", "response_id", "status", _array("jobs").alias("records"))
            .select("run_id", "response_id", "status", F.col("records").isNotNull().alias("body_ok"),
                    F.posexplode_outer(F.when(F.col("status") == 200, F.col("records"))).alias("pos", "v"))
            .withColumn("pos", F.col("pos").cast("int"))
            .select("run_id", "response_id", "status", "body_ok", "pos", _feed_record(F.col("v")).alias("r"))
            .select("run_id", "response_id", "status", "body_ok", "pos",
                    *[F.col(f"r.{c}").alias(c) for c in FEED_COLUMNS], "r.complete"))
    missing = F.count_if(F.col("pos").isNotNull() & F.col("id").isNull()).over(Window.partitionBy("run_id"))
    return rows.withColumn("run_missing_id", missing)


def feed_records(responses: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Records of feed runs with status 200 and a readable body: run_id, pos, the
    mapped columns, complete and run_missing_id. ``rows`` may pass an already
    computed ``feed_rows`` of the responses."""
    rows = feed_rows(responses) if rows is None else rows
    return rows.where(F.col("pos").isNotNull()).drop("status", "body_ok", "response_id")


def feed_verdicts(rows: DataFrame) -> DataFrame:
    """Per feed run from ``feed_rows``: received, the number of its records, and reason,
    which is null when it is loadable, else 'status' (skipped silently), 'body' or
    'missing_id' (rejected)."""
    per_run = rows.groupBy("run_id").agg(
        F.min_by(F.struct("response_id", "status", "body_ok"), F.col("response_id")).alias("r"),
        F.max("run_missing_id").alias("missing"), F.count("pos").alias("received"))
    return per_run.select(
        "run_id", "r.response_id", "r.status", "received",
        F.when(F.col("r.status") != 200, F.lit("status"))
        .when(~F.col("r.body_ok"), F.lit("body"))
        .when(F.col("missing") > 0, F.lit("missing_id")).alias("reason"))


def decode_feed_records(responses: DataFrame) -> DataFrame:
    """Feed staging rows, one per record of 200 runs with a readable body."""
    return feed_records(responses).select("run_id", "pos", *FEED_COLUMNS, "complete")


def rejected_feed_runs(responses: DataFrame) -> DataFrame:
    """200 feed runs whose body is not an object with a 'jobs' array."""
    return feed_verdicts(feed_rows(responses)).where(F.col("reason") == "body").drop("received")


# --- paged ------------------------------------------------------------------

PAGED_COLUMNS = ["slug", "company_name", "title", "description", "category", "tags", "job_type",
                 "location", "remote", "url", "date_posted", "salary"]


def _paged_record(v: Column) -> Column:
    """One paged record (parsed VARIANT) as a struct of mapped fields, read with the
    declared paged record schema, and whether it is valid."""
    rec = J.decode(v, PAGED_RECORD)
    tags = rec["tags"]
    tags_text = F.when(~J.present(v, "tags"), F.lit("")).otherwise(F.array_join(tags, ","))
    day = year_first_date(F.when(J.is_string(v, "date_posted"), rec["date_posted"]))
    date_ok = ~J.truthy(v, "date_posted") | day.isNotNull()
    valid = (rec["slug"].isNotNull() & rec["company_name"].isNotNull()
             & rec["title"].isNotNull() & rec["url"].isNotNull()
             & (~J.present(v, "tags") | tags.isNotNull()) & date_ok)
    return F.struct(
        rec["slug"].alias("slug"),
        rec["company_name"].alias("company_name"),
        rec["title"].alias("title"),
        rec["description"].alias("description"),
        rec["category"].alias("category"),
        tags_text.alias("tags"),
        rec["job_type"].alias("job_type"),
        rec["location"].alias("location"),
        rec["remote"].alias("remote"),
        rec["url"].alias("url"),
        day.alias("date_posted"),
        rec["salary"].alias("salary"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def paged_page_rows(responses: DataFrame) -> DataFrame:
    """One narrow row per landed paged response: run_id, page, response_id, kind, n.

    kind is 'status' (non-200), 'body' (not a JSON object with a 'data' array),
    'empty' ('data' absent, null or empty) or 'ok'."""
    body, data = F.col("body"), F.col("data")
    kind = (F.when(F.col("status") != 200, F.lit("status"))
            .when(body.isNull() | (data.isNull() & ~J.null_or_absent(body, "data")), F.lit("body"))
            .when(data.isNull() | (F.size(data) == 0), F.lit("empty"))
            .otherwise(F.lit("ok")))
    return (of_source(responses, "paged")
            .select("run_id", "page", "response_id", "status", J.json_object("body").alias("body"))
            .withColumn("data", J.array_field(body, "data"))
            .select("run_id", "page", "response_id", kind.alias("kind"),
                    F.when(data.isNotNull(), F.size(data)).otherwise(0).cast("bigint").alias("n")))


def _keep_first_landing(rows: DataFrame) -> DataFrame:
    """A page landed twice counts once: keep the copy with the smallest response_id."""
    kept = rows.groupBy("run_id", "page").agg(
        F.min_by(F.struct("response_id", "kind", "n"), F.col("response_id")).alias("k"))
    return kept.select("run_id", "page", "k.response_id", "k.kind", "k.n")


def _scan(pages: DataFrame) -> DataFrame:
    # Pages from 1 up of a known run; any other landed page only tells that there was a run.
    page = F.when((F.col("page") >= 1) & F.col("run_id").isNotNull(), F.col("page"))
    w = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # With pages sorted, the first gap is where the page number runs ahead of its rank. A page
    # is read if no page up to it has a gap before it, failed or is empty.
    ranked = pages.withColumn("page", page).withColumn("rn", F.count("page").over(w))
    ranked = ranked.withColumn("read", F.min((F.col("page") == F.col("rn")) & (F.col("kind") == "ok")).over(w))
    stops = F.when(F.col("kind") != "ok", F.col("page"))
    per_run = ranked.groupBy("run_id").agg(
        F.min(F.when(F.col("page") != F.col("rn"), F.col("rn"))).alias("first_gap"),
        F.count("page").alias("n_pages"),
        F.min(stops).alias("first_stop"),
        F.min_by(F.col("kind"), stops).alias("first_stop_kind"),
        F.coalesce(F.sum(F.when(F.col("read"), F.col("n"))), F.lit(0)).cast("bigint").alias("records"))
    first_missing = F.coalesce(F.col("first_gap"), F.col("n_pages") + 1)
    first_stop = F.coalesce(F.col("first_stop"), first_missing)
    runs = per_run.select(
        "run_id", F.least(first_missing, first_stop).cast("int").alias("stop_page"),
        F.when(first_missing <= first_stop, F.lit("missing")).otherwise(F.col("first_stop_kind")).alias("stop_reason"),
        "records")
    return runs.select("run_id", "stop_page", "stop_reason", (F.col("stop_reason") != "empty").alias("lost"),
                       (F.col("stop_page") - 1).cast("int").alias("pages_read"), "records")


def paged_run_scan(responses: DataFrame) -> DataFrame:
    """Per paged run: stop_page, stop_reason, lost, pages_read, records.

    The stop page is the lowest page from 1 up that is missing, failed or empty.
    Pages are narrow rows here; the window holds one run's page numbers only.
    """
    return scan_pages(paged_page_rows(responses))


def scan_pages(pages: DataFrame) -> DataFrame:
    """``paged_run_scan`` from the rows that ``paged_page_rows`` gives."""
    return _scan(_keep_first_landing(pages))


def _page_records(pages: DataFrame) -> DataFrame:
    """The records of paged responses with the response they come from."""
    return (pages.select("run_id", "page", "response_id", F.posexplode(_array("data")).alias("pos", "v"))
            .withColumn("pos", F.col("pos").cast("int"))
            .select("run_id", "page", "response_id", "pos", _paged_record(F.col("v")).alias("r"))
            .select("run_id", "page", "response_id", "pos", *[F.col(f"r.{c}").alias(c) for c in PAGED_COLUMNS], "r.valid"))


def all_paged_records(responses: DataFrame) -> DataFrame:
    """The records of all paged responses of status 200, whether their page counts or not."""
    return _page_records(of_source(responses, "paged").where((F.col("page") >= 1) & (F.col("status") == 200)))


def counted_records(records: DataFrame, pages: DataFrame, scan: DataFrame) -> DataFrame:
    """Those of ``all_paged_records`` that ``paged_records`` gives for the same responses."""
    counted = (pages.groupBy("run_id", "page").agg(F.min("response_id").alias("response_id"))
               .join(scan.where(~F.col("lost")).select("run_id", "stop_page"), "run_id").where(F.col("page") < F.col("stop_page")))
    return records.join(counted.select("response_id"), "response_id", "left_semi").drop("response_id")


def paged_records(responses: DataFrame, keep_partial: bool = False, scan: DataFrame | None = None) -> DataFrame:
    """Records of the counted pages of each paged run, in load order (run_id, page, pos).

    A run's counted pages are those below its stop page; a run whose stop page
    failed is lost unless ``keep_partial``. Of a page that landed twice the response of
    smallest id counts. The responses to read are found, and stored, by their ids alone. So
    Spark can broadcast the ids if they are few, and the bodies stay where they are.
    ``scan`` may pass an already computed ``paged_run_scan`` of the same responses.
    """
    scan = paged_run_scan(responses) if scan is None else scan
    if not keep_partial:
        scan = scan.where(~F.col("lost"))
    pages = of_source(responses, "paged").where(F.col("page") >= 1)
    counted = (pages.groupBy("run_id", "page").agg(F.min("response_id").alias("response_id"))
               .join(scan.select("run_id", "stop_page"), "run_id").where(F.col("page") < F.col("stop_page")))
    return _page_records(pages.join(stored(counted.select("response_id")), "response_id", "left_semi")).drop("response_id")


def decode_paged_records(responses: DataFrame) -> DataFrame:
    """Paged staging rows of the counted pages of runs that are not lost."""
    return paged_records(responses, keep_partial=False)


def decode_paged_records_partial(responses: DataFrame) -> DataFrame:
    """Paged staging rows of the pages before each run's stop page, lost runs included."""
    return paged_records(responses, keep_partial=True)


# --- activity ---------------------------------------------------------------

def decode_activity_objects(responses: DataFrame) -> DataFrame:
    """Each activity response as (response_id, run_id, parsed, has_activity, activity)."""
    return (of_source(responses, "activity")
            .select("response_id", "run_id", J.json_object("body").alias("v"))
            .withColumn("parsed", F.col("v").isNotNull())
            .select("response_id", "run_id", "parsed",
                    (F.col("parsed") & J.present(F.col("v"), "activity")).alias("has_activity"),
                    F.when(F.col("parsed"), J.text(F.col("v"), "activity")).alias("activity")))


# --- request limits ---------------------------------------------------------

def limit_results_per_request(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Records of readable 200 search responses at positions below the request's
    ``results_to_take`` (all when null): response_id, run_id, pos, job_id.

    The limit is applied to the array before exploding, so records beyond it are
    never materialised. ``requests`` holds one row per request; the join is
    planned by adaptive execution on its measured size.
    """
    search = (of_source(responses, "search").where(F.col("status") == 200)
              .select("response_id", "request_id", "run_id", _array("results").alias("records")))
    limits = requests.select("request_id", "results_to_take")
    joined = search.join(limits, "request_id", "left")
    kept = F.when(F.col("results_to_take").isNull(), F.col("records")).otherwise(
        F.slice(F.col("records"), 1, F.greatest(F.col("results_to_take"), F.lit(0))))
    return (joined.select("response_id", "run_id", F.posexplode(kept).alias("pos", "v"))
            .select("response_id", "run_id", F.col("pos").cast("int").alias("pos"),
                    J.as_long(F.col("v"), "jobId").alias("job_id")))
