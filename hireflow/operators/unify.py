"""Conforming the staging tables into the unified postings table.

The unified table is a bag: no key, duplicates kept, ids of different sources
may collide, paged rows have a null id. A rebuild is the union of the search
and feed staging tables; a top-up appends paged rows whose url the unified
table does not yet hold, compared exactly. The anti-join on ``url`` is the
only exchange of the whole unification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.config import stored
from hireflow.functions.columns import iso_timestamp, iso_timestamp_ok, salary_from_text, salary_text_ok
from hireflow.schemas import UNIFIED_POSTINGS

class DataCheckFailed(RuntimeError):
    """Raised when input breaks a rule that must fail the whole job."""


def align_unified(df: DataFrame) -> DataFrame:
    """Select the unified columns by name, cast to the unified types; absent ones become typed nulls."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in UNIFIED_POSTINGS.fields
    ])


def conform_search(search: DataFrame) -> DataFrame:
    """Search staging rows in unified columns; category and tags are null."""
    return align_unified(search.select(
        "id", F.col("job_title").alias("title"), "company_name", F.col("job_url").alias("url"),
        "job_type", "region", "salary", F.col("timestamp").alias("date_posted")))


def conform_feed(feed: DataFrame) -> DataFrame:
    """Feed staging rows in unified columns: id as text, salary null, date text read
    as a timestamp (null when unreadable; see ``feed_date_violations``)."""
    return align_unified(feed.select(
        F.col("id").cast("string").alias("id"), "title", "company_name", "url", "job_type", "region",
        "category", "tags", iso_timestamp("date_posted").alias("date_posted")))


def conform_paged(paged: DataFrame, keep_id: bool = False) -> DataFrame:
    """Paged staging rows in unified columns: id null unless it is to be kept, location as
    region, salary text as a number, date at midnight."""
    return align_unified(paged.select(
        *(["id"] if keep_id else []), "title", "company_name", "url", "job_type", F.col("location").alias("region"),
        salary_from_text("salary").alias("salary"), "category", "tags",
        F.col("date_posted").cast("timestamp_ntz").alias("date_posted")))


def rebuild(search: DataFrame, feed: DataFrame) -> DataFrame:
    """Bag union of the conformed search and feed staging rows."""
    return conform_search(search).unionByName(conform_feed(feed))


def feed_date_violations(feed: DataFrame) -> DataFrame:
    """Feed rows whose date text the rebuild cannot read; any of them fails a rebuild."""
    return feed.where(~iso_timestamp_ok("date_posted")).select("id", "date_posted")


def known_urls(unified: DataFrame) -> DataFrame:
    """Distinct non-null urls of the unified table. Deduplicating before the join lets
    the partial aggregate collapse a url repeated in many rows, so no join partition
    receives all of its copies."""
    return unified.select("url").where(F.col("url").isNotNull()).distinct()


def rows_with_new_url(paged: DataFrame, unified: DataFrame) -> DataFrame:
    """Paged rows whose url equals no url of ``unified``; rows sharing a url are all kept."""
    return paged.join(known_urls(unified), on="url", how="left_anti").select(*paged.columns)


def salary_text_violations(paged: DataFrame, unified: DataFrame) -> DataFrame:
    """Paged rows with salary text that is not a number, and whether a top-up would add
    (and so fail on) them. Only bad rows are joined, so the join is small on one side."""
    bad = paged.where(~salary_text_ok("salary")).select("id", "slug", "salary", "url")
    known = (known_urls(unified).join(bad.select("url").distinct(), on="url", how="left_semi")
             .withColumn("known", F.lit(True)))
    return (bad.join(known, on="url", how="left")
            .select("id", "slug", "salary", F.col("known").isNull().alias("blocks_top_up")))


def added_rows(paged: DataFrame, unified: DataFrame) -> DataFrame:
    """The unified rows a top-up adds: conformed paged rows with a new url."""
    return conform_paged(rows_with_new_url(paged, unified))


def top_up(paged: DataFrame, unified: DataFrame) -> DataFrame:
    """``unified`` plus the conformed paged rows whose url it does not hold.

    Salary text that is not a number would fail the job; callers run
    ``check_top_up`` first (the check reads only rows with bad salary text, so
    junk on rows that are not added is never a failure).
    """
    return align_unified(unified).unionByName(added_rows(paged, unified))


def check_top_up(paged: DataFrame, unified: DataFrame) -> None:
    """Raise when a paged row the top-up would add has salary text that is not a number."""
    blocking = salary_text_violations(paged, unified).where("blocks_top_up")
    first = blocking.select("slug", "salary").limit(1).collect()
    if first:
        raise DataCheckFailed(
            f"top-up stopped: salary text {first[0]['salary']!r} of slug {first[0]['slug']!r} is not a number")


def check_rebuild(feed: DataFrame) -> None:
    """Raise when a feed date text cannot be read as a timestamp."""
    first = feed_date_violations(feed).limit(1).collect()
    if first:
        raise DataCheckFailed(
            f"rebuild stopped: date text {first[0]['date_posted']!r} of feed id {first[0]['id']} is unreadable")


def unified_by_source(search: DataFrame, feed: DataFrame, paged: DataFrame) -> DataFrame:
    """The rows of a rebuild topped up with ``paged``, each with its source."""
    parts = {"search": conform_search(search), "feed": conform_feed(feed),
             "paged": added_rows(paged, rebuild(search, feed))}
    marked = [part.withColumn("source", F.lit(source)) for source, part in parts.items()]
    return marked[0].unionByName(marked[1]).unionByName(marked[2])


def duplicate_postings_across_sources(search: DataFrame, feed: DataFrame, paged: DataFrame) -> DataFrame:
    """Every staging row whose url rows of another source hold too: source, id, url and the
    number of sources that hold the url. The shared urls are stored on their own, so that
    the join can broadcast them if they are few and split a url that many rows hold."""
    parts = {"search": search.withColumnRenamed("job_url", "url"), "feed": feed, "paged": paged}
    marked = [part.select(F.lit(source).alias("source"), F.col("id").cast("string").alias("id"), "url")
              for source, part in parts.items()]
    rows = marked[0].unionByName(marked[1]).unionByName(marked[2]).where(F.col("url").isNotNull())
    held = sum((F.max((F.col("source") == source).cast("long")) for source in parts), F.lit(0))
    shared = stored(rows.groupBy("url").agg(held.cast("long").alias("source_count")).where("source_count > 1"))
    return rows.join(shared, "url").select("source", "id", "url", "source_count")


def changed_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct unified rows that ``before`` and ``after`` hold in different numbers, with
    both numbers (stored_copies, rebuilt_copies). Nulls are equal to each other."""
    sides = [align_unified(side).withColumn("old", F.lit(old)) for side, old in ((before, True), (after, False))]
    counted = sides[0].unionByName(sides[1]).groupBy(*UNIFIED_POSTINGS.fieldNames()).agg(
        F.count_if("old").alias("stored_copies"), F.count_if(~F.col("old")).alias("rebuilt_copies"))
    return counted.where("stored_copies <> rebuilt_copies")


def merge_by_url(search: DataFrame, feed: DataFrame, paged: DataFrame) -> DataFrame:
    """One row for each url that staging rows hold. Every other column has the first value that
    is neither null nor empty, in the order feed, paged, search and then by id: search rows
    come last, as their region and job type are constants. merged_rows counts the rows and
    sources the tables they come from. A row without a url stays on its own."""
    # Search ids are compared as text, the others as numbers.
    order = "named_struct('place', {}, 'number', CAST({} AS bigint), 'name', CAST({} AS string)) AS _order"
    rows = (conform_feed(feed).selectExpr("*", order.format(0, "id", "NULL"))
            .unionByName(conform_paged(paged, keep_id=True).selectExpr("*", order.format(1, "id", "NULL")))
            .unionByName(conform_search(search).selectExpr("*", order.format(2, "NULL", "id"))))
    columns = [c for c in UNIFIED_POSTINGS.fieldNames() if c not in ("id", "url")]
    usable = {c: F.col(c).isNotNull() & (F.col(c).cast("string") != "") for c in columns}
    held = [F.min_by(c, F.when(usable[c], F.col("_order"))).alias(c) for c in columns]
    sources = sum((F.max((F.col("_order.place") == place).cast("long")) for place in range(3)), F.lit(0)).cast("long")
    merged = rows.where(F.col("url") != "").groupBy("url").agg(*held, F.count(F.lit(1)).alias("merged_rows"), sources.alias("sources"))
    alone = rows.where(F.col("url").isNull() | (F.col("url") == "")).select(
        "url", *[F.when(usable[c], F.col(c)).alias(c) for c in columns], F.lit(1).cast("long").alias("merged_rows"), F.lit(1).cast("long").alias("sources"))
    return merged.unionByName(alone)

