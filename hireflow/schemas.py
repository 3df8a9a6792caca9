"""Declared schemas of the staging, unified and report tables.

Every table is stored as Parquet; the schemas here are what the loaders
write and what ``create_staging_tables`` creates when a table is absent.
Required columns and keys are listed beside each schema so that checks and
loaders share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEARCH_POSTINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("job_url", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

FEED_POSTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("date_posted", T.StringType()),
    T.StructField("region", T.StringType()),
])

PAGED_POSTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("remote", T.BooleanType()),
    T.StructField("url", T.StringType()),
    T.StructField("date_posted", T.DateType()),
    T.StructField("salary", T.StringType()),
])

UNIFIED_POSTINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("date_posted", T.TimestampNTZType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

POLL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("results_to_take", T.IntegerType()),
    T.StructField("interval_minutes", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
])

# Staging tables with their key and the columns a load must never leave null.
STAGING = {
    "search_postings": {"schema": SEARCH_POSTINGS, "key": "id",
                        "required": ["id", "job_title", "company_name", "job_url"]},
    "feed_postings": {"schema": FEED_POSTINGS, "key": "id", "required": ["id"]},
    "paged_postings": {"schema": PAGED_POSTINGS, "key": "slug",
                       "required": ["id", "slug", "company_name", "title", "url"]},
}

TABLES = {
    "search_postings": SEARCH_POSTINGS,
    "feed_postings": FEED_POSTINGS,
    "paged_postings": PAGED_POSTINGS,
    "unified_postings": UNIFIED_POSTINGS,
}

# Declared record schemas of the three APIs: the fields each load reads, with the
# JSON type each one must have.
SEARCH_RECORD = T.StructType([
    T.StructField("jobId", T.LongType()),
    T.StructField("jobTitle", T.StringType()),
    T.StructField("employerName", T.StringType()),
    T.StructField("jobUrl", T.StringType()),
    T.StructField("minimumSalary", T.DoubleType()),
    T.StructField("maximumSalary", T.DoubleType()),
    T.StructField("date", T.StringType()),
])

FEED_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("job_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("publication_date", T.StringType()),
    T.StructField("candidate_required_location", T.StringType()),
])

PAGED_RECORD = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("job_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("remote", T.BooleanType()),
    T.StructField("url", T.StringType()),
    T.StructField("date_posted", T.StringType()),
    T.StructField("salary", T.StringType()),
])
