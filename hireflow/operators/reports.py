"""Daily reports over the unified postings table.

A posting matches a keyword when its title, lower-cased, contains the keyword
lower-cased as a plain substring. Reports group matching postings by the
calendar day of ``date_posted``; undated postings form one group whose day is
null, listed last. Only region text decides whether a posting is remote, so a
search posting (region ``Europe``) never counts as remote.

Each report is scan, filter, partial aggregate, one hash exchange on the day,
final aggregate and a sort; the number of groups is the number of days, so the
partial aggregate absorbs busy days and one hot employer costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.columns import posting_day, region_is_remote, title_contains
from hireflow.operators.cards import strip_text

DEFAULT_KEYWORD = "data engineer"
DEFAULT_KEYWORDS = ("data engineer", "analytics engineer", "data scientist")


def keyword_postings(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Postings whose title contains ``keyword`` in any case; all columns, repeats kept."""
    return unified.where(title_contains("title", keyword))


def keyword_remote_postings(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matching postings whose region text contains 'remote' in any case."""
    return keyword_postings(unified, keyword).where(region_is_remote("region"))


def keyword_salaried_postings(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matching postings that state a salary."""
    return keyword_postings(unified, keyword).where(F.col("salary").isNotNull())


def by_day(df: DataFrame) -> DataFrame:
    """Order a report by day ascending with the undated group last."""
    return df.orderBy(F.asc_nulls_last("posting_date"))


def _count_per_day(postings: DataFrame) -> DataFrame:
    return by_day(postings.groupBy(posting_day("date_posted").alias("posting_date"))
                  .agg(F.count(F.lit(1)).alias("job_count")))


def daily_job_count(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matching postings per day."""
    return _count_per_day(keyword_postings(unified.select("title", "date_posted"), keyword))


def daily_remote_job_count(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matching remote postings per day; never above ``daily_job_count``."""
    return _count_per_day(keyword_remote_postings(unified.select("title", "region", "date_posted"), keyword))


def daily_salary_stats(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per day: count, max, min, mean and sample standard deviation of stated salaries
    of matching postings. The deviation is null for a single posting."""
    rows = keyword_salaried_postings(unified.select("title", "salary", "date_posted"), keyword)
    return by_day(rows.groupBy(posting_day("date_posted").alias("posting_date")).agg(*_salary_stats()))


def _salary_stats() -> list[Column]:
    return [F.count(F.lit(1)).alias("job_count"), F.max("salary").alias("max_salary"),
            F.min("salary").alias("min_salary"), F.avg("salary").alias("avg_salary"),
            F.stddev_samp("salary").alias("salary_stddev")]


def daily_salary_stats_by_source(postings: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``daily_salary_stats`` for each source of ``postings``, which have a column source."""
    rows = keyword_salaried_postings(postings.select("title", "salary", "date_posted", "source"), keyword)
    return (rows.groupBy(posting_day("date_posted").alias("posting_date"), "source").agg(*_salary_stats())
            .orderBy(F.asc_nulls_last("posting_date"), "source"))


def monthly_skill_demand(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Per month and skill: matching postings that name the skill in their comma-separated
    tags, their share of the month's postings with any skill, and their mean salary.

    Skills are compared in lower case without surrounding blanks. Each posting also counts
    once under no skill, which gives the month's total in the same aggregation."""
    rows = keyword_postings(unified.select("title", "tags", "salary", "date_posted"), keyword)
    skills = F.array_distinct(F.transform(F.split("tags", ","), lambda part: F.lower(strip_text(part))))
    listed = rows.select(F.trunc(posting_day("date_posted"), "month").alias("month"), "salary",
                         F.array_remove(skills, "").alias("skills")).where(F.size("skills") > 0)
    counted = (listed.select("month", "salary", F.explode(F.array_append("skills", F.lit(None))).alias("skill"))
               .groupBy("month", "skill").agg(F.count(F.lit(1)).alias("job_count"), F.avg("salary").alias("avg_salary")))
    total = F.max(F.when(F.col("skill").isNull(), F.col("job_count"))).over(Window.partitionBy("month"))
    return (counted.select("month", "skill", "job_count", (F.col("job_count") / total).alias("share"), "avg_salary")
            .where(F.col("skill").isNotNull()).orderBy(F.asc_nulls_last("month"), F.desc("job_count"), "skill"))


def daily_report_summary(unified: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The three daily reports in one pass: one row per day with a matching posting."""
    rows = keyword_postings(unified.select("title", "region", "salary", "date_posted"), keyword)
    remote = F.coalesce(region_is_remote("region"), F.lit(False))
    return by_day(rows.groupBy(posting_day("date_posted").alias("posting_date")).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(remote).alias("remote_count"),
        F.count("salary").alias("salaried_count"),
        F.avg("salary").alias("avg_salary"),
        F.stddev_samp("salary").alias("salary_stddev"),
    ))


def keyword_daily_counts(unified: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Daily counts for several keywords in one scan.

    Each posting emits one row per keyword it matches (a posting may match
    several), so the scan is read once whatever the number of keywords.
    """
    if not keywords:
        raise ValueError("keywords must not be empty")
    if len(set(keywords)) != len(keywords):
        raise ValueError("keywords must be distinct")
    matched = F.array_compact(F.array(*[F.when(title_contains("title", k), F.lit(k)) for k in keywords]))
    rows = (unified.select("title", "date_posted")
            .where(F.col("title").isNotNull())
            .select(F.explode(matched).alias("keyword"),
                    posting_day("date_posted").alias("posting_date")))
    return (rows.groupBy("keyword", "posting_date").agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.asc("keyword"), F.asc_nulls_last("posting_date")))


def top_employers(unified: DataFrame, keyword: str = DEFAULT_KEYWORD, k: int = 20) -> DataFrame:
    """The ``k`` employers with the most matching postings: company_name, job_count,
    salaried_count, avg_salary; ties broken by name. Null employer names form no group.

    The count is a partial aggregate before the shuffle, so an employer holding a
    large share of the postings costs one row per map task."""
    rows = keyword_postings(unified.select("title", "company_name", "salary"), keyword).where(
        F.col("company_name").isNotNull())
    per = rows.groupBy("company_name").agg(F.count(F.lit(1)).alias("job_count"),
                                           F.count("salary").alias("salaried_count"),
                                           F.avg("salary").alias("avg_salary"))
    return per.orderBy(F.desc("job_count"), F.asc("company_name")).limit(k)


def repeated_urls(unified: DataFrame) -> DataFrame:
    """Urls held by more than one unified row: url, rows, distinct ids (null ids not
    counted) and rows without an id (paged rows). Sizes the double counting that the
    bag union of the sources allows."""
    per = unified.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("rows_without_id"))
    return per.where(F.col("rows") > 1)
