"""Report jobs over the stored unified table, and the named report views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.config import read_table, table_path
from hireflow.operators import reports

VIEW_NAMES = ("data_engineer_job_count_per_day",
              "data_engineer_remote_job_count_per_day",
              "data_engineer_salary_stats")


def _unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "unified_postings")


def daily_job_count(spark: SparkSession, tables_dir: str, keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """Postings per day whose title contains ``keyword`` in any case."""
    return reports.daily_job_count(_unified(spark, tables_dir), keyword)


def daily_remote_job_count(spark: SparkSession, tables_dir: str,
                           keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """Matching postings per day whose region text says remote."""
    return reports.daily_remote_job_count(_unified(spark, tables_dir), keyword)


def daily_salary_stats(spark: SparkSession, tables_dir: str, keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """Salary statistics per day of matching postings that state a salary."""
    return reports.daily_salary_stats(_unified(spark, tables_dir), keyword)


def daily_report_summary(spark: SparkSession, tables_dir: str,
                         keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """All, remote and salaried matching postings per day, in one scan."""
    return reports.daily_report_summary(_unified(spark, tables_dir), keyword)


def keyword_daily_counts(spark: SparkSession, tables_dir: str,
                         keywords: Sequence[str] = reports.DEFAULT_KEYWORDS) -> DataFrame:
    """Daily counts for several title keywords at once."""
    return reports.keyword_daily_counts(_unified(spark, tables_dir), keywords)


def keyword_postings(spark: SparkSession, tables_dir: str, keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """Unified postings whose title contains the keyword."""
    return reports.keyword_postings(_unified(spark, tables_dir), keyword)


def keyword_remote_postings(spark: SparkSession, tables_dir: str,
                            keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """Matching unified postings whose region text says remote."""
    return reports.keyword_remote_postings(_unified(spark, tables_dir), keyword)


def keyword_salaried_postings(spark: SparkSession, tables_dir: str,
                              keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """Matching unified postings that state a salary."""
    return reports.keyword_salaried_postings(_unified(spark, tables_dir), keyword)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def report_view_sql(unified_path: str, keyword: str = reports.DEFAULT_KEYWORD) -> dict[str, str]:
    """SQL of the three report views over a stored unified table.

    The views read the table when they are queried, so they always reflect the
    table as it is then; they are never materialised.
    """
    source = f"parquet.`{unified_path}`"
    match = f"contains(lower(title), lower({_sql_literal(keyword)}))"
    day = "to_date(date_posted)"
    order = "ORDER BY posting_date ASC NULLS LAST"
    return {
        VIEW_NAMES[0]: f"SELECT {day} AS posting_date, count(*) AS job_count FROM {source} "
                       f"WHERE {match} GROUP BY {day} {order}",
        VIEW_NAMES[1]: f"SELECT {day} AS posting_date, count(*) AS job_count FROM {source} "
                       f"WHERE {match} AND contains(lower(region), 'remote') GROUP BY {day} {order}",
        VIEW_NAMES[2]: f"SELECT {day} AS posting_date, count(*) AS job_count, max(salary) AS max_salary, "
                       f"min(salary) AS min_salary, avg(salary) AS avg_salary, "
                       f"stddev_samp(salary) AS salary_stddev FROM {source} "
                       f"WHERE {match} AND salary IS NOT NULL GROUP BY {day} {order}",
    }


def create_report_views(spark: SparkSession, unified_path: str, keyword: str = reports.DEFAULT_KEYWORD,
                        schema: str | None = None) -> list[str]:
    """Create or replace the three report views over the unified table at ``unified_path``.
    With the name of a catalog ``schema`` they are stored there, for all sessions; without
    it they last as long as the session. Returns the names to read them by."""
    kind, prefix = ("VIEW", f"{schema}.") if schema else ("TEMPORARY VIEW", "")
    for name, sql in report_view_sql(unified_path, keyword).items():
        spark.sql(f"CREATE OR REPLACE {kind} {prefix}{name} AS {sql}")
    return [prefix + name for name in VIEW_NAMES]


def drop_views(spark: SparkSession, schema: str | None = None) -> list[str]:
    """Drop the three report views, of the session or of a catalog ``schema``; absent ones
    are skipped. Returns the names dropped."""
    if schema is None:
        return [name for name in VIEW_NAMES if spark.catalog.dropTempView(name)]
    held = [name for name in VIEW_NAMES if spark.catalog.tableExists(f"{schema}.{name}")]
    for name in held:
        spark.sql(f"DROP VIEW {schema}.{name}")
    return held


def publish_report_views(spark: SparkSession, tables_dir: str, keyword: str = reports.DEFAULT_KEYWORD,
                         schema: str | None = None) -> DataFrame:
    """Publish the three report views over the stored unified table and report the
    number of rows each view returns right after publishing."""
    names = create_report_views(spark, table_path(tables_dir, "unified_postings"), keyword, schema)
    counted = [spark.table(n).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = counted[0]
    for other in counted[1:]:
        out = out.unionByName(other)
    return out


def drop_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the three report views before a rebuild; reports which views existed.

    ``tables_dir`` is accepted for a uniform job signature; the views live in the session."""
    dropped = set(drop_views(spark))
    rows = [(n, n in dropped) for n in VIEW_NAMES]
    return spark.createDataFrame(rows, "view_name string, dropped boolean")


# Reference SQL of the reports, for checking them with an independent engine over
# the same tables registered as views under their names.
DAILY_JOB_COUNT_SQL = """
SELECT CAST(date_posted AS DATE) AS posting_date, count(*) AS job_count
FROM unified_postings
WHERE lower(title) LIKE '%data engineer%'
GROUP BY 1 ORDER BY posting_date ASC NULLS LAST
"""

DAILY_REMOTE_JOB_COUNT_SQL = """
SELECT CAST(date_posted AS DATE) AS posting_date, count(*) AS job_count
FROM unified_postings
WHERE lower(title) LIKE '%data engineer%' AND lower(region) LIKE '%remote%'
GROUP BY 1 ORDER BY posting_date ASC NULLS LAST
"""

DAILY_SALARY_STATS_SQL = """
SELECT CAST(date_posted AS DATE) AS posting_date, count(*) AS job_count,
       max(salary) AS max_salary, min(salary) AS min_salary,
       avg(salary) AS avg_salary, stddev_samp(salary) AS salary_stddev
FROM unified_postings
WHERE lower(title) LIKE '%data engineer%' AND salary IS NOT NULL
GROUP BY 1 ORDER BY posting_date ASC NULLS LAST
"""

DAILY_REPORT_SUMMARY_SQL = """
SELECT CAST(date_posted AS DATE) AS posting_date, count(*) AS job_count,
       count(*) FILTER (WHERE lower(region) LIKE '%remote%') AS remote_count,
       count(salary) AS salaried_count,
       avg(salary) AS avg_salary, stddev_samp(salary) AS salary_stddev
FROM unified_postings
WHERE lower(title) LIKE '%data engineer%'
GROUP BY 1 ORDER BY posting_date ASC NULLS LAST
"""

KEYWORD_DAILY_COUNTS_SQL = """
SELECT k.keyword, CAST(u.date_posted AS DATE) AS posting_date, count(*) AS job_count
FROM unified_postings u
JOIN (VALUES ('data engineer'), ('analytics engineer'), ('data scientist')) AS k(keyword)
  ON strpos(lower(u.title), k.keyword) > 0
GROUP BY 1, 2 ORDER BY keyword, posting_date ASC NULLS LAST
"""

KEYWORD_POSTINGS_SQL = """
SELECT * FROM unified_postings WHERE lower(title) LIKE '%data engineer%'
"""

KEYWORD_REMOTE_POSTINGS_SQL = """
SELECT * FROM unified_postings
WHERE lower(title) LIKE '%data engineer%' AND lower(region) LIKE '%remote%'
"""

KEYWORD_SALARIED_POSTINGS_SQL = """
SELECT * FROM unified_postings
WHERE lower(title) LIKE '%data engineer%' AND salary IS NOT NULL
"""


def top_employers(spark: SparkSession, tables_dir: str, keyword: str = reports.DEFAULT_KEYWORD,
                  k: int = 20) -> DataFrame:
    """The employers with the most postings matching the keyword."""
    return reports.top_employers(_unified(spark, tables_dir), keyword, k)


def repeated_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls that occur in more than one unified row."""
    return reports.repeated_urls(_unified(spark, tables_dir))


TOP_EMPLOYERS_SQL = """
SELECT company_name, count(*) AS job_count, count(salary) AS salaried_count, avg(salary) AS avg_salary
FROM unified_postings
WHERE lower(title) LIKE '%data engineer%' AND company_name IS NOT NULL
GROUP BY company_name
ORDER BY job_count DESC, company_name ASC
LIMIT 20
"""

REPEATED_URLS_SQL = """
SELECT url, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE id IS NULL) AS rows_without_id
FROM unified_postings
WHERE url IS NOT NULL
GROUP BY url
HAVING count(*) > 1
"""


def monthly_skill_demand(spark: SparkSession, tables_dir: str, keyword: str = reports.DEFAULT_KEYWORD) -> DataFrame:
    """How many matching postings ask for each skill in each month, and what they pay."""
    return reports.monthly_skill_demand(_unified(spark, tables_dir), keyword)


MONTHLY_SKILL_DEMAND_SQL = r"""
WITH matching AS (
  SELECT row_number() OVER () AS n, CAST(date_trunc('month', date_posted) AS DATE) AS month, salary, tags
  FROM unified_postings WHERE lower(title) LIKE '%data engineer%'),
parts AS (SELECT n, month, salary, unnest(string_split(tags, ',')) AS part FROM matching),
named AS (SELECT DISTINCT n, month, salary, lower(regexp_replace(part, '^\s+|\s+$', '', 'g')) AS skill FROM parts),
listed AS (SELECT * FROM named WHERE skill <> ''),
totals AS (SELECT month, count(DISTINCT n) AS total FROM listed GROUP BY month)
SELECT l.month, skill, count(*) AS job_count, count(*) / any_value(total) AS share, avg(salary) AS avg_salary
FROM listed l JOIN totals t ON l.month IS NOT DISTINCT FROM t.month
GROUP BY l.month, skill ORDER BY l.month ASC NULLS LAST, job_count DESC, skill
"""
