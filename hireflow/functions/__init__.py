"""Column expressions: salary, dates, keyword tests and JSON field access."""

from hireflow.functions.columns import (
    iso_timestamp, iso_timestamp_ok, posting_day, region_is_remote, salary_from_text,
    salary_midpoint, salary_text_ok, title_contains, day_first_date, year_first_date,
)

__all__ = [
    "iso_timestamp", "iso_timestamp_ok", "posting_day", "region_is_remote", "salary_from_text",
    "salary_midpoint", "salary_text_ok", "title_contains", "day_first_date", "year_first_date",
]
