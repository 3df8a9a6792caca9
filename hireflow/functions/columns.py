"""Scalar column expressions shared by the loaders, the unified table and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with optional sign, decimal point and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A day written day/month/year with one- or two-digit day and month.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A date written year-month-day with one- or two-digit month and day.
YEAR_FIRST_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# The timestamp prefix the unified rebuild reads, and the date-only form.
ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salary_midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Mean of the two salary bounds; null when either is null or zero."""
    lo, hi = col_of(lo), col_of(hi)
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo != 0) & (hi != 0), (lo + hi) / 2)


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _decimal_value(text: Column) -> tuple[Column, Column]:
    """(is a finite decimal number after removing blanks, its value)."""
    s = _stripped(text)
    parsed = s.try_cast("double")
    ok = (s.rlike(DECIMAL_NUMBER) & parsed.isNotNull()
          & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))))
    return ok, parsed


def salary_text_ok(text: Column | str) -> Column:
    """True when salary text is null, empty, or a finite decimal number after removing blanks."""
    text = col_of(text)
    ok, _ = _decimal_value(text)
    return text.isNull() | (text == "") | ok


def salary_from_text(text: Column | str) -> Column:
    """Salary text as a number: null when null, empty or not a finite decimal number."""
    text = col_of(text)
    ok, parsed = _decimal_value(text)
    return F.when((text != "") & ok, parsed).cast("double")


def day_first_date(text: Column | str) -> Column:
    """A day/month/year text as a date; null unless it is a real day in that form."""
    text = col_of(text)
    return F.when(text.rlike(DAY_FIRST_DATE), F.try_to_date(text, "d/M/yyyy"))


def year_first_date(text: Column | str) -> Column:
    """A year-month-day text as a date; null unless it is a real day in that form."""
    text = col_of(text)
    return F.when(text.rlike(YEAR_FIRST_DATE), F.try_to_date(text, "yyyy-M-d"))


def iso_timestamp(text: Column | str) -> Column:
    """The unified rebuild's reading of a feed date: its first 19 characters as
    year-month-dayThh:mm:ss without zone (trailing zone or fraction ignored), or a
    date-only text at midnight. Null when the text cannot be read so."""
    text = col_of(text)
    head = F.substring(text, 1, 19)
    return (F.when(text.rlike(ISO_DATE), text.try_cast("timestamp_ntz"))
             .when(head.rlike(ISO_SECONDS), head.try_cast("timestamp_ntz")))


def iso_timestamp_ok(text: Column | str) -> Column:
    text = col_of(text)
    return text.isNull() | iso_timestamp(text).isNotNull()


def title_contains(title: Column | str, keyword: str) -> Column:
    """Case-insensitive plain substring test of a title, by Unicode lower-casing."""
    return F.lower(col_of(title)).contains(F.lower(F.lit(keyword)))


def region_is_remote(region: Column | str) -> Column:
    return F.lower(col_of(region)).contains("remote")


def posting_day(ts: Column | str) -> Column:
    return F.to_date(col_of(ts))
