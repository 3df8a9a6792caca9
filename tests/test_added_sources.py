"""Postings that come from scraped cards and from a database. All cards are made up."""

import datetime as dt
import uuid

import pytest

from hireflow.operators import cards
from hireflow.plans import unified
from hireflow.schemas import UNIFIED_POSTINGS

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _board(title, href):
    return f'<div class="job-listing-item"><h2 class="job-title">{title}</h2><a class="job-listing-item__link" {href}></a></div>'


def _result(title, href, salary):
    return (f'<div class="resultContent"><h2 class="jobTitle"><a {href}><span title="x">{title}</span></a></h2>'
            f'<div class="metadata"><div data-testid="salary">{salary}</div></div></div>')


@pytest.mark.parametrize("text, salary", [
    ("£30,000 - £40,000 a year", 35000.0), (" £30000 - £40,001 a year\n", 35000.5), ("£0 - £40,000 a year", None), ("£30,00 - £40,000 a year", None),
    ("£30,000 a year", None), ("£15 - £20 an hour", None), ("Not specified", None), ("", None), (None, None)])
def test_salary_range(spark, text, salary):
    assert spark.createDataFrame([(text,)], "t string").select(cards.salary_from_range("t")).first()[0] == salary


@pytest.mark.parametrize("column, lower, upper, parts", [
    ('"date_posted"', dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 3), 4),
    ('"salary"', 10, 20, 3), (None, None, None, 5), ('"salary"', 10, 20, 1)])
def test_each_database_row_arrives_once(spark, scratch, column, lower, upper, parts):
    times = [None, dt.datetime(2025, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 2, 23, 59, 59, 999999), dt.datetime(2026, 2, 3), dt.datetime(2027, 1, 1)]
    rows = [(str(i), " é ", "", None, None, None, pay, None, "a,b", time) for i, (time, pay) in enumerate(zip(times * 2, [None, 1.5, 10.0, 15.0, 20.0, 99.0, -1.0, 10.0] * 2))]
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    spark.createDataFrame(rows + rows[:2], UNIFIED_POSTINGS).write.jdbc(url, "POSTINGS", properties=DERBY)
    for _ in range(2):
        got = unified.import_postings_from_database(spark, scratch, url, "POSTINGS", column, lower, upper, parts, DERBY)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows + rows[:2], key=str)
