"""Job cards extracted from raw listing pages.

Pages are parsed in Arrow-batched Python tasks (``mapInArrow``), one page at a
time, so a page never leaves its task and the work spreads with the pages.
Python returns raw nullable fields; trimming, defaults and link prefixes are
column expressions in the JVM.

Board layout (``div.job-listing-item`` cards): text is trimmed of Unicode white
space, a missing element gives 'Not specified' ('Remote' for the location), and
the link is the origin followed by the href exactly ('Not specified' without an
anchor or href). Search-result layout (``.resultContent`` cards): text is kept as
is, a missing element gives 'Not specified', and links are resolved against the
page url. The strict variant fails a whole page when one of its cards lacks the
title, company, location or link anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.functions.columns import salary_midpoint
from hireflow.operators.loads import first_per_key
from hireflow.operators.unify import align_unified, known_urls
from hireflow.sources import html as H

try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(H)
except (ImportError, AttributeError, ValueError):
    # Without by-value shipping the executors import the module themselves.
    pass

NOT_SPECIFIED = "Not specified"
DEFAULT_ORIGIN = "https://board.example"

BOARD_RAW = "page_id bigint, card int, title string, company string, location string, job_type string, href string"
RESULT_RAW = ("page_id bigint, card int, title string, company string, location string, link string, "
              "job_type string, region string, salary string, complete boolean, page_complete boolean")
COUNTS_RAW = "page_id bigint, board_cards bigint, result_cards bigint"


def _ok_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("status") == 200).select("page_id", "url", "html")


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def board_cards(pages: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """One row per board-layout card of the 200 pages: page_id, card, title, company,
    location, job_type, link."""
    raw = _ok_pages(pages).select("page_id", "html").mapInArrow(H.board_batches, BOARD_RAW)

    def text(c: str, default: str) -> Column:
        return F.coalesce(strip_text(F.col(c)), F.lit(default))

    return raw.select(
        "page_id", "card",
        text("title", NOT_SPECIFIED).alias("title"),
        text("company", NOT_SPECIFIED).alias("company"),
        text("location", "Remote").alias("location"),
        text("job_type", NOT_SPECIFIED).alias("job_type"),
        F.coalesce(F.concat(F.lit(origin), F.col("href")), F.lit(NOT_SPECIFIED)).alias("link"))


def _result_raw(pages: DataFrame) -> DataFrame:
    return _ok_pages(pages).mapInArrow(H.result_batches, RESULT_RAW)


def _result_columns(raw: DataFrame) -> DataFrame:
    return raw.select("page_id", "card", *[F.coalesce(F.col(c), F.lit(NOT_SPECIFIED)).alias(c)
                                           for c in H.RESULT_FIELDS])


def result_cards(pages: DataFrame) -> DataFrame:
    """One row per search-result card of the 200 pages with its seven text fields."""
    return _result_columns(_result_raw(pages))


def result_cards_strict(pages: DataFrame) -> DataFrame:
    """Search-result cards of the pages whose every card is complete.

    A page is parsed whole inside one task, which marks whether all its cards
    are complete, so failing a page needs no shuffle."""
    return _result_columns(_result_raw(pages).where(F.col("page_complete")))


def failed_result_pages(pages: DataFrame) -> DataFrame:
    """Pages the strict extraction fails: page_id and the number of incomplete cards."""
    raw = _result_raw(pages).where(~F.col("page_complete"))
    return raw.groupBy("page_id").agg(F.count_if(~F.col("complete")).alias("incomplete_cards"))


def card_counts(pages: DataFrame) -> DataFrame:
    """Per page: ok (status 200) and the number of cards of each layout (0 when not ok)."""
    counted = _ok_pages(pages).select("page_id", "html").mapInArrow(H.count_batches, COUNTS_RAW)
    return (pages.select("page_id", (F.col("status") == 200).alias("ok"))
            .join(counted, "page_id", "left")
            .select("page_id", "ok",
                    F.coalesce(F.col("board_cards"), F.lit(0)).cast("bigint").alias("board_cards"),
                    F.coalesce(F.col("result_cards"), F.lit(0)).cast("bigint").alias("result_cards")))


#: A range of yearly salaries as result cards state it.
SALARY_RANGE = r"^£([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+) - £([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+) a year$"


def salary_from_range(text: Column | str) -> Column:
    """The mean of a range such as '£30,000 - £40,000 a year'; null for other text, or if one
    end is zero."""
    text = strip_text(F.col(text) if isinstance(text, str) else text)
    ends = [F.replace(F.regexp_extract(text, SALARY_RANGE, i), F.lit(","), F.lit("")).try_cast("double") for i in (1, 2)]
    return F.when(text.rlike(SALARY_RANGE), salary_midpoint(*ends))


def linked_cards(pages: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """The cards of both layouts in the columns of the unified table, with the place of each
    (fetched_at, page_id, layout, card) and whether it has a link to go by."""
    board = board_cards(pages, origin).select("*", F.lit(0).alias("layout"), F.lit(None).cast("double").alias("pay"))
    result = result_cards(pages).select("*", F.lit(1).alias("layout"), salary_from_range("salary").alias("pay"))
    fetched = pages.groupBy("page_id").agg(F.min("fetched_at").alias("fetched_at"))
    both = board.unionByName(result.select(*board.columns)).join(fetched, "page_id")
    return both.select("fetched_at", "page_id", "layout", "card", (~F.col("link").isin("", NOT_SPECIFIED)).alias("linked"), "title",
                       F.col("company").alias("company_name"), F.col("link").alias("url"), "job_type", F.col("location").alias("region"),
                       F.col("pay").alias("salary"), F.col("fetched_at").alias("date_posted"))


def first_cards(cards: DataFrame, unified: DataFrame) -> DataFrame:
    """The first of ``linked_cards`` for each url that the unified table doesn't hold."""
    order = ["fetched_at", "page_id", "layout", "card"]
    values = ["title", "company_name", "job_type", "region", "salary", "date_posted"]
    first = first_per_key(cards.where("linked"), "url", order, values)
    return align_unified(first.join(known_urls(unified), "url", "left_anti"))
