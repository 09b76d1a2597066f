"""Validate feed rows and quarantine invalid ones with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    length,
    lit,
    when,
)

from policymart.functions.parsing import is_parsable_amount, is_valid_month
from policymart.functions.text import is_blank
from policymart.schemas import CUSTOMER, FIELD_SEPARATOR, MAX_FIELD_WIDTH, MONTH, Feed
from policymart.sources.database import Database

# Rejection reason for an otherwise valid row whose month is before the cutoff and already final.
BEFORE_CUT = "before_cut"


def layout_error(feed: Feed) -> Column:
    """Return ``field_count`` or ``too_long`` if a row violates the feed's layout, else null."""
    content = concat(*feed.fields)
    max_length = greatest(*map(length, feed.fields))
    error = when(coalesce(content.contains(FIELD_SEPARATOR), lit(True)), "field_count")
    return error.when(max_length > MAX_FIELD_WIDTH, "too_long")


def rejection_reason(feed: Feed, cut_month: str | None = None) -> Column:
    """Return a row's first rejection reason, or null if it is valid.

    If ``cut_month`` is given, rows from earlier months are also rejected.
    """
    reason = (
        layout_error(feed)
        .when(is_blank(CUSTOMER), "blank_customer")
        .when(~is_valid_month(MONTH), "bad_month")
    )
    for amount in feed.amounts:
        reason = reason.when(~is_parsable_amount(amount), "bad_amount")
    return reason.when(col(MONTH) < cut_month, BEFORE_CUT) if cut_month else reason


def accepted_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that pass validation, regardless of the cutoff month."""
    return df.filter(rejection_reason(feed).isNull())


def rejected_rows(df: DataFrame, feed: Feed, cut_month: str | None = None) -> DataFrame:
    """Return the raw rejected rows with an added ``reason`` column."""
    return df.withColumn("reason", rejection_reason(feed, cut_month)).filter(
        isnotnull("reason")
    )


def quarantine_table(feed: Feed) -> str:
    """Return the name of the table holding the rows rejected by the feed's latest load."""
    return f"{feed.name}_quarantine"


def quarantine(
    database: Database, df: DataFrame, feed: Feed, cut_month: str | None = None
) -> None:
    """Overwrite the feed's quarantine table with the rejected rows so they can be fixed."""
    database.replace(quarantine_table(feed), rejected_rows(df, feed, cut_month))
