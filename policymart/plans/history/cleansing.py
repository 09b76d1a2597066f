"""Cleanse valid feed rows into history rows. Each step is a projection and needs no shuffle."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number, rtrim, upper, when

from policymart.config import CUT_MONTH
from policymart.functions.money import ratio
from policymart.functions.parsing import parse_amount
from policymart.functions.text import (
    first_char,
    is_blank,
    restore_leading_zero,
    zero_pad,
)
from policymart.operators.aggregates import most_frequent
from policymart.plans.history.screening import accepted_rows
from policymart.schemas import (
    CUSTOMER,
    CUSTOMER_FEED,
    FEEDS,
    FLAG_FEED,
    FLAGS,
    MONTH,
    POLICY_FEED,
    Feed,
)
from policymart.sources.tables import TableSource

# Expected widths of the codes whose leading zeros are dropped upstream.
AGENCY_WIDTH = 4
PRODUCT_WIDTH = 4
CHANNEL_WIDTH = 2
DISTRICT_WIDTH = 7


def clean_customers(rows: DataFrame, default_district: str | None) -> DataFrame:
    """Return valid customer rows with codes normalized, income parsed and districts imputed."""
    district = rtrim("geo_code")
    return accepted_rows(rows, CUSTOMER_FEED).withColumns(
        {
            CUSTOMER: rtrim(CUSTOMER),
            "agency_code": zero_pad("agency_code", AGENCY_WIDTH),
            "segment_code": rtrim("segment_code"),
            "sex": upper(rtrim("sex")),
            "geo_code": when(district == "", default_district).otherwise(
                restore_leading_zero(district, DISTRICT_WIDTH)
            ),
            "income": parse_amount("income"),
            "status_code": first_char(upper(rtrim("status_code"))),
        }
    )


def clean_policies(rows: DataFrame) -> DataFrame:
    """Return valid policy rows with zero-padded codes and parsed amounts in the source currency."""
    return accepted_rows(rows, POLICY_FEED).withColumns(
        {
            CUSTOMER: rtrim(CUSTOMER),
            "product_code": zero_pad("product_code", PRODUCT_WIDTH),
            "channel_code": zero_pad("channel_code", CHANNEL_WIDTH),
            "currency": upper(rtrim("currency")),
            **{amount: parse_amount(amount) for amount in POLICY_FEED.amounts},
        }
    )


def clean_flags(rows: DataFrame) -> DataFrame:
    """Return valid flag rows with each flag truncated to one character."""
    return accepted_rows(rows, FLAG_FEED).withColumns(
        {CUSTOMER: rtrim(CUSTOMER), **{flag: first_char(flag) for flag in FLAGS}}
    )


def cleanser(
    feed: Feed, histories: TableSource, cut_month: str = CUT_MONTH
) -> Callable[[DataFrame], DataFrame]:
    """Return the feed's cleansing function, looking up the default district once if needed."""
    if feed == CUSTOMER_FEED:
        district = default_district(histories.read(feed.history), cut_month)
        return partial(clean_customers, default_district=district)
    return {POLICY_FEED: clean_policies, FLAG_FEED: clean_flags}[feed]


def loadable_rows(
    rows: DataFrame, feed: Feed, histories: TableSource, cut_month: str = CUT_MONTH
) -> DataFrame:
    """Return cleansed feed rows from the cutoff month onward, in the history schema."""
    cleansed = cleanser(feed, histories, cut_month)(rows)
    return cleansed.filter(col(MONTH) >= cut_month).select(*feed.fields)


def reloaded_months(source: TableSource, cut_month: str = CUT_MONTH) -> list[DataFrame]:
    """Return the rows a reload of the source feeds writes to customer, policy and flag history."""
    return [
        loadable_rows(source.read(feed.table), feed, source, cut_month)
        for feed in FEEDS
    ]


def default_district(customers: DataFrame, cut_month: str = CUT_MONTH) -> str | None:
    """Return the most frequent district, used to impute blanks.

    Only months before the cutoff are counted, so reloads do not change the result.
    """
    top = most_frequent(
        _customers_with_geo_before_cutoff(customers, cut_month), "geo_code", 1
    ).first()
    return top.geo_code if top else None


def district_ranking(
    customers: DataFrame, cut_month: str = CUT_MONTH, top_n: int = 10
) -> DataFrame:
    """Rank the top candidates for the default district by frequency, with their row share."""
    with_district = _customers_with_geo_before_cutoff(customers, cut_month)
    rank_window = Window.orderBy(desc("row_count"), "geo_code")
    return most_frequent(with_district, "geo_code", top_n).withColumns(
        {
            "row_share": ratio("row_count", with_district.select(count("*")).scalar()),
            "count_rank": row_number().over(rank_window),
        }
    )


def _customers_with_geo_before_cutoff(
    customers: DataFrame, cut_month: str
) -> DataFrame:
    return customers.filter((col(MONTH) < cut_month) & ~is_blank("geo_code"))
