"""Streaming aggregations over feed rows, which also work on batch DataFrames.

There is no watermark because late lines must always be counted. State still stays small: it holds
one row per group, and the grouping keys are days, months and codes.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
)

from policymart.config import CUT_MONTH, USD_RATE
from policymart.functions.money import total_in_soles
from policymart.operators.aggregates import union_all
from policymart.plans.history.cleansing import clean_policies
from policymart.plans.history.screening import BEFORE_CUT, rejection_reason
from policymart.schemas import MONTH, Feed

_SECONDS_PER_DAY = 24 * 60 * 60


def monthly_premium(policy_rows: DataFrame, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Count valid lines and sum premium and commission in soles by month, channel and product."""
    return (
        clean_policies(policy_rows)
        .groupBy(MONTH, "channel_code", "product_code")
        .agg(
            count("*").alias("line_count"),
            total_in_soles("premium", usd_rate).alias("premium"),
            total_in_soles("commission", usd_rate).alias("commission"),
        )
    )


def daily_arrivals(
    deliveries: Mapping[Feed, DataFrame], cut_month: str = CUT_MONTH
) -> DataFrame:
    """Count total, rejected, late and loadable lines by feed and UTC arrival date."""
    utc_day = date_from_unix_date(floor(unix_seconds("arrived_at") / _SECONDS_PER_DAY))
    lines = union_all(
        rows.select(
            lit(feed.name).alias("feed"),
            utc_day.alias("arrival_day"),
            rejection_reason(feed, cut_month).alias("reason"),
        )
        for feed, rows in deliveries.items()
    )
    reason = col("reason")
    return lines.groupBy("feed", "arrival_day").agg(
        count("*").alias("line_count"),
        count_if(reason != BEFORE_CUT).alias("rejected_lines"),
        count_if(reason == BEFORE_CUT).alias("late_lines"),
        count_if(reason.isNull()).alias("loadable_lines"),
    )
