"""Build and forecast monthly time series, stored as one short array per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    zeroifnull,
)

from policymart.functions.money import total
from policymart.functions.months import Period
from policymart.schemas import MONTH


def monthly_series(
    rows: DataFrame, keys: Sequence[str], amount: Column, period: Period
) -> DataFrame:
    """Return each key's ``series`` of monthly sums over the period, zero-filling missing months."""
    sums = (
        rows.filter(period.contains())
        .groupBy(*keys, MONTH)
        .agg(F.sum(amount).alias("sum"))
    )
    by_month = map_from_entries(collect_list(struct(MONTH, col("sum").cast("double"))))
    series = transform(lit(period.months), lambda month: zeroifnull(col("sums")[month]))
    return (
        sums.groupBy(*keys)
        .agg(by_month.alias("sums"))
        .select(*keys, series.alias("series"))
    )


def linear_trends(
    rows: DataFrame, keys: Sequence[str], amount: str, period: Period
) -> DataFrame:
    """Return the ``slope`` and ``intercept`` of a least-squares fit to each key's monthly sums.

    Months are numbered from 1, and missing months count as 0. They contribute nothing to the two
    sums used by the fit, so the series needs no gap filling.
    """
    n = len(period)
    # The month's offset from the period midpoint, doubled to keep it an integer.
    offset = period.position() * 2 - (n - 1)
    sum_xy, sum_y = (
        total(term).cast("double") for term in (col(amount) * offset, amount)
    )
    slope = sum_xy * 6 / max(n**3 - n, 1)
    return (
        rows.filter(period.contains())
        .groupBy(*keys)
        .agg(slope.alias("slope"), (sum_y / n - slope * (n + 1) / 2).alias("intercept"))
    )


def smooth_with_trend(series: Column, alpha: float, beta: float) -> Column:
    """Apply Holt's linear exponential smoothing and return the final ``level`` and ``trend``.

    ``alpha`` and ``beta`` are the level and trend smoothing factors. The level starts at the first
    value and the trend at zero.
    """

    def make_state(level: Column, trend: Column) -> Column:
        return struct(level.alias("level"), trend.alias("trend"))

    def update(prev: Column, value: Column) -> Column:
        level = value * alpha + (prev.level + prev.trend) * (1 - alpha)
        return make_state(level, (level - prev.level) * beta + prev.trend * (1 - beta))

    return aggregate(
        F.slice(series, 2, size(series)), make_state(series[0], lit(0.0)), update
    )
