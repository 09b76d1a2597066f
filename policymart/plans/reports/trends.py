"""Monthly premium growth and forecasts. Amounts are in soles."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    zeroifnull,
)

from policymart.config import CLOSED_MONTHS, USD_RATE
from policymart.functions.money import convert_to_soles, ratio, total, total_in_soles
from policymart.functions.months import Period
from policymart.operators.aggregates import members_beside_sums, union_all
from policymart.operators.series import linear_trends, monthly_series, smooth_with_trend
from policymart.plans.warehouse.dimensions import month_calendar
from policymart.schemas import CUSTOMER, MONTH
from policymart.sources.tables import literal_table

# Exponential smoothing factors for the level (alpha) and the trend (beta).
LEVEL_SMOOTHING = 0.5
TREND_SMOOTHING = 0.3


def monthly_growth(
    fact: DataFrame, period: Period = CLOSED_MONTHS, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Return premium, customer count and month-over-month growth for every month in the period."""
    amounts = {"premium": convert_to_soles("total_premium", usd_rate)}
    monthly_totals = (
        members_beside_sums(fact.filter(period.contains()), [MONTH], CUSTOMER, amounts)
        .groupBy(MONTH)
        .agg(total("premium").alias("premium"), count(CUSTOMER).alias("customers"))
    )
    previous_premium = lag("premium").over(Window.orderBy(MONTH))
    total_change = F.sum("premium_change").over(Window.partitionBy())
    return (
        month_calendar(fact.sparkSession, period)
        .join(monthly_totals, MONTH, "left")
        .select(
            MONTH, *(zeroifnull(name).alias(name) for name in ("premium", "customers"))
        )
        .withColumn("premium_change", col("premium") - previous_premium)
        .withColumn("growth_rate", ratio("premium_change", previous_premium))
        .withColumn("mean_change", ratio(total_change, lit(len(period) - 1)))
    )


def sales_forecast(
    fact: DataFrame,
    period: Period = CLOSED_MONTHS,
    horizon: int = 12,
    usd_rate: Decimal = USD_RATE,
) -> DataFrame:
    """Forecast premium by linear trend, overall and by product, channel and agency."""
    dimensions = ("product", "channel", "agency")
    series_keys = ["series_kind", "series_code"]
    observations = (
        fact.filter(period.contains())
        .groupBy(MONTH, *(col(f"{dim}_code").alias(dim) for dim in dimensions))
        .agg(total_in_soles("total_premium", usd_rate).alias("premium"))
        .withColumn("total", lit(""))
        .unpivot([MONTH, "premium"], ["total", *dimensions], *series_keys)
        .filter(isnotnull("series_code"))
    )
    total_placeholder = literal_table(
        fact.sparkSession,
        [(period.first, "total", "")],
        f"{MONTH} string, series_kind string, series_code string",
    )
    trends = linear_trends(
        union_all([observations, total_placeholder]), series_keys, "premium", period
    )
    forecast = col("intercept") + col("slope") * (col("months_ahead") + len(period))
    return with_forecast_months(trends, period, horizon).select(
        *series_keys,
        "forecast_month",
        forecast.alias("forecast_premium"),
        "slope",
        "intercept",
    )


def smoothed_forecast(
    fact: DataFrame,
    period: Period = CLOSED_MONTHS,
    horizon: int = 3,
    usd_rate: Decimal = USD_RATE,
) -> DataFrame:
    """Forecast premium per agency and product using double exponential smoothing."""
    keys = ["agency_code", "product_code"]
    premium = convert_to_soles("total_premium", usd_rate)
    fitted = monthly_series(fact.dropna(subset=keys), keys, premium, period).withColumn(
        "fit", smooth_with_trend(col("series"), LEVEL_SMOOTHING, TREND_SMOOTHING)
    )
    forecast = col("fit.level") + col("fit.trend") * col("months_ahead")
    return with_forecast_months(fitted, period, horizon).select(
        *keys, "forecast_month", forecast.alias("forecast_premium")
    )


def with_forecast_months(rows: DataFrame, period: Period, horizon: int) -> DataFrame:
    """Explode to one row per ``forecast_month`` after the period; ``months_ahead`` starts at 1."""
    exploded = rows.withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
    forecast_month = period.following(horizon).month_at(col("months_ahead") - 1)
    return exploded.withColumn("forecast_month", forecast_month)
