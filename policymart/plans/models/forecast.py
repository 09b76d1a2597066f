"""Premium forecast per product, backtested on holdout months."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, sort_array, zeroifnull

from policymart.config import TRAINING_MONTHS, USD_RATE
from policymart.functions.money import convert_to_soles, total_in_soles
from policymart.functions.months import Period
from policymart.operators.series import monthly_series
from policymart.plans.reports.trends import with_forecast_months
from policymart.schemas import MONTH

# Number of trailing months used to estimate the forecast's starting level.
LEVEL_MONTHS = 3


def premium_backtest(
    policies: DataFrame,
    period: Period = TRAINING_MONTHS,
    horizon: int = 3,
    usd_rate: Decimal = USD_RATE,
) -> DataFrame:
    """Return forecast, actual and baseline (training mean) premium per product and holdout month.

    Premium comes from policies in force, so it drifts slowly, but one data entry error can inflate
    a month by 10%. The drift and starting level therefore use medians to be robust to outliers.
    """
    series, num_months = col("series"), len(period)
    lag = max(num_months // 2, 1)
    slopes = [
        (series[month] - series[month - lag]) / lag for month in range(lag, num_months)
    ]
    recent_months = range(max(num_months - LEVEL_MONTHS, 0), num_months)
    levels = [
        series[month] + col("drift") * (num_months - 1 - month)
        for month in recent_months
    ]
    fitted = (
        monthly_series(
            policies.dropna(subset="product_code"),
            ["product_code"],
            convert_to_soles("premium", usd_rate),
            period,
        )
        .withColumn("drift", _median(slopes or [lit(0.0)]))
        .withColumn("level", _median(levels))
    )
    actuals = (
        policies.filter(period.following(horizon).contains())
        .groupBy("product_code", col(MONTH).alias("forecast_month"))
        .agg(total_in_soles("premium", usd_rate).alias("actual"))
    )
    forecast = col("level") + col("drift") * col("months_ahead")
    return (
        with_forecast_months(fitted, period, horizon)
        .join(actuals, ["product_code", "forecast_month"], "left")
        .select(
            "product_code",
            "forecast_month",
            zeroifnull("actual").alias("actual_premium"),
            (sum(series[i] for i in range(num_months)) / num_months).alias(
                "baseline_premium"
            ),
            greatest(forecast, lit(0.0)).alias("forecast_premium"),
        )
    )


def _median(values: list[Column]) -> Column:
    sorted_values = sort_array(array(*values))
    return (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2
