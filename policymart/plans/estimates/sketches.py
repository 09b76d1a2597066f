"""Approximate aggregations with fixed-size state per group, so only sketches are shuffled."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from policymart.config import CLOSED_MONTHS, USD_RATE
from policymart.functions.money import convert_to_soles
from policymart.functions.months import Period
from policymart.plans.rfm.scoring import (
    QUINTILES,
    STANDARD_SCORECARD,
    ScoreCard,
    score_sort_keys,
)
from policymart.schemas import CUSTOMER, MONTH

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14

# Number of top-k counters. Keeps the frequency error below 0.1% of the row count.
TRACKED_CODES = 5_000

PREMIUM_PERCENTILES = (10, 50, 90, 99)


def approximate_scores(
    metrics: DataFrame, scorecard: ScoreCard = STANDARD_SCORECARD
) -> DataFrame:
    """Score materialized RFM metrics by approximate quintile. Tied values get the same score."""
    values = {
        name: coalesce(metric.cast("double"), lit(float("-inf")))
        for name, metric in score_sort_keys().items()
    }
    fractions = [quintile / QUINTILES for quintile in range(1, QUINTILES)]
    cutoffs = metrics.agg(
        *(
            percentile_approx(value, fractions, QUANTILE_ACCURACY)
            for value in values.values()
        )
    ).first()
    scores = {
        name: sum(
            ((value > cutoff).cast("int") for cutoff in metric_cutoffs or ()), lit(1)
        )
        for (name, value), metric_cutoffs in zip(values.items(), cutoffs, strict=True)
    }
    return scorecard.apply(metrics.withColumns(scores))


def customer_reach(policies: DataFrame, period: Period = CLOSED_MONTHS) -> DataFrame:
    """Estimate distinct customers per product by month, trailing quarter and period to date.

    Builds one theta sketch per product and month, then unions them for the longer ranges. A theta
    sketch depends only on the set of customers, so row order and duplicates have no effect.
    """
    month_window = Window.partitionBy("product_code").orderBy(period.position())

    def estimate_customers_since(start: int) -> Column:
        union = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
        return theta_sketch_estimate(
            union.over(month_window.rangeBetween(start, Window.currentRow))
        )

    # Hash the IDs because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64(CUSTOMER), DISTINCT_SKETCH_BITS)
    return (
        policies.filter(period.contains() & isnotnull("product_code"))
        .groupBy("product_code", MONTH)
        .agg(count("*").alias("line_count"), sketch.alias("sketch"))
        .select(
            "product_code",
            MONTH,
            "line_count",
            estimate_customers_since(Window.currentRow).alias("month_customers"),
            estimate_customers_since(-2).alias("quarter_customers"),
            estimate_customers_since(Window.unboundedPreceding).alias("year_customers"),
        )
    )


def premium_quantiles(policies: DataFrame, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Estimate premium percentiles in soles per product and channel."""
    fractions = [percentile / 100 for percentile in PREMIUM_PERCENTILES]
    quantiles = percentile_approx("premium", fractions, QUANTILE_ACCURACY)
    return (
        policies.withColumn(
            "premium", convert_to_soles("premium", usd_rate).cast("double")
        )
        .filter(isnotnull("premium"))
        .groupBy("product_code", "channel_code")
        .agg(
            count("*").alias("line_count"),
            *(
                quantiles[index].alias(f"p{p}")
                for index, p in enumerate(PREMIUM_PERCENTILES)
            ),
        )
    )


def dominant_codes(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each column.

    Returns every code in at least ``min_share`` of the non-null rows, and none below half that.
    """
    threshold = min_share * 0.75
    # Upper bound on the number of codes that can reach the threshold, plus one slot for null.
    top_k = int(1 / threshold) + 2
    max_tracked = max(TRACKED_CODES, int(50 / min_share))
    summaries = (
        struct(
            lit(column).alias("column_name"),
            count(column).alias("rows"),
            call_function("approx_top_k", column, lit(top_k), lit(max_tracked)).alias(
                "top"
            ),
        )
        for column in columns
    )
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("column_name", "rows", inline("top").alias("code", "estimated_rows"))
        .filter(isnotnull("code") & (col("estimated_rows") >= col("rows") * threshold))
        .drop("rows")
    )
