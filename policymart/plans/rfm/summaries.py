"""Summaries of RFM-scored customers. Share windows run over a few pre-aggregated rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from policymart.codes import RFM_SEGMENTS
from policymart.config import CLOSED_MONTHS
from policymart.functions.money import (
    divide_to_cents,
    mean_to_cents,
    ratio,
    total,
    truncated_mean,
)
from policymart.functions.months import Period
from policymart.plans.rfm.scoring import METRICS, SCORES
from policymart.schemas import CUSTOMER

UNSCORED_SEGMENT = "new"


def segment_summary(scored: DataFrame) -> DataFrame:
    """Return each segment's customer count, share and mean metrics, ordered by segment."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    share = divide_to_cents(col("customers") * 100, total_customers)
    return (
        scored.groupBy("rfm_segment")
        .agg(count("*").alias("customers"), *_metric_means())
        .select("rfm_segment", "customers", share.alias("customer_pct"), *METRICS)
        .orderBy("rfm_segment")
    )


def overall_summary(metrics: DataFrame) -> DataFrame:
    """Return a single row with the mean of each metric across all customers."""
    return metrics.agg(*_metric_means())


def quintile_bounds(scored: DataFrame) -> DataFrame:
    """Return the customer count and value range for each metric and quintile."""
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            col(score).alias("quintile"),
            col(metric).cast("double").alias("value"),
        )
        for metric, score in zip(METRICS, SCORES, strict=True)
    )
    return (
        scored.select(inline(array(*metric_structs)))
        .groupBy("metric", "quintile")
        .agg(
            count("*").alias("customers"),
            count_if(isnull("value")).alias("null_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def segment_migration(
    monthly_scores: DataFrame, period: Period = CLOSED_MONTHS
) -> DataFrame:
    """Count customer transitions between segments across consecutive month-ends."""
    source_window = Window.partitionBy("as_of_month", "from_segment")
    return (
        _moves(monthly_scores)
        .filter(col("as_of_month") > period.first)
        .withColumn(
            "from_share", ratio("customers", F.sum("customers").over(source_window))
        )
    )


def segment_mix_projection(
    monthly_scores: DataFrame, period: Period = CLOSED_MONTHS, horizon: int = 12
) -> DataFrame:
    """Forecast monthly segment sizes as a Markov chain with historical transition probabilities.

    Transitions are aggregated into a single row holding the current segment sizes and the
    transition matrix, which is then applied once per forecast month.
    """

    def sum_customers(condition: Column) -> Column:
        return total(when(condition, col("customers"))).cast("double")

    def estimate_probability(source: str, target: str) -> Column:
        is_source = col("from_segment") == source
        observed = ratio(
            sum_customers(is_source & (col("to_segment") == target)),
            sum_customers(is_source),
        )
        return coalesce(observed, lit(float(source == target)))

    def apply_transition(mix: Column, _: Column) -> Column:
        sources = range(len(RFM_SEGMENTS))
        return transform(
            "inflows", lambda inflow: sum(mix[i] * inflow[i] for i in sources)
        )

    is_last_month = col("as_of_month") == period.last
    current_mix = [
        sum_customers(is_last_month & (col("to_segment") == segment))
        for segment in RFM_SEGMENTS
    ]
    inflows = [
        array(*(estimate_probability(source, target) for source in RFM_SEGMENTS))
        for target in RFM_SEGMENTS
    ]
    mix = aggregate(sequence(lit(0), "position"), "today", apply_transition)
    months = posexplode(lit(period.following(horizon).months))
    sizes = explode(map_from_arrays(lit(list(RFM_SEGMENTS)), mix))
    return (
        _moves(monthly_scores)
        .agg(array(*current_mix).alias("today"), array(*inflows).alias("inflows"))
        .select("*", months.alias("position", "forecast_month"))
        .select("forecast_month", sizes.alias("rfm_segment", "expected_customers"))
    )


def _metric_means() -> list[Column]:
    return [
        truncated_mean("recency").alias("recency"),
        truncated_mean("frequency").alias("frequency"),
        mean_to_cents("monetary").alias("monetary"),
    ]


def _moves(monthly_scores: DataFrame) -> DataFrame:
    # Once scored, a customer is scored in every later month, so lag() gives the previous month.
    customer_window = Window.partitionBy(CUSTOMER).orderBy("as_of_month")
    return (
        monthly_scores.select(
            "as_of_month",
            lag("rfm_segment", default=UNSCORED_SEGMENT)
            .over(customer_window)
            .alias("from_segment"),
            col("rfm_segment").alias("to_segment"),
        )
        .groupBy("as_of_month", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )
