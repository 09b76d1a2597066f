"""Month-over-month premium movements and premium concentration by customer, in soles."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    when,
)

from policymart.config import CLOSED_MONTHS, USD_RATE
from policymart.functions.money import ratio, total, total_in_soles
from policymart.functions.months import Period
from policymart.operators.aggregates import union_all
from policymart.operators.ranking import running_totals
from policymart.schemas import CUSTOMER, MONTH, SNAPSHOT_KEY
from policymart.sources.scratch import materialize
from policymart.sources.tables import literal_table


def premium_bridge(
    policies: DataFrame, period: Period = CLOSED_MONTHS, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Split monthly premium change into gained and lost customers, increases and decreases."""
    # The map has one entry per active month, so a null premium means the customer was absent.
    premiums = (
        policies.filter(period.contains())
        .groupBy(*SNAPSHOT_KEY)
        .agg(total_in_soles("premium", usd_rate).alias("premium"))
        .groupBy(CUSTOMER)
        .agg(map_from_entries(collect_list(struct(MONTH, "premium"))).alias("by_month"))
    )
    prev_months = map_from_arrays(lit(period.months[1:]), lit(period.months[:-1]))
    movements = premiums.select(
        "by_month", explode(prev_months).alias(MONTH, "before")
    ).select(
        MONTH,
        col("by_month")[col("before")].alias("opening"),
        col("by_month")[col(MONTH)].alias("closing"),
    )
    month_spine = literal_table(
        policies.sparkSession, zip(period.months[1:]), f"{MONTH} string"
    )
    opening = col("opening")
    closing = col("closing")
    return (
        union_all([movements, month_spine])
        .groupBy(MONTH)
        .agg(
            total(opening).alias("opening_premium"),
            total(when(opening.isNull(), closing)).alias("gained"),
            total(when(closing > opening, closing - opening)).alias("increased"),
            total(when(closing < opening, opening - closing)).alias("decreased"),
            total(when(closing.isNull(), opening)).alias("lost"),
            total(closing).alias("closing_premium"),
        )
    )


def premium_concentration(
    policies: DataFrame, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Rank customers with a positive premium and compute their cumulative premium share."""
    customers = materialize(
        policies.groupBy(CUSTOMER)
        .agg(total_in_soles("premium", usd_rate).alias("premium"))
        .filter(col("premium") > 0)
    )
    ranked = running_totals(
        customers.withColumns({"largest_first": -col("premium"), "customers": lit(1)}),
        order=["largest_first", CUSTOMER],
        amounts=["customers", "premium"],
    )
    return ranked.select(
        CUSTOMER,
        "premium",
        col("running_customers").alias("premium_rank"),
        ratio("running_premium", "overall_premium").alias("cumulative_share"),
    )
