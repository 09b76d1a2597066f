"""Month-over-month customer retention."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    sequence,
    when,
)

from policymart.config import CLOSED_MONTHS, USD_RATE
from policymart.functions.money import convert_to_soles, ratio, total
from policymart.functions.months import Period
from policymart.schemas import CUSTOMER, MONTH


def cohort_retention(policies: DataFrame, period: Period = CLOSED_MONTHS) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first covered month."""
    cohort_position = array_position("covered", True).cast("int")
    cohort_activity = posexplode(F.slice("covered", cohort_position, len(period)))
    return (
        _monthly_coverage(policies, period)
        .groupBy("covered")
        .count()
        .select(
            period.month_at(cohort_position - 1).alias("cohort_month"),
            cohort_activity.alias("months_since", "is_active"),
            "count",
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.sum("count").alias("cohort_size"),
            total(when(col("is_active"), col("count"))).alias("active_customers"),
        )
        .withColumn("retention_rate", ratio("active_customers", "cohort_size"))
    )


def coverage_spells(policies: DataFrame, period: Period = CLOSED_MONTHS) -> DataFrame:
    """Return each customer's spells of consecutive covered months and the gaps between them."""

    def find_boundaries(offset: int) -> Column:
        """Return the indices of covered months whose neighbour at ``offset`` is not covered."""
        return F.filter(
            sequence(lit(0), lit(len(period) - 1)),
            lambda i: get("covered", i) & ~get("covered", i + offset).eqNullSafe(True),
        )

    spell_index = col("spell")
    start_index = col("first")
    end_index = get("ends", spell_index)
    return (
        _monthly_coverage(policies, period)
        .withColumn("ends", find_boundaries(offset=1))
        .select(
            CUSTOMER,
            "ends",
            posexplode(find_boundaries(offset=-1)).alias("spell", "first"),
        )
        .select(
            CUSTOMER,
            (spell_index + 1).alias("spell_no"),
            period.month_at(start_index).alias("first_month"),
            period.month_at(end_index).alias("last_month"),
            (end_index - start_index + 1).alias("months_covered"),
            (start_index - get("ends", spell_index - 1) - 1).alias("gap_before"),
            (end_index < len(period) - 1).alias("lapsed"),
        )
    )


def agency_retention(
    customers: DataFrame,
    policies: DataFrame,
    period: Period = CLOSED_MONTHS,
    usd_rate: Decimal = USD_RATE,
) -> DataFrame:
    """Compute each agency's customer and premium retention from period start to period end."""
    is_opening = col(MONTH) == period.first
    is_closing = col(MONTH) == period.last
    premium = convert_to_soles("premium", usd_rate)
    customer_agencies = (
        customers.filter(is_opening & isnotnull("agency_code"))
        .groupBy(CUSTOMER)
        .agg(F.min("agency_code").alias("agency_code"))
    )
    return (
        policies.filter(is_opening | is_closing)
        .groupBy(CUSTOMER)
        .agg(
            bool_or(is_opening).alias("was_insured"),
            bool_or(is_closing).alias("is_insured"),
            F.sum(when(is_opening, premium)).alias("opening"),
            F.sum(when(is_closing, premium)).alias("closing"),
        )
        .filter("was_insured")
        .join(customer_agencies, CUSTOMER)
        .groupBy("agency_code")
        .agg(
            count("*").alias("customers"),
            count_if("is_insured").alias("retained"),
            ratio(count_if("is_insured"), count("*")).alias("retention_rate"),
            total("opening").alias("opening_premium"),
            total("closing").alias("closing_premium"),
            ratio(total("closing"), total("opening")).alias("premium_retention"),
        )
    )


def _monthly_coverage(policies: DataFrame, period: Period) -> DataFrame:
    """Build a ``covered`` array per customer, flagging the period's months with a policy line.

    Partial aggregation reduces any number of lines to one small row per customer before shuffling.
    """
    coverage_flags = (bool_or(col(MONTH) == month) for month in period.months)
    period_policies = policies.filter(period.contains())
    return period_policies.groupBy(CUSTOMER).agg(
        array(*coverage_flags).alias("covered")
    )
