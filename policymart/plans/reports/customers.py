"""Reports and call lists for segmented customers.

The mart has multiple rows for customers with conflicting profiles in their latest month. Every
report in this module counts those customers once.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from policymart.codes import FLAG_SET, HIGH_SEGMENT, MEDIUM_SEGMENT
from policymart.config import AS_OF, CLOSED_MONTHS, USD_RATE
from policymart.functions.money import ratio, total_in_soles
from policymart.functions.parsing import parse_date
from policymart.plans.rfm.scoring import METRICS
from policymart.schemas import CUSTOMER, FACT_AMOUNTS, FLAGS, MONTH

DEMOGRAPHIC_COLUMNS = (
    "generation",
    "age_band",
    "income_band",
    "sex",
    "department",
    "channel",
)


def vip_customers(mart: DataFrame) -> DataFrame:
    """Return VIP customers with their segment, channel and latest totals."""
    vips = mart.filter(col("flag_vip") == FLAG_SET)
    return vips.select(
        CUSTOMER, *METRICS, "rfm_segment", "channel", *FACT_AMOUNTS
    ).distinct()


def summarise_by_employment(mart: DataFrame) -> DataFrame:
    """Aggregate customer counts, premium and mean RFM metrics by employment status."""
    return (
        mart.select(CUSTOMER, "status", "rfm_segment", "total_premium", *METRICS)
        .distinct()
        .groupBy("status")
        .agg(
            count("*").alias("customers"),
            count_if(col("rfm_segment") == HIGH_SEGMENT).alias("high_customers"),
            F.sum("total_premium").alias("total_premium"),
            *(
                ratio(F.sum(name), count(name)).alias(f"mean_{name}")
                for name in METRICS
            ),
        )
    )


def segment_demographics(mart: DataFrame) -> DataFrame:
    """Compute each segment's demographic distribution and its lift over the whole customer base.

    A constant dummy trait provides segment sizes in the same aggregation. Each customer belongs to
    exactly one segment, so the segment counts sum to the overall counts.
    """
    counts = (
        mart.withColumn("anyone", lit(""))
        .unpivot(
            [CUSTOMER, "rfm_segment"],
            [*DEMOGRAPHIC_COLUMNS, "anyone"],
            "trait",
            "trait_value",
        )
        .fillna("", "trait_value")
        .groupBy("rfm_segment", "trait", "trait_value")
        .agg(count_distinct(CUSTOMER).alias("customers"))
    )
    customer_count = F.sum(when(col("trait") == "anyone", col("customers")))
    segment_share = ratio(
        "customers", customer_count.over(Window.partitionBy("rfm_segment"))
    )
    overall_share = ratio(
        F.sum("customers").over(Window.partitionBy("trait", "trait_value")),
        customer_count.over(Window.partitionBy()),
    )
    shares = {"segment_share": segment_share, "lift": segment_share / overall_share}
    return counts.withColumns(shares).filter(col("trait") != "anyone")


def cross_sell_leads(mart: DataFrame) -> DataFrame:
    """List the missing product flags for each high-segment customer."""
    return (
        mart.filter(col("rfm_segment") == HIGH_SEGMENT)
        .groupBy(CUSTOMER, "channel", "total_premium")
        .agg(*(bool_or(col(flag).eqNullSafe(FLAG_SET)).alias(flag) for flag in FLAGS))
        .unpivot(
            [CUSTOMER, "channel", "total_premium"],
            list(FLAGS),
            "missing_flag",
            "is_held",
        )
        .filter(~col("is_held"))
        .select(CUSTOMER, "missing_flag", "channel", "total_premium")
    )


def retention_risk(
    rfm_scores: DataFrame, min_m_score: int = 4, max_r_score: int = 2
) -> DataFrame:
    """Return persons with a high monetary score and a low recency score."""
    is_at_risk = (col("m_score") >= min_m_score) & (col("r_score") <= max_r_score)
    return rfm_scores.filter(is_at_risk).select(
        CUSTOMER, *METRICS, "r_score", "m_score", "rfm_segment", "last_month"
    )


def expiring_policies(
    policies: DataFrame,
    rfm_scores: DataFrame,
    month: str = CLOSED_MONTHS.last,
    as_of: date = AS_OF,
    within_days: int = 90,
    usd_rate: Decimal = USD_RATE,
) -> DataFrame:
    """Return the month's policies that expire soon, for medium- and high-segment customers."""
    group_key = [CUSTOMER, "product_code", "expires_on", "days_left"]
    target_customers = rfm_scores.filter(
        col("rfm_segment").isin(MEDIUM_SEGMENT, HIGH_SEGMENT)
    )
    return (
        policies.filter(col(MONTH) == month)
        .withColumn("expires_on", parse_date("expiry_date"))
        .withColumn("days_left", datediff("expires_on", lit(as_of)))
        .filter(col("days_left").between(0, within_days))
        .groupBy(group_key)
        .agg(
            count("*").alias("line_count"),
            total_in_soles("premium", usd_rate).alias("premium"),
        )
        .join(target_customers, CUSTOMER)
        .select(*group_key, "rfm_segment", "line_count", "premium")
    )
