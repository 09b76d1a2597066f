"""Sales reports by channel, product, agency and geography. Amounts are in soles.

Each report aggregates the fact table first, so share and rank windows process one row per code.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    rank,
    row_number,
    when,
)

from policymart.config import USD_RATE
from policymart.functions.money import convert_to_soles, ratio, total, total_in_soles
from policymart.operators.aggregates import members_beside_sums
from policymart.operators.subtotals import cube, rollup
from policymart.plans.warehouse.dimensions import AGENCY, CHANNEL, DISTRICT, PRODUCT
from policymart.plans.warehouse.star import Star
from policymart.schemas import CUSTOMER, MONTH

CUBE_DIMENSIONS = (MONTH, "channel_code", "product_code", "status_code")

_GEO_COLUMNS = ("department", "province", "district")
_GEO_LEVELS = {
    0b000: "district",
    0b001: "province",
    0b011: "department",
    0b111: "country",
}


def channel_share(star: Star) -> DataFrame:
    """Return each channel's transaction count (fact rows) and share of all transactions."""
    channel_counts = star.fact.groupBy("channel_code").agg(
        count("*").alias("transactions"), count_distinct(CUSTOMER).alias("customers")
    )
    total_transactions = F.sum("transactions").over(Window.partitionBy())
    return star.decode(channel_counts, CHANNEL, how="left").select(
        "channel_code",
        "channel",
        "transactions",
        "customers",
        ratio("transactions", total_transactions).alias("transaction_share"),
    )


def product_share(star: Star, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Return products ranked by premium share, with their total commission."""
    product_totals = star.fact.groupBy("product_code").agg(
        total_in_soles("total_premium", usd_rate).alias("premium"),
        total_in_soles("total_commission", usd_rate).alias("commission"),
    )
    return star.decode(product_totals, PRODUCT, how="left").select(
        "product_code",
        "product_name",
        "premium",
        "commission",
        ratio("premium", F.sum("premium").over(Window.partitionBy())).alias(
            "premium_share"
        ),
        rank().over(Window.orderBy(desc("premium"))).alias("premium_rank"),
    )


def top_agencies(
    star: Star, top_n: int = 10, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Return the top agencies by premium in each channel, with their share of channel premium."""
    channel_window = Window.partitionBy("channel_code")
    rank_window = channel_window.orderBy(desc("premium"), "agency_code")
    keys = ["channel_code", "agency_code"]
    amounts = {"premium": convert_to_soles("total_premium", usd_rate)}
    ranked_agencies = (
        members_beside_sums(star.fact.dropna(subset=keys), keys, CUSTOMER, amounts)
        .groupBy(*keys)
        .agg(total("premium").alias("premium"), count(CUSTOMER).alias("customers"))
        .withColumn(
            "channel_share", ratio("premium", F.sum("premium").over(channel_window))
        )
        .withColumn("agency_rank", row_number().over(rank_window))
        .filter(col("agency_rank") <= top_n)
    )
    return star.decode(ranked_agencies, AGENCY, how="left").select(
        "channel_code",
        "agency_code",
        "agency_name",
        "premium",
        "customers",
        "channel_share",
        "agency_rank",
    )


def geo_premium(star: Star, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Roll up premium and distinct customers by district, province, department and country."""
    amounts = {"premium": convert_to_soles("total_premium", usd_rate)}
    by_district = members_beside_sums(star.fact, [DISTRICT.key], CUSTOMER, amounts)
    with_geo = star.decode(by_district, DISTRICT).fillna("", list(_GEO_COLUMNS))
    level_labels = (
        when(col("level") == level, name) for level, name in _GEO_LEVELS.items()
    )
    return rollup(
        with_geo, _GEO_COLUMNS, CUSTOMER, {"premium": total("premium")}
    ).select(
        coalesce(*level_labels).alias("area_level"),
        *_GEO_COLUMNS,
        "premium",
        col("members").alias("customers"),
    )


def premium_cube(fact: DataFrame, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Build a cube over month, channel, product and status, with exact distinct customer counts."""
    aggregates = {
        "fact_rows": count("*"),
        "premium": total_in_soles("total_premium", usd_rate),
        "commission": total_in_soles("total_commission", usd_rate),
    }
    return cube(fact, CUBE_DIMENSIONS, CUSTOMER, aggregates).select(
        col("level").alias("summed_over"),
        *CUBE_DIMENSIONS,
        "fact_rows",
        col("members").alias("customers"),
        "premium",
        "commission",
    )
