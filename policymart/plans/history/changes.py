"""Change detection between a stored month and its reload, and between monthly snapshots."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from policymart.config import USD_RATE
from policymart.functions.money import convert_to_soles, total
from policymart.schemas import CUSTOMER, MONTH, POLICY_FEED, SNAPSHOT_KEY

TRACKED_ATTRIBUTES = ("agency_code", "segment_code", "geo_code", "status_code")


def policy_changes(
    old_df: DataFrame, new_df: DataFrame, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Return the customer-months whose policy lines differ between two versions of the same months.

    Policy lines have no unique join key, so the diff compares the counts of each distinct line.
    """
    old_lines, new_lines, same_lines = map(
        col, ("old_lines", "new_lines", "same_lines")
    )
    kind = (
        when(old_lines == 0, "added")
        .when(new_lines == 0, "removed")
        .otherwise("changed")
    )
    return (
        old_df.withColumn("is_new", lit(False))
        .unionByName(new_df.withColumn("is_new", lit(True)))
        .groupBy(*POLICY_FEED.fields)
        .agg(
            count_if(~col("is_new")).alias("old_lines"),
            count_if("is_new").alias("new_lines"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum(old_lines).alias("old_lines"),
            F.sum(new_lines).alias("new_lines"),
            F.sum(least(old_lines, new_lines)).alias("same_lines"),
            total(
                convert_to_soles("premium", usd_rate) * (new_lines - old_lines)
            ).alias("premium_change"),
        )
        .filter(same_lines < greatest(old_lines, new_lines))
        .select(
            *SNAPSHOT_KEY,
            kind.alias("change_kind"),
            old_lines,
            new_lines,
            same_lines,
            "premium_change",
        )
    )


def attribute_versions(customers: DataFrame) -> DataFrame:
    """Collapse monthly customer snapshots into SCD Type 2 rows, one per attribute version.

    Snapshots are first deduplicated to the minimum row per key, so windows have one row per month.
    """
    customer_window = Window.partitionBy(CUSTOMER)
    month_window = customer_window.orderBy(MONTH)
    version_starts = (
        customers.groupBy(*SNAPSHOT_KEY)
        .agg(F.min(struct(*TRACKED_ATTRIBUTES)).alias("attributes"))
        .withColumns(
            {
                "month_no": row_number().over(month_window),
                "months": count("*").over(customer_window),
                "before": lag("attributes").over(month_window),
            }
        )
        .filter(~col("attributes").eqNullSafe(col("before")))
    )
    next_month_no = coalesce(lead("month_no").over(month_window), col("months") + 1)
    return version_starts.select(
        CUSTOMER,
        row_number().over(month_window).alias("version_no"),
        "attributes.*",
        col(MONTH).alias("valid_from"),
        lead(MONTH).over(month_window).alias("valid_to"),
        (next_month_no - col("month_no")).alias("months_seen"),
    )
