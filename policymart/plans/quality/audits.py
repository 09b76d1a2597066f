"""Audits for data quality issues masked by the fact join and the RFM metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from policymart.config import AS_OF
from policymart.functions.money import ratio, total
from policymart.functions.parsing import parse_date
from policymart.operators.aggregates import union_all
from policymart.operators.joins import broadcast_if_small
from policymart.operators.ranking import medians
from policymart.plans.rfm.metrics import filter_persons
from policymart.plans.warehouse.star import count_history_rows
from policymart.schemas import CUSTOMER, MONTH, SNAPSHOT_KEY
from policymart.sources.scratch import Scratch
from policymart.sources.tables import TableSource, read_histories

# A premium is an outlier if it exceeds this multiple of the median for its product and currency.
OUTLIER_FACTOR = 20


def audit_join_cardinality(histories: TableSource) -> DataFrame:
    """Find customer-months that the fact join drops or fans out, without running the join."""
    is_dropped = least("customer_rows", "policy_rows", "flag_rows") == 0
    has_fanout = greatest("customer_rows", "flag_rows") > 1
    return (
        count_history_rows(histories, *SNAPSHOT_KEY)
        .withColumn(
            "effect", when(is_dropped, "dropped").when(has_fanout, "multiplied")
        )
        .filter(isnotnull("effect"))
    )


def reconcile_premium(histories: TableSource, fact: DataFrame) -> DataFrame:
    """Reconcile premium between policy history and the fact table, per month and currency.

    ``fact_premium`` is summed directly from ``fact``, so a stale fact table won't reconcile.
    """
    join_key = list(SNAPSHOT_KEY)
    customers, policies, flags = read_histories(histories)
    fanout = (
        customers.groupBy(join_key)
        .agg(count("*").alias("customer_rows"))
        .join(flags.groupBy(join_key).agg(count("*").alias("flag_rows")), join_key)
        .select(
            *join_key, (col("customer_rows") * col("flag_rows") - 1).alias("repeats")
        )
    )
    source = policies.groupBy(*join_key, "currency").agg(
        F.sum("premium").alias("premium")
    )
    premium = col("premium")
    return (
        union_all(
            [
                source.join(fanout, join_key, "left"),
                fact.select(MONTH, "currency", "total_premium"),
            ]
        )
        .groupBy(MONTH, "currency")
        .agg(
            total(premium).alias("source_premium"),
            total(when(isnull("repeats"), premium)).alias("dropped_premium"),
            total(premium * col("repeats")).alias("repeated_premium"),
            total("total_premium").alias("fact_premium"),
        )
    )


def signup_recency_audit(fact: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compare each person's recency from the lexicographic and chronological max sign-up date.

    Day/month/year strings sort by day first, so the two can differ if a customer has several dates.
    """
    raw_signup_dates = filter_persons(fact).select(CUSTOMER, "signup_date").distinct()
    parsed_signup_date = parse_date("signup_date")
    return (
        raw_signup_dates.groupBy(CUSTOMER)
        .agg(
            datediff(lit(as_of), parse_date(F.max("signup_date"))).alias(
                "text_recency"
            ),
            datediff(lit(as_of), F.max(parsed_signup_date)).alias("recency"),
            count_distinct(parsed_signup_date).alias("signup_dates"),
        )
        .withColumn("differs", ~col("text_recency").eqNullSafe(col("recency")))
    )


def premium_outliers(policies: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find policy lines with premium above ``factor`` times their product and currency's median."""
    group_key = ["product_code", "currency"]
    scratch = Scratch(policies.sparkSession)
    priced_policies = policies.filter(col("premium") > 0).dropna(subset=group_key)
    counts = scratch.materialize(priced_policies.groupBy(*group_key, "premium").count())
    group_medians = scratch.materialize(
        medians(counts, "premium", weight="count", by=group_key)
    )
    return (
        priced_policies.join(broadcast_if_small(group_medians), group_key)
        .filter(col("premium") > col("median") * factor)
        .select(
            *SNAPSHOT_KEY,
            *group_key,
            "premium",
            col("median").alias("median_premium"),
            ratio("premium", "median").alias("ratio"),
        )
    )
