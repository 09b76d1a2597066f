"""Renewal analysis. Rows have no policy number, so terms link on customer, product and dates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    date_format,
    datediff,
    explode,
    isnotnull,
    lit,
    when,
)

from policymart.functions.money import ratio, total
from policymart.functions.parsing import parse_date
from policymart.operators.aggregates import union_all
from policymart.operators.chains import resolve_terminal_nodes
from policymart.schemas import CUSTOMER
from policymart.sources.scratch import materialize

# Range of expiry dates whose grace period falls within the closed months.
FIRST_DUE = date(2010, 1, 1)
LAST_DUE = date(2010, 11, 30)
GRACE_DAYS = 30

_HOLDING_KEY = (CUSTOMER, "product_code")


def renewal_rates(
    policies: DataFrame,
    first_due: date = FIRST_DUE,
    last_due: date = LAST_DUE,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Compute the share of policies renewed within the grace period, per product and expiry month.

    To avoid a self-join, starts and expiries are aggregated per customer, product and day, and a
    window finds the next start. Each window partition has at most one row per day in the range.
    """
    day, is_start = col("day"), col("is_start")
    events = when(
        _is_valid_term(), create_map(lit(True), "start", lit(False), "expiry")
    )
    lookahead_window = Window.partitionBy(*_HOLDING_KEY).orderBy(day.desc())
    is_renewed = datediff("next_start", day) <= grace_days
    return (
        _parse_policy_dates(policies)
        .distinct()
        .select(*_HOLDING_KEY, explode(events).alias("is_start", "day"))
        .filter(day.between(first_due, last_due + timedelta(grace_days)))
        .groupBy(*_HOLDING_KEY, day)
        .agg(bool_or(is_start).alias("is_start"), count_if(~is_start).alias("expiries"))
        .withColumn("next_start", F.min(when(is_start, day)).over(lookahead_window))
        .filter((col("expiries") > 0) & (day <= last_due))
        .groupBy("product_code", date_format(day, "yyyyMM").alias("expiry_month"))
        .agg(
            F.sum("expiries").alias("due_policies"),
            total(when(is_renewed, col("expiries"))).alias("renewed_policies"),
        )
        .withColumn("renewal_rate", ratio("renewed_policies", "due_policies"))
    )


def renewal_chains(policies: DataFrame) -> DataFrame:
    """Chain terms per customer and product, where each starts on the previous term's expiry date.

    Terms are deduplicated by start date, so each has at most one successor and all terms in a
    chain resolve to the same final term.
    """
    terms = materialize(
        _parse_policy_dates(policies)
        .groupBy(*_HOLDING_KEY, "start")
        .agg(F.min(when(_is_valid_term(), col("expiry"))).alias("expiry"))
        .filter(isnotnull("expiry"))
    )
    starts = terms.select(*_HOLDING_KEY, col("start").alias("expiry"))
    renewed = terms.join(starts, [*_HOLDING_KEY, "expiry"], "left_semi")
    final_terms = terms.join(starts, [*_HOLDING_KEY, "expiry"], "left_anti")
    earlier_terms = resolve_terminal_nodes(
        renewed, _HOLDING_KEY, node="start", successor="expiry"
    )
    return (
        union_all(
            [
                final_terms.withColumn("last_start", col("start")),
                earlier_terms.withColumnRenamed("expiry", "last_start"),
            ]
        )
        .groupBy(*_HOLDING_KEY, "last_start")
        .agg(
            F.min("start").alias("first_start"),
            F.max("expiry").alias("last_expiry"),
            count("*").alias("terms"),
        )
        .drop("last_start")
    )


def _parse_policy_dates(policies: DataFrame) -> DataFrame:
    return policies.filter(isnotnull("product_code")).select(
        *_HOLDING_KEY,
        parse_date("start_date").alias("start"),
        parse_date("expiry_date").alias("expiry"),
    )


def _is_valid_term() -> Column:
    """Check that both dates parsed and that the expiry is after the start.

    If used as a filter, this predicate would be pushed down to the scan and re-parse every date.
    """
    return col("expiry") > col("start")
