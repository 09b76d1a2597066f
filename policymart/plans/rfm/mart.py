"""The customer mart: each person's RFM segment with their latest-month profile and totals."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, struct, when

from policymart.codes import NATIONAL_CURRENCY
from policymart.config import USD_RATE
from policymart.functions.bands import generation
from policymart.functions.money import total_in_soles
from policymart.operators.aggregates import last_per_key
from policymart.operators.joins import prefilter_by_keys, semi_join_by_keys
from policymart.plans.rfm.metrics import is_person, filter_persons
from policymart.plans.rfm.scoring import METRICS
from policymart.plans.warehouse.dimensions import (
    AGE_BAND,
    CHANNEL,
    DISTRICT,
    INCOME_BAND,
    STATUS,
)
from policymart.plans.warehouse.fact import fact_join_side
from policymart.plans.warehouse.star import Star
from policymart.schemas import (
    CUSTOMER,
    FACT_AMOUNTS,
    FACT_COLUMNS,
    FLAGS,
    MONTH,
    POLICY_TERMS,
    SNAPSHOT_KEY,
)
from policymart.sources.scratch import materialize

_NON_ATTRIBUTE_COLUMNS = (*SNAPSHOT_KEY, "signup_date", *POLICY_TERMS, *FACT_AMOUNTS)
_ATTRIBUTE_COLUMNS = tuple(
    name for name in FACT_COLUMNS if name not in _NON_ATTRIBUTE_COLUMNS
)
_DEMOGRAPHICS = (
    "age",
    "age_band",
    "generation",
    "sex",
    "geo_code",
    "department",
    "province",
    "district",
    "status",
    "income",
    "income_band",
)
_MEASURES = (
    *_DEMOGRAPHICS,
    "channel",
    "agency_code",
    "segment_code",
    *FACT_AMOUNTS,
    *FLAGS,
)


def get_latest_month_rows(fact: DataFrame) -> DataFrame:
    """Return all rows of a stored fact table for each customer's latest month as a person.

    Uses a join to avoid skew: a window would shuffle all of the largest customer's rows into one
    task, whereas this join distributes a large customer-month across tasks by policy terms.
    """
    return semi_join_by_keys(
        fact_join_side(fact), materialize(_latest_months(fact))
    ).select(*FACT_COLUMNS)


def latest_profiles(star: Star) -> DataFrame:
    """Return each person's distinct latest-month profiles, with dimension labels."""
    profiles = _decode_attributes(_aggregate_by_latest_profile(star.fact), star)
    return profiles.select(
        CUSTOMER, *_DEMOGRAPHICS, "agency_code", "segment_code", *FLAGS
    )


def latest_totals(fact: DataFrame, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Return each person's latest month with its premium, sum insured and commission in soles."""
    totals = [
        F.round(total_in_soles(name, usd_rate), 2).alias(name) for name in FACT_AMOUNTS
    ]
    return _aggregate_latest_month(fact, totals)


def preferred_channels(star: Star) -> DataFrame:
    """Return each person's latest-month preferred channel, omitting them if its code is unknown."""
    preferred_code = F.min(_channel_order())["channel_code"].alias("channel_code")
    customer_channels = _aggregate_latest_month(star.fact, [preferred_code])
    return star.decode(customer_channels, CHANNEL).select(
        CUSTOMER, "channel_code", "channel"
    )


def measures(star: Star, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Return the mart's profile, totals and preferred channel columns, without segmentation.

    Policies are pre-aggregated per profile. A window then aggregates across each customer's few
    conflicting profiles, so the fact table is scanned only once.
    """
    customer_window = Window.partitionBy(CUSTOMER)
    totals = (total_in_soles(name, usd_rate).alias(name) for name in FACT_AMOUNTS)
    profile_measures = (
        _aggregate_by_latest_profile(
            star.fact, [_channel_order().alias("choice")], totals
        )
        .groupBy(CUSTOMER, *_ATTRIBUTE_COLUMNS)
        .agg(
            F.min("choice").alias("choice"),
            *(F.sum(name).alias(name) for name in FACT_AMOUNTS)
        )
        .withColumn(
            "channel_code", F.min("choice").over(customer_window)["channel_code"]
        )
        .withColumns(
            {
                name: F.round(F.sum(name).over(customer_window), 2)
                for name in FACT_AMOUNTS
            }
        )
    )
    return star.decode(_decode_attributes(profile_measures, star), CHANNEL).select(
        CUSTOMER, *_MEASURES
    )


def customer_mart(
    star: Star, scored: DataFrame, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Build the mart with one row per scored person and distinct latest profile.

    ``scored`` is the output of ``segments`` for ``star.fact``. Its ``last_month`` prefilters the
    fact table so that few wide rows from other months are shuffled. The prefilter is approximate;
    ``measures`` applies the exact filter.
    """
    latest_keys = scored.select(CUSTOMER, col("last_month").alias(MONTH))
    prefiltered_star = Star(prefilter_by_keys(star.fact, latest_keys), star.members)
    segmentation = scored.select(CUSTOMER, *METRICS, "rfm_segment")
    return segmentation.join(measures(prefiltered_star, usd_rate), CUSTOMER)


def _latest_months(fact: DataFrame) -> DataFrame:
    return filter_persons(fact).groupBy(CUSTOMER).agg(F.max(MONTH).alias(MONTH))


def _aggregate_by_latest_profile(
    fact: DataFrame,
    extra_keys: Iterable[Column] = (),
    aggregates: Iterable[Column] = (),
) -> DataFrame:
    """Group the rows ``get_latest_month_rows`` selects by customer, attributes and extra keys.

    All months are aggregated first, so a group account's rows are combined map-side before any
    shuffle. The latest month is then selected from the few remaining rows per customer.
    """
    grouped = fact.groupBy(*SNAPSHOT_KEY, *_ATTRIBUTE_COLUMNS, *extra_keys).agg(
        count("*"), *aggregates
    )
    last_month = F.max(when(is_person(), col(MONTH))).over(Window.partitionBy(CUSTOMER))
    return grouped.withColumn("last_month", last_month).filter(
        col(MONTH) == col("last_month")
    )


def _aggregate_latest_month(fact: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Aggregate the rows ``get_latest_month_rows`` selects, in one pass and without a join."""
    monthly = fact.groupBy(*SNAPSHOT_KEY).agg(
        bool_or(is_person()).alias("as_person"), *aggregates
    )
    return last_per_key(
        monthly.filter("as_person").drop("as_person"), [CUSTOMER], [MONTH]
    )


def _decode_attributes(attributes: DataFrame, star: Star) -> DataFrame:
    decoded = star.decode(attributes, DISTRICT, STATUS, AGE_BAND, INCOME_BAND)
    return decoded.withColumn("generation", generation(col("age")))


def _channel_order() -> Column:
    """Return a sort key: rows in soles first, then ``channel_code`` ascending with nulls last."""
    is_foreign_currency = ~col("currency").eqNullSafe(NATIONAL_CURRENCY)
    return struct(is_foreign_currency, isnull("channel_code"), "channel_code")
