"""Worked examples of RFM segmentation on synthetic customers."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import explode, greatest, lit, sequence, spark_partition_id

from policymart.functions.months import Period
from policymart.operators import joins
from policymart.operators.sizing import TASK_SIZE_SETTING
from policymart.plans.quality.audits import signup_recency_audit
from policymart.plans.rfm import mart, metrics, scoring
from policymart.plans.warehouse.fact import fact_rows
from policymart.plans.warehouse.star import Star
from policymart.schemas import CUSTOMER_FEED, FLAG_FEED, MONTH, POLICY_FEED
from policymart.sources.scratch import materialize
from tests.plans import NO_AUTOMATIC_BROADCAST, fixed_partitions_conf, settings
from tests.rows import count_row_occurrences, history


def build_fact_df(spark, *rows):
    """Build a fact DataFrame from policy rows, generating matching customer and flag rows."""
    customers_df, policies_df, flags_df = (
        history(spark, feed, *rows) for feed in (CUSTOMER_FEED, POLICY_FEED, FLAG_FEED)
    )
    return fact_rows(customers_df.distinct(), policies_df, flags_df.distinct())


def test_currency_without_exchange_rate_counts_in_frequency_but_not_monetary(spark):
    fact_df = build_fact_df(
        spark, *({"currency": currency} for currency in ("USD", "PEN", "EUR"))
    )
    assert count_row_occurrences(
        metrics.base_metrics(fact_df), "frequency", "monetary"
    ) == {(3, Decimal("239.50")): 1}
    assert count_row_occurrences(mart.latest_totals(fact_df), "total_premium") == {
        (479,): 1
    }


def test_as_of_date_and_exchange_rate_are_configurable(spark):
    fact_df = build_fact_df(spark, {"currency": "USD", "signup_date": "10/1/2012"})
    result_df = metrics.base_metrics(
        fact_df, as_of=date(2012, 1, 1), usd_rate=Decimal("2.80125")
    )
    assert count_row_occurrences(result_df, "recency", "monetary") == {
        (-9, Decimal("280.13")): 1
    }


def test_signup_dates_compare_as_dates_not_strings(spark):
    fact_df = build_fact_df(
        spark, {"signup_date": "31/01/2009"}, {"signup_date": "01/12/2010"}
    )
    assert count_row_occurrences(signup_recency_audit(fact_df)) == {
        ("1", 700, 31, 2, True): 1
    }


def test_latest_month_ignores_company_only_months(spark):
    company = {"customer_id": "2", "sex": "X"}
    fact_df = build_fact_df(
        spark, {MONTH: "201010"}, {MONTH: "201010", "sex": "X"}, {"sex": "X"}, company
    )
    latest_counts = count_row_occurrences(
        mart.get_latest_month_rows(fact_df), "customer_id", MONTH, "sex"
    )
    assert set(latest_counts) == {("1", "201010", "F"), ("1", "201010", "X")}


@pytest.mark.parametrize(
    "policies, expected",
    [
        ([("USD", "01"), ("PEN", "03"), ("PEN", "02")], {("DIGITAL",): 1}),
        ([(None, "02"), ("USD", "03"), ("EUR", None)], {("DIGITAL",): 1}),
        ([("PEN", None), ("USD", "01")], {}),
        ([("PEN", "00"), ("PEN", "01")], {}),
    ],
)
def test_preferred_channel_prioritizes_pen_currency(
    spark, empty_dir, policies, expected
):
    fact_df = build_fact_df(
        spark,
        *({"currency": currency, "channel_code": code} for currency, code in policies),
    )
    channels_df = mart.preferred_channels(
        Star(fact_df, Star.from_inputs(spark, empty_dir).members)
    )
    assert count_row_occurrences(channels_df, "channel") == expected


def test_segments_break_ties_by_customer_id_and_apply_scorecard(spark):
    fact_df = build_fact_df(spark, *({"customer_id": str(n)} for n in range(7)))
    scorecard = scoring.ScoreCard(weights=(1, 0, 0), medium_from=2, high_from=5)
    scored_rows = (
        scoring.segments(fact_df, card=scorecard).orderBy("customer_id").collect()
    )
    assert [row.score for row in scored_rows] == [1, 1, 2, 2, 3, 4, 5]
    assert "".join(row.rfm_segment[0] for row in scored_rows) == "1122223"


def test_backfilled_month_matches_point_in_time_run(spark, awkward_dir):
    fact_df = Star.from_inputs(spark, awkward_dir).fact
    backfill_df = scoring.monthly_segments(fact_df, Period("201005", "201008"))
    expected_df = scoring.segments(
        fact_df.filter(f"{MONTH} <= '201006'"), as_of=date(2010, 7, 1)
    )
    columns = scoring.SCORED_COLUMNS
    assert count_row_occurrences(
        backfill_df.filter("as_of_month = '201006'"), *columns
    ) == count_row_occurrences(expected_df, *columns)


def test_update_metrics_replaces_previous_update_and_ignores_finalized_months(
    spark, warehouse
):
    metrics.save_state(
        warehouse, build_fact_df(spark, {MONTH: "201010"}, {"premium": "999"})
    )
    for premium, expected_mean in (("50", 75), ("300", 200)):
        metrics.update_metrics(
            warehouse, build_fact_df(spark, {"premium": premium}, {MONTH: "201009"})
        )
        updated_counts = count_row_occurrences(
            warehouse.read(metrics.METRICS_TABLE), "frequency", "monetary", "new_rows"
        )
        assert updated_counts == {(2, expected_mean, 1): 1}


def test_latest_month_rows_spread_skewed_key_across_partitions(spark):
    row_index = explode(sequence(lit(0), lit(3999)))
    exploded_df = build_fact_df(spark, {}).withColumn("product_code", row_index)
    fact_df = materialize(
        exploded_df.withColumn("customer_id", greatest("product_code", lit(1999)))
    )
    shuffle_conf = (
        fixed_partitions_conf(16) | NO_AUTOMATIC_BROADCAST | {TASK_SIZE_SETTING: "16k"}
    )
    with settings(spark, shuffle_conf), patch.object(joins, "BROADCAST_BYTES", 0):
        partition_sizes = count_row_occurrences(
            mart.get_latest_month_rows(fact_df).select(
                spark_partition_id().alias("task")
            )
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 1000


def test_scoring_rejects_aggregates_without_signup_date(spark, empty_dir):
    with pytest.raises(AnalysisException, match="signup_date"):
        scoring.segments(Star.undated_sums(spark, empty_dir).fact)
