"""Tests for physical plan properties that results on small tables would not reveal."""

import re

import pytest

from policymart.catalogue import discover_queries
from tests.plans import NO_AUTOMATIC_BROADCAST, get_physical_plan, settings

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, small_dir):
    """Yield a function that plans a query with auto-broadcast disabled, as for large tables."""
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        yield lambda name: get_physical_plan(QUERIES[name](spark, small_dir))


def find_table_scan(plan_text, table):
    return next(line for line in plan_text.splitlines() if f"{table}.parquet" in line)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("clean_policies", 0),
        ("customer_snapshot", 0),
        ("rfm_segments", 0),
        ("policy_totals", 1),
        ("audit_snapshot_join", 1),
        ("customer_coverage_spells", 1),
        ("customer_attribute_versions", 2),
        ("rfm_base_metrics", 5),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan(name))) == shuffles


def test_label_decoding_does_not_reshuffle_fact_table(plan):
    plan_text = plan("decode_fact_labels")
    assert not re.search(r"hashpartitioning\((?!customer_id)", plan_text)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("rfm_base_metrics")
    assert "In(sex, [F,M])" in find_table_scan(plan_text, "customer_history")
    assert "income" not in find_table_scan(plan_text, "customer_history")
    assert "sum_insured" not in find_table_scan(plan_text, "policy_history")
    assert "flag_vip" not in find_table_scan(plan_text, "flag_history")


@pytest.mark.parametrize("name", ["customer_profile", "customer_measures"])
def test_latest_month_selection_scans_policy_history_once(plan, name):
    assert plan(name).count("policy_history.parquet") == 1


def test_month_filter_is_pushed_down_to_all_history_tables(plan):
    plan_text = plan("report_monthly_growth")
    for table in ("customer_history", "policy_history", "flag_history"):
        assert "In(snapshot_month" in find_table_scan(plan_text, table)


@pytest.mark.parametrize(
    "name",
    [
        "latest_snapshot_rows",
        "customer_measures",
        "policy_renewal_rates",
        "find_premium_outliers",
    ],
)
def test_plan_avoids_single_partition_nested_loop_joins_and_python_udfs(plan, name):
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan(name))


def test_global_ranking_shuffles_only_range_totals_to_single_partition(plan):
    plan_text = plan("premium_concentration")
    (exchange_child,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text)
    assert re.search(r"HashAggregate\(keys=\[_range#\d+\]", exchange_child)
    assert not re.search("NestedLoop|Cartesian|Python", plan_text)
