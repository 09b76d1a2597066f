"""Tests for the shuffle cost and task size of loads. All rows are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id
from policymart.operators import sizing
from policymart.plans.reports import dashboard, sales, trends
from policymart.plans.reports.queries import publish_dashboard_tables
from policymart.plans.rfm import mart, metrics, scoring
from policymart.plans.warehouse import fact
from policymart.plans.warehouse.star import Star
from policymart.schemas import (
    CUSTOMER,
    FACT_COLUMNS,
    FACT_TABLE,
    FEEDS,
    MONTH,
    POLICY_FEED,
)
from policymart.sources.database import BUCKET, Database, TableLayout
from policymart.sources.scratch import materialize
from policymart.sources.tables import DataFrameSource, read_histories
from tests.plans import NO_AUTOMATIC_BROADCAST, get_physical_plan, settings
from tests.rows import count_row_occurrences, list_data_files, history


@pytest.fixture
def fact_shuffles(spark, monkeypatch):
    """Record the shuffle count of each fact write whose plan contains a join."""
    shuffle_counts = []
    original_insert = DataFrameWriter.insertInto

    def insert_spy(writer, *args):
        if set(FACT_COLUMNS) <= set(writer._df.columns) and "Join" in (
            plan := get_physical_plan(writer._df)
        ):
            # Deduplicate: a pruning subquery prints a join side's Exchange again with a new plan ID.
            shuffle_counts.append(
                len(set(re.findall(r"\bExchange (.*)\[plan_id", plan)))
            )
        original_insert(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_spy)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        yield shuffle_counts


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Set the target task size to 64 rows."""
    monkeypatch.setattr(sizing, "MIN_TASK_ROWS", 1, raising=False)
    with settings(spark, NO_AUTOMATIC_BROADCAST | {sizing.TASK_SIZE_SETTING: "8k"}):
        yield


@pytest.fixture(scope="module")
def portfolio(spark):
    """Build histories for 100 customers over three months, with duplicates and one hot key."""
    rows = [
        {CUSTOMER: str(n), MONTH: month}
        for n in range(100)
        for month in ("", "201010", "201011")
    ]
    rows += [{CUSTOMER: None}, {MONTH: None}, {}]
    group_account_rows = [
        {"start_date": f"{n % 300}{' ' * (n // 300)}"} for n in range(600)
    ]
    tables = {
        feed.history: history(
            spark, feed, *rows, *group_account_rows * (feed == POLICY_FEED)
        )
        for feed in FEEDS
    }
    return DataFrameSource(
        spark, {name: materialize(df) for name, df in tables.items()}
    )


def test_partitioned_fact_rebuild_matches_plain_join(warehouse, portfolio, small_tasks):
    fact.rebuild_fact(warehouse, read_histories(portfolio))
    assert count_row_occurrences(warehouse.read(FACT_TABLE)) == count_row_occurrences(
        fact.fact_rows(*read_histories(portfolio))
    )
    stored_df = Database(warehouse.spark, warehouse.name).read(FACT_TABLE)
    layout = TableLayout([MONTH], [CUSTOMER], warehouse.bucket_count(FACT_TABLE))
    assert stored_df.filter(col(BUCKET) != layout.bucket()).isEmpty()
    group_account_df = stored_df.filter(f"{CUSTOMER} = '1' AND {MONTH} = '201011'")
    assert group_account_df.select(input_file_name()).distinct().count() > 1


def test_small_fact_table_has_one_sorted_file_per_partition(
    warehouse, portfolio, tmp_path
):
    fact.rebuild_fact(warehouse, read_histories(portfolio))
    files = list_data_files(tmp_path / "warehouse/fact")
    assert len(files) == len({file.parent for file in files}) == 3 * 4
    for file in files:
        customer_ids = pq.ParquetFile(file).read()[CUSTOMER].to_pylist()
        assert customer_ids == sorted(customer_ids)


def test_policy_totals_repartitions_before_aggregating(spark, small_tasks):
    lines_df = history(spark, POLICY_FEED, {}).drop(CUSTOMER)
    customers_df = spark.range(2000).select(
        F.hex(F.hash("id")).substr(-8, 8).alias(CUSTOMER)
    )
    totals_df = fact.policy_totals(
        materialize(customers_df.crossJoin(lines_df).coalesce(1))
    )
    assert "Aggregate" not in get_physical_plan(totals_df).partition("Exchange")[2]
    partition_sizes = count_row_occurrences(
        totals_df.select(spark_partition_id().alias("task"))
    ).values()
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 2 * 64


def test_mart_filters_out_earlier_months_before_aggregating(
    portfolio, awkward, monkeypatch
):
    star = Star.with_masters(
        fact.fact_rows(*read_histories(portfolio)), awkward
    ).materialized()
    captured_stars = []
    original_measures = mart.measures
    monkeypatch.setattr(
        mart,
        "measures",
        lambda source, rate: captured_stars.append(source)
        or original_measures(source, rate),
    )
    mart_df = mart.customer_mart(star, scoring.segments(star.fact))
    expected_df = original_measures(star)
    assert (
        count_row_occurrences(mart_df, *expected_df.columns)
        == count_row_occurrences(expected_df)
        and mart_df.count() == 100
    )
    assert set(count_row_occurrences(captured_stars[0].fact, MONTH)) == {("201011",)}


def test_dashboard_fact_build_shuffles_each_history_once(
    spark, awkward_dir, fact_shuffles
):
    publish_dashboard_tables(spark, awkward_dir)
    assert fact_shuffles == [len(FEEDS)]


def test_product_totals_shuffle_amounts_separately_from_customer_ids(spark):
    rows = [{}, {CUSTOMER: "2"}, {CUSTOMER: "3", "currency": None, "premium": None}]
    fact_df = materialize(
        fact.fact_rows(*(history(spark, feed, *rows) for feed in FEEDS))
    )
    totals_df = fact.product_control_totals(fact_df)
    assert not re.search(
        r"ReadSchema: .*customer_id.*total_premium", get_physical_plan(totals_df)
    )
    actual = count_row_occurrences(
        totals_df, "currency", "fact_rows", "customers", "total_premium"
    )
    assert actual == {("PEN", 2, 2, 200): 1, (None, 1, 1, 0): 1}


def test_customer_metrics_count_all_rows_but_compute_rfm_only_for_individuals(spark):
    rows = [
        {},
        {MONTH: "201001", "currency": "USD", "signup_date": "2/3/2010"},
        {MONTH: "201002", "currency": "EUR", "signup_date": "never"},
        {MONTH: "201003", "premium": None},
        {MONTH: "201004", "sex": None, "signup_date": "1/12/2010"},
        {CUSTOMER: "2", "sex": "X"},
        {CUSTOMER: "3", "premium": None},
    ]
    fact_df = materialize(
        fact.fact_rows(*(history(spark, feed, *rows) for feed in FEEDS))
    )
    metrics_df = metrics.customer_metrics(fact_df)
    expected_df = metrics.base_metrics(fact_df)
    assert count_row_occurrences(
        metrics_df.dropna(subset="frequency"), *expected_df.columns
    ) == count_row_occurrences(expected_df)
    totals = count_row_occurrences(metrics_df, CUSTOMER, "fact_rows", "fact_premium")
    assert totals == {("1", 5, 579): 1, ("2", 1, 100): 1, ("3", 1, 0): 1}


def test_dashboard_aggregates_fact_with_small_input_splits(
    spark, awkward_dir, monkeypatch
):
    def raise_with_split_size(*_args, **_kwargs):
        raise LookupError(spark.conf.get(sizing.SPLIT_SIZE_SETTING))

    monkeypatch.setattr(dashboard, "segments", raise_with_split_size)
    with settings(spark, {sizing.SPLIT_SIZE_SETTING: str(2**30)}):
        with pytest.raises(LookupError) as exc_info:
            publish_dashboard_tables(spark, awkward_dir)
        assert spark.conf.get(sizing.SPLIT_SIZE_SETTING) == str(2**30)
    assert int(exc_info.value.args[0]) < sizing.bytes_per_task(spark)


def test_reports_shuffle_amounts_separately_from_customer_ids(
    spark, awkward, monkeypatch
):
    rows = [{}, {"start_date": ""}, {CUSTOMER: "2", "premium": None}]
    fact_df = materialize(
        fact.fact_rows(*(history(spark, feed, *rows) for feed in FEEDS))
    )
    star = Star.with_masters(fact_df, awkward)
    captured_dfs = []
    original_aggregate = sales.members_beside_sums
    for module in (sales, trends):
        monkeypatch.setattr(
            module,
            "members_beside_sums",
            lambda *args: captured_dfs.append(original_aggregate(*args))
            or captured_dfs[-1],
        )
    for report_df in (
        sales.top_agencies(star),
        sales.geo_premium(star),
        trends.monthly_growth(fact_df),
    ):
        assert set(
            count_row_occurrences(
                report_df.filter("customers > 0"), "premium", "customers"
            )
        ) == {(800, 2)}
    expected = {(None, 800): 1, ("1", None): 1, ("2", None): 1}
    assert [count_row_occurrences(df, CUSTOMER, "premium") for df in captured_dfs] == [
        expected
    ] * 3


def test_fact_join_assigns_each_full_partition_its_own_task(spark, small_tasks):
    rows = [
        {CUSTOMER: str(n), MONTH: f"2010{month:02}"}
        for n in range(12)
        for month in range(1, 41)
    ]
    histories = [materialize(history(spark, feed, *rows)) for feed in FEEDS]
    joined_df = fact.fact_rows(*histories, TableLayout([MONTH], [CUSTOMER]))
    assert set(
        count_row_occurrences(
            joined_df.select(spark_partition_id().alias("task"))
        ).values()
    ) == {12}
