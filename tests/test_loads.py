"""Tests that loads are idempotent and restartable. The feed rows are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from policymart.operators.constraints import ConstraintError
from policymart.operators.sizing import TASK_SIZE_SETTING
from policymart.plans.history import corrections
from policymart.plans.history.screening import quarantine_table
from policymart.plans.quality import checks
from policymart.plans.rfm import restatement
from policymart.plans.warehouse import dimensions, fact, masters
from policymart.plans.warehouse.star import Star
from policymart.schemas import (
    CUSTOMER_FEED,
    FACT_COLUMNS,
    FACT_TABLE,
    FEEDS,
    MONTH,
    POLICY_FEED,
)
from policymart.sources.tables import ParquetFolder, literal_table, read_histories
from policymart.sources.warehouse import HISTORY_LAYOUT
from tests.awkward_tables import write_tables
from tests.plans import NO_AUTOMATIC_BROADCAST, get_physical_plan, settings
from tests.rows import count_row_occurrences, create_feed_df, list_data_files, history

OCTOBER = {MONTH: "201010"}
DECEMBER = {MONTH: "201012"}


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with history and fact rows for one customer, October to December."""
    for feed in FEEDS:
        history_df = history(spark, feed, OCTOBER, {}, DECEMBER)
        warehouse.create_if_absent(feed.history, history_df, HISTORY_LAYOUT)
    fact.write_fact(warehouse, fact.fact_rows(*read_histories(warehouse)))
    return warehouse


def test_incremental_fact_refresh_does_not_rewrite_earlier_months(
    spark, loaded, tmp_path
):
    october_files = list_data_files(tmp_path / "warehouse/fact/snapshot_month=201010")
    fact.refresh_fact_months(
        loaded, [history(spark, feed, {"premium": "7"}) for feed in FEEDS]
    )
    premiums = count_row_occurrences(loaded.read(FACT_TABLE), MONTH, "total_premium")
    assert premiums == {("201010", 100): 1, ("201011", 7): 1}
    assert (
        october_files
        and list_data_files(tmp_path / "warehouse/fact/snapshot_month=201010")
        == october_files
    )


def test_lookup_prunes_files_by_bucket_and_month(spark, warehouse, tmp_path):
    rows = [
        {"customer_id": str(n), **month}
        for n in range(200)
        for month in (OCTOBER, DECEMBER)
    ]
    with settings(spark, {TASK_SIZE_SETTING: "1k"}):
        fact.write_fact(
            warehouse, fact.fact_rows(*(history(spark, feed, *rows) for feed in FEEDS))
        )
    files = list_data_files(tmp_path / "warehouse/fact")
    matching_files = {
        file
        for file in files
        if "7" in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    }
    assert len(matching_files) == 2 and len(files) > 20

    def run_lookup(*keys, schema="customer_id string, snapshot_month string"):
        matched_df = fact.lookup_fact_rows(
            warehouse, literal_table(spark, keys, schema)
        )
        return count_row_occurrences(matched_df, "customer_id", MONTH)

    # Corrupt the files that should be pruned, so that reading any of them fails.
    for file in files - matching_files:
        file.write_text("not Parquet")
    assert set(run_lookup(["7"], schema="customer_id string")) == {
        ("7", "201010"),
        ("7", "201012"),
    }
    max(matching_files).write_text("not Parquet")
    lookup_keys = [
        ("7", month) for month in ("201010", "201010", None, *map(str, range(2000)))
    ]
    assert run_lookup(*lookup_keys) == {("7", "201010"): 1}


def test_merge_imputation_is_idempotent_when_most_frequent_district_changes(
    spark, loaded
):
    relocated_rows = [
        {**OCTOBER, "customer_id": id_, "geo_code": "0202001"} for id_ in "12"
    ]
    redelivered_row = {
        "age": "41",
        "arrived_at": datetime(2010, 12, 2, tzinfo=UTC),
        "geo_code": "",
    }
    corrections_df = create_feed_df(
        spark, CUSTOMER_FEED, *relocated_rows, redelivered_row, {"age": "99"}
    )
    for _ in range(2):
        corrections.merge_corrections(loaded, corrections_df)
        assert count_row_occurrences(
            loaded.read(CUSTOMER_FEED.history), "customer_id", MONTH, "age", "geo_code"
        ) == {
            ("1", "201010", "40", "0202001"): 1,
            ("2", "201010", "40", "0202001"): 1,
            ("1", "201011", "41", "0101001"): 1,
            ("1", "201012", "40", "0101001"): 1,
        }
        merge_statuses = count_row_occurrences(
            corrections.history_with_merge_status(loaded), "customer_id", "origin"
        )
        assert merge_statuses == {
            ("1", "updated"): 2,
            ("2", "inserted"): 1,
            ("1", "kept"): 1,
        }


def test_restatement_reports_changes_when_retried_after_failure(
    spark, loaded, tmp_path, monkeypatch
):
    november_files = list_data_files(tmp_path / "warehouse/fact/snapshot_month=201011")
    late_rows = [
        OCTOBER | {"premium": "1", "currency": "usd"},
        OCTOBER | {"premium": "2"},
    ]
    deliveries = {
        POLICY_FEED: create_feed_df(spark, POLICY_FEED, *late_rows, {"premium": "555"})
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(restatement, "_changes", lambda _: 1 / 0)
        restatement.restate(loaded, deliveries)
    restatement.restate(loaded, deliveries)
    changes_df = loaded.read(restatement.RESTATED_TABLE)
    assert count_row_occurrences(
        changes_df, "old_rows", "new_rows", "premium_change"
    ) == {(3, 4, Decimal("-94.21")): 1}
    assert (
        november_files
        and list_data_files(tmp_path / "warehouse/fact/snapshot_month=201011")
        == november_files
    )


def test_master_update_removes_only_unreferenced_members(
    spark, loaded, awkward, tmp_path
):
    dimensions.create_dimensions(loaded, awkward, dimensions.MASTER_DIMENSIONS)
    updated_masters = {"agency_master": [("0002", ""), ("0003", "NORTE"), ("7", "")]}
    invalid_dir = write_tables(
        tmp_path, updated_masters | {"product_master": [(None, "SIN CÓDIGO")]}
    )
    files_before = list_data_files(tmp_path / "warehouse")
    with pytest.raises(ConstraintError):
        masters.update_master_dimensions(loaded, ParquetFolder(spark, invalid_dir))
    assert list_data_files(tmp_path / "warehouse") == files_before

    valid_source = ParquetFolder(spark, write_tables(tmp_path, updated_masters))
    agency_changes_df = masters.update_master_dimensions(loaded, valid_source).filter(
        "dimension_name = 'agency'"
    )
    assert set(
        count_row_occurrences(agency_changes_df, "code", "change_kind", "fact_rows")
    ) == {
        ("0001", "retained", 3),
        ("0002", "updated", 0),
        ("0003", "unchanged", 0),
        ("0007", "removed", 0),
        ("7", "added", 0),
    }
    assert loaded.read(dimensions.AGENCY.table).count() == 4


def test_inferred_members_are_added_once_and_leave_no_orphans(
    spark, warehouse, awkward
):
    dimensions.create_dimensions(warehouse, awkward)
    initial_members = count_row_occurrences(warehouse.read(dimensions.DISTRICT.table))
    for _ in range(2):
        dimensions.add_missing_members(warehouse, awkward, awkward)
    districts_df = warehouse.read(dimensions.DISTRICT.table)
    assert initial_members < count_row_occurrences(districts_df) and set(
        count_row_occurrences(districts_df, "geo_code").values()
    ) == {1}

    report_df = checks.orphan_report(
        Star.stored(warehouse, fact.fact_rows(*read_histories(awkward)))
    )
    orphan_counts = dict(report_df.select("column_name", "orphan_rows").collect())
    assert [
        orphan_counts[dimension.key] for dimension in dimensions.MASTER_DIMENSIONS
    ] == [0, 0, 0, 0]


def test_existing_dimension_changes_only_on_refresh(
    spark, warehouse, awkward, tmp_path
):
    updated_masters = {"agency_master": [("0001", "RENAMED"), ("0500", "NEW")]}
    updated_source = ParquetFolder(spark, write_tables(tmp_path, updated_masters))
    agency_dims = [dimensions.AGENCY]

    def read_agency_names():
        return {
            row[0]: row[1] for row in warehouse.read(dimensions.AGENCY.table).collect()
        }

    dimensions.create_dimensions(warehouse, awkward, agency_dims)
    names_before = read_agency_names()
    dimensions.create_dimensions(warehouse, updated_source, agency_dims)
    assert read_agency_names() == names_before
    dimensions.refresh_dimensions(warehouse, updated_source, agency_dims)
    assert read_agency_names() == names_before | dict(updated_masters["agency_master"])


def test_master_with_duplicate_key_is_not_written(spark, warehouse, tmp_path):
    masters_dir = write_tables(
        tmp_path, {"agency_master": [("0001", "UNO"), ("0001", "OTRO")]}
    )
    with pytest.raises(ConstraintError):
        dimensions.create_dimensions(
            warehouse, ParquetFolder(spark, masters_dir), [dimensions.AGENCY]
        )
    assert warehouse.tables() == []


def test_published_and_quarantined_rows_reconcile_with_fact(
    spark, warehouse, awkward_dir
):
    star = Star.from_inputs(spark, awkward_dir)
    checks.publish_checked(warehouse, star)
    published_df = warehouse.read(FACT_TABLE)
    quarantined_df = warehouse.read(checks.FACT_QUARANTINE_TABLE)
    assert count_row_occurrences(published_df) + count_row_occurrences(
        quarantined_df, *FACT_COLUMNS
    ) == count_row_occurrences(star.fact)
    assert count_row_occurrences(checks.column_report(published_df), "passed") == {
        (True,): len(FACT_COLUMNS)
    }
    assert count_row_occurrences(
        checks.orphan_report(Star(published_df, star.members)), "orphan_rows"
    ) == {(0,): 10}


def test_salting_skewed_group_account_preserves_fact_rows(spark, awkward):
    expected = count_row_occurrences(fact.fact_rows(*read_histories(awkward)))
    with settings(spark, NO_AUTOMATIC_BROADCAST | {TASK_SIZE_SETTING: "1k"}):
        salted_df = fact.fact_rows(*read_histories(awkward))
        assert (
            "_slice" in get_physical_plan(salted_df)
            and count_row_occurrences(salted_df) == expected
        )
        november_plan = get_physical_plan(salted_df.filter(f"{MONTH} = '201011'"))
        assert november_plan.count("EqualTo(snapshot_month,201011)") == len(FEEDS)


def test_policy_totals_stay_exact_beyond_input_precision(spark):
    max_premium = "9999999999999999.99"
    totals_df = fact.policy_totals(
        history(spark, POLICY_FEED, *[{"premium": max_premium}] * 11)
    )
    assert count_row_occurrences(totals_df, "total_premium") == {
        (Decimal(max_premium) * 11,): 1
    }
