"""Tests for incremental jobs across restarts and batch replays, using synthetic feed rows."""

import os
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from policymart.concurrency import run_concurrently
from policymart.plans.history.cleansing import (
    clean_customers,
    clean_flags,
    clean_policies,
)
from policymart.schemas import CUSTOMER_FEED, FEEDS, FLAG_FEED, MONTH, POLICY_FEED
from policymart.sources.warehouse import HISTORY_LAYOUT
from policymart.streaming import customers, ingest, matching, runs, totals
from tests.plans import settings
from tests.rows import (
    count_row_occurrences,
    create_feed_df,
    list_data_files,
    history,
    write_feed_file,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a feed's inbox and returns a stream reading it."""

    def append_to_inbox(feed, *rows):
        inbox_dir = runs.inbox_folder(str(tmp_path), feed)
        create_feed_df(spark, feed, *rows).coalesce(1).write.parquet(
            inbox_dir, mode="append"
        )
        return runs.stream_feed(spark, str(tmp_path), feed)

    return append_to_inbox


def run_and_crash_after(monkeypatch, module, step_name, run_job):
    """Run a job and fail it after one batch is written but before the checkpoint is committed."""
    original_step = getattr(module, step_name)

    def write_then_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(module, step_name, write_then_fail)
        run_job()


def test_ingest_loads_files_exactly_once_and_preserves_earlier_files_in_month(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_job():
        ingest.ingest_new_files(
            warehouse, str(tmp_path / "feeds"), str(tmp_path / "progress")
        )

    for feed in FEEDS:
        provisional_df = history(spark, feed, {}, {MONTH: "201012"})
        warehouse.create_if_absent(feed.history, provisional_df, HISTORY_LAYOUT)
    write_feed_file(
        tmp_path / "feeds", POLICY_FEED, "_1", {"premium": "1"}, {MONTH: "201010"}
    )
    write_feed_file(tmp_path / "feeds/old", POLICY_FEED, "_1", {"premium": "555"})
    run_job()
    write_feed_file(
        tmp_path / "feeds", POLICY_FEED, "_2", {"premium": "2"}, {"premium": "?"}
    )
    run_and_crash_after(monkeypatch, ingest, "_load_batch", run_job)
    run_job()

    stored_counts = count_row_occurrences(
        warehouse.read(POLICY_FEED.history), MONTH, "premium"
    )
    assert stored_counts == {("201011", 1): 1, ("201011", 2): 1, ("201012", 100): 1}
    quarantine_counts = count_row_occurrences(
        warehouse.read(ingest.ingest_quarantine_table(POLICY_FEED)), "reason"
    )
    assert quarantine_counts == {("before_cut",): 1, ("bad_amount",): 1}

    warehouse_files = list_data_files(tmp_path / "warehouse")
    run_job()
    assert list_data_files(tmp_path / "warehouse") == warehouse_files


def test_late_arriving_row_does_not_overwrite_newer_month(
    arrive, warehouse, tmp_path, monkeypatch
):
    def run_job():
        customers.upsert_current_customers(
            stream, None, warehouse, str(tmp_path / "progress")
        )

    stream = arrive(CUSTOMER_FEED, {MONTH: "201012", "age": "41"})
    run_job()
    arrive(CUSTOMER_FEED, {"age": "40", "arrived_at": datetime(2011, 2, 1, tzinfo=UTC)})
    run_and_crash_after(monkeypatch, customers, "merge_current_customers", run_job)
    run_job()
    current_df = customers.current_customers(warehouse)
    assert count_row_occurrences(current_df, MONTH, "age", "rows_seen") == {
        ("201012", "41", 2): 1
    }


def test_deduplication_drops_redelivered_lines_and_keeps_corrections(
    arrive, warehouse, tmp_path, monkeypatch
):
    def run_job():
        customers.deduplicate_lines(stream, warehouse, str(tmp_path / "progress"))

    stream = arrive(CUSTOMER_FEED, {"age": None}, {"age": None}, {MONTH: None})
    run_job()
    late_arrival = {"arrived_at": datetime(2030, 1, 1, tzinfo=UTC)}
    arrive(
        CUSTOMER_FEED,
        {"age": None} | late_arrival,
        {MONTH: None} | late_arrival,
        {"age": ""},
    )
    run_and_crash_after(monkeypatch, customers, "append_new_lines", run_job)
    run_job()
    line_counts = count_row_occurrences(
        warehouse.read(customers.DISTINCT_LINES_TABLE), MONTH, "age"
    )
    assert line_counts == {("201011", None): 1, (None, "40"): 1, ("201011", ""): 1}


def test_stream_join_emits_each_match_once_regardless_of_arrival_order(
    arrive, warehouse, tmp_path, monkeypatch
):
    def run_job():
        matching.join_feed_streams(streams, warehouse, str(tmp_path / "progress"))
        return count_row_occurrences(
            warehouse.read(matching.MATCHED_TABLE), "premium", "sex"
        )

    streams = {
        POLICY_FEED: clean_policies(arrive(POLICY_FEED, {"premium": "1"})),
        CUSTOMER_FEED: clean_customers(arrive(CUSTOMER_FEED, {}), None),
        FLAG_FEED: clean_flags(arrive(FLAG_FEED)),
    }
    assert run_job() == {}
    arrive(FLAG_FEED, {})
    assert run_job() == {(1, "F"): 1}
    arrive(POLICY_FEED, {"premium": "2"})
    arrive(CUSTOMER_FEED, {"sex": "m"})
    run_and_crash_after(monkeypatch, matching, "match_batch", run_job)
    assert run_job() == {(1, "F"): 1, (1, "M"): 1, (2, "F"): 1, (2, "M"): 1}


def test_totals_do_not_depend_on_batch_boundaries(spark, arrive, warehouse, tmp_path):
    for month in ("201012", "200001", "201012"):
        arrive(POLICY_FEED, {MONTH: month, "currency": "usd"})
    rate_limited_stream = runs.stream_feed(
        spark, str(tmp_path), POLICY_FEED, batch_bytes=1
    )
    premium_df = totals.monthly_premium(rate_limited_stream)
    runs.write_streaming_aggregate(
        premium_df, warehouse, "totals", str(tmp_path / "progress")
    )
    assert (tmp_path / "progress/commits/2").exists()
    stored_counts = count_row_occurrences(warehouse.read("totals"), MONTH, "premium")
    assert stored_counts == {("201012", 758): 1, ("200001", 379): 1}


def test_arrival_days_are_utc_in_any_session_time_zone(spark):
    feed_df = create_feed_df(
        spark, FLAG_FEED, {"arrived_at": datetime(2010, 12, 2, 1, tzinfo=UTC)}
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        day_counts = count_row_occurrences(
            totals.daily_arrivals({FLAG_FEED: feed_df}), "arrival_day"
        )
    assert day_counts == {(date(2010, 12, 2),): 1}


def make_job_runners(streams, warehouse, checkpoint_dir):
    """Return a callable for each of the five streaming jobs that read from an inbox."""
    cleaned_streams = {
        CUSTOMER_FEED: clean_customers(streams[CUSTOMER_FEED], None),
        POLICY_FEED: clean_policies(streams[POLICY_FEED]),
        FLAG_FEED: clean_flags(streams[FLAG_FEED]),
    }
    premium_df = totals.monthly_premium(streams[POLICY_FEED])
    arrivals_df = totals.daily_arrivals(streams)
    customer_stream = streams[CUSTOMER_FEED]
    return [
        lambda: runs.write_streaming_aggregate(
            premium_df, warehouse, "premium", f"{checkpoint_dir}/1"
        ),
        lambda: runs.write_streaming_aggregate(
            arrivals_df, warehouse, "days", f"{checkpoint_dir}/2"
        ),
        lambda: customers.deduplicate_lines(
            customer_stream, warehouse, f"{checkpoint_dir}/3"
        ),
        lambda: customers.upsert_current_customers(
            customer_stream, None, warehouse, f"{checkpoint_dir}/4"
        ),
        lambda: matching.join_feed_streams(
            cleaned_streams, warehouse, f"{checkpoint_dir}/5"
        ),
    ]


def test_all_jobs_process_backdated_files_and_reject_mismatched_checkpoint(
    arrive, warehouse, tmp_path
):
    streams = {feed: arrive(feed, {}) for feed in FEEDS}
    run_concurrently(
        warehouse.spark, *make_job_runners(streams, warehouse, tmp_path / "progress")
    )
    existing_files = list_data_files(tmp_path)
    for feed in FEEDS:
        arrive(feed, {"customer_id": "2"})
    for file in list_data_files(tmp_path) - existing_files:
        os.utime(file, (time.time() - 30 * 24 * 60 * 60,) * 2)

    warehouse_files = list_data_files(tmp_path / "warehouse")
    for job in make_job_runners(streams, warehouse, tmp_path / "other"):
        with pytest.raises(runs.CheckpointMismatchError):
            job()
    assert list_data_files(tmp_path / "warehouse") == warehouse_files

    run_concurrently(
        warehouse.spark, *make_job_runners(streams, warehouse, tmp_path / "progress")
    )
    assert count_row_occurrences(warehouse.read("premium"), "line_count") == {(2,): 1}
    assert count_row_occurrences(warehouse.read("days"), "line_count") == {(2,): 3}
    for table in (
        customers.DISTINCT_LINES_TABLE,
        customers.CURRENT_TABLE,
        matching.MATCHED_TABLE,
    ):
        assert count_row_occurrences(warehouse.read(table), "customer_id") == {
            ("1",): 1,
            ("2",): 1,
        }


def test_batches_preserve_existing_files_until_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runs, "BATCHES_PER_FOLD", 2)
    partitions_after_batch = []
    for batch_id in (0, 1, 2, 2, 3, 4):
        existing_files = list_data_files(tmp_path)
        batch_df = create_feed_df(
            spark, CUSTOMER_FEED, {"age": str(batch_id), "line_no": batch_id}
        )
        customers.merge_current_customers(
            warehouse, batch_df, runs.Batch("made up", batch_id)
        )
        partitions_after_batch.append(
            "".join(warehouse.partitions(customers.CURRENT_TABLE, runs.BATCH_ID))
        )
        assert batch_id % 2 == 0 or existing_files < list_data_files(tmp_path)
    assert partitions_after_batch == ["0", "01", "12", "12", "123", "34"]
    assert warehouse.read(customers.CURRENT_TABLE).count() == 2
    assert count_row_occurrences(
        customers.current_customers(warehouse), "age", "rows_seen"
    ) == {("4", 5): 1}
