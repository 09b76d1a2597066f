"""Scheduled incremental ingestion of feed files into the history tables."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from policymart.concurrency import map_concurrently
from policymart.config import CUT_MONTH
from policymart.functions.months import checked_month
from policymart.operators.joins import broadcast_if_small
from policymart.plans.history import reload
from policymart.plans.history.cleansing import cleanser
from policymart.plans.history.screening import rejected_rows
from policymart.schemas import FEEDS, MONTH, Feed
from policymart.sources.feed_files import parse_feed_lines, stream_feed_lines
from policymart.sources.scratch import Scratch
from policymart.sources.warehouse import Warehouse
from policymart.streaming.runs import (
    BATCH_BYTES,
    Batch,
    run_batches,
    write_batch,
    resolve_stream_id,
)

# History table property: the last batch to start an append, and the latest file mtime before it.
_APPENDING = "policymart.appending"


def ingest_new_files(
    warehouse: Warehouse,
    feed_folder: str,
    checkpoint: str,
    cut_month: str = CUT_MONTH,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Ingest the feed files that have not yet been processed under this checkpoint.

    The first files for a month overwrite its provisional imported rows. Later files are appended,
    which preserves any reloads and corrections made in between. A file that a reload has already
    loaded under the same name is skipped. Rejected rows go to ``<feed>_ingest_quarantine``.
    Raises ``CheckpointMismatchError`` if the checkpoint differs from that of the first run.
    """
    checked_month(cut_month)
    checkpoints = {feed: f"{checkpoint}/{feed.name}" for feed in FEEDS}
    stream_ids = {
        f: resolve_stream_id(checkpoints[f], warehouse, ingest_quarantine_table(f))
        for f in FEEDS
    }

    def ingest_feed(feed: Feed) -> None:
        reload.ensure_history(warehouse, feed)
        lines = stream_feed_lines(warehouse.spark, feed_folder, feed, batch_bytes)
        cleansing = cache(partial(cleanser, feed, warehouse, cut_month))
        load_batch = partial(_load_batch, warehouse, feed, cut_month, cleansing)
        run_batches(lines, checkpoints[feed], stream_ids[feed], load_batch)

    map_concurrently(warehouse.spark, FEEDS, ingest_feed)


def ingest_quarantine_table(feed: Feed) -> str:
    """Return the name of the quarantine table for rows rejected by incremental runs."""
    return f"{feed.name}_ingest_quarantine"


def _load_batch(
    warehouse: Warehouse,
    feed: Feed,
    cut_month: str,
    cleansing: Callable[[], Callable[[DataFrame], DataFrame]],
    lines: DataFrame,
    batch: Batch,
) -> None:
    with Scratch(warehouse.spark) as scratch:
        parsed = parse_feed_lines(lines, feed, scratch)
        rejected = rejected_rows(parsed, feed, cut_month)
        write_batch(warehouse, ingest_quarantine_table(feed), rejected, batch)

        loaded_files = reload.loaded_files(warehouse, feed)
        new_rows = cleansing()(parsed).filter(col(MONTH) >= cut_month)
        new_rows = new_rows.join(
            broadcast_if_small(loaded_files), ["file_name", MONTH], "left_anti"
        )
        new_files = scratch.materialize(reload.files_of(new_rows))
        batch_months = set(reload.months_of(new_files))
        loaded_months = set(reload.months_of(loaded_files))
        warehouse.note_changes(feed, batch_months)
        if batch_months - loaded_months:
            warehouse.replace_partitions(
                feed.history, new_rows.filter(~col(MONTH).isin(loaded_months))
            )
        if batch_months & loaded_months:
            _append_idempotent(
                warehouse, feed, new_rows, batch_months & loaded_months, batch
            )
        reload.record_files(warehouse, feed, new_files, keep=lit(True))


def _append_idempotent(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, months: set[str], batch: Batch
) -> None:
    """Append a batch's rows for the given months, skipping any written by an earlier attempt."""
    warehouse.recover(feed.history)
    rows = rows.filter(col(MONTH).isin(months)).select(*feed.fields)
    existing = warehouse.read(feed.history).filter(col(MONTH).isin(months))
    file_mtime = unix_micros("_metadata.file_modification_time")
    last_batch, _, cutoff = (
        warehouse.get_property(feed.history, _APPENDING) or ""
    ).rpartition(" ")
    if last_batch == str(batch):
        rows = rows.exceptAll(
            existing.filter(file_mtime > int(cutoff)).select(*feed.fields)
        )
    else:
        latest_mtime = existing.agg(F.max(file_mtime)).first()[0] or 0
        warehouse.set_property(feed.history, _APPENDING, f"{batch} {latest_mtime}")
    warehouse.append(feed.history, rows)
