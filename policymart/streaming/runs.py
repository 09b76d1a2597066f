"""Shared helpers for incremental jobs: inbox streams, micro-batch runs and idempotent writes."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from policymart.schemas import Feed
from policymart.sources.database import Database, TableLayout
from policymart.sources.feed_files import NO_FILE_AGE_LIMIT
from policymart.sources.filesystem import hadoop_path, list_folder

BATCH_ID = "batch_id"

# Approximate input size per micro-batch of a backlog. Each is committed before the next starts.
BATCH_BYTES = 256 * 2**30

# Compaction fan-in: the number of stored batches merged into one at each tier.
BATCHES_PER_FOLD = 8

# Table property: the ID of the stream that the table's batch IDs belong to.
STREAM_ID_PROPERTY = "policymart.stream"

_STREAM_MARKER_PREFIX = "stream-"


class CheckpointMismatchError(ValueError):
    """Raised when a table was written under a different checkpoint than the one given."""


class Batch(NamedTuple):
    """A micro-batch identifier. The number is unique only within its stream."""

    stream: str
    number: int


def stream_feed(
    spark: SparkSession, inbox: str, feed: Feed, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files in the feed's inbox folder, regardless of file age."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, **NO_FILE_AGE_LIMIT
    )
    return reader.schema(feed.schema).parquet(inbox_folder(inbox, feed))


def inbox_folder(inbox: str, feed: Feed) -> str:
    """Return the path of the feed's inbox folder."""
    return f"{inbox}/{feed.table}"


def resolve_stream_id(checkpoint: str, database: Database, *tables: str) -> str:
    """Get or create the stream ID for ``checkpoint`` and verify that it owns the given tables.

    Raises ``CheckpointMismatchError`` if a table belongs to another stream, because batch IDs
    restart under a new checkpoint and would overwrite or hide existing rows.
    """
    fs, checkpoint_path = hadoop_path(database.spark, checkpoint)
    entries = (
        list_folder(database.spark, checkpoint) if fs.exists(checkpoint_path) else []
    )
    markers = (
        entry.name for entry in entries if entry.name.startswith(_STREAM_MARKER_PREFIX)
    )
    stream_id = next(markers, _STREAM_MARKER_PREFIX + uuid.uuid4().hex)
    for table in filter(database.exists, tables):
        if database.get_property(table, STREAM_ID_PROPERTY) != stream_id:
            raise CheckpointMismatchError(
                f"{table} was not filled under the checkpoint {checkpoint}"
            )
    fs.mkdirs(checkpoint_path.suffix(f"/{stream_id}"))
    return stream_id


def run_batches(
    rows: DataFrame,
    checkpoint: str,
    stream_id: str,
    process_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "append",
) -> None:
    """Resume from ``checkpoint``, call ``process_batch`` on each available micro-batch, and stop.

    Delivery is at least once: after a failure, ``process_batch`` may receive the same batch again.
    """
    writer = rows.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, Batch(stream_id, batch_id))
    )
    writer = writer.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def write_streaming_aggregate(
    aggregate: DataFrame, database: Database, table: str, checkpoint: str
) -> None:
    """Overwrite a table with the complete result of a streaming aggregate on each micro-batch.

    Intended for low-cardinality aggregates that accept arbitrarily late data.
    """

    def overwrite_table(rows: DataFrame, batch: Batch) -> None:
        database.replace(
            table, rows, TableLayout(properties={STREAM_ID_PROPERTY: batch.stream})
        )

    run_batches(
        aggregate,
        checkpoint,
        resolve_stream_id(checkpoint, database, table),
        overwrite_table,
        "complete",
    )


def write_batch(
    database: Database,
    table: str,
    rows: DataFrame,
    batch: Batch,
    partition_by: Sequence[str] = (),
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Write rows to their batch ID partition, replacing any output of an earlier attempt.

    Earlier batches are compacted in tiers of ``BATCHES_PER_FOLD``: their rows are passed through
    ``fold`` and stored under the last batch ID in the range. A table therefore holds only a few
    partitions per tier, and each row is rewritten at most once per tier. The number of tiers
    grows logarithmically with the number of batches.
    """
    layout = TableLayout(
        [BATCH_ID, *partition_by], properties={STREAM_ID_PROPERTY: batch.stream}
    )
    if database.create_if_absent(table, _with_batch_id(rows, batch.number), layout):
        return
    database.drop_partitions(table, BATCH_ID, [str(batch.number)])
    database.append(table, _with_batch_id(rows, batch.number))

    span = 1
    while batch.number and batch.number % (span * BATCHES_PER_FOLD) == 0:
        span *= BATCHES_PER_FOLD
    if span > 1:
        ids_to_compact = range(batch.number - span, batch.number)
        stored_ids = [
            n
            for n in map(int, database.partitions(table, BATCH_ID))
            if n in ids_to_compact
        ]
        compacted = fold(
            database.read(table).filter(col(BATCH_ID).isin(stored_ids)).drop(BATCH_ID)
        )
        compacted = _with_batch_id(compacted, ids_to_compact[-1]).hint(
            "rebalance", *partition_by
        )
        database.revise(
            table, compacted, layout, map(str, [*stored_ids, ids_to_compact[-1]])
        )


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(BATCH_ID, lit(batch_id).cast("long"))
