"""Incremental join of policy lines with their customer and flag rows.

A matching row can arrive arbitrarily late, so no row can ever be evicted. A stream-stream join
would keep the full history in its state store, with all of a group account's lines in a single
partition. Instead, rows are buffered in a Parquet table, and each micro-batch runs a pruned,
skew-safe batch join.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, xxhash64

from policymart.concurrency import map_concurrently
from policymart.operators.aggregates import union_all
from policymart.operators.joins import (
    JoinSide,
    join_splitting_hot_keys,
    prefilter_by_keys,
)
from policymart.schemas import (
    CUSTOMER_FEED,
    FLAG_FEED,
    MONTH,
    POLICY_FEED,
    SNAPSHOT_KEY,
    Feed,
)
from policymart.sources.database import Database
from policymart.sources.scratch import Scratch
from policymart.streaming.runs import (
    BATCH_ID,
    Batch,
    run_batches,
    write_batch,
    resolve_stream_id,
)

ARRIVED_TABLE = "arrived_rows"
MATCHED_TABLE = "matched_policy_lines"

_COLUMNS_BY_FEED = {
    POLICY_FEED: ("file_name", "line_no", "product_code", "currency", "premium"),
    CUSTOMER_FEED: ("agency_code", "geo_code", "sex"),
    FLAG_FEED: ("flag_vip",),
}
MATCHED_COLUMNS = (
    "file_name",
    "line_no",
    *SNAPSHOT_KEY,
    "product_code",
    "currency",
    "premium",
    *_COLUMNS_BY_FEED[CUSTOMER_FEED],
    *_COLUMNS_BY_FEED[FLAG_FEED],
)


def join_feed_streams(
    cleansed: Mapping[Feed, DataFrame], database: Database, checkpoint: str
) -> None:
    """Join the three feed streams and append the new matches to ``matched_policy_lines``."""
    arrivals = union_all(
        cleansed[feed].select(lit(feed.name).alias("feed"), *SNAPSHOT_KEY, *columns)
        for feed, columns in _COLUMNS_BY_FEED.items()
    )
    stream_id = resolve_stream_id(checkpoint, database, ARRIVED_TABLE, MATCHED_TABLE)
    run_batches(arrivals, checkpoint, stream_id, partial(match_batch, database))


def match_batch(database: Database, rows: DataFrame, batch: Batch) -> None:
    """Buffer a micro-batch, then write only the matches that include at least one of its rows.

    Reads only the batch's month partitions of the buffer, and prefilters by join key so that few
    unrelated rows are shuffled.
    """
    write_batch(database, ARRIVED_TABLE, rows, batch, [MONTH])
    buffered = database.read(ARRIVED_TABLE)
    is_new = col(BATCH_ID) == batch.number
    new_keys = buffered.filter(is_new).select(*SNAPSHOT_KEY)
    pruned = buffered.filter(
        col(MONTH).isin(new_keys.agg(collect_set(MONTH)).first()[0])
    )
    feeds = list(_COLUMNS_BY_FEED)

    def build_join_side(feed: Feed, batch_filter: Column) -> JoinSide:
        feed_rows = candidates.filter((col("feed") == feed.name) & batch_filter)
        salt = xxhash64("file_name", "line_no") if feed == POLICY_FEED else None
        return JoinSide(feed_rows.select(*SNAPSHOT_KEY, *_COLUMNS_BY_FEED[feed]), salt)

    def join_delta(feed_index: int) -> DataFrame:
        filters = [
            *[~is_new] * feed_index,
            is_new,
            *[lit(True)] * (len(feeds) - feed_index - 1),
        ]
        return join_splitting_hot_keys(
            list(map(build_join_side, feeds, filters)), SNAPSHOT_KEY
        )

    with Scratch(database.spark) as scratch:
        candidates = scratch.materialize(prefilter_by_keys(pruned, new_keys))
        matches = union_all(
            map_concurrently(database.spark, range(len(feeds)), join_delta)
        )
        write_batch(database, MATCHED_TABLE, matches.select(*MATCHED_COLUMNS), batch)
