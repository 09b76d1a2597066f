"""Entry points that run the incremental jobs against a folder of input tables.

The feeds are replayed in several rounds, in arrival order. After each round the job restarts
from its checkpoint, as it would under a scheduler.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from policymart.concurrency import map_concurrently
from policymart.functions.money import cast_decimals_to_double
from policymart.plans.history.cleansing import cleanser, default_district
from policymart.schemas import CUSTOMER_FEED, FEEDS, POLICY_FEED, Feed
from policymart.sources.database import Database
from policymart.sources.replay import split_by_arrival_time, write_feed_files
from policymart.sources.scratch import Scratch
from policymart.sources.tables import ParquetFolder, read_deliveries
from policymart.sources.warehouse import Warehouse
from policymart.streaming import customers, matching, totals
from policymart.streaming.ingest import ingest_new_files
from policymart.streaming.runs import (
    inbox_folder,
    write_streaming_aggregate,
    stream_feed,
)

REPLAY_ROUNDS = 3


def stream_monthly_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate policy premium by month, channel and product."""
    database = Database.in_scratch(spark)
    for streams, checkpoint in _replay_feeds(
        ParquetFolder(spark, data_dir), [POLICY_FEED]
    ):
        premium = totals.monthly_premium(streams[POLICY_FEED])
        write_streaming_aggregate(premium, database, "monthly_premium", checkpoint)
    return cast_decimals_to_double(database.read("monthly_premium"))


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count total, rejected, late and loadable lines by feed and day."""
    database = Database.in_scratch(spark)
    for streams, checkpoint in _replay_feeds(ParquetFolder(spark, data_dir), FEEDS):
        write_streaming_aggregate(
            totals.daily_arrivals(streams), database, "daily_arrivals", checkpoint
        )
    return database.read("daily_arrivals")


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer feed so that resent lines are emitted only once."""
    database = Database.in_scratch(spark)
    for streams, checkpoint in _replay_feeds(
        ParquetFolder(spark, data_dir), [CUSTOMER_FEED]
    ):
        customers.deduplicate_lines(streams[CUSTOMER_FEED], database, checkpoint)
    return database.read(customers.DISTINCT_LINES_TABLE).select(*CUSTOMER_FEED.fields)


def stream_latest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per customer. Late rows for older months never overwrite it."""
    source = ParquetFolder(spark, data_dir)
    database = Database.in_scratch(spark)
    district = default_district(source.read(CUSTOMER_FEED.history))
    for streams, checkpoint in _replay_feeds(source, [CUSTOMER_FEED]):
        customers.upsert_current_customers(
            streams[CUSTOMER_FEED], district, database, checkpoint
        )
    current = customers.current_customers(database)
    return cast_decimals_to_double(current.select(*CUSTOMER_FEED.fields, "rows_seen"))


def stream_join_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policy lines with their customer and flag rows, regardless of arrival order."""
    source = ParquetFolder(spark, data_dir)
    database = Database.in_scratch(spark)
    cleansers = {feed: cleanser(feed, source) for feed in FEEDS}
    for streams, checkpoint in _replay_feeds(source, FEEDS):
        cleansed = {feed: cleansers[feed](stream) for feed, stream in streams.items()}
        matching.join_feed_streams(cleansed, database, checkpoint)
    return cast_decimals_to_double(
        database.read(matching.MATCHED_TABLE).select(*matching.MATCHED_COLUMNS)
    )


def _replay_feeds(
    source: ParquetFolder, feeds: Iterable[Feed]
) -> Iterator[tuple[dict[Feed, DataFrame], str]]:
    """Append each round's rows to an inbox, then yield its streams and the checkpoint path."""
    spark = source.spark
    scratch = Scratch(source.spark)
    inbox = scratch.path("inbox")

    def write_to_inbox(delivery: tuple[Feed, DataFrame]) -> None:
        feed, rows = delivery
        rows.write.parquet(inbox_folder(inbox, feed), mode="append")

    for deliveries in split_by_arrival_time(
        read_deliveries(source, feeds), REPLAY_ROUNDS
    ):
        map_concurrently(spark, deliveries.items(), write_to_inbox)
        yield {
            feed: stream_feed(spark, inbox, feed) for feed in deliveries
        }, scratch.path("progress")
