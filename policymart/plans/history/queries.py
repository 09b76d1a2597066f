"""Feed cleansing and history load queries, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from policymart.concurrency import map_concurrently
from policymart.config import CUT_MONTH
from policymart.functions.money import cast_decimals_to_double
from policymart.operators.aggregates import union_all
from policymart.plans.history import changes, cleansing, corrections, screening
from policymart.schemas import (
    CUSTOMER,
    CUSTOMER_FEED,
    FEEDS,
    FLAG_FEED,
    MONTH,
    POLICY_FEED,
    Feed,
)
from policymart.sources.tables import ParquetFolder
from policymart.sources.warehouse import Warehouse


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return each one's file, line number and rejection reason."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)

    def quarantine_feed(feed: Feed) -> DataFrame:
        screening.quarantine(warehouse, source.read(feed.table), feed)
        return warehouse.read(screening.quarantine_table(feed)).select(
            lit(feed.name).alias("feed"), "file_name", "line_no", CUSTOMER, "reason"
        )

    return union_all(map_concurrently(spark, FEEDS, quarantine_feed))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid customer rows with codes normalized, income parsed and districts imputed."""
    return _cleansed_feed(ParquetFolder(spark, data_dir), CUSTOMER_FEED)


def clean_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid policy rows with zero-padded codes and parsed amounts."""
    return _cleansed_feed(ParquetFolder(spark, data_dir), POLICY_FEED)


def clean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid product flag rows with each flag truncated to one character."""
    return _cleansed_feed(ParquetFolder(spark, data_dir), FLAG_FEED)


def most_frequent_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent districts before the cutoff. The first is the load's default."""
    return cleansing.district_ranking(
        ParquetFolder(spark, data_dir).read(CUSTOMER_FEED.history)
    )


def preview_reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a reload and return the customer-months whose policy lines would change."""
    source = ParquetFolder(spark, data_dir)
    old_df = source.read(POLICY_FEED.history).filter(col(MONTH) >= CUT_MONTH)
    new_df = cleansing.loadable_rows(
        source.read(POLICY_FEED.table), POLICY_FEED, source
    )
    return cast_decimals_to_double(changes.policy_changes(old_df, new_df))


def customer_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 history of customer agency, segment, district and employment status."""
    return changes.attribute_versions(
        ParquetFolder(spark, data_dir).read(CUSTOMER_FEED.history)
    )


def _cleansed_feed(source: ParquetFolder, feed: Feed) -> DataFrame:
    cleansed = cleansing.cleanser(feed, source)(source.read(feed.table))
    return cast_decimals_to_double(
        cleansed.select("file_name", "line_no", *feed.fields)
    )
