"""Queries that build the fact table, dimensions and warehouse from a directory of input tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rtrim

from policymart.concurrency import run_concurrently
from policymart.config import CALENDAR, CUT_MONTH
from policymart.functions.money import cast_decimals_to_double
from policymart.operators.aggregates import union_all
from policymart.plans.history.cleansing import reloaded_months
from policymart.plans.history.screening import rejected_rows
from policymart.plans.warehouse import dimensions, fact, masters, star
from policymart.plans.warehouse.dimensions import Dimension
from policymart.plans.warehouse.star import Star
from policymart.schemas import (
    CUSTOMER,
    CUSTOMER_FEED,
    FACT_TABLE,
    NEXT_MASTER_SUFFIX,
    MASTER_SCHEMAS,
    MONTH,
    POLICY_FEED,
)
from policymart.sources.replay import write_empty_deliveries, write_feed_files
from policymart.sources.scratch import Scratch
from policymart.sources.tables import (
    ParquetFolder,
    DataFrameSource,
    read_deliveries,
    read_histories,
)
from policymart.sources.warehouse import Warehouse


class LoadAbortedError(Exception):
    """Raised when a load is intentionally aborted."""


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer history with integer ages, trimmed sign-up dates and age and income bands."""
    customers = ParquetFolder(spark, data_dir).read(CUSTOMER_FEED.history)
    return cast_decimals_to_double(fact.customer_snapshot(customers))


def policy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate premium, sum insured and commission by customer, month and policy term."""
    return cast_decimals_to_double(
        fact.policy_totals(ParquetFolder(spark, data_dir).read(POLICY_FEED.history))
    )


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the full history, write it and read it back."""
    return cast_decimals_to_double(
        warehouse_with_fact(ParquetFolder(spark, data_dir)).read(FACT_TABLE)
    )


def refresh_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the reloaded months, then return control totals for the whole fact table."""
    source = ParquetFolder(spark, data_dir)
    warehouse = warehouse_with_fact(source)
    fact.refresh_fact_months(warehouse, reloaded_months(source))
    return cast_decimals_to_double(
        fact.product_control_totals(warehouse.read(FACT_TABLE))
    )


def fact_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the fact rows for the customers and months in late-arriving feed lines."""
    source = ParquetFolder(spark, data_dir)
    late_lines = source.read(CUSTOMER_FEED.table).filter(col(MONTH) < CUT_MONTH)
    return cast_decimals_to_double(
        fact.lookup_fact_rows(warehouse_with_fact(source), late_lines)
    )


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements from the fact table for customers with a rejected feed line."""
    source = ParquetFolder(spark, data_dir)
    rejected = (rejected_rows(df, feed) for feed, df in read_deliveries(source).items())
    customers = union_all(df.select(rtrim(CUSTOMER).alias(CUSTOMER)) for df in rejected)
    nonblank_ids = customers.filter(col(CUSTOMER) != "")
    return cast_decimals_to_double(
        fact.build_statements(warehouse_with_fact(source), nonblank_ids)
    )


def decode_fact_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table for analysis, replacing codes with location names and labels."""
    return cast_decimals_to_double(
        star.labelled_fact(Star.from_inputs(spark, data_dir))
    )


def build_master_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four master dimensions with their placeholders and return all members."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    dimensions.create_dimensions(warehouse, source, dimensions.MASTER_DIMENSIONS)
    return star.master_members(warehouse)


def refresh_master_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the master dimensions from the next snapshot and return each member's change."""
    source = ParquetFolder(spark, data_dir)
    warehouse = warehouse_with_fact(source, *dimensions.MASTER_DIMENSIONS)
    next_masters = DataFrameSource(
        spark, {name: source.read(name + NEXT_MASTER_SUFFIX) for name in MASTER_SCHEMAS}
    )
    return masters.update_master_dimensions(warehouse, next_masters)


def build_code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the five code dimensions and count the fact rows per member."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    dimensions.create_dimensions(warehouse, source, dimensions.CODE_DIMENSIONS)
    return star.code_usage(
        Star.stored(warehouse, fact.fact_rows(*read_histories(source)))
    )


def build_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the month dimension and count the history rows per month."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    dimensions.create_dimensions(
        warehouse, source, [dimensions.CALENDAR_MONTH], CALENDAR
    )
    return star.calendar_coverage(
        warehouse.read(dimensions.CALENDAR_MONTH.table), source
    )


def infer_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add inferred members for history codes missing from the master tables; return those codes."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    dimensions.create_dimensions(warehouse, source, dimensions.MASTER_DIMENSIONS)
    return dimensions.add_missing_members(warehouse, histories=source, masters=source)


def warehouse_with_fact(
    source: ParquetFolder, *required_dimensions: Dimension
) -> Warehouse:
    """Create a scratch warehouse with the fact table and given dimensions built from ``source``."""
    warehouse = Warehouse.in_scratch(source.spark)
    run_concurrently(
        source.spark,
        lambda: fact.rebuild_fact(warehouse, read_histories(source)),
        lambda: dimensions.create_dimensions(warehouse, source, required_dimensions),
    )
    return warehouse
