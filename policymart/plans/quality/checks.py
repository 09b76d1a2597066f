"""Warehouse integrity checks: unique key, not-null, maximum length and foreign key constraints."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, to_json

from policymart.concurrency import map_concurrently
from policymart.operators import constraints
from policymart.operators.aggregates import union_all
from policymart.operators.constraints import ColumnRule
from policymart.plans.warehouse.dimensions import DIMENSIONS
from policymart.plans.warehouse.fact import write_fact
from policymart.plans.warehouse.star import Star
from policymart.schemas import (
    CUSTOMER,
    CUSTOMER_FEED,
    FACT_AMOUNTS,
    FACT_COLUMNS,
    FACT_TABLE,
    FLAG_FEED,
    FLAGS,
    MONTH,
)
from policymart.sources.scratch import Scratch
from policymart.sources.tables import TableSource
from policymart.sources.warehouse import Warehouse

FACT_QUARANTINE_TABLE = "fact_held"

# Maximum lengths of the fact table's string columns. Numeric columns have no limit.
_DEFAULT_WIDTH = 255
_WIDTHS = {
    CUSTOMER: 257,
    MONTH: 6,
    "channel_code": 2,
    **dict.fromkeys(("sex", "status_code", *FLAGS), 1),
    **dict.fromkeys(
        ("age", "income", "age_band_id", "income_band_id", *FACT_AMOUNTS), None
    ),
}
FACT_RULES = tuple(
    ColumnRule(
        name,
        is_required=name != "expiry_date",
        max_width=_WIDTHS.get(name, _DEFAULT_WIDTH),
    )
    for name in FACT_COLUMNS
)


def key_report(
    source: TableSource,
    code_tables: Mapping[str, str],
    months: Collection[str] | None = None,
) -> DataFrame:
    """Report null or duplicate keys in customer history, flag history and the given code tables."""
    key = ("table_name", "key_code", MONTH)
    histories = (
        source.read(feed.history)
        .filter(lit(True) if months is None else col(MONTH).isin(list(months)))
        .withColumnRenamed(CUSTOMER, "key_code")
        .withColumn("table_name", lit(feed.history))
        for feed in (CUSTOMER_FEED, FLAG_FEED)
    )
    # The code tables are small, so union them to avoid running a separate job for each.
    members = union_all(
        source.read(table)
        .select(
            lit(table), col(key_column).cast("string"), lit(""), to_json(struct("*"))
        )
        .toDF(*key, "whole_row")
        for table, key_column in code_tables.items()
    )
    return union_all(
        constraints.key_violations(df, key) for df in (*histories, members)
    )


def column_report(fact: DataFrame) -> DataFrame:
    """Report null counts, over-length counts and pass/fail status for each fact column."""
    return constraints.column_report(fact, FACT_RULES)


def orphan_report(star: Star) -> DataFrame:
    """Count the fact rows and codes with no dimension match, per foreign key column."""
    return constraints.orphan_report(star.fact, _members_by_column(star))


def write_integrity_reports(
    warehouse: Warehouse, star: Star, months: Collection[str] | None = None
) -> None:
    """Write integrity reports for the fact rows about to be published and their months' keys."""
    dimension_keys = {dimension.table: dimension.key for dimension in DIMENSIONS}
    reports = {
        "key_report": lambda: key_report(warehouse, dimension_keys, months),
        "column_report": lambda: column_report(star.fact),
        "orphan_report": lambda: orphan_report(star),
    }
    map_concurrently(
        warehouse.spark,
        reports,
        lambda table: warehouse.replace(table, reports[table]()),
    )


def with_validation_errors(star: Star) -> DataFrame:
    """Add ``invalid_columns`` and ``orphan_columns``, listing each fact row's failing columns."""
    flagged = constraints.with_orphan_columns(star.fact, _members_by_column(star))
    return flagged.withColumn(
        "invalid_columns", constraints.column_rule_violations(FACT_RULES)
    )


def is_valid_row() -> Column:
    """Check whether a row from ``with_validation_errors`` passes every rule."""
    return (col("invalid_columns") == "") & (col("orphan_columns") == "")


def publish_checked(warehouse: Warehouse, star: Star) -> None:
    """Publish valid fact rows and quarantine invalid rows in ``fact_held``."""
    with Scratch(warehouse.spark) as scratch:
        validated = scratch.materialize(with_validation_errors(star))
        warehouse.replace(FACT_QUARANTINE_TABLE, validated.filter(~is_valid_row()))
        write_fact(warehouse, validated.filter(is_valid_row()).select(*FACT_COLUMNS))


def publication_summary(warehouse: Warehouse) -> DataFrame:
    """Count published and quarantined rows per month, with a breakdown by violation type."""
    df = union_all(
        [
            warehouse.read(FACT_TABLE).select(MONTH),
            warehouse.read(FACT_QUARANTINE_TABLE),
        ]
    )
    return df.groupBy(MONTH).agg(
        count_if(isnull("invalid_columns")).alias("published_rows"),
        count("invalid_columns").alias("held_rows"),
        count_if(col("invalid_columns") != "").alias("column_faults"),
        count_if(col("orphan_columns") != "").alias("reference_faults"),
    )


def _members_by_column(star: Star) -> dict[str, DataFrame]:
    return {dimension.key: star.members(dimension) for dimension in DIMENSIONS}
