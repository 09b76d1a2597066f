"""Validate primary key, column and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    split,
    struct,
    when,
)

from policymart.operators.aggregates import repartition_for_grouping
from policymart.operators.joins import broadcast_if_small, prefilter_by_keys
from policymart.sources.tables import literal_table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that must hold before they are written."""


@dataclass(frozen=True)
class ColumnRule:
    """Nullability and maximum length constraints for a column."""

    column: str
    is_required: bool = True
    max_width: int | None = None

    def is_missing(self) -> Column:
        """Return whether the column is required but null."""
        return isnull(self.column) if self.is_required else lit(False)

    def is_too_long(self) -> Column:
        """Return whether the value exceeds ``max_width`` characters."""
        return (
            lit(False)
            if self.max_width is None
            else length(self.column) > self.max_width
        )


def key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each null or duplicate key with its ``row_count`` and number of ``distinct_rows``.

    Key columns are counted first, so full rows are shuffled mostly just for the violating keys.
    """
    is_violation = (col("row_count") > 1) | array_contains(
        array(*map(isnull, keys)), True
    )
    if len(rows.columns) > len(keys):
        counts = (
            repartition_for_grouping(rows.select(*keys), keys)
            .groupBy(*keys)
            .agg(count("*").alias("row_count"))
        )
        rows = prefilter_by_keys(rows, counts.filter(is_violation).select(*keys))
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(is_violation)
    )


def require_unique_key(rows: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``ConstraintError`` if any key is null or duplicated."""
    examples = key_violations(rows.select(*keys), keys).select(*keys).take(3)
    if examples:
        raise ConstraintError(
            f"{table_name} has null or repeated keys, such as {examples}"
        )


def column_report(rows: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Count null and over-length values in a single pass, returning one row per rule."""
    counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.is_required).alias("is_required"),
            lit(rule.max_width).cast("int").alias("max_width"),
            count_if(isnull(rule.column)).alias("null_rows"),
            count_if(rule.is_too_long()).alias("too_long_rows"),
        )
        for rule in rules
    ]
    violates_not_null = col("is_required") & (col("null_rows") > 0)
    return (
        rows.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("passed", ~violates_not_null & (col("too_long_rows") == 0))
    )


def column_rule_violations(rules: Sequence[ColumnRule]) -> Column:
    """Return the comma-separated names of columns that violate a rule; empty for a valid row."""
    violations = (
        when(rule.is_missing() | rule.is_too_long(), rule.column) for rule in rules
    )
    return concat_ws(",", *violations)


def with_orphan_columns(
    rows: DataFrame, ref_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``orphan_columns``, a comma-separated list of columns with an unmatched non-null code.

    ``ref_tables`` maps each foreign key column to its reference table, which must have a column of
    the same name with unique values.
    """
    joined = rows
    for column, table in ref_tables.items():
        valid_codes = table.select(column, lit(True).alias(f"_knows_{column}"))
        joined = joined.join(broadcast_if_small(valid_codes), column, "left")
    orphans = (
        when(isnotnull(name) & isnull(f"_knows_{name}"), name) for name in ref_tables
    )
    return joined.select(
        *rows.columns, concat_ws(",", *orphans).alias("orphan_columns")
    )


def orphan_report(rows: DataFrame, ref_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows and distinct orphan codes per column of ``ref_tables`` in a single pass."""
    codes = create_map(
        *(expr for c in ref_tables for expr in (lit(c), col(c).cast("string")))
    )
    orphans = (
        with_orphan_columns(rows, ref_tables)
        .filter(col("orphan_columns") != "")
        .withColumn("column_name", explode(split("orphan_columns", ",")))
        .select("column_name", codes[col("column_name")].alias("code"))
    )
    placeholder_rows = literal_table(
        rows.sparkSession,
        [(name, None) for name in ref_tables],
        "column_name string, code string",
    )
    return (
        orphans.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            count("code").alias("orphan_rows"),
            count_distinct("code").alias("orphan_codes"),
            F.min("code").alias("lowest_orphan"),
        )
    )
