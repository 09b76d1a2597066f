"""Update the four master dimensions from a newer full snapshot of the master tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from policymart.concurrency import map_concurrently
from policymart.operators.aggregates import union_all
from policymart.operators.constraints import require_unique_key
from policymart.plans.warehouse.dimensions import MASTER_DIMENSIONS, Dimension
from policymart.plans.warehouse.star import (
    to_member_schema,
    count_fact_rows_by_code,
    master_members,
)
from policymart.schemas import FACT_TABLE
from policymart.sources.scratch import Scratch
from policymart.sources.tables import TableSource
from policymart.sources.warehouse import Warehouse


def update_master_dimensions(warehouse: Warehouse, masters: TableSource) -> DataFrame:
    """Update the dimensions and return every member with its ``change_kind`` and fact row count.

    A code in the source is ``added``, ``updated`` or ``unchanged``. A code missing from it is
    ``retained`` if the fact table references it or it is a fixed placeholder, and ``removed``
    otherwise. If any master table has a null or duplicate key, no dimension is modified.
    """
    spark = warehouse.spark
    scratch = Scratch(warehouse.spark)
    usage = scratch.materialize(
        count_fact_rows_by_code(warehouse.read(FACT_TABLE), MASTER_DIMENSIONS)
    )

    def compute_diff(dimension: Dimension) -> DataFrame:
        target = warehouse.read(dimension.table)
        source = masters.read(dimension.master)
        require_unique_key(source, [dimension.key], dimension.master)
        fact_counts = usage.filter(col("dimension_name") == dimension.name)
        fact_counts = fact_counts.select(col("code").alias(dimension.key), "fact_rows")
        return scratch.materialize(
            _diff_dimension(dimension, target, source, fact_counts)
        )

    diffs = dict(
        zip(MASTER_DIMENSIONS, map_concurrently(spark, MASTER_DIMENSIONS, compute_diff))
    )
    is_removed = col("change_kind") == "removed"

    def write_dimension(dimension: Dimension) -> None:
        members = diffs[dimension].filter(~is_removed).drop("change_kind", "fact_rows")
        warehouse.replace(dimension.table, members)

    map_concurrently(spark, MASTER_DIMENSIONS, write_dimension)
    changes = union_all(
        to_member_schema(df, dimension) for dimension, df in diffs.items()
    )
    outcomes = changes.select("dimension_name", "code", "change_kind", "fact_rows")
    written = master_members(warehouse).join(outcomes, ["dimension_name", "code"])
    return written.unionByName(changes.filter(is_removed))


def _diff_dimension(
    dimension: Dimension, target: DataFrame, source: DataFrame, fact_counts: DataFrame
) -> DataFrame:
    key = dimension.key
    old = col("old")
    new = col("new")
    member = struct(*dimension.labels, "is_placeholder")
    is_fixed_member = col(key).isin([code for code, *_ in dimension.fixed_members])
    change_kind = (
        when(old.isNull(), "added")
        .when(old == new, "unchanged")
        .when(new.isNotNull(), "updated")
        .when(isnotnull("fact_rows") | is_fixed_member, "retained")
        .otherwise("removed")
    )
    incoming = source.withColumn("is_placeholder", lit(False)).select(
        key, member.alias("new")
    )
    return (
        target.select(key, member.alias("old"))
        .join(incoming, key, "full")
        .join(fact_counts, key, "left")
        .withColumns({"member": coalesce(new, old), "change_kind": change_kind})
        .select(
            key, "member.*", "change_kind", zeroifnull("fact_rows").alias("fact_rows")
        )
    )
