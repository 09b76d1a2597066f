"""Rollup and cube aggregations with an exact distinct count of members, such as customers.

The built-in cube and rollup shuffle every row once per level when given a distinct count. These
versions pre-aggregate to one row per member and combination of dimension values, repartition by
member, and then expand and deduplicate all levels without another shuffle.

A ``level`` is a bitmask of the rolled-up dimensions, with the first dimension as the most
significant bit, as in ``grouping_id``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from policymart.operators.aggregates import most_frequent, union_all
from policymart.sources.scratch import materialize

_BITS_PER_MASK = 63


def rollup(
    rows: DataFrame,
    dimensions: Sequence[str],
    member: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute additive ``aggregates`` and distinct ``members`` for each prefix of dimensions."""
    levels = (2**num_rolled_up - 1 for num_rolled_up in range(len(dimensions) + 1))
    pre_aggregated = rows.groupBy(member, *dimensions).agg(
        *_alias_aggregates(aggregates)
    )
    return (
        _group_by_member_and_level(pre_aggregated, dimensions, levels, member)
        .agg(*_sum_columns(aggregates))
        .groupBy("level", *dimensions)
        .agg(count(member).alias("members"), *_sum_columns(aggregates))
    )


def cube(
    rows: DataFrame,
    dimensions: Sequence[str],
    member: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute additive ``aggregates`` and distinct ``members`` for each subset of dimensions.

    The first dimension should be one across which members repeat, such as the month. Its 63 most
    frequent values are packed into a bitmask so they can be expanded as a single row. Any
    remaining values are expanded individually.
    """
    pre_aggregated = materialize(
        rows.groupBy(*dimensions).agg(*_alias_aggregates(aggregates))
    )
    level = grouping_id().cast("int").alias("level")
    top_values = most_frequent(pre_aggregated, dimensions[0], _BITS_PER_MASK)
    values = [row[0] for row in top_values.collect()] or [None]
    dfs = [
        pre_aggregated.cube(*dimensions).agg(level, *_sum_columns(aggregates)),
        _distinct_members(rows, dimensions, member, values),
    ]
    if len(values) == _BITS_PER_MASK:
        rest = rows.filter(_value_bitmask(dimensions[0], values) == 0).select(
            member, *dimensions
        )
        levels = range(2 ** (len(dimensions) - 1))
        expanded = _group_by_member_and_level(
            rest.distinct(), dimensions, levels, member
        ).count()
        dfs.append(
            expanded.groupBy("level", *dimensions).agg(count(member).alias("members"))
        )
    return (
        union_all(dfs)
        .groupBy("level", *dimensions)
        .agg(*_sum_columns(["members", *aggregates]))
    )


def _value_bitmask(column: str, values: Sequence) -> Column:
    matches = (
        when(col(column).eqNullSafe(v), 1 << bit) for bit, v in enumerate(values)
    )
    return coalesce(*matches, lit(0)).cast("long")


def _distinct_members(
    rows: DataFrame, dimensions: Sequence[str], member: str, values: Sequence
) -> DataFrame:
    """Count distinct members per given value of the first dimension, and across all its values."""
    packed_dim, *other_dims = dimensions

    def entry(value, level_offset: int, applies: Column) -> Column:
        level = col("level") + level_offset
        return struct(
            lit(value).alias(packed_dim), level.alias("level"), applies.alias("applies")
        )

    per_value = (
        entry(v, 0, bit_get("_mask", lit(bit)) == 1) for bit, v in enumerate(values)
    )
    rolled_up = entry(None, 2 ** len(other_dims), lit(True))
    masks = rows.groupBy(member, *other_dims).agg(
        bit_or(_value_bitmask(packed_dim, values)).alias("_mask")
    )
    return (
        _group_by_member_and_level(
            masks, other_dims, range(2 ** len(other_dims)), member
        )
        .agg(bit_or("_mask").alias("_mask"))
        .groupBy("level", *other_dims, "_mask")
        .agg(count(member).alias("members"))
        .select(*other_dims, "members", inline(array(*per_value, rolled_up)))
        .filter("applies")
    )


def _group_by_member_and_level(
    df: DataFrame, dimensions: Sequence[str], levels: Iterable[int], member: str
) -> GroupedData:
    masked_dims = {
        name: when(bit_get("level", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        df.repartition(member)
        .withColumn("level", explode(lit(list(levels))))
        .withColumns(masked_dims)
        .groupBy(member, "level", *dimensions)
    )


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
