"""Compute exact ranks, running totals, ntiles and medians without a single-partition sort.

A window over all rows, or over a very large group, runs in a single task. These operators bucket
the sort key into ranges instead. Per-range sums give each range its offset, so each row-level
window covers only one range. Range bounds are sampled, which affects load balancing but not the
result.

Sorting is ascending with nulls first. Input is scanned several times, so materialize it first.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    from_json,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from policymart.functions.money import total

# Approximate limit on the number of range bounds embedded in a query plan as literals.
MAX_RANGES = 20_000

# The offsets table has one row per group and range. Above this size it is shuffled, not broadcast.
MAX_BROADCAST_OFFSETS = 200_000


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    amounts: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's cumulative ``running_<amount>`` and group total ``overall_<amount>``."""
    return _running_totals(rows, order, amounts, by, needs_range=lit(True))


def rows_at_ranks(
    rows: DataFrame,
    order: Sequence[str],
    ranks: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each group's rows at a few target ranks, computed by ``ranks`` from the group size.

    Ranks are 1-based, and each row counts as ``weight`` identical rows. Only ranges that contain a
    target rank are shuffled and sorted.
    """
    target_ranks = ranks(col("overall_weight"))

    def count_ranks_within(end_col: str, length_col: str) -> Column:
        start = col(end_col) - col(length_col) + 1
        return sum(
            rank.between(start, col(end_col)).cast("int") for rank in target_ranks
        )

    weighted = rows.withColumn("weight", col(weight) if weight else lit(1))
    has_target_rank = count_ranks_within("_through_weight", "_range_weight") > 0
    ranked = _running_totals(
        weighted, order, ["weight"], by, needs_range=has_target_rank
    )
    match_count = count_ranks_within("running_weight", "weight")
    return ranked.select(inline(array_repeat(struct(*rows.columns), match_count)))


def with_tiles(
    rows: DataFrame,
    orderings: Mapping[str, Column],
    tie_break: str,
    num_tiles: int,
    by: str | None = None,
) -> DataFrame:
    """Add an ``ntile(num_tiles)`` column per numeric ordering, with ties broken by ``tie_break``.

    Only the first row of each tile is looked up. These bounds are embedded in the plan as literals,
    so rows are assigned to tiles without a shuffle. ``tie_break`` must be unique within a group,
    and ``by`` must be a non-null, low-cardinality column, such as a month.
    """
    values = array(*orderings.values())
    group_cols = [col(by).cast("string")] if by else []
    ranking_ids = {name: concat_ws("/", lit(name), *group_cols) for name in orderings}
    sort_keys = {
        name: (values[index].alias("value"), col(tie_break).alias("tie"))
        for index, name in enumerate(orderings)
    }
    entries = (
        struct(ranking_ids[name].alias("ranking"), *sort_keys[name])
        for name in orderings
    )
    boundary_rows = rows_at_ranks(
        rows.select(inline(array(*entries))),
        order=["value", "tie"],
        ranks=lambda size: _first_ranks_of_tiles(size, num_tiles),
        by=["ranking"],
    )
    tile_bounds = _collect_as_literal(
        boundary_rows.groupBy("ranking")
        .agg(collect_list(struct("value", "tie")).alias("keys"))
        .agg(map_from_entries(collect_list(struct("ranking", "keys"))))
    )

    def assign_tile(name: str) -> Column:
        bounds = try_element_at(tile_bounds, ranking_ids[name])
        key = struct(*sort_keys[name])
        reached = (
            (get(bounds, index) <= key).eqNullSafe(True)
            for index in range(num_tiles - 1)
        )
        return sum((is_reached.cast("int") for is_reached in reached), lit(1))

    return rows.withColumns({name: assign_tile(name) for name in orderings})


def medians(
    frequencies: DataFrame, value_col: str, weight: str, by: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` per group from values and their frequencies."""
    middle_rows = rows_at_ranks(
        frequencies,
        order=[value_col],
        ranks=lambda size: [_integer_divide(size + 1, 2), _integer_divide(size + 2, 2)],
        by=by,
        weight=weight,
    )
    return middle_rows.groupBy(*by).agg(avg(value_col).alias("median"))


def split_points(rows: DataFrame, column: str, num_ranges: int) -> list:
    """Return up to ``num_ranges - 1`` values that split a column into ranges of similar size."""
    fraction = min(1.0, 50 * num_ranges / max(rows.count(), 1))
    sample = rows.select(column).dropna().sample(fraction, seed=0)
    values = sorted(row[0] for row in sample.collect())
    return sorted(
        {values[len(values) * i // num_ranges] for i in range(1, num_ranges) if values}
    )


def _running_totals(
    rows: DataFrame,
    order: Sequence[str],
    amounts: Sequence[str],
    by: Sequence[str],
    needs_range: Column,
) -> DataFrame:
    """Compute running totals for rows in the ranges that satisfy ``needs_range``.

    For each amount, the predicate can reference the range total ``_range_<amount>``, the cumulative
    total through the range's end ``_through_<amount>`` and the group total ``overall_<amount>``.
    """
    row_count, num_groups = (
        rows.groupBy(*by).count().agg(total("count"), count("*")).first()
    )
    # The square root balances the number of bounds against the number of rows sorted per range.
    num_ranges = min(MAX_RANGES, math.isqrt(row_count * num_groups))
    bucketed = _with_range_bucket(
        rows, [*by, *order], bounds_per_row=num_ranges / max(row_count, 1)
    )

    group_window = Window.partitionBy(*by)
    sums = {}
    for amount in amounts:
        sums[f"_through_{amount}"] = F.sum(f"_range_{amount}").over(
            group_window.orderBy("_range")
        )
        sums[f"overall_{amount}"] = F.sum(f"_range_{amount}").over(group_window)
    offsets = (
        bucketed.groupBy("_range", *by)
        .agg(*(total(amount).alias(f"_range_{amount}") for amount in amounts))
        .withColumns(sums)
        .filter(needs_range)
        .withColumnsRenamed({name: f"_of_{name}" for name in ("_range", *by)})
    )
    if num_groups + num_ranges <= MAX_BROADCAST_OFFSETS:
        offsets = broadcast(offsets)

    range_window = Window.partitionBy("_range", *by).orderBy(*order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_cols = []
    for amount in amounts:
        offset = col(f"_through_{amount}") - col(f"_range_{amount}")
        running_sum = F.sum(zeroifnull(amount)).over(running_window)
        total_cols += [
            (offset + running_sum).alias(f"running_{amount}"),
            f"overall_{amount}",
        ]
    join_condition = [
        col(name).eqNullSafe(col(f"_of_{name}")) for name in ("_range", *by)
    ]
    return bucketed.join(offsets, join_condition).select(*rows.columns, *total_cols)


def _with_range_bucket(
    rows: DataFrame, key: Sequence[str], bounds_per_row: float
) -> DataFrame:
    """Add ``_range``, the number of sampled bounds less than the row's key.

    Uses an unrolled binary search with one projection per step, each holding that step's candidate
    pivots. Unlike a loop over an array, this supports whole-stage code generation.
    """
    # Bounds parsed from JSON are fully nullable. Match their type to avoid a cast in every step.
    key_type = StructType(
        [StructField(name, rows.schema[name].dataType) for name in key]
    )
    keyed = rows.withColumns({"_key": struct(*key).cast(key_type), "_range": lit(0)})
    sorted_json = transform(
        sort_array(collect_list("_key")), lambda bound: to_json(bound)
    )
    bounds = keyed.sample(bounds_per_row, seed=0).agg(sorted_json).first()[0]
    for power in reversed(range(len(bounds).bit_length())):
        pivots = ",".join(bounds[2**power - 1 :: 2 ** (power + 1)])
        pivot = get(from_json(lit(f"[{pivots}]"), ArrayType(key_type)), "_range")
        is_above = (pivot < col("_key")).eqNullSafe(True)
        keyed = keyed.withColumn("_range", col("_range") * 2 + is_above.cast("int"))
    # Exploding a single value stops the optimizer from inlining every step into a later predicate.
    return keyed.select(*rows.columns, explode(array("_range")).alias("_range"))


def _first_ranks_of_tiles(size: Column, num_tiles: int) -> list[Column]:
    """Return the start rank of each tile after the first. Leading tiles get one extra row each."""
    tile_size = _integer_divide(size, num_tiles)
    remainder = size % num_tiles
    return [tile_size * i + least(remainder, lit(i)) + 1 for i in range(1, num_tiles)]


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _collect_as_literal(single_value_df: DataFrame) -> Column:
    """Eagerly collect a small array or map as a literal, so every task sees the same value."""
    (field,) = single_value_df.schema
    json_value = single_value_df.select(to_json(single_value_df[0])).first()[0]
    return from_json(lit(json_value), field.dataType)
