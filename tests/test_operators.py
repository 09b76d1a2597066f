"""Compare the generic operators with built-in or brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    grouping_id,
    lit,
    ntile,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from policymart.operators import constraints, joins, ranking, subtotals
from policymart.operators.aggregates import last_per_key
from policymart.operators.chains import resolve_terminal_nodes
from policymart.operators.clustering import k_means
from policymart.operators.joins import (
    JoinSide,
    broadcast_if_small,
    join_splitting_hot_keys,
)
from policymart.operators.sizing import TASK_SIZE_SETTING
from policymart.sources.scratch import materialize
from policymart.sources.tables import literal_table
from tests.plans import (
    NO_AUTOMATIC_BROADCAST,
    fixed_partitions_conf,
    get_physical_plan,
    settings,
)
from tests.rows import count_row_occurrences


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with many ties, some nulls and most rows in a single group."""
    rng = random.Random(num_rows)
    rows = [
        (
            f"id{rng.random()}",
            rng.choice("aaaabc"),
            rng.choice([None, 1, 1, 1, 1, 2]),
            rng.choice([None, Decimal(rng.randint(-500, 500)) / 100]),
        )
        for _ in range(num_rows)
    ]
    schema = "id string, part string, tied int, spread decimal(9,2)"
    return materialize(literal_table(spark, rows, schema).repartition(3))


@pytest.mark.parametrize(
    "count, tiles, by",
    [(1, 5, None), (3, 5, None), (7, 5, None), (2003, 5, None), (1501, 7, "part")],
)
def test_with_tiles_matches_ntile(spark, count, tiles, by):
    df = create_skewed_df(spark, count)
    orderings = {"by_tied": col("tied"), "by_spread": -col("spread")}
    window = Window.partitionBy(by or lit(0))
    ntile_columns = {
        name: ntile(tiles).over(window.orderBy(expr, "id"))
        for name, expr in orderings.items()
    }
    tiled_df = ranking.with_tiles(df, orderings, "id", tiles, by)
    assert count_row_occurrences(tiled_df) == count_row_occurrences(
        df.withColumns(ntile_columns)
    )
    assert "Exchange" not in get_physical_plan(tiled_df)


@pytest.mark.parametrize("broadcast_offsets", [ranking.MAX_BROADCAST_OFFSETS, 0])
def test_running_totals_match_window_sums(spark, monkeypatch, broadcast_offsets):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_OFFSETS", broadcast_offsets)
    df = create_skewed_df(spark, 1500)
    window = Window.partitionBy("tied")
    amount = zeroifnull("spread")
    expected_df = df.select(
        "*",
        F.sum(amount).over(window.orderBy("part", "id")),
        F.sum(amount).over(window),
    )
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        totals_df = ranking.running_totals(df, ["part", "id"], ["spread"], by=["tied"])
        assert ("BroadcastHashJoin" in get_physical_plan(totals_df)) == (
            broadcast_offsets > 0
        )
        assert count_row_occurrences(totals_df) == count_row_occurrences(expected_df)


@pytest.mark.parametrize("count", [5, 1200])
def test_medians_are_exact(spark, count):
    df = create_skewed_df(spark, count).dropna(subset="spread")
    values_by_key = defaultdict(list)
    for row in df.collect():
        values_by_key[row.tied].append(row.spread)
    frequencies_df = materialize(df.groupBy("tied", "spread").count())
    medians_df = ranking.medians(frequencies_df, "spread", "count", by=["tied"])
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in values_by_key.items()
    }


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    def create_hot_key_df(column_name, hot_key, num_hot_rows):
        join_key = when(col("id") % 2000 < num_hot_rows, hot_key).otherwise(
            col("id") % 300
        )
        return (
            spark.range(0, num_hot_rows + 300, 1, 8)
            .select(join_key, "id")
            .toDF("key", column_name)
        )

    left_df = create_hot_key_df("a", hot_key=1, num_hot_rows=1500)
    middle_df = create_hot_key_df("b", hot_key=0, num_hot_rows=0)
    duplicates_df = create_hot_key_df("c", hot_key=2, num_hot_rows=900).withColumn(
        "c", lit(0)
    )
    sides = [
        JoinSide(left_df, spread=xxhash64("a")),
        JoinSide(middle_df),
        JoinSide(duplicates_df),
    ]
    hundred_rows_per_task_conf = {TASK_SIZE_SETTING: "12800b"}
    with settings(
        spark,
        NO_AUTOMATIC_BROADCAST | fixed_partitions_conf(64) | hundred_rows_per_task_conf,
    ):
        joined_df = join_splitting_hot_keys(sides, ["key"])
        assert count_row_occurrences(joined_df) == count_row_occurrences(
            left_df.join(middle_df, "key").join(duplicates_df, "key")
        )
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == len(
            sides
        )
        assert (
            max(count_row_occurrences(joined_df.select(spark_partition_id())).values())
            < 450
        )


def test_broadcasts_only_small_join_side(spark):
    fact_df = spark.range(10**9)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        small_df = spark.range(10)
        large_df = spark.range(joins.BROADCAST_BYTES)
        assert "BroadcastHashJoin" in get_physical_plan(
            fact_df.join(broadcast_if_small(small_df), "id")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            fact_df.join(broadcast_if_small(large_df), "id")
        )


@pytest.mark.parametrize("kind", ["cube", "rollup"])
def test_subtotals_match_builtin_cube_and_rollup(spark, kind):
    df = spark.range(3000).select(
        nullif(col("id") % 70, lit(3)).alias("period"),
        nullif(col("id") % 3, lit(0)).alias("colour"),
        nullif(pmod(F.hash("id"), 40), lit(7)).alias("member"),
        "id",
    )
    expected_df = getattr(df, kind)("period", "colour").agg(
        grouping_id().alias("level"),
        count_distinct("member").alias("members"),
        F.sum("id").alias("amount"),
    )
    actual_df = getattr(subtotals, kind)(
        df, ["period", "colour"], "member", {"amount": F.sum("id")}
    )
    assert count_row_occurrences(
        actual_df, *expected_df.columns
    ) == count_row_occurrences(expected_df)


def test_resolves_terminal_nodes_of_long_and_merging_chains(spark):
    edges = [("long", n, n + 1) for n in range(100)] + [
        ("forked", 1, 5),
        ("forked", 2, 5),
    ]
    edges += [("forked", 5, 9), ("forked", 20, 21)]
    edges_df = literal_table(spark, edges, "name string, node int, successor int")
    expected = [("long", n, 100) for n in range(100)] + [
        ("forked", n, 9) for n in (1, 2, 5)
    ]
    terminal_nodes_df = resolve_terminal_nodes(edges_df, ["name"], "node", "successor")
    assert count_row_occurrences(terminal_nodes_df) == Counter(
        [*expected, ("forked", 20, 21)]
    )


def test_last_per_key_takes_all_fields_from_one_row(spark):
    rows = [("a", 1, "old", 1), ("a", 2, None, 1), ("b", 1, "x", 1), ("b", 1, "y", 5)]
    df = literal_table(spark, rows, "key string, version int, note string, seen int")
    assert count_row_occurrences(
        last_per_key(df, ["key"], ["version"], summed=["seen"])
    ) == Counter([("a", 2, None, 2), ("b", 1, "y", 6)])


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_rejects_null_and_duplicate_keys(spark, keys):
    df = literal_table(spark, zip(keys), "code string")
    with pytest.raises(constraints.ConstraintError, match="agencies"):
        constraints.require_unique_key(df, ["code"], "agencies")


@pytest.mark.parametrize(
    "values, expected_means",
    [
        ([0.0, 0.5, 10.0, 10.5, 20.0], [0.25, 10.25, 20.0]),
        ([1.0, 1.0, 2.0], [1.0, 2.0]),
        ([3.0, 3.0], [3.0]),
    ],
)
def test_k_means_returns_as_many_clusters_as_distinct_points_allow(
    spark, values, expected_means
):
    points_df = literal_table(spark, zip(values), "x double")
    assignment, centroids = k_means(points_df, ["x"], 3, start=lit("all together"))
    assert sorted(mean for (mean,) in centroids.values()) == expected_means
    assert {
        row[0]: row[1:] for row in points_df.groupBy(assignment).avg("x").collect()
    } == centroids


def test_prefilter_stays_selective_with_ten_keys_per_slot(spark, monkeypatch):
    monkeypatch.setattr(joins, "_KEY_SLOTS", 100)
    filtered_df = joins.prefilter_by_keys(spark.range(11_000), spark.range(1000))
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.filter("id >= 1000").count() < 1000
    )


def test_key_violations_counts_keys_before_comparing_full_rows(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1)]
    df = materialize(literal_table(spark, rows, "code string, amount int"))
    violations_df = constraints.key_violations(df, ["code"])
    assert "LeftSemi" in get_physical_plan(violations_df)
    assert count_row_occurrences(violations_df) == {("a", 3, 2): 1, (None, 1, 1): 1}


def test_semi_join_with_large_key_set_prefilters_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_KEY_SLOTS", 2)
    side = JoinSide(spark.range(1000))
    keys_df = spark.range(50)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        matched_df = joins.semi_join_by_keys(side, keys_df)
        assert (
            "LeftSemi"
            in get_physical_plan(matched_df).partition("Exchange hashpartitioning")[2]
        )
        int_keys_df = keys_df.select(col("id").cast("int"))
        assert (
            count_row_occurrences(matched_df)
            == count_row_occurrences(joins.semi_join_by_keys(side, int_keys_df))
            == count_row_occurrences(keys_df)
        )
