"""Aggregations that keep tasks small for both skewed and high-cardinality keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, struct, when

from policymart.operators.sizing import estimate_scanned_rows, task_count_for_rows


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def repartition_for_grouping(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by high-cardinality grouping keys, sizing the partition count by row count.

    Partial aggregation would barely reduce the shuffle, yet hold an entire input split in a hash
    table many times its size. The subsequent ``groupBy`` needs no additional shuffle.
    """
    spark = rows.sparkSession
    num_partitions = task_count_for_rows(
        spark, estimate_scanned_rows(rows) or rows.count()
    )
    if num_partitions < spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def members_beside_sums(
    rows: DataFrame, keys: Sequence[str], member: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """For each key, return one row per distinct member plus a null-member row holding the sums.

    Counting ``member`` and summing the amounts then gives distinct counts and totals in one pass.
    Combining a distinct count with a sum would instead shuffle a partial sum for every member.
    """
    aliased = (amount.alias(name) for name, amount in amounts.items())
    tagged = rows.select(*keys, member, *aliased).withColumn(
        "_adds", explode(lit([True, False]))
    )
    sums = (F.sum(when(col("_adds"), col(name))).alias(name) for name in amounts)
    return tagged.groupBy(*keys, when(~col("_adds"), col(member)).alias(member)).agg(
        *sums
    )


def most_frequent(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the top ``limit`` values by ``row_count``, breaking ties by ascending value."""
    frequencies = rows.groupBy(column).agg(count("*").alias("row_count"))
    return frequencies.orderBy(desc("row_count"), column).limit(limit)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key by ``order``, with the ``summed`` columns totalled per key.

    The remaining columns break ties, so the result does not depend on input row order.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order, *summed)]
    sums = [F.sum(name).alias(name) for name in summed]
    last_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_last"), *sums
    )
    return last_rows.select(*keys, "_last.*", *summed).select(*rows.columns)
