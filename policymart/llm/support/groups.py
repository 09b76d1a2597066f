"""Skew-resistant group aggregates and document id filters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from policymart.operators.joins import broadcast_if_small, is_small
from policymart.sources.scratch import materialize

AggregateSpec = tuple[Callable[[Column], Column], Column]


def with_group_aggregates(
    rows: DataFrame, key: str, spread: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add per-key aggregates to every row, each specified as ``(F.sum or F.min, value)``.

    A plain window would process an entire group in one task. To avoid skew, keys are salted with
    a hash of the ``spread`` column modulo the shuffle partition count, so the window only combines
    one partial aggregate per salt value. Rows with a null key are dropped.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_slice", pmod(xxhash64(spread), lit(num_salts)))
    partial_aggs = salted.groupBy(key, "_slice").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(col(name)).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, [key, "_slice"]).drop("_slice")


def with_group_aggregates_adaptive(
    rows: DataFrame, key: str, spread: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Like ``with_group_aggregates``, but use a broadcast join if there are few keys.

    The size check costs an extra job, but broadcasting avoids shuffling ``rows``.
    """
    agg_exprs = (
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()
    )
    group_aggs = materialize(rows.groupBy(key).agg(*agg_exprs))
    if is_small(group_aggs):
        return rows.join(broadcast(group_aggs), key)
    return with_group_aggregates(rows, key, spread, **aggregates)


def semi_join_by_id(docs: DataFrame, id_table: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in the materialized ``id_table``.

    A small table is broadcast to avoid shuffling the document text.
    """
    return _filter_by_id(docs, id_table, "left_semi")


def anti_join_by_id(docs: DataFrame, id_table: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` has no match in the materialized ``id_table``."""
    return _filter_by_id(docs, id_table, "left_anti")


def _filter_by_id(docs: DataFrame, id_table: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(id_table.select(col("doc_id").alias("listed_id")))
    return docs.join(ids, docs["doc_id"] == ids["listed_id"], how)
