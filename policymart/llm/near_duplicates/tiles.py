"""All-pairs comparison within groups, split into tasks of bounded size.

Input rows have ``group``, ``doc_id``, a ``payload`` to compare and an integer ``weight``. In a
large group, every member is first compared with a single pivot member. Members that match the
pivot are transitively connected and need no pairwise comparison, so a million near duplicates cost
a million comparisons. Only unmatched members (``is_outsider``) are compared with the whole group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from policymart.llm.support.arrays import iter_slabs, rebatch_by_key
from policymart.llm.support.components import EDGE_SCHEMA
from policymart.llm.support.groups import with_group_aggregates
from policymart.sources.scratch import Scratch


def compare_with_pivots(
    members: DataFrame,
    match_fn: Callable[[pa.Array, pa.Array], np.ndarray],
    scratch: Scratch,
) -> DataFrame:
    """Add ``pivot_id``, ``is_outsider`` and the group's ``outsider_weight`` to the members."""

    def is_unmatched(payloads: pa.Array, pivots: pa.Array) -> pa.Array:
        batches = iter_slabs(
            [pa.record_batch({"own": payloads, "pivot": pivots})], column="own"
        )
        return pa.array(
            ~np.concatenate([match_fn(*batch.columns) for batch in batches])
        )

    candidate = struct(xxhash64("group", "doc_id").alias("lot"), "doc_id", "payload")
    compared = with_group_aggregates(
        members, "group", "doc_id", pivot=(F.min, candidate)
    ).select(
        *members.columns,
        col("pivot.doc_id").alias("pivot_id"),
        arrow_udf(is_unmatched, "boolean")("payload", "pivot.payload").alias(
            "is_outsider"
        ),
    )
    masked_weight = col("weight") * col("is_outsider").cast("int")
    compared = scratch.materialize(compared)
    return scratch.materialize(
        with_group_aggregates(
            compared, "group", "doc_id", outsider_weight=(F.sum, masked_weight)
        )
    )


def pivot_edges(compared: DataFrame) -> DataFrame:
    """Return the member-to-pivot edges found by ``compare_with_pivots``."""
    return compared.filter("NOT is_outsider").select(
        "doc_id", col("pivot_id").alias("other_id")
    )


def single_tiles(members: DataFrame) -> DataFrame:
    """Assign each small group to a single tile, returning ``tile``, ``doc_id`` and ``payload``."""
    return members.select(col("group").alias("tile"), "doc_id", "payload")


def outsider_tiles(compared: DataFrame, block_weight: int) -> DataFrame:
    """Build two-block tiles that pair each unmatched member with the rest of its group."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_weight)

    n_outer = count_blocks(col("outsider_weight"))
    n_inner = count_blocks(col("group_weight") - col("outsider_weight"))
    salt = xxhash64("doc_id")
    is_unmatched = col("is_outsider")
    block = when(is_unmatched, pmod(salt, n_outer)).otherwise(
        n_outer + pmod(salt, n_inner)
    )
    peers = sequence(
        lit(0), when(is_unmatched, n_outer + n_inner).otherwise(n_outer) - 1
    )
    block_pairs = compared.filter("outsider_weight > 0").select(
        "group",
        "doc_id",
        "payload",
        block.alias("own"),
        explode(peers).alias("partner"),
    )
    tile_id = xxhash64("group", least("own", "partner"), greatest("own", "partner"))
    return block_pairs.select(tile_id.alias("tile"), "doc_id", "payload")


def find_edges_in_tiles(
    tiles: DataFrame, edge_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Find edges by applying ``edge_fn`` to batches of complete tiles, sorted by tile."""

    def to_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(edge_fn, rebatch_by_key(batches, "tile"))

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(to_edges, EDGE_SCHEMA)
    )
