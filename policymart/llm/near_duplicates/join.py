"""Spark implementation of the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Sketch every document once. For identical shingle sets, only the smallest id proceeds.
2. In each of many independent trees, partition documents by the MinHash token that their node
   selects, so similar documents tend to share a node. Split oversized nodes recursively.
3. Compare all pairs of sketches within each small node. Similar sketches form candidate groups.
4. Verify the edges within each candidate group against the full shingle sets.

Each step emits only enough edges to preserve connectivity, rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from policymart.llm.near_duplicates import tiles
from policymart.llm.near_duplicates.shingles import (
    are_similar,
    shingle_sets,
    similar_pairs,
)
from policymart.llm.near_duplicates.sketches import (
    LEVELS_PER_STEP,
    TOKENS,
    ChosenPaths,
    minwise_tokens,
    sketch_matrix,
)
from policymart.llm.support.arrays import (
    binary_array,
    list_array,
    run_bounds,
    iter_slabs,
)
from policymart.llm.support.components import connected_components, star_edges
from policymart.llm.support.groups import (
    semi_join_by_id,
    anti_join_by_id,
    with_group_aggregates,
)
from policymart.llm.support.workspace import workspace
from policymart.operators.aggregates import union_all
from policymart.operators.joins import broadcast_if_small
from policymart.sources.scratch import Scratch, materialize

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, payload binary, nodes array<long>"
)


def near_duplicate_groups(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` per document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Text that is null or has no words has no shingles or edges. The ``n_rows`` rows sharing an id
    count as one document, with the edges of all their texts and the largest shingle count. Rows
    with a null id are excluded. Shingles are compared by 64-bit fingerprint.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.materialize(
            texts.mapInArrow(partial(_compute_sketches, paths), _SKETCH_SCHEMA)
        )
        non_empty = sketches.filter("n_shingles > 0")
        min_id = (F.min, col("doc_id"))
        duplicates = with_group_aggregates(
            non_empty.select("doc_id", "digest"), "digest", "doc_id", other_id=min_id
        )
        duplicates = scratch.materialize(duplicates.filter("doc_id > other_id"))
        deduped = non_empty.join(
            broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
        )
        candidates = connected_components(
            _find_candidate_edges(deduped, paths, scratch), scratch
        )
        verified_edges = _verify_candidates(texts, sketches, candidates, paths, scratch)
        edges = verified_edges.union(duplicates.select("doc_id", "other_id"))
        component_id = coalesce("component_id", "doc_id")
        return materialize(
            sketches.groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows"))
            .join(connected_components(edges, scratch), "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    If rows share a retained id, keep the one whose text sorts first. All null-id rows are kept.
    """
    groups = near_duplicate_groups(docs, paths)
    affected_ids = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    unaffected_docs = anti_join_by_id(docs, affected_ids)
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    first_row = min_by(struct("*"), struct("text")).alias("document")
    deduped = semi_join_by_id(docs, duplicate_ids).groupBy("doc_id").agg(first_row)
    return unaffected_docs.union(deduped.select("document.*"))


def _compute_sketches(
    paths: ChosenPaths, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slabs(batches):
        shingles, offsets = shingle_sets(batch["text"], paths.shingle_words)
        tokens = minwise_tokens(shingles, offsets)
        row_indices = np.arange(len(offsets))
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "payload": binary_array(
                    tokens.astype(np.uint8).ravel(), row_indices * TOKENS
                ),
                "nodes": list_array(
                    paths.first_nodes(tokens).ravel(), row_indices * paths.trees
                ),
            }
        )


def _find_candidate_edges(
    sketches: DataFrame, paths: ChosenPaths, scratch: Scratch
) -> DataFrame:
    """Return edges between documents that share a leaf node and have similar sketches."""

    def sketches_match(left: pa.Array, right: pa.Array) -> np.ndarray:
        return paths.look_alike(sketch_matrix(left), sketch_matrix(right))

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch["doc_id"].to_numpy()
        matrix = sketch_matrix(batch["payload"])
        return star_edges(
            ids, ids[paths.alike_in_nodes(batch["tile"].to_numpy(), matrix)]
        )

    payloads = sketches.select("doc_id", "payload", lit(1).alias("weight"))
    assignments = sketches.select("doc_id", explode("nodes").alias("group"))
    is_small = col("group_weight") <= paths.node_size
    leaf_tiles, edges = [], []
    for step in count():
        nodes = with_group_aggregates(
            assignments, "group", "doc_id", group_weight=(F.sum, lit(1))
        )
        nodes = scratch.materialize(nodes.filter("group_weight > 1"))
        leaf_tiles.append(
            tiles.single_tiles(nodes.filter(is_small).join(payloads, "doc_id"))
        )
        if nodes.filter(~is_small).isEmpty():
            break
        oversized = nodes.filter(~is_small).join(payloads, "doc_id")
        oversized = tiles.compare_with_pivots(oversized, sketches_match, scratch)
        is_leaf = (col("outsider_weight") <= paths.node_size) | lit(
            step == paths.max_steps
        )
        edges.append(tiles.pivot_edges(oversized))
        leaf_tiles.append(
            tiles.outsider_tiles(oversized.filter(is_leaf), paths.node_size)
        )
        if oversized.filter(~is_leaf).isEmpty():
            break
        assignments = oversized.filter(~is_leaf).select(
            "doc_id", _explode_child_nodes(paths).alias("group")
        )
    return union_all(
        [tiles.find_edges_in_tiles(union_all(leaf_tiles), find_edges), *edges]
    )


def _explode_child_nodes(paths: ChosenPaths) -> Column:
    """Explode each member of an oversized node into one row per child node it is assigned to."""

    def descend(node: Column, _: Column) -> Column:
        token_position = pmod(node, lit(TOKENS)).cast("int") + 1
        return xxhash64(node, substring("payload", token_position, 1))

    levels = sequence(lit(1), lit(LEVELS_PER_STEP))
    return explode(
        transform(
            sequence(lit(1), lit(paths.branches)),
            lambda branch: aggregate(levels, xxhash64("group", branch), descend),
        )
    )


def _verify_candidates(
    texts: DataFrame,
    sketches: DataFrame,
    candidates: DataFrame,
    paths: ChosenPaths,
    scratch: Scratch,
) -> DataFrame:
    """Return edges connecting documents within each candidate group by exact Jaccard similarity."""
    match_params = {"width": paths.shingle_words, "percent": paths.percent}

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, edge_batches = batch["doc_id"].to_numpy(), []
        for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
            left, right = similar_pairs(batch["payload"][start:end], **match_params)
            edge_batches.append(star_edges(ids[start + left], ids[start + right]))
        return pa.concat_batches(edge_batches)

    endpoints = explode(array("doc_id", "component_id")).alias("doc_id")
    weight = greatest(
        F.max("n_shingles"), lit(paths.block_shingles // paths.block_texts)
    )
    members = scratch.materialize(
        candidates.select(col("component_id").alias("group"), endpoints)
        .distinct()
        .join(sketches, "doc_id")
        .groupBy("doc_id", "group")
        .agg(weight.alias("weight"))
    )
    members = with_group_aggregates(
        members, "group", "doc_id", group_weight=(F.sum, col("weight"))
    )
    members = scratch.materialize(members)

    def with_texts(df: DataFrame) -> DataFrame:
        return df.join(
            semi_join_by_id(texts, df).withColumnRenamed("text", "payload"), "doc_id"
        )

    is_small = col("group_weight") <= 2 * paths.block_shingles
    small_group_tiles = tiles.single_tiles(with_texts(members.filter(is_small)))
    if members.filter(~is_small).isEmpty():
        return tiles.find_edges_in_tiles(small_group_tiles, find_edges)
    oversized = with_texts(members.filter(~is_small))
    oversized = tiles.compare_with_pivots(
        oversized, partial(are_similar, **match_params), scratch
    )
    all_tiles = small_group_tiles.union(
        tiles.outsider_tiles(oversized, paths.block_shingles)
    )
    return tiles.find_edges_in_tiles(all_tiles, find_edges).union(
        tiles.pivot_edges(oversized)
    )
