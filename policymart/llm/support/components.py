"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from policymart.llm.support.groups import with_group_aggregates
from policymart.sources.scratch import Scratch

EDGE_SCHEMA = "doc_id long, other_id long"

# Maximum number of edges that one task resolves in memory (about 100 MB).
EDGES_PER_TASK = 500_000


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
    return labels


def star_edges(left_ids: np.ndarray, right_ids: np.ndarray) -> pa.RecordBatch:
    """Return a minimal equivalent edge set, connecting each id to its component's smallest id."""
    ids, nodes = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    roots = ids[label_components(len(ids), *np.split(nodes, 2))]
    return pa.record_batch(
        {"doc_id": ids[ids != roots], "other_id": roots[ids != roots]}
    )


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each non-root node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star around its smallest id. They never increase the edge count, and once at most
    ``edges_per_task`` edges remain, a single task finishes the computation in memory.
    """
    endpoints = "doc_id", "other_id"
    edges = edges.select(
        greatest(*endpoints).alias("doc_id"), least(*endpoints).alias("other_id")
    )
    edges = scratch.materialize(edges.filter("doc_id > other_id").distinct())
    while edges.count() > edges_per_task:
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other_id", "component_id")
        edges = scratch.materialize(
            _small_star(scratch.materialize(_large_star(edges)))
        )
    stars = scratch.materialize(
        edges.coalesce(1).mapInArrow(_resolve_local_components, EDGE_SCHEMA)
    )
    return stars.withColumnRenamed("other_id", "component_id")


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        yield star_edges(edges["doc_id"].to_numpy(), edges["other_id"].to_numpy())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "doc_id", "other_id", least=(F.min, least("doc_id", "other_id"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(
        edges.union(edges.select("other_id", "doc_id"))
    )
    new_edges = symmetric_edges.filter("other_id > doc_id").select("other_id", "least")
    return new_edges.toDF("doc_id", "other_id").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = _with_min_neighbour(edges).select(
        when(col("other_id") == col("least"), col("doc_id")).otherwise(col("other_id")),
        "least",
    )
    return new_edges.toDF("doc_id", "other_id").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents (smaller neighbours) or is both child and parent."""
    endpoints = edges.select("doc_id").union(edges.select("other_id").distinct())
    return endpoints.groupBy("doc_id").count().filter("count > 1").isEmpty()
