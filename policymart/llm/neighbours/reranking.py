"""Exact reranking of the candidates in each query's probed buckets, in tiles of bounded size.

Buckets are grouped into cells. ``candidates`` has the columns ``cell``, ``buckets`` (holding just
the candidate's bucket), ``vec_id`` and ``embedding``. ``visits`` has the same schema, with each row
holding a query and the buckets it probes in that cell.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, lit, pmod, sequence, when

from policymart.llm.support.arrays import list_array, concat_ranges, run_bounds
from policymart.llm.support.groups import with_group_aggregates_adaptive

_NEAREST_SCHEMA = (
    "query_id long, nearest array<struct<negated_score: double, vec_id: long>>"
)
_SCORES_PER_BLOCK = 2**16


def as_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding shorter rows to ``dimension``."""
    matrix = np.zeros((len(embeddings), dimension))
    has_value = np.arange(dimension) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[has_value] = embeddings.flatten().to_numpy()
    return matrix


def rerank(
    candidates: DataFrame, visits: DataFrame, k: int, dimension: int, tile_rows: int
) -> DataFrame:
    """Return each ``query_id`` with its top k distinct candidates in ``nearest``, best first.

    Self-matches are excluded. A cell with more than ``tile_rows`` candidates or queries is split
    into slices on each side, and every pair of query and candidate slices forms a separate tile.
    """
    is_query = col("is_query")
    df = candidates.withColumn("is_query", lit(False))
    df = with_group_aggregates_adaptive(
        df.unionByName(visits.withColumn("is_query", lit(True))),
        "cell",
        "vec_id",
        n_visits=(F.sum, is_query.cast("long")),
        n_candidates=(F.sum, (~is_query).cast("long")),
    ).filter("n_visits > 0 AND n_candidates > 0")

    def assign_slices(count_col: str, is_split_side):
        n_slices = ceil(col(count_col) / tile_rows)
        salt = array(pmod(F.hash("vec_id"), n_slices))
        return explode(
            when(is_split_side, salt).otherwise(sequence(lit(0), n_slices - 1))
        )

    tiles = df.withColumn("query_slice", assign_slices("n_visits", is_query))
    tiles = tiles.withColumn(
        "candidate_slice", assign_slices("n_candidates", ~is_query)
    )
    tile_results = tiles.groupBy("cell", "query_slice", "candidate_slice").applyInArrow(
        lambda tile: pa.table(_rank_tile(tile, k, dimension)), _NEAREST_SCHEMA
    )
    sorted_results = tile_results.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return sorted_results.mapInArrow(partial(_merge_top_k, k), _NEAREST_SCHEMA)


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial top-k lists sorted by query, buffering at most k rows between batches."""
    buffered = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    for batch in filter(len, batches):
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["nearest"].value_lengths()
        )
        incoming = query_ids, *(
            field.to_numpy() for field in batch["nearest"].flatten().flatten()
        )
        top_k = _top_k_per_query(*map(np.concatenate, zip(buffered, incoming)), k)
        last_query_start = run_bounds(top_k[0])[-2]
        yield _to_neighbour_lists(*(column[:last_query_start] for column in top_k))
        buffered = [column[last_query_start:] for column in top_k]
    yield _to_neighbour_lists(*buffered)


def _to_neighbour_lists(
    query_ids: np.ndarray, neg_scores: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    bounds = run_bounds(query_ids)
    entries = pa.StructArray.from_arrays([neg_scores, ids], ["negated_score", "vec_id"])
    nearest = list_array(entries, bounds)
    return pa.record_batch({"query_id": query_ids[bounds[:-1]], "nearest": nearest})


def _rank_tile(tile: pa.Table, k: int, dimension: int) -> pa.RecordBatch:
    """Shortlist candidates by matrix multiplication, then compute final scores for the shortlist.

    Final scores are summed in a fixed order, so identical vectors tie exactly in every tile.
    """
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = as_matrix(tile["embedding"].combine_chunks(), dimension)
    blocks = list(_iter_bucket_blocks(tile["buckets"].combine_chunks(), is_query))
    top_scores = np.full((len(tile), k + 1), -np.inf)
    for queries, cands in blocks:
        scores = np.hstack([top_scores[queries], vectors[queries] @ vectors[cands].T])
        top_scores[queries] = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1) :]
    norms = np.linalg.norm(vectors, axis=1)
    thresholds = top_scores.min(axis=1) - 1e-12 * norms * norms.max()
    shortlists = [(np.empty(0, int), np.empty(0), np.empty(0, np.int64))]
    for queries, cands in blocks:
        left, right = np.nonzero(
            ~(vectors[queries] @ vectors[cands].T < thresholds[queries, None])
        )
        is_not_self = ids[queries[left]] != ids[cands[right]]
        left = queries[left[is_not_self]]
        right = cands[right[is_not_self]]
        neg_scores = -(vectors[left] * vectors[right]).sum(axis=1)
        shortlists.append(_top_k_per_query(left, neg_scores, ids[right], k))
    queries, neg_scores, neighbour_ids = _top_k_per_query(
        *map(np.concatenate, zip(*shortlists)), k
    )
    return _to_neighbour_lists(ids[queries], neg_scores, neighbour_ids)


def _iter_bucket_blocks(
    buckets: pa.ListArray, is_query: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, candidate) row indices for each bucket, splitting its queries into blocks."""
    row_idx = np.repeat(np.arange(len(buckets)), buckets.value_lengths())
    order = np.argsort(bucket_ids := buckets.flatten().to_numpy())
    for start, end in pairwise(run_bounds(bucket_ids[order])):
        rows = row_idx[order[start:end]]
        queries, cands = rows[is_query[rows]], rows[~is_query[rows]]
        if len(cands):
            step = _SCORES_PER_BLOCK // len(cands) + 1
            yield from (
                (queries[i : i + step], cands) for i in range(0, len(queries), step)
            )


def _top_k_per_query(
    queries: np.ndarray, neg_scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple:
    """Return the top k distinct candidates for each query, best first."""
    order = np.lexsort([ids, neg_scores, queries])
    order = order[run_bounds(queries[order], ids[order])[:-1]]
    bounds = run_bounds(queries[order])
    top_idx = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
    return queries[top_idx], neg_scores[top_idx], ids[top_idx]
