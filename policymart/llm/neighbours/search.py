"""Approximate and exact k-NN search, including LSH indexing and probe count calibration.

Both searches take ``vec_id`` and ``embedding`` columns and return each query's top ``k`` neighbours
by inner product, excluding the query's own id. The output has ``query_id``, a 1-based ``rank``,
``vec_id`` and a double-precision ``score``, with ties broken by ascending id. If a query has fewer
than ``k`` candidates, all of them are returned.

Vectors that are null, empty or all zeros, contain a null or non-finite value, or have a null id are
dropped. Rows are deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors
are zero-padded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    exists,
    forall,
    hypot,
    isnotnull,
    lit,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from policymart.llm.neighbours.polytopes import CrossPolytopes
from policymart.llm.neighbours.reranking import as_matrix, rerank
from policymart.llm.support.arrays import list_array, run_bounds
from policymart.llm.support.workspace import workspace
from policymart.sources.scratch import materialize

TABLES = 8
BUCKET_ROWS = 64
TILE_COMPONENTS = 2**20
CALIBRATION_QUERIES = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = TABLES,
    calibration_queries: int = CALIBRATION_QUERIES,
    tile_components: int = TILE_COMPONENTS,
    seed: int = 0,
) -> DataFrame:
    """Search ``tables`` hash tables, probing enough buckets to reach the target ``recall``.

    The probe count is calibrated against an exact search on at most ``calibration_queries``
    queries. Queries with too few candidates in their buckets fall back to exact search. Each task
    compares about ``tile_components`` candidate vector components with as many query components.
    """
    with workspace(vectors.sparkSession) as scratch:
        vectors, queries = (
            scratch.materialize(_clean_vectors(df)) for df in (vectors, queries)
        )
        dimension = _max_dimension(vectors, queries)
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        n_rows, max_norm = vectors.agg(count("*"), F.max(norm)).first()
        lsh = CrossPolytopes(
            dimension, max_norm or 1.0, n_rows // BUCKET_ROWS + 1, tables, seed
        )
        tile_rows = tile_components // dimension + 1
        rank = partial(rerank, k=k, dimension=dimension, tile_rows=tile_rows)
        index = scratch.materialize(
            _limit_duplicate_vectors(_build_index(vectors, lsh), k)
        )

        sample = queries.orderBy(xxhash64("vec_id")).limit(calibration_queries)
        sample = scratch.materialize(sample)
        ground_truth = rank(_assign_single_bucket(index), _assign_single_bucket(sample))
        n_probes = _calibrate_probes(ground_truth, index, sample, lsh, recall)

        n_cells = 2 * n_rows // tile_rows + 1
        query_probes = scratch.materialize(
            _build_query_probes(queries, lsh, n_probes, n_cells)
        )
        results = scratch.materialize(
            rank(_index_entries(index, n_cells), query_probes)
        )
        results = results.filter(size("nearest") == k)
        incomplete = queries.join(
            results, col("vec_id") == col("query_id"), "left_anti"
        )
        if not incomplete.isEmpty():
            results = results.union(
                rank(_assign_single_bucket(index), _assign_single_bucket(incomplete))
            )
        return materialize(_explode_ranked_neighbours(results))


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Run a brute-force search in blocks. This is the ground truth for measuring recall."""
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    dimension = _max_dimension(vectors, queries)
    inputs = _assign_single_bucket(vectors), _assign_single_bucket(queries)
    return _explode_ranked_neighbours(
        rerank(*inputs, k, dimension, tile_components // dimension + 1)
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return (
        df.filter(isnotnull("vec_id") & is_finite & exists(embedding, lambda x: x != 0))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(embedding).alias("embedding"))
    )


def _max_dimension(vectors: DataFrame, queries: DataFrame) -> int:
    return vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 1


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(i, max_rows)
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def _build_index(vectors: DataFrame, lsh: CrossPolytopes) -> DataFrame:
    """Add a ``buckets`` column with each vector's bucket id in each hash table."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, lsh.rows_at_once()):
            buckets = lsh.buckets(as_matrix(batch["embedding"], lsh.dimension))
            bounds = np.arange(len(batch) + 1) * lsh.tables
            yield batch.append_column("buckets", list_array(buckets.ravel(), bounds))

    return vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
    )


def _limit_duplicate_vectors(index: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector; the rest always lose the tie-break on id."""
    row_num = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        index.withColumn("place", row_num).filter(col("place") <= k + 1).drop("place")
    )


def _index_entries(index: DataFrame, n_cells: int) -> DataFrame:
    entries = index.select(
        "vec_id", "embedding", posexplode("buckets").alias("table", "bucket")
    )
    cell = col("table").cast("long") * n_cells + col("bucket") % n_cells
    return entries.select(
        "vec_id", "embedding", cell.alias("cell"), array("bucket").alias("buckets")
    )


def _assign_single_bucket(df: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    return df.select(
        "vec_id", "embedding", zero.alias("cell"), array(zero).alias("buckets")
    )


def _build_query_probes(
    queries: DataFrame, lsh: CrossPolytopes, n_probes: int, n_cells: int
) -> DataFrame:
    """Return one row per query and probed cell, listing the buckets to probe in that cell."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, lsh.rows_at_once(n_probes) // min(n_probes, n_cells) + 1
        ):
            matrix = as_matrix(batch["embedding"], lsh.dimension)
            for table in range(lsh.tables):
                probed = lsh.probes(matrix, table, n_probes)
                buckets = np.take_along_axis(
                    probed, np.argsort(probed % n_cells), axis=1
                ).ravel()
                rows = np.repeat(np.arange(len(batch)), probed.shape[1])
                bounds = run_bounds(rows, buckets % n_cells)
                yield (
                    batch.take(rows[bounds[:-1]])
                    .append_column(
                        "cell",
                        pa.array(table * n_cells + buckets[bounds[:-1]] % n_cells),
                    )
                    .append_column("buckets", list_array(buckets, bounds))
                )

    return queries.mapInArrow(
        probe, f"{queries.schema.toDDL()}, cell long, buckets array<long>"
    )


def _calibrate_probes(
    ground_truth: DataFrame,
    index: DataFrame,
    sample: DataFrame,
    lsh: CrossPolytopes,
    recall: float,
) -> int:
    """Return the minimum number of probes per table that reaches ``recall`` on the sample."""
    pairs = (
        broadcast(_explode_ranked_neighbours(ground_truth))
        .join(index, "vec_id")
        .select("query_id", "buckets")
    )
    pairs = pairs.toArrow()
    sample = sample.toArrow().sort_by("vec_id")
    if not len(pairs):
        return 1
    queries = as_matrix(sample["embedding"].combine_chunks(), lsh.dimension)
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), pairs["query_id"].to_numpy()
    )
    buckets = (
        pairs["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, lsh.tables)
    )
    min_probes = np.full(len(pairs), np.inf)
    n_probes = 16
    while np.isfinite(min_probes).mean() < recall and n_probes < 4 * lsh.bucket_count:
        n_probes *= 4
        batch_size = lsh.rows_at_once(n_probes)
        for start in range(0, len(queries), batch_size):
            idx = np.flatnonzero(
                (query_idx >= start) & (query_idx < start + batch_size)
            )
            for table in range(lsh.tables):
                probed = lsh.probes(
                    queries[start : start + batch_size], table, n_probes
                )
                hits, pos = np.nonzero(
                    probed[query_idx[idx] - start] == buckets[idx, table, None]
                )
                min_probes[idx[hits]] = np.minimum(min_probes[idx[hits]], pos + 1)
    return int(min(np.quantile(min_probes, recall, method="higher"), lsh.bucket_count))


def _explode_ranked_neighbours(results: DataFrame) -> DataFrame:
    return results.select(
        "query_id", posexplode("nearest").alias("place", "neighbour")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "neighbour.vec_id",
        (0 - col("neighbour.negated_score")).alias("score"),
    )
