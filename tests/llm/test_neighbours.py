"""Test nearest neighbour search against brute-force inner products on synthetic vectors."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from policymart.llm.neighbours import exact_neighbours, nearest_neighbours
from policymart.llm.neighbours.polytopes import CrossPolytopes, hadamard
from policymart.llm.queries import embedding_neighbours, read_table
from policymart.sources.tables import literal_table


def table(spark, rows):
    vectors = literal_table(spark, rows, "vec_id long, embedding array<double>")
    return vectors.withColumns(
        {name: lit(name) for name in ("cell", "buckets", "score", "rank")}
    )


def brute_force_neighbours(matrix, k):
    neighbours = []
    for query_id in range(0, len(matrix), 20):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k = [int(n) for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)
        ]
    return neighbours


def recall_at_k(actual, matrix, k):
    actual, expected = sorted(actual.collect()), brute_force_neighbours(matrix, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [matrix[row.query_id] @ matrix[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(dot_products, rel=1e-12)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)) == pytest.approx(np.array(signs) / 4)


def test_probes_start_at_own_bucket_and_are_prefix_of_full_sequence():
    vectors = np.random.default_rng(0).normal(size=(50, 7))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lsh = CrossPolytopes(7, 1.0, min_buckets=1000, tables=2, seed=0)
    for table_index, n_probes in product(range(2), (1, 30)):
        all_probes = lsh.probes(unit_vectors, table_index, lsh.bucket_count)
        assert (np.sort(all_probes) == np.arange(1024)).all()
        assert (all_probes[:, 0] == lsh.buckets(unit_vectors)[:, table_index]).all()
        assert (
            lsh.probes(unit_vectors, table_index, n_probes) == all_probes[:, :n_probes]
        ).all()


def test_recall_on_embeddings_table(spark, large_dir):
    rows = read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    assert recall_at_k(embedding_neighbours(spark, large_dir), matrix, 20) >= 0.95


def test_recall_beyond_calibration_sample_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.3, size=(6000, 1))
    matrix[::3] = matrix[0] + rng.normal(size=(2000, 24)) / 1000
    matrix[::6] = matrix[0]
    vectors = table(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    limits = {"tile_components": 24 * 300}
    approximate = nearest_neighbours(
        vectors, queries, k=10, calibration_queries=100, **limits
    )
    assert recall_at_k(approximate, matrix, 10) >= 0.9
    exact = exact_neighbours(vectors, queries, k=10, **limits)
    assert sorted(exact.collect()) == brute_force_neighbours(matrix, 10)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0]),
        (3, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
    ]
    vectors = table(spark, [*valid, *enumerate(invalid, 10), (None, [9.0, 9.0])])
    actual = nearest_neighbours(vectors, vectors.filter("vec_id = 1 OR vec_id >= 10"))
    assert sorted(actual.collect()) == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert nearest_neighbours(table(spark, rows), table(spark, rows)).collect() == []
