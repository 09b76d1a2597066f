"""Test that results are unchanged when tasks fail after emitting partial output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from policymart.concurrency import map_concurrently
from policymart.llm import queries
from policymart.session import build_session
from tests.comparison import assert_same_rows

QUERIES = [
    queries.near_duplicate_components,
    queries.embedding_neighbours,
    queries.language_model_scores,
    queries.repeated_passage_removal,
    queries.stored_token_checksums,
    queries.packed_pieces,
    queries.sentence_piece_ids,
]


def rows_by_query(spark, data_dir):
    def collect_rows(query):
        rows = query(spark, data_dir).collect()
        return [
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in rows
        ]

    return dict(zip(QUERIES, map_concurrently(spark, QUERIES, collect_rows)))


def run_with_dying_tasks(data_dir):
    """Return each query's rows and the retry count when every ``mapInArrow`` task fails once."""
    settings = {"spark.sql.shuffle.partitions": "8", "spark.log.level": "OFF"}
    with build_session("dying tasks", "local[*,2]", settings) as spark:
        retries = spark.sparkContext.accumulator(0)
        map_in_arrow = DataFrame.mapInArrow

        def map_with_injected_failure(df, func, schema):
            def fail_first_attempt(batches):
                if TaskContext.get().attemptNumber():
                    retries.add(1)
                    yield from func(batches)
                    return
                for batch in func(batches):
                    yield batch.slice(0, len(batch) // 2)
                    break
                raise RuntimeError("this task is lost")

            return map_in_arrow(df, fail_first_attempt, schema)

        with patch.object(DataFrame, "mapInArrow", map_with_injected_failure):
            return rows_by_query(spark, data_dir), retries.value


@pytest.fixture(scope="module")
def runs(spark, small_dir):
    """Run with and without failures. The shared session never retries, so failures use a subprocess."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(run_with_dying_tasks, small_dir)
        return rows_by_query(spark, small_dir), *retry_future.result()


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_change_results(runs, query):
    expected, actual, retries = runs
    assert expected[query] and retries >= len(QUERIES)
    assert_same_rows(actual[query], expected[query])
