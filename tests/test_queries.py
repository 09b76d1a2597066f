"""Compare each built-in query with its SQL definition on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from policymart.catalogue import discover_queries
from policymart.definitions import has_sql_definition, sql_definition
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected comparisons to a thread pool up front and yield their futures.

    They run concurrently because a single query on small tables leaves most cores idle.
    """

    def compare(name: str, data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if has_sql_definition(name):
            assert_matches_sql(result_df, sql_definition(name), data_dir)
        else:
            result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_estimate_or_model_runs_on_empty_tables(comparisons, name, tables):
    comparisons[name, tables].result()


def test_only_estimates_and_models_lack_sql_definitions():
    modules_without_sql = {
        QUERIES[name].__module__ for name in QUERIES if not has_sql_definition(name)
    }
    assert modules_without_sql == {
        "policymart.plans.estimates.queries",
        "policymart.plans.models.queries",
    }
