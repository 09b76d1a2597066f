"""Compare approximate query results with exact values computed by brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from policymart.config import CLOSED_MONTHS
from policymart.definitions import sql_definition
from policymart.plans.estimates import queries, sketches
from tests.comparison import run_sql, assert_same_rows
from tests.rows import count_row_occurrences


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_rfm_scores_are_monotonic_and_close_to_exact_quintiles(spark, data_dir):
    rows = queries.approx_rfm_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], run_sql(data_dir, sql_definition("rfm_base_metrics"))
    )
    assert all(
        row.score == row.r_score + 2 * row.f_score + 3 * row.m_score for row in rows
    )
    for metric, direction in (("recency", -1), ("frequency", 1), ("monetary", 1)):
        values = [
            float("-inf") if row[metric] is None else direction * row[metric]
            for row in rows
        ]
        value_scores = sorted(
            set(zip(values, (row[f"{metric[0]}_score"] for row in rows)))
        )
        values.sort()
        assert len(value_scores) == len(set(values))
        assert [score for _, score in value_scores] == sorted(
            score for _, score in value_scores
        )
        for value, score in value_scores:
            assert bisect_left(values, value) / len(values) <= score / 5 + 0.01
            assert bisect_right(values, value) / len(values) >= (score - 1) / 5 - 0.01
            assert score == 1 or value > float("-inf")


def test_approx_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    customers = defaultdict(set)
    line_counts = Counter()
    months = CLOSED_MONTHS.months
    query = "SELECT product_code, snapshot_month, customer_id FROM policy_history"
    for product, month, customer in run_sql(data_dir, query):
        if product is not None and month in months:
            customers[product, month].add(customer)
            line_counts[product, month] += 1

    rows = queries.approx_customer_reach(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in rows} == line_counts
    for product, month, _, *estimates in rows:
        ytd_months = months[: months.index(month) + 1]
        for estimate, window in zip(
            estimates, (ytd_months[-1:], ytd_months[-3:], ytd_months), strict=True
        ):
            exact_count = len(set().union(*(customers[product, m] for m in window)))
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_reach_above_sketch_size_is_invariant_to_duplicates_and_partitioning(spark):
    lines_df = spark.range(300_000).select(
        (col("id") % 200_000).cast("string").alias("customer_id"),
        when(col("id") < 150_000, "201001").otherwise("201002").alias("snapshot_month"),
        lit("0001").alias("product_code"),
    )
    columns = ("snapshot_month", "month_customers", "year_customers")
    baseline = count_row_occurrences(sketches.customer_reach(lines_df), *columns)
    assert max(baseline)[1:] == pytest.approx((150_000, 200_000), rel=0.05)
    assert (
        count_row_occurrences(
            sketches.customer_reach(lines_df.union(lines_df).repartition(5)), *columns
        )
        == baseline
    )


def test_approx_premium_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    premiums_by_group = defaultdict(list)
    query = """
        SELECT product_code, channel_code,
            (premium::DECIMAL(24, 2) * if(currency = 'USD', 3.79, 1))::DOUBLE AS soles
        FROM policy_history WHERE currency IN ('PEN', 'USD') AND premium IS NOT NULL ORDER BY soles
    """
    for product, channel, premium in run_sql(data_dir, query):
        premiums_by_group[product, channel].append(premium)

    rows = queries.approx_premium_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        k: len(v) for k, v in premiums_by_group.items()
    }
    for product, channel, count, *quantiles in rows:
        values = premiums_by_group[product, channel]
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count + 1
                and upper_rank >= (probability - 0.005) * count - 1
            )


def test_approx_dominant_codes_includes_heavy_hitters_and_excludes_rare_codes(
    spark, data_dir
):
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_dominant_codes(spark, data_dir).collect()
    }
    checked_keys = set()
    for table, columns in (
        ("policy_history", ("customer_id", "product_code")),
        ("customer_history", ("geo_code", "agency_code")),
    ):
        for column in columns:
            query = f"SELECT {column}, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY 1"
            exact_counts = dict(run_sql(data_dir, query))
            total_rows = sum(exact_counts.values())
            for code, count in exact_counts.items():
                if (column, code) in estimates:
                    checked_keys.add((column, code))
                    assert (
                        count
                        >= 0.005 * total_rows
                        >= abs(estimates[column, code] - count)
                    )
                else:
                    assert count < 0.01 * total_rows
    assert checked_keys == set(estimates)
