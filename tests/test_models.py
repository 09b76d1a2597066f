"""Test ML models for accuracy on held-out months, absence of data leakage, and determinism."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from policymart.config import CLOSED_MONTHS, TRAINING_MONTHS
from policymart.definitions import sql_definition
from policymart.operators import clustering
from policymart.plans.models import queries
from policymart.plans.models.forecast import premium_backtest
from policymart.plans.models.lapse import lapse_backtest
from policymart.plans.models.lifetime_value import ValuationParams, lifetime_values
from policymart.plans.models.offers import recommend_offers
from policymart.schemas import FEEDS, MONTH, POLICY_FEED
from policymart.sources.tables import ParquetFolder, read_histories
from tests.comparison import run_sql
from tests.plans import fixed_partitions_conf, settings
from tests.rows import count_row_occurrences, history


def exclude_future_months(df):
    return df.filter(col(MONTH) <= TRAINING_MONTHS.last).repartition(5)


def get_premium_by_key(key, data_dir, start_month, end_month):
    query = f"""
        SELECT {key}, sum(premium)::DOUBLE FROM ({sql_definition("policies_in_soles")})
        WHERE snapshot_month IN {[m for m in CLOSED_MONTHS.months if start_month <= m <= end_month]}
        GROUP BY ALL
    """
    return defaultdict(
        float, {tuple(row[:-1]): row[-1] for row in run_sql(data_dir, query)}
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_clusters_converge_with_lower_inertia_than_rfm_segments(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(queries.cluster_customers_rfm(spark, data_dir).collect())
    customers = sorted(
        r for r in run_sql(data_dir, sql_definition("rfm_segments")) if None not in r
    )
    assert [row[:2] for row in rows] == [
        (customer[0], customer[-1]) for customer in customers
    ]

    points = np.array([customer[1:4] for customer in customers], dtype=float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    _, segments, clusters, distances = map(np.array, zip(*rows, strict=True))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters - 1], abs=1e-8
    )
    assert (centroid_distances.argmin(axis=1) + 1 == clusters).mean() >= 0.98
    points_by_segment = (points[segments == segment] for segment in set(segments))
    assert (distances**2).sum() < sum(
        ((p - p.mean(axis=0)) ** 2).sum() for p in points_by_segment
    )


def test_clusters_are_invariant_to_partitioning(spark, awkward_dir):
    baseline = count_row_occurrences(queries.cluster_customers_rfm(spark, awkward_dir))
    with settings(spark, fixed_partitions_conf(3)):
        assert (
            count_row_occurrences(queries.cluster_customers_rfm(spark, awkward_dir))
            == baseline
        )


def test_lapse_predictions_meet_auc_threshold_and_are_calibrated(spark, large_dir):
    rows = queries.predict_customer_lapse(spark, large_dir).collect()
    lapsed = np.array(
        [row.lapsed for row in sorted(rows, key=lambda row: row.lapse_probability)]
    )
    auc = np.cumsum(~lapsed)[lapsed].mean() / (~lapsed).sum()
    assert auc >= 0.62
    assert abs(np.mean([row.lapse_probability for row in rows]) - lapsed.mean()) <= 0.02


def test_lapse_predictions_cover_all_active_customers_without_leakage(awkward):
    histories = read_histories(awkward)
    rows = lapse_backtest(histories).collect()
    query = """
        SELECT customer_id, NOT bool_or(snapshot_month = '201012') FROM policy_history
        GROUP BY customer_id HAVING bool_or(snapshot_month = '201009')
    """
    assert sorted((r.customer_id, r.lapsed) for r in rows) == sorted(
        run_sql(awkward.path, query)
    )
    assert all(0 < row.lapse_probability < 1 for row in rows)
    train_only_result_df = lapse_backtest(
        [exclude_future_months(df) for df in histories]
    )
    assert count_row_occurrences(
        train_only_result_df, "customer_id", "lapse_probability"
    ) == Counter(row[:2] for row in rows)


def test_offer_uptake_beats_popularity_baseline(spark, large_dir):
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    query = (
        "SELECT DISTINCT customer_id, product_code, snapshot_month FROM policy_history"
    )
    for customer, product, month in run_sql(large_dir, query):
        if month <= "201012":
            (train_products if month <= "201009" else holdout_products)[customer].add(
                product
            )
    customer_counts = Counter(
        product for basket in train_products.values() for product in basket
    )
    catalogue = [
        code
        for (code,) in run_sql(large_dir, "SELECT product_code FROM product_master")
    ]
    catalogue.sort(key=lambda code: (-customer_counts[code], code))
    baseline_hits = sum(
        len(
            holdout_products[customer].intersection(
                [code for code in catalogue if code not in basket][:3]
            )
        )
        for customer, basket in train_products.items()
    )

    rows = queries.recommend_next_products(spark, large_dir).collect()
    assert all(
        row.taken_up == (row.product_code in holdout_products[row.customer_id])
        for row in rows
    )
    assert sum(row.taken_up for row in rows) > baseline_hits


def test_offers_exclude_owned_products_and_have_no_leakage(awkward):
    policies_df = awkward.read(POLICY_FEED.history)
    products_df = awkward.read("product_master")
    offers_by_customer = defaultdict(list)
    rows = sorted(recommend_offers(policies_df, products_df).collect())
    for row in rows:
        offers_by_customer[row.customer_id].append(row)
    query = """
        SELECT customer_id, list(product_code) FROM policy_history
        WHERE snapshot_month <= '201009' GROUP BY customer_id
    """
    catalogue = {row.product_code for row in products_df.collect()}
    for customer, owned_products in run_sql(awkward.path, query):
        offers, candidates = offers_by_customer.pop(customer, []), catalogue.difference(
            owned_products
        )
        assert [row.offer_rank for row in offers] == [1, 2, 3][: len(candidates)]
        assert len(candidates.intersection(row.product_code for row in offers)) == len(
            offers
        )
        assert offers == sorted(offers, key=lambda row: (-row.score, row.product_code))
    assert not offers_by_customer
    train_only_result_df = recommend_offers(
        exclude_future_months(policies_df), products_df
    ).drop("taken_up")
    assert count_row_occurrences(train_only_result_df) == Counter(
        row[:-1] for row in rows
    )


def test_premium_forecast_beats_training_mean_baseline(spark, large_dir):
    rows = queries.backtest_premium_forecast(spark, large_dir).collect()
    model_error = sum(abs(row.forecast_premium - row.actual_premium) for row in rows)
    assert (
        model_error
        < sum(abs(row.baseline_premium - row.actual_premium) for row in rows) / 2
    )


def test_premium_backtest_reports_correct_actuals_and_baseline_without_leakage(awkward):
    policies_df = awkward.read(POLICY_FEED.history)
    train_premiums = get_premium_by_key(
        "product_code", awkward.path, "201001", "201009"
    )
    holdout_premiums = get_premium_by_key(
        "product_code, snapshot_month", awkward.path, "201010", "201012"
    )
    rows = premium_backtest(policies_df).collect()
    assert Counter(row[:1] for row in rows) == {
        key: 3 for key in train_premiums if key != (None,)
    }
    for row in rows:
        assert float(row.actual_premium) == pytest.approx(holdout_premiums[row[:2]])
        assert row.baseline_premium == pytest.approx(train_premiums[row[:1]] / 9)
        assert row.forecast_premium >= 0
    train_only_result_df = premium_backtest(exclude_future_months(policies_df))
    assert count_row_occurrences(train_only_result_df, "forecast_premium") == Counter(
        row[-1:] for row in rows
    )


def test_premium_forecast_is_robust_to_single_outlier_month(spark):
    premiums = [100, 110, 120, 130, 140, 150, 160, 170, 18_000]
    policy_rows = (
        {MONTH: m, "premium": p} for m, p in zip(TRAINING_MONTHS.months, premiums)
    )
    forecast_df = premium_backtest(history(spark, POLICY_FEED, *policy_rows))
    assert set(count_row_occurrences(forecast_df, "forecast_premium")) == {
        (190,),
        (200,),
        (210,),
    }


def test_lifetime_value_predicts_holdout_quarter(spark, large_dir):
    histories = read_histories(ParquetFolder(spark, large_dir))
    quarter_params = ValuationParams(horizon_months=3, annual_discount_rate=0.0)
    train_histories = [exclude_future_months(df) for df in histories]
    rows = lifetime_values(train_histories, TRAINING_MONTHS, quarter_params).collect()
    holdout_premiums = get_premium_by_key("customer_id", large_dir, "201010", "201012")
    predicted = np.array([row.future_premium for row in rows])
    actual = np.array([holdout_premiums[row[:1]] for row in rows])
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.03)
    assert np.abs(predicted - actual).sum() < 0.2 * actual.sum()
    last_month_premiums = get_premium_by_key(
        "customer_id", large_dir, "201009", "201009"
    )
    naive_forecast = np.array([3 * last_month_premiums[row[:1]] for row in rows])
    assert (
        np.square(predicted - actual).sum() < np.square(naive_forecast - actual).sum()
    )


def test_lifetime_value_is_survival_weighted_discounted_sum(spark):
    months = CLOSED_MONTHS.months
    active_rows = [{MONTH: month} for month in months]
    cross_sell_rows = [
        {MONTH: month, "product_code": "0002", "premium": "24"} for month in months[-3:]
    ]
    lapsed_rows = [{"customer_id": "2", MONTH: month} for month in months[:2]]
    histories = [
        history(spark, feed, *active_rows, *cross_sell_rows, *lapsed_rows)
        for feed in FEEDS
    ]
    active, lapsed = sorted(lifetime_values(histories).collect())

    monthly_retention = (1 - active.lapse_probability) ** (1 / 3)
    growth = (24 / (11 + 1) + 0 / 2) / 2
    discounted_premiums = (
        monthly_retention**t * (124 + growth * t) / 1.1 ** (t / 12)
        for t in range(1, 61)
    )
    assert active.future_premium == pytest.approx(sum(discounted_premiums), abs=0.01)
    assert 0 < active.loyalty_budget < active.future_commission < active.future_premium
    assert (lapsed.is_active, lapsed.future_premium, lapsed.loyalty_budget) == (
        False,
        0,
        0,
    )


def test_lifetime_value_covers_paused_new_and_uninsured_customers(spark):
    def create_policy_rows(customer, product, months):
        return [
            {"customer_id": customer, "product_code": product, MONTH: month}
            for month in months
        ]

    months = CLOSED_MONTHS.months
    rows = [
        *create_policy_rows("back", "0001", months[:3] + months[4:]),
        *create_policy_rows("back", "0003", months[8:]),
        *create_policy_rows("grower", "0001", months),
        *create_policy_rows("new", "0002", ["201101"]),
        *create_policy_rows("paused", "0002", ["200912", *months[:-1]]),
        *create_policy_rows("steady", "0002", months),
    ]
    customers_df = history(spark, FEEDS[0], *rows, {"customer_id": "uninsured"})
    histories = [customers_df, *(history(spark, feed, *rows) for feed in FEEDS[1:])]
    _, cross_sell_candidate, new, paused, steady, uninsured = sorted(
        lifetime_values(histories).collect()
    )
    assert cross_sell_candidate.cross_sell_premium > steady.cross_sell_premium == 0
    assert new.is_active and new.future_premium > 0 == uninsured.future_premium
    assert (
        not paused.is_active
        and paused.return_probability == 1
        and paused.future_premium > 0
    )


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.k_means(spark.range(1000), ["id"], 2, start=col("id") > 0)
