"""Sketch-based approximate queries, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from policymart.functions.money import cast_decimals_to_double
from policymart.plans.estimates import sketches
from policymart.plans.rfm.metrics import base_metrics
from policymart.plans.warehouse.star import Star
from policymart.sources.scratch import materialize
from policymart.sources.tables import ParquetFolder, read_histories, read_policies


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile cutoffs. Tied values get the same score."""
    metrics = materialize(base_metrics(Star.from_inputs(spark, data_dir).fact))
    return cast_decimals_to_double(sketches.approximate_scores(metrics))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per product by month, trailing quarter and year to date."""
    return sketches.customer_reach(read_policies(spark, data_dir))


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate premium percentiles in soles per product and channel."""
    return sketches.premium_quantiles(read_policies(spark, data_dir))


def approx_dominant_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products, districts and agencies with at least 1% of history rows."""
    customers, policies, _ = read_histories(ParquetFolder(spark, data_dir))
    policy_codes = sketches.dominant_codes(policies, ["customer_id", "product_code"])
    return policy_codes.union(
        sketches.dominant_codes(customers, ["geo_code", "agency_code"])
    )
