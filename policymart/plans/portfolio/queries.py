"""Queries that run the portfolio analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from policymart.functions.money import cast_decimals_to_double
from policymart.plans.portfolio import baskets, premiums, renewals, retention
from policymart.plans.warehouse.star import Star
from policymart.schemas import CUSTOMER_FEED
from policymart.sources.tables import ParquetFolder, read_policies


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who still hold a policy in later months."""
    return retention.cohort_retention(read_policies(spark, data_dir))


def customer_coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's continuous coverage spells, with lapses and reactivations."""
    return retention.coverage_spells(read_policies(spark, data_dir))


def report_agency_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's customer and premium retention from period start to period end."""
    customers = ParquetFolder(spark, data_dir).read(CUSTOMER_FEED.history)
    return cast_decimals_to_double(
        retention.agency_retention(customers, read_policies(spark, data_dir))
    )


def premium_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly premium change into gained and lost customers, increases and decreases."""
    return cast_decimals_to_double(
        premiums.premium_bridge(read_policies(spark, data_dir))
    )


def premium_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by premium and compute their cumulative premium share."""
    return cast_decimals_to_double(
        premiums.premium_concentration(read_policies(spark, data_dir))
    )


def policy_renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of policies renewed within 30 days, per product and expiry month."""
    return renewals.renewal_rates(read_policies(spark, data_dir))


def policy_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link consecutive policy terms into renewal chains to measure continuous tenure."""
    return renewals.renewal_chains(read_policies(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products held by the same customers to identify cross-sell opportunities."""
    return baskets.product_affinity(read_policies(spark, data_dir))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product combinations frequently held by persons, as candidates for bundles."""
    return baskets.frequent_bundles(Star.undated_sums(spark, data_dir).fact)
