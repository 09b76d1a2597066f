"""Queries that run the integrity checks and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from policymart.functions.money import cast_decimals_to_double
from policymart.plans.quality import audits, checks
from policymart.plans.warehouse.dimensions import MASTER_DIMENSIONS
from policymart.plans.warehouse.star import Star
from policymart.schemas import POLICY_FEED
from policymart.sources.tables import ParquetFolder
from policymart.sources.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate keys in the master tables, customer history and flag history."""
    master_keys = {dimension.master: dimension.key for dimension in MASTER_DIMENSIONS}
    return checks.key_report(ParquetFolder(spark, data_dir), master_keys)


def check_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and over-length values in each fact column."""
    return checks.column_report(Star.from_inputs(spark, data_dir).fact)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codes with no dimension match in the fact table's ten foreign key columns."""
    return checks.orphan_report(Star.from_inputs(spark, data_dir))


def publish_checked_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid fact rows, quarantine invalid rows and return monthly counts of both."""
    warehouse = Warehouse.in_scratch(spark)
    checks.publish_checked(warehouse, Star.from_inputs(spark, data_dir))
    return checks.publication_summary(warehouse)


def audit_snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer-months that the fact join drops or fans out."""
    return audits.audit_join_cardinality(ParquetFolder(spark, data_dir))


def reconcile_fact_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile premium between policy history and the fact table, per month and currency."""
    fact = Star.undated_sums(spark, data_dir).fact
    return cast_decimals_to_double(
        audits.reconcile_premium(ParquetFolder(spark, data_dir), fact)
    )


def audit_signup_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag persons whose recency differs when sign-up dates are compared as strings, not dates."""
    return audits.signup_recency_audit(Star.from_inputs(spark, data_dir).fact)


def find_premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy lines with over 20 times the median premium for their product and currency."""
    policies = ParquetFolder(spark, data_dir).read(POLICY_FEED.history)
    return cast_decimals_to_double(audits.premium_outliers(policies))
