"""Validation and staging queries for landing files, run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart.plans.landing import validation
from policymart.schemas import CUSTOMER_FEED
from policymart.sources.database import Database
from policymart.sources.feed_files import read_feed
from policymart.sources.jdbc import JdbcDatabase
from policymart.sources.replay import write_line_files
from policymart.sources.scratch import Scratch
from policymart.sources.tables import ParquetFolder, read_deliveries

OUTSIDE_STAGING_TABLE = "staging.customer_feed"


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines that would cause a strict load to reject their file."""
    return validation.find_invalid_lines(
        ParquetFolder(spark, data_dir).read("landing_lines")
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed field: null, blank and distinct counts, maximum length and mode."""
    return validation.profile_fields(read_deliveries(ParquetFolder(spark, data_dir)))


def _landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = Scratch(spark).path("landing")
    write_line_files(ParquetFolder(spark, data_dir).read("landing_lines"), landing_dir)
    return landing_dir
