"""Entry points that build the RFM segments and customer mart from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policymart.config import AS_OF, CUT_MONTH, USD_RATE
from policymart.functions.money import cast_decimals_to_double
from policymart.plans.history.cleansing import reloaded_months
from policymart.plans.rfm import jobs, mart, metrics, restatement, scoring, summaries
from policymart.plans.rfm.scoring import METRICS, SCORED_COLUMNS
from policymart.plans.warehouse.dimensions import CODE_DIMENSIONS, DISTRICT
from policymart.plans.warehouse.fact import fact_rows
from policymart.plans.warehouse.queries import warehouse_with_fact
from policymart.plans.warehouse.star import Star
from policymart.schemas import CUSTOMER
from policymart.sources.database import Database
from policymart.sources.scratch import Scratch
from policymart.sources.tables import ParquetFolder, read_deliveries


def rfm_base_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's recency, frequency and mean premium in soles."""
    return cast_decimals_to_double(
        metrics.base_metrics(Star.from_inputs(spark, data_dir).fact)
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's exact quintile scores and segment (low, medium or high)."""
    scored = scoring.segments(Star.from_inputs(spark, data_dir).fact)
    return cast_decimals_to_double(scored.select(*SCORED_COLUMNS))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and mean metrics of each segment."""
    scored = scoring.segments(Star.from_inputs(spark, data_dir).fact)
    return cast_decimals_to_double(summaries.segment_summary(scored))


def rfm_overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean metrics across all persons as a baseline for the segments."""
    person_metrics = metrics.base_metrics(Star.from_inputs(spark, data_dir).fact)
    return cast_decimals_to_double(summaries.overall_summary(person_metrics))


def rfm_quintile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and value range of each score's quintile."""
    return summaries.quintile_bounds(
        scoring.segments(Star.from_inputs(spark, data_dir).fact)
    )


def rfm_segments_by_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments based on last purchase and active months, alongside the standard segment."""
    return cast_decimals_to_double(
        scoring.purchase_segments(Star.from_inputs(spark, data_dir).fact)
    )


def rfm_segments_by_text_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments with sign-up dates compared as strings, to match pre-migration results."""
    return cast_decimals_to_double(
        scoring.text_date_segments(Star.from_inputs(spark, data_dir).fact)
    )


def rfm_monthly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time segments for each month-end, using only data up to that month."""
    monthly = scoring.monthly_segments(Star.from_inputs(spark, data_dir).fact)
    return cast_decimals_to_double(
        monthly.select("as_of_month", CUSTOMER, *METRICS, "score", "rfm_segment")
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise segment transitions between consecutive month-ends."""
    monthly = scoring.monthly_segments(Star.from_inputs(spark, data_dir).fact)
    return summaries.segment_migration(monthly)


def project_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the segment distribution of existing persons for each of the next twelve months."""
    monthly = scoring.monthly_segments(Star.from_inputs(spark, data_dir).fact)
    return summaries.segment_mix_projection(monthly)


def update_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the metrics incrementally from the saved state and the reloaded months."""
    database = Database.in_scratch(spark)
    metrics.save_state(database, Star.from_inputs(spark, data_dir).fact)
    metrics.update_metrics(
        database, fact_rows(*reloaded_months(ParquetFolder(spark, data_dir)))
    )
    return cast_decimals_to_double(database.read(metrics.METRICS_TABLE))


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's current portfolio: all fact rows for their latest month."""
    return cast_decimals_to_double(
        mart.get_latest_month_rows(
            Star.from_inputs(spark, data_dir).materialized().fact
        )
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest-month demographics, location, generation and product flags."""
    return cast_decimals_to_double(
        mart.latest_profiles(Star.undated_sums(spark, data_dir))
    )


def customer_latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest-month premium, sum insured and commission in soles."""
    return cast_decimals_to_double(
        mart.latest_totals(Star.undated_sums(spark, data_dir).fact)
    )


def preferred_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest-month preferred sales channel, favouring policies in soles."""
    return mart.preferred_channels(Star.undated_sums(spark, data_dir))


def customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest profile, totals and preferred channel, without RFM scoring."""
    return cast_decimals_to_double(mart.measures(Star.undated_sums(spark, data_dir)))


def rfm_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job on a stored warehouse and read the customer mart back."""
    warehouse = warehouse_with_fact(
        ParquetFolder(spark, data_dir), DISTRICT, *CODE_DIMENSIONS
    )
    mart_db = jobs.segment_customers(
        warehouse, AS_OF, USD_RATE, Scratch(spark).path("mart")
    )
    return cast_decimals_to_double(mart_db.read(jobs.MART_TABLE))
