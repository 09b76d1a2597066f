"""Entry points that run the dashboard reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from policymart.functions.money import cast_decimals_to_double
from policymart.plans.reports import customers, sales, trends
from policymart.plans.reports.dashboard import publish_dashboard
from policymart.plans.rfm.mart import customer_mart
from policymart.plans.rfm.scoring import segments
from policymart.plans.warehouse.dimensions import (
    AGENCY,
    CODE_DIMENSIONS,
    DISTRICT,
    PRODUCT,
)
from policymart.plans.warehouse.queries import warehouse_with_fact
from policymart.plans.warehouse.star import Star
from policymart.schemas import CUSTOMER, POLICY_FEED
from policymart.sources.scratch import Scratch, materialize
from policymart.sources.tables import ParquetFolder


def report_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales channel's share of all transactions."""
    return sales.channel_share(Star.from_inputs(spark, data_dir))


def report_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products ranked by premium share, with their total commission."""
    return cast_decimals_to_double(
        sales.product_share(Star.undated_sums(spark, data_dir))
    )


def report_channel_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agencies by premium in each sales channel."""
    return cast_decimals_to_double(
        sales.top_agencies(Star.undated_sums(spark, data_dir))
    )


def report_geo_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up premium and customer counts from district to country level."""
    return cast_decimals_to_double(
        sales.geo_premium(Star.undated_sums(spark, data_dir))
    )


def report_premium_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube premium, commission and customer counts by month, channel, product and status."""
    # The cube scans the fact table twice, so materialize the required columns once.
    columns = (
        CUSTOMER,
        *sales.CUBE_DIMENSIONS,
        "currency",
        "total_premium",
        "total_commission",
    )
    fact = materialize(Star.from_inputs(spark, data_dir).fact.select(*columns))
    return cast_decimals_to_double(sales.premium_cube(fact))


def report_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premium and customer counts per closed month, with monthly and mean premium change."""
    return cast_decimals_to_double(
        trends.monthly_growth(Star.undated_sums(spark, data_dir).fact)
    )


def report_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months of premium by linear trend, overall and by product, channel and agency."""
    return trends.sales_forecast(Star.undated_sums(spark, data_dir).fact)


def forecast_premium_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter's premium per agency and product using exponential smoothing."""
    return trends.smoothed_forecast(Star.undated_sums(spark, data_dir).fact)


def report_vip_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VIP customers with their segment, preferred channel and latest totals."""
    return cast_decimals_to_double(customers.vip_customers(_mart(spark, data_dir)))


def report_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer counts, premium and RFM metrics by employment status."""
    return cast_decimals_to_double(
        customers.summarise_by_employment(_mart(spark, data_dir))
    )


def report_segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's demographics with the overall customer base."""
    return customers.segment_demographics(_mart(spark, data_dir))


def report_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-sell leads: high-segment customers and the product flags they lack."""
    return cast_decimals_to_double(customers.cross_sell_leads(_mart(spark, data_dir)))


def report_retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value customers with poor recency to target with a loyalty programme."""
    return cast_decimals_to_double(
        customers.retention_risk(segments(Star.from_inputs(spark, data_dir).fact))
    )


def report_expiring_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewal call list: higher-value customers' policies expiring within 90 days."""
    policies = ParquetFolder(spark, data_dir).read(POLICY_FEED.history)
    scored = segments(Star.from_inputs(spark, data_dir).fact)
    return cast_decimals_to_double(customers.expiring_policies(policies, scored))


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten dashboard tables from a stored warehouse and return their control totals."""
    source = ParquetFolder(spark, data_dir)
    warehouse = warehouse_with_fact(source, AGENCY, DISTRICT, PRODUCT, *CODE_DIMENSIONS)
    return publish_dashboard(warehouse, Scratch(spark).path("dashboard"))


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    star = Star.from_inputs(spark, data_dir).materialized()
    return customer_mart(star, segments(star.fact))
