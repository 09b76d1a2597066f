"""Refresh all dashboard tables in one run."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from policymart.concurrency import map_concurrently
from policymart.config import AS_OF, CLOSED_MONTHS, USD_RATE
from policymart.functions.money import total
from policymart.functions.months import Period
from policymart.operators.aggregates import union_all
from policymart.operators.sizing import splits_for_grouping
from policymart.plans.reports import customers, sales, trends
from policymart.plans.rfm.mart import customer_mart
from policymart.plans.rfm.scoring import segments
from policymart.plans.warehouse.star import Star
from policymart.sources.database import Database
from policymart.sources.scratch import Scratch
from policymart.sources.warehouse import Warehouse


def publish_dashboard(
    warehouse: Warehouse,
    location: str,
    as_of: date = AS_OF,
    usd_rate: Decimal = USD_RATE,
    period: Period = CLOSED_MONTHS,
) -> DataFrame:
    """Overwrite the ten report tables in the database at ``location`` and return control totals.

    For consistency, all reports read the same fact table snapshot and a single customer mart
    built from that snapshot.
    """
    spark = warehouse.spark
    star = Star.stored(warehouse)
    dashboard = Database.at(spark, location)
    with Scratch(spark) as scratch, splits_for_grouping(spark):
        scored = segments(star.fact, as_of, usd_rate, scratch=scratch)
        mart = scratch.materialize(customer_mart(star, scored, usd_rate))
        reports = {
            "report_channel_share": sales.channel_share(star),
            "report_product_share": sales.product_share(star, usd_rate),
            "report_monthly_growth": trends.monthly_growth(star.fact, period, usd_rate),
            "report_sales_forecast": trends.sales_forecast(
                star.fact, period, usd_rate=usd_rate
            ),
            "report_geo_premium": sales.geo_premium(star, usd_rate),
            "report_channel_agency": sales.top_agencies(star, usd_rate=usd_rate),
            "report_vip_customers": customers.vip_customers(mart),
            "report_employment": customers.summarise_by_employment(mart),
            "report_cross_sell": customers.cross_sell_leads(mart),
            "report_retention_risk": customers.retention_risk(scored),
        }
        map_concurrently(
            spark, reports, lambda table: dashboard.replace(table, reports[table])
        )
    return union_all(_control_totals(dashboard, table) for table in reports)


def _control_totals(dashboard: Database, table: str) -> DataFrame:
    df = dashboard.read(table)
    premium_columns = [
        name for name in df.columns if name in ("premium", "total_premium")
    ]
    return df.agg(
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        total(premium_columns[0] if premium_columns else lit(0))
        .cast("double")
        .alias("premium_sum"),
    )
