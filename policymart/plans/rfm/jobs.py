"""The segmentation job, run standalone or as the second step of the daily pipeline."""

from datetime import date
from decimal import Decimal

from policymart.concurrency import map_concurrently
from policymart.config import CALENDAR
from policymart.functions.months import Period
from policymart.operators.sizing import splits_for_grouping
from policymart.plans.rfm.mart import customer_mart
from policymart.plans.rfm.scoring import STANDARD_SCORECARD, ScoreCard, segments
from policymart.plans.rfm.summaries import overall_summary, segment_summary
from policymart.plans.warehouse.refresh import load_warehouse
from policymart.plans.warehouse.star import Star
from policymart.sources.database import Database
from policymart.sources.scratch import Scratch
from policymart.sources.tables import TableSource
from policymart.sources.warehouse import Warehouse

MART_TABLE = "customer_mart"
SUMMARY_TABLES = {
    "segment_summary": segment_summary,
    "overall_summary": overall_summary,
}


def segment_customers(
    warehouse: Warehouse,
    as_of: date,
    usd_rate: Decimal,
    location: str,
    card: ScoreCard = STANDARD_SCORECARD,
) -> Database:
    """Segment the persons in a warehouse and write the results to the database at ``location``.

    Overwrites ``customer_mart``, ``segment_summary`` and ``overall_summary``.
    """
    spark = warehouse.spark
    star = Star.stored(warehouse)
    mart_db = Database.at(spark, location)
    with Scratch(spark) as scratch, splits_for_grouping(spark):
        scored = segments(star.fact, as_of, usd_rate, card, scratch)
        tables = {
            MART_TABLE: customer_mart(star, scored, usd_rate),
            **{table: summarise(scored) for table, summarise in SUMMARY_TABLES.items()},
        }
        map_concurrently(
            spark, tables, lambda table: mart_db.replace(table, tables[table])
        )
    return mart_db


def run_daily_pipeline(
    feed_dir: str,
    cut_month: str,
    as_of: date,
    usd_rate: Decimal,
    location: str,
    master_data: TableSource,
    calendar: Period = CALENDAR,
    strict: bool = False,
) -> Database:
    """Load the feed files into ``<location>/warehouse``, then segment into ``<location>/mart``.

    A failed load raises, so the mart is never rebuilt from a partial load. In ``strict`` mode, a
    rejected delivery also raises and leaves both databases unchanged.
    """
    warehouse = load_warehouse(
        feed_dir, cut_month, f"{location}/warehouse", master_data, calendar, strict
    )
    return segment_customers(warehouse, as_of, usd_rate, f"{location}/mart")
