"""Merge late-arriving rows into finalized months and report the affected customers."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from policymart.concurrency import map_concurrently
from policymart.config import AS_OF, CUT_MONTH, USD_RATE
from policymart.operators.aggregates import union_all
from policymart.operators.sizing import splits_for_grouping
from policymart.plans.history.corrections import merge_late_rows
from policymart.plans.rfm.metrics import customer_metrics
from policymart.plans.rfm.scoring import score
from policymart.plans.warehouse.refresh import catch_up_fact
from policymart.schemas import CUSTOMER, FACT_TABLE, Feed
from policymart.sources.scratch import Scratch
from policymart.sources.warehouse import Warehouse

RESTATED_TABLE = "restated_customers"

_PRE_RESTATEMENT_TABLE = "figures_before_restatement"


def restate(
    warehouse: Warehouse,
    deliveries: Mapping[Feed, DataFrame],
    cut_month: str = CUT_MONTH,
    as_of: date = AS_OF,
    usd_rate: Decimal = USD_RATE,
) -> None:
    """Merge delivered rows dated before ``cut_month`` into history and rebuild their fact months.

    Writes every customer whose row count, premium or segment changed to ``restated_customers``.
    Quintile boundaries can shift, so this may include persons with no late-arriving rows. The
    pre-restatement snapshot is kept until that table is written, so an interrupted run can be
    resumed by calling this again.
    """

    def snapshot_metrics(scratch: Scratch, prefix: str) -> DataFrame:
        fact = warehouse.snapshot(FACT_TABLE)
        with splits_for_grouping(warehouse.spark):
            metrics = scratch.materialize(customer_metrics(fact, as_of, usd_rate))
        has_rfm = isnotnull("frequency")
        all_customers = union_all(
            [score(metrics.filter(has_rfm)), metrics.filter(~has_rfm)]
        )
        snapshot = all_customers.select(
            CUSTOMER, "fact_rows", "fact_premium", "rfm_segment"
        )
        column_names = (
            f"{prefix}_{metric}" for metric in ("rows", "premium", "segment")
        )
        return snapshot.toDF(CUSTOMER, *column_names)

    def merge_feed(feed: Feed) -> None:
        merge_late_rows(warehouse, deliveries[feed], feed, cut_month)

    with Scratch(warehouse.spark) as scratch:
        if not warehouse.exists(_PRE_RESTATEMENT_TABLE):
            warehouse.replace(_PRE_RESTATEMENT_TABLE, snapshot_metrics(scratch, "old"))
        map_concurrently(warehouse.spark, deliveries, merge_feed)
        catch_up_fact(warehouse)
        joined = warehouse.read(_PRE_RESTATEMENT_TABLE).join(
            snapshot_metrics(scratch, "new"), CUSTOMER, "full"
        )
        warehouse.replace(RESTATED_TABLE, _changes(joined.fillna(0)))
    warehouse.drop(_PRE_RESTATEMENT_TABLE)


def _changes(joined: DataFrame) -> DataFrame:
    premium_change = (col("new_premium") - col("old_premium")).alias("premium_change")
    diff = joined.select(
        CUSTOMER, "old_rows", "new_rows", premium_change, "old_segment", "new_segment"
    )
    return diff.filter(
        "old_rows != new_rows OR premium_change != 0 OR old_segment IS DISTINCT FROM new_segment"
    )
