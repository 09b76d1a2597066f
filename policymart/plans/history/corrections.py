"""Upsert late-arriving and corrected rows into the history tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from policymart.config import CUT_MONTH
from policymart.operators.aggregates import last_per_key
from policymart.operators.joins import broadcast_if_small
from policymart.plans.history.cleansing import (
    clean_customers,
    cleanser,
    default_district,
)
from policymart.plans.history.reload import months_of
from policymart.plans.history.screening import quarantine
from policymart.schemas import CUSTOMER_FEED, MONTH, SNAPSHOT_KEY, Feed
from policymart.sources.scratch import Scratch
from policymart.sources.warehouse import HISTORY_LAYOUT, Warehouse

# Sort columns that order rows with the same key from earliest to latest arrival.
DELIVERY_ORDER = ("arrived_at", "file_name", "line_no")

CORRECTIONS_TABLE = "customer_corrections"

_HISTORY = CUSTOMER_FEED.history


def merge_corrections(
    warehouse: Warehouse, df: DataFrame, cut_month: str = CUT_MONTH
) -> None:
    """Upsert the latest row per customer and month, replacing all existing rows with that key.

    The applied rows are saved to ``customer_corrections`` with their ``origin``, which is preserved
    if the same line is merged again. Only the affected months are rewritten.
    """
    key = list(SNAPSHOT_KEY)
    line_key = [*SNAPSHOT_KEY, *DELIVERY_ORDER]
    quarantine(warehouse, df, CUSTOMER_FEED)
    updates = clean_customers(df, _get_pinned_default_district(warehouse, cut_month))
    existing = warehouse.read(_HISTORY).filter(col(MONTH).isin(months_of(updates)))
    existing_keys = (
        existing.select(*key).distinct().withColumn("origin", lit("updated"))
    )
    latest = last_per_key(updates, key, DELIVERY_ORDER).join(existing_keys, key, "left")
    if warehouse.exists(CORRECTIONS_TABLE):
        warehouse.recover(CORRECTIONS_TABLE)
        prior = warehouse.read(CORRECTIONS_TABLE).select(
            *line_key, col("origin").alias("earlier")
        )
        latest = latest.join(prior, line_key, "left")
        latest = latest.withColumn("origin", coalesce("earlier", "origin")).drop(
            "earlier"
        )
    warehouse.replace(CORRECTIONS_TABLE, latest.fillna({"origin": "inserted"}))
    _upsert_history(warehouse, CUSTOMER_FEED, warehouse.read(CORRECTIONS_TABLE))


def merge_late_rows(
    warehouse: Warehouse, df: DataFrame, feed: Feed, cut_month: str = CUT_MONTH
) -> None:
    """Upsert rows for months before the cutoff, replacing all rows of matching customer-months."""
    quarantine(warehouse, df, feed)
    # Filters are evaluated in order, so only the late-arriving rows are validated a second time.
    late_rows = df.filter(col(MONTH) < cut_month)
    if feed == CUSTOMER_FEED:
        cleansed = clean_customers(
            late_rows, _get_pinned_default_district(warehouse, cut_month)
        )
    else:
        cleansed = cleanser(feed, warehouse)(late_rows)
    with Scratch(warehouse.spark) as scratch:
        _upsert_history(warehouse, feed, scratch.materialize(cleansed))


def history_with_merge_status(warehouse: Warehouse) -> DataFrame:
    """Return customer history with each row marked as ``updated``, ``inserted`` or ``kept``."""
    origins = warehouse.read(CORRECTIONS_TABLE).select(*SNAPSHOT_KEY, "origin")
    joined = warehouse.read(_HISTORY).join(
        broadcast_if_small(origins), list(SNAPSHOT_KEY), "left"
    )
    return joined.fillna({"origin": "kept"}).select(*CUSTOMER_FEED.fields, "origin")


def _upsert_history(warehouse: Warehouse, feed: Feed, updates: DataFrame) -> None:
    """Upsert materialized ``updates`` into the feed's history table by customer and month."""
    key = list(SNAPSHOT_KEY)
    months = months_of(updates)
    warehouse.recover(feed.history)
    existing = warehouse.read(feed.history).filter(col(MONTH).isin(months))
    unchanged = existing.join(
        broadcast_if_small(updates.select(*key).distinct()), key, "left_anti"
    )
    merged = unchanged.unionByName(updates.select(*feed.fields))
    warehouse.note_changes(feed, months)
    warehouse.revise(feed.history, merged, HISTORY_LAYOUT, months)


def _get_pinned_default_district(warehouse: Warehouse, cut_month: str) -> str | None:
    """Return the default district for this cutoff month, saved as a table property on first use.

    Late-arriving rows modify the months the default is computed from, so without pinning a rerun
    could impute a different district for the same rows.
    """
    property_key = f"policymart.default_district.{cut_month}"
    district = warehouse.get_property(_HISTORY, property_key)
    if district is None:
        district = default_district(warehouse.read(_HISTORY), cut_month) or ""
        warehouse.set_property(_HISTORY, property_key, district)
    return district or None
