"""Streaming jobs that incrementally update the customer tables from the customer feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from policymart.functions.parsing import is_valid_month
from policymart.operators.aggregates import last_per_key
from policymart.plans.history.cleansing import clean_customers
from policymart.plans.history.corrections import DELIVERY_ORDER
from policymart.schemas import CUSTOMER, CUSTOMER_FEED, MONTH
from policymart.sources.database import Database
from policymart.streaming.runs import (
    BATCH_ID,
    Batch,
    run_batches,
    write_batch,
    resolve_stream_id,
)

DISTINCT_LINES_TABLE = "distinct_customer_lines"
CURRENT_TABLE = "current_customer"


def deduplicate_lines(rows: DataFrame, database: Database, checkpoint: str) -> None:
    """Deduplicate raw lines across all batches and append them to ``distinct_customer_lines``."""
    stream_id = resolve_stream_id(checkpoint, database, DISTINCT_LINES_TABLE)
    run_batches(rows, checkpoint, stream_id, partial(append_new_lines, database))


def append_new_lines(database: Database, rows: DataFrame, batch: Batch) -> None:
    """Append the distinct lines of a micro-batch that were not seen in any earlier batch.

    Streaming ``dropDuplicates`` would store every line again in the state store and shuffle all
    its duplicates to one task. Instead, duplicates are partially aggregated before the shuffle
    and compared only with the stored lines for the same month.
    """
    month_partition = (
        when(is_valid_month(MONTH), col(MONTH)).otherwise("none").alias("filed_under")
    )
    lines_df = rows.select(
        *CUSTOMER_FEED.fields, month_partition, lit(batch.number).alias(BATCH_ID)
    )
    if database.exists(DISTINCT_LINES_TABLE):
        database.recover(DISTINCT_LINES_TABLE)
        batch_months = rows.agg(collect_set(month_partition)).first()[0]
        existing_df = database.read(DISTINCT_LINES_TABLE).filter(
            col("filed_under").isin(batch_months)
        )
        lines_df = lines_df.unionByName(
            existing_df.filter(col(BATCH_ID) < batch.number)
        )
    first_seen_df = lines_df.groupBy(*CUSTOMER_FEED.fields, "filed_under").agg(
        F.min(BATCH_ID).alias(BATCH_ID)
    )
    new_lines_df = first_seen_df.filter(col(BATCH_ID) == batch.number)
    write_batch(database, DISTINCT_LINES_TABLE, new_lines_df, batch, ["filed_under"])


def upsert_current_customers(
    rows: DataFrame, default_district: str | None, database: Database, checkpoint: str
) -> None:
    """Upsert each customer's latest row, by month then delivery order, for ``current_customers``."""
    cleansed_df = clean_customers(rows, default_district)
    stream_id = resolve_stream_id(checkpoint, database, CURRENT_TABLE)
    run_batches(
        cleansed_df, checkpoint, stream_id, partial(merge_current_customers, database)
    )


def merge_current_customers(database: Database, rows: DataFrame, batch: Batch) -> None:
    """Write the latest row per customer in a cleansed micro-batch without rewriting other rows.

    Superseded rows are filtered out on read until compaction removes them (merge-on-read).
    """
    latest_df = _latest_per_customer(rows.withColumn("rows_seen", lit(1)))
    write_batch(database, CURRENT_TABLE, latest_df, batch, fold=_latest_per_customer)


def current_customers(database: Database) -> DataFrame:
    """Return the latest row for each customer, with a cumulative ``rows_seen`` count."""
    return _latest_per_customer(database.read(CURRENT_TABLE).drop(BATCH_ID))


def _latest_per_customer(rows: DataFrame) -> DataFrame:
    return last_per_key(
        rows, [CUSTOMER], [MONTH, *DELIVERY_ORDER], summed=["rows_seen"]
    )
