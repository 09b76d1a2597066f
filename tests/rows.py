"""Helpers for building synthetic rows, with valid defaults for unspecified fields."""

from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from policymart.schemas import FLAGS, Feed
from policymart.sources.tables import literal_table

VALID_FIELD_VALUES = {
    "customer_id": "1",
    "snapshot_month": "201011",
    "agency_code": "0001",
    "segment_code": "100000",
    "sex": "F",
    "age": "40",
    "geo_code": "0101001",
    "income": "2000.00",
    "status_code": "A",
    "signup_date": "01/01/2009",
    "product_code": "0001",
    "channel_code": "01",
    "currency": "PEN",
    "start_date": "01/01/2010",
    "expiry_date": "01/01/2011",
    "premium": "100.00",
    "sum_insured": "5000.00",
    "commission": "10.00",
    **dict.fromkeys(FLAGS, "0"),
    "file_name": "made_up.csv",
    "arrived_at": datetime(2010, 12, 1, tzinfo=UTC),
}


def history(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Create a DataFrame with the schema of the feed's history table."""

    def cast_value(field: str, value):
        return Decimal(value) if field in feed.amounts and value is not None else value

    values = [
        [cast_value(field, (VALID_FIELD_VALUES | row)[field]) for field in feed.fields]
        for row in rows
    ]
    return literal_table(spark, values, feed.history_schema)


def create_feed_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw feed rows, assigning line numbers in input order."""
    columns = (*feed.fields, "file_name", "line_no", "arrived_at")
    rows_with_defaults = (
        VALID_FIELD_VALUES | {"line_no": line_no} | row
        for line_no, row in enumerate(rows, 2)
    )
    return literal_table(
        spark,
        ([row[name] for name in columns] for row in rows_with_defaults),
        feed.schema,
    )


def write_feed_file(directory: Path, feed: Feed, suffix: str, *rows: dict) -> None:
    """Write one feed file in the source system's format."""
    lines = [
        "HEADER",
        *(
            ";".join((VALID_FIELD_VALUES | row)[field] for field in feed.fields)
            for row in rows
        ),
    ]
    directory.mkdir(exist_ok=True)
    content = "".join(f"{line}\r\n" for line in lines).encode("cp1252")
    (directory / feed.file_pattern.replace("*", suffix)).write_bytes(content)


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row, using only ``columns`` if given."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def list_data_files(directory: Path) -> set[Path]:
    """List the data files under a directory. Spark gives every file it writes a new name."""
    return set(directory.rglob("part-*"))
