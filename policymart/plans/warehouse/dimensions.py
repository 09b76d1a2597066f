"""The ten dimensions: four copied from master tables, five code lists and the month calendar."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit

from policymart import codes
from policymart.concurrency import map_concurrently
from policymart.config import CALENDAR
from policymart.functions.months import Period
from policymart.operators.aggregates import union_all
from policymart.operators.constraints import require_unique_key
from policymart.operators.joins import broadcast_if_small
from policymart.schemas import CUSTOMER, FEEDS, MONTH
from policymart.sources.scratch import materialize
from policymart.sources.tables import TableSource, literal_table
from policymart.sources.warehouse import Warehouse

# Spanish month abbreviations used in calendar labels.
MONTH_NAMES = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. Its key has the same name as the fact table's foreign key.

    ``fixed_members`` holds all members of a code list, or the placeholders of a master dimension.
    """

    name: str
    key: str
    labels: tuple[str, ...]
    fixed_members: tuple[tuple, ...] = ()
    key_type: str = "string"

    @property
    def table(self) -> str:
        """The name of the dimension's warehouse table."""
        return f"dim_{self.name}"

    @property
    def master(self) -> str:
        """The name of the source table for a master dimension."""
        return f"{self.name}_master"


AGENCY = Dimension("agency", "agency_code", ("agency_name",))
SEGMENT = Dimension(
    "segment",
    "segment_code",
    ("segment_name", "segment_group"),
    codes.PLACEHOLDER_SEGMENTS,
)
DISTRICT = Dimension(
    "district",
    "geo_code",
    ("district", "province", "department"),
    codes.PLACEHOLDER_DISTRICTS,
)
PRODUCT = Dimension("product", "product_code", ("product_name",))
SEX = Dimension("sex", "sex", ("sex_name",), tuple(codes.SEX_LABELS.items()))
STATUS = Dimension(
    "status", "status_code", ("status",), tuple(codes.STATUS_LABELS.items())
)
CHANNEL = Dimension(
    "channel", "channel_code", ("channel",), tuple(codes.CHANNEL_LABELS.items())
)
AGE_BAND = Dimension(
    "age_band",
    "age_band_id",
    ("age_band",),
    tuple(enumerate(codes.AGE_LABELS, 1)),
    "int",
)
INCOME_BAND = Dimension(
    "income_band",
    "income_band_id",
    ("income_band",),
    tuple(enumerate(codes.INCOME_LABELS, 1)),
    "int",
)
CALENDAR_MONTH = Dimension("month", MONTH, ("year_no", "month_no", "label"))

MASTER_DIMENSIONS = (AGENCY, SEGMENT, DISTRICT, PRODUCT)
CODE_DIMENSIONS = (SEX, STATUS, CHANNEL, AGE_BAND, INCOME_BAND)
DIMENSIONS = (*MASTER_DIMENSIONS, *CODE_DIMENSIONS, CALENDAR_MONTH)


def derive_members(
    dimension: Dimension, masters: TableSource, calendar: Period = CALENDAR
) -> DataFrame:
    """Derive a dimension's members from its master table, its code list or the calendar."""
    if dimension == CALENDAR_MONTH:
        return month_calendar(masters.spark, calendar)
    if dimension in CODE_DIMENSIONS:
        return _fixed_members(masters.spark, dimension)
    master_rows = masters.read(dimension.master).withColumns(
        {dimension.key: col(dimension.key).cast("string"), "is_placeholder": lit(False)}
    )
    if not dimension.fixed_members:
        return master_rows
    placeholders = _fixed_members(masters.spark, dimension)
    missing = placeholders.join(
        broadcast_if_small(master_rows), dimension.key, "left_anti"
    )
    return union_all([master_rows, missing.withColumn("is_placeholder", lit(True))])


def month_calendar(spark: SparkSession, period: Period = CALENDAR) -> DataFrame:
    """Build one row per month with its year, month number and a label such as ``01-ene``."""
    months = [(month, *divmod(int(month), 100)) for month in period.months]
    return literal_table(
        spark,
        [
            (month, year, num, f"{num:02d}-{MONTH_NAMES[num - 1]}")
            for month, year, num in months
        ],
        f"{MONTH} string, year_no int, month_no int, label string",
    )


def create_dimensions(
    warehouse: Warehouse,
    masters: TableSource,
    dimensions: Iterable[Dimension] = DIMENSIONS,
    calendar: Period = CALENDAR,
) -> None:
    """Create any missing dimension tables, leaving existing ones unchanged."""
    missing = [
        dimension for dimension in dimensions if not warehouse.exists(dimension.table)
    ]
    refresh_dimensions(warehouse, masters, missing, calendar)


def refresh_dimensions(
    warehouse: Warehouse,
    masters: TableSource,
    dimensions: Iterable[Dimension] = DIMENSIONS,
    calendar: Period = CALENDAR,
) -> None:
    """Upsert dimensions from their sources. Raise if a master table has a null or duplicate key.

    Members no longer in the source are retained, since fact rows may still reference them.
    """

    def refresh(dimension: Dimension) -> None:
        members = derive_members(dimension, masters, calendar)
        warehouse.recover(dimension.table)
        if warehouse.exists(dimension.table):
            retired = warehouse.read(dimension.table).join(
                members, dimension.key, "left_anti"
            )
            members = members.unionByName(retired)
        if dimension in MASTER_DIMENSIONS:
            require_unique_key(members, [dimension.key], dimension.table)
        warehouse.replace(dimension.table, members.hint("rebalance"))

    map_concurrently(warehouse.spark, dimensions, refresh)


def find_unmatched_codes(histories: TableSource, masters: TableSource) -> DataFrame:
    """Find history codes missing from the master tables, with usage counts and month ranges."""

    def find_unmatched_rows(dimension: Dimension) -> DataFrame:
        (feed,) = (feed for feed in FEEDS if dimension.key in feed.fields)
        master_keys = broadcast_if_small(
            masters.read(dimension.master).select(dimension.key)
        )
        return (
            histories.read(feed.history)
            .filter(isnotnull(dimension.key))
            .join(master_keys, dimension.key, "left_anti")
            .select(
                lit(dimension.name).alias("dimension_name"),
                col(dimension.key).alias("code"),
                CUSTOMER,
                MONTH,
            )
        )

    return (
        union_all(map(find_unmatched_rows, MASTER_DIMENSIONS))
        .groupBy("dimension_name", "code")
        .agg(
            count("*").alias("row_count"),
            count_distinct(CUSTOMER).alias("customers"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
    )


def add_missing_members(
    warehouse: Warehouse, histories: TableSource, masters: TableSource
) -> DataFrame:
    """Insert a placeholder member with empty labels per unmatched code, and return those codes."""
    unmatched = materialize(find_unmatched_codes(histories, masters))

    def insert_placeholders(dimension: Dimension) -> None:
        placeholders = unmatched.filter(col("dimension_name") == dimension.name).select(
            col("code").alias(dimension.key),
            *(lit("").alias(label) for label in dimension.labels),
            lit(True).alias("is_placeholder"),
        )
        members = warehouse.read(dimension.table)
        warehouse.append(
            dimension.table, placeholders.join(members, dimension.key, "left_anti")
        )

    map_concurrently(warehouse.spark, MASTER_DIMENSIONS, insert_placeholders)
    return unmatched


def _fixed_members(spark: SparkSession, dimension: Dimension) -> DataFrame:
    labels = ", ".join(f"{label} string" for label in dimension.labels)
    schema = f"{dimension.key} {dimension.key_type}, {labels}"
    return literal_table(spark, dimension.fixed_members, schema)
