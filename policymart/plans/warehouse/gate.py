"""Data quality gate that rejects a whole delivery before loading if any of it is invalid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from policymart.concurrency import map_concurrently
from policymart.functions.months import Period
from policymart.operators.aggregates import union_all
from policymart.operators.constraints import ConstraintError
from policymart.plans.history.cleansing import loadable_rows
from policymart.plans.history.screening import rejected_rows
from policymart.plans.quality.checks import is_valid_row, with_validation_errors
from policymart.plans.warehouse.dimensions import Dimension, derive_members
from policymart.plans.warehouse.fact import compute_fact
from policymart.plans.warehouse.star import Star
from policymart.schemas import FEEDS, Feed
from policymart.sources.feed_files import join_fields
from policymart.sources.scratch import Scratch
from policymart.sources.tables import TableSource
from policymart.sources.warehouse import Warehouse

REJECTED_LINES_TABLE = "refused_lines"
REJECTED_FACT_ROWS_TABLE = "refused_fact_rows"


class DeliveryRejectedError(ConstraintError):
    """Raised when a delivery has invalid lines (``bad_lines``) or fact rows (``faulty_rows``)."""

    def __init__(
        self, message: str, bad_lines: int, faulty_rows: int | None = None
    ) -> None:
        super().__init__(message)
        self.bad_lines = bad_lines
        self.faulty_rows = faulty_rows


def validate_delivery(
    warehouse: Warehouse,
    deliveries: Mapping[Feed, DataFrame],
    cut_month: str,
    masters: TableSource,
    calendar: Period,
) -> None:
    """Raise ``DeliveryRejectedError`` if any feed line or resulting fact row fails validation.

    Invalid lines are quarantined in ``refused_lines`` and invalid rows in ``refused_fact_rows``,
    with reasons. These exist only if the latest delivery was rejected. No other table is written.
    """
    for table in (REJECTED_LINES_TABLE, REJECTED_FACT_ROWS_TABLE):
        warehouse.drop(table)
    rejected_lines = union_all(
        rejected_rows(df, feed).select(
            lit(feed.name).alias("feed"),
            "file_name",
            "line_no",
            join_fields(feed).alias("line_text"),
            "reason",
        )
        for feed, df in deliveries.items()
    )
    if count := _write_if_nonempty(warehouse, REJECTED_LINES_TABLE, rejected_lines):
        first = (
            warehouse.read(REJECTED_LINES_TABLE).orderBy("file_name", "line_no").first()
        )
        detail = f"{first.file_name}, line {first.line_no}: {first.reason}"
        raise DeliveryRejectedError(
            f"{count} bad lines in {REJECTED_LINES_TABLE}, first {detail}", count
        )

    def get_members(dimension: Dimension) -> DataFrame:
        if warehouse.exists(dimension.table):
            return warehouse.read(dimension.table)
        return derive_members(dimension, masters, calendar)

    def cleanse_feed(feed: Feed) -> DataFrame:
        # Materialize so the join's count and sample passes don't each revalidate every line.
        return scratch.materialize(
            loadable_rows(deliveries[feed], feed, warehouse, cut_month)
        )

    with Scratch(warehouse.spark) as scratch:
        histories = map_concurrently(warehouse.spark, FEEDS, cleanse_feed)
        invalid_rows = with_validation_errors(
            Star(compute_fact(histories), get_members)
        ).filter(~is_valid_row())
        if count := _write_if_nonempty(
            warehouse, REJECTED_FACT_ROWS_TABLE, invalid_rows
        ):
            raise DeliveryRejectedError(
                f"{count} faulty rows in {REJECTED_FACT_ROWS_TABLE}", 0, count
            )


def _write_if_nonempty(warehouse: Warehouse, table: str, df: DataFrame) -> int:
    warehouse.replace(table, df)
    count = warehouse.read(table).count()
    if not count:
        warehouse.drop(table)
    return count
