"""Command-line interface, with one subcommand per scheduled job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from policymart.catalogue import discover_queries
from policymart.config import AS_OF, CALENDAR, CLOSED_MONTHS, USD_RATE
from policymart.functions.months import Period, checked_month
from policymart.plans.history.reload import (
    HISTORY_TABLES,
    control_totals,
    import_histories,
)
from policymart.plans.quality.checks import publication_summary, publish_checked
from policymart.plans.reports.dashboard import publish_dashboard
from policymart.plans.rfm.jobs import (
    SUMMARY_TABLES,
    run_daily_pipeline,
    segment_customers,
)
from policymart.plans.rfm.restatement import RESTATED_TABLE, restate
from policymart.plans.warehouse.dimensions import (
    add_missing_members,
    refresh_dimensions,
)
from policymart.plans.warehouse.fact import fact_rows, build_statements
from policymart.plans.warehouse.masters import update_master_dimensions
from policymart.plans.warehouse.refresh import (
    build_warehouse,
    catch_up_fact,
    load_warehouse,
)
from policymart.plans.warehouse.star import Star
from policymart.plans.warehouse.transfer import transfer_totals
from policymart.schemas import CUSTOMER, FEEDS, MASTER_SCHEMAS
from policymart.session import build_session
from policymart.sources.database import Database
from policymart.sources.feed_files import read_feed
from policymart.sources.jdbc import JdbcDatabase, JdbcSource
from policymart.sources.scratch import scratch_scope
from policymart.sources.tables import ParquetFolder, literal_table, read_histories
from policymart.sources.warehouse import Warehouse
from policymart.streaming.ingest import ingest_new_files

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("policymart").setLevel(logging.INFO)
    # A persistent catalog is required for later runs to find the saved tables.
    catalog = "in-memory" if options.run is _run_query else "hive"
    settings = {"spark.sql.catalogImplementation": catalog}
    spark = spark or build_session(f"policymart {options.command}", settings=settings)
    with scratch_scope():
        options.run(spark, options)


def _import_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a one-time import of existing history into the warehouse."""
    warehouse = Warehouse.at(spark, options.warehouse)
    import_histories(ParquetFolder(spark, options.inputs), warehouse)
    control_totals(warehouse).orderBy("table_name", "snapshot_month").show(
        _MAX_DISPLAY_ROWS
    )


def _import_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the warehouse from the external database at spark.policymart.jdbc.url."""
    names = {
        table: f"{options.schema}.{table}"
        for table in (*HISTORY_TABLES, *MASTER_SCHEMAS)
    }
    source = JdbcSource(JdbcDatabase.from_session(spark), names, options.calendar)
    warehouse = build_warehouse(source, options.warehouse, options.calendar)
    transfer_totals(warehouse).orderBy("table_name", "snapshot_month").show(
        _MAX_DISPLAY_ROWS
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload history from feed files and rebuild the star schema."""
    load_warehouse(
        options.feeds,
        options.cut_month,
        options.warehouse,
        ParquetFolder(spark, options.masters),
        options.calendar,
        options.strict,
    )


def _update_dimensions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update dimensions from changed master data or an extended calendar, and add missing codes."""
    warehouse = Warehouse.at(spark, options.warehouse)
    masters = ParquetFolder(spark, options.masters)
    refresh_dimensions(warehouse, masters, calendar=options.calendar)
    add_missing_members(warehouse, histories=warehouse, masters=masters).show(
        _MAX_DISPLAY_ROWS
    )


def _replace_master_dimensions(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    """Replace the master dimensions with newer data, keeping members used by the fact table."""
    warehouse = Warehouse.at(spark, options.warehouse)
    members = update_master_dimensions(warehouse, ParquetFolder(spark, options.masters))
    members.groupBy("dimension_name", "change_kind").count().orderBy(1, 2).show(
        _MAX_DISPLAY_ROWS
    )


def _publish_validated(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the fact table from rows that pass every quality rule, and quarantine the rest."""
    warehouse = Warehouse.at(spark, options.warehouse)
    publish_checked(
        warehouse, Star.stored(warehouse, fact_rows(*read_histories(warehouse)))
    )
    publication_summary(warehouse).orderBy(1).show(_MAX_DISPLAY_ROWS)


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge late-arriving feed rows from before the cut month, and list the affected customers."""
    warehouse = Warehouse.at(spark, options.warehouse)
    feed_dfs = {feed: read_feed(spark, options.feeds, feed) for feed in FEEDS}
    restate(warehouse, feed_dfs, options.cut_month, options.as_of, options.usd_rate)
    warehouse.read(RESTATED_TABLE).show(_MAX_DISPLAY_ROWS)


def _show_statement(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show monthly premiums for the given customers."""
    customers = literal_table(spark, zip(options.customers), f"{CUSTOMER} string")
    result = build_statements(
        Warehouse.at(spark, options.warehouse), customers, options.usd_rate
    )
    result.orderBy(1, 2).show(_MAX_DISPLAY_ROWS * len(options.customers))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load only new feed files, then rebuild the affected months of the fact table."""
    warehouse = Warehouse.at(spark, options.warehouse)
    ingest_new_files(warehouse, options.feeds, options.checkpoint, options.cut_month)
    catch_up_fact(warehouse)


def _segment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the customer mart from the warehouse."""
    warehouse = Warehouse.at(spark, options.warehouse)
    _show_summaries(
        segment_customers(warehouse, options.as_of, options.usd_rate, options.output)
    )


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load into OUTPUT/warehouse, then segment into OUTPUT/mart."""
    marts = run_daily_pipeline(
        options.feeds,
        options.cut_month,
        options.as_of,
        options.usd_rate,
        options.output,
        ParquetFolder(spark, options.masters),
        options.calendar,
        options.strict,
    )
    _show_summaries(marts)


def _refresh_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the ten dashboard tables."""
    warehouse = Warehouse.at(spark, options.warehouse)
    publish_dashboard(
        warehouse,
        options.output,
        options.as_of,
        options.usd_rate,
        options.closed_months,
    ).show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result = discover_queries()[options.name](spark, options.inputs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_summaries(marts: Database) -> None:
    for table in SUMMARY_TABLES:
        marts.read(table).orderBy(1).show()


def _parse_period(text: str) -> Period:
    first, _, last = text.partition("-")
    return Period(first, last)


_OPTIONS = {
    "inputs": {"required": True, "help": "folder of input tables as <table>.parquet"},
    "masters": {
        "required": True,
        "help": "folder of the four masters as <table>.parquet",
    },
    "feeds": {"required": True, "help": "folder in which the feed files land"},
    "warehouse": {"required": True, "help": "location of the warehouse database"},
    "output": {"required": True, "help": "location of the database to write"},
    "checkpoint": {
        "required": True,
        "help": "folder that keeps the progress between runs",
    },
    "cut-month": {
        "required": True,
        "type": checked_month,
        "help": "first month to replace",
    },
    "as-of": {
        "type": date.fromisoformat,
        "default": AS_OF,
        "help": "default: %(default)s",
    },
    "usd-rate": {"type": Decimal, "default": USD_RATE, "help": "default: %(default)s"},
    "calendar": {
        "type": _parse_period,
        "default": CALENDAR,
        "metavar": "yyyyMM-yyyyMM",
    },
    "closed-months": {
        "type": _parse_period,
        "default": CLOSED_MONTHS,
        "metavar": "yyyyMM-yyyyMM",
    },
    "strict": {
        "action": "store_true",
        "help": "refuse a delivery with any bad line or fact row",
    },
    "schema": {
        "required": True,
        "help": "schema of the histories and masters in that database",
    },
    "customers": {"required": True, "nargs": "+", "metavar": "ID"},
    "save": {
        "help": "new folder for the whole result as Parquet; default: show its first rows"
    },
}

_COMMANDS = {
    "import-history": (_import_history, "inputs warehouse"),
    "import-database": (_import_database, "schema warehouse calendar"),
    "load": (_load, "feeds cut-month warehouse masters calendar strict"),
    "dimensions": (_update_dimensions, "warehouse masters calendar"),
    "masters": (_replace_master_dimensions, "warehouse masters"),
    "publish-checked": (_publish_validated, "warehouse"),
    "restate": (_restate, "feeds cut-month warehouse as-of usd-rate"),
    "statement": (_show_statement, "warehouse customers usd-rate"),
    "ingest": (_ingest, "feeds cut-month warehouse checkpoint"),
    "segment": (_segment, "warehouse output as-of usd-rate"),
    "daily": (
        _run_daily,
        "feeds cut-month output masters as-of usd-rate calendar strict",
    ),
    "dashboard": (_refresh_dashboard, "warehouse output as-of usd-rate closed-months"),
    "query": (_run_query, "inputs save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="policymart")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
