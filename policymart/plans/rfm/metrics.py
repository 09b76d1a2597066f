"""Recency, frequency and monetary (RFM) metrics per person.

Recency is the number of days since the latest sign-up date, frequency is the fact row count, and
monetary value is the mean premium in soles. All three derive from four aggregates that can be
merged across months, allowing backfills and incremental updates without rescanning the fact table.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    to_date,
    when,
    zeroifnull,
)

from policymart.codes import PERSON_SEXES
from policymart.config import AS_OF, CLOSED_MONTHS, CUT_MONTH, USD_RATE
from policymart.functions.bands import band
from policymart.functions.money import divide_to_cents, convert_to_soles, total
from policymart.functions.months import Period, checked_month
from policymart.functions.parsing import parse_date
from policymart.operators.aggregates import union_all
from policymart.schemas import CUSTOMER, MONTH
from policymart.sources.database import Database

STATE_TABLE = "rfm_state"
METRICS_TABLE = "rfm_metrics"

_STATE_CUT_MONTH = "policymart.cut_month"
_STATE_USD_RATE = "policymart.usd_rate"

# The merge function for each of the four partial aggregates.
_MERGE_AGGREGATES = {
    "last_signup": F.max,
    "frequency": F.sum,
    "premium": F.sum,
    "priced_rows": F.sum,
}


def is_person() -> Column:
    """Return a predicate that matches persons, excluding companies and rows with unknown sex."""
    return col("sex").isin(*PERSON_SEXES)


def filter_persons(fact: DataFrame) -> DataFrame:
    """Return the fact rows that belong to persons."""
    return fact.filter(is_person())


def base_metrics(
    fact: DataFrame,
    as_of: date = AS_OF,
    usd_rate: Decimal = USD_RATE,
    **extra_aggregates: Column
) -> DataFrame:
    """Compute RFM metrics per person, along with any ``extra_aggregates`` in the same pass."""
    extra_columns = [
        aggregate.alias(name) for name, aggregate in extra_aggregates.items()
    ]
    totals = (
        filter_persons(fact)
        .groupBy(CUSTOMER)
        .agg(*_base_aggregates(usd_rate), *extra_columns)
    )
    return totals.select(CUSTOMER, *_metric_columns(lit(as_of)), *extra_aggregates)


def customer_metrics(
    fact: DataFrame, as_of: date = AS_OF, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Return ``fact_rows``, ``fact_premium`` in soles and the ``base_metrics`` for every customer.

    The metrics are null for customers never classified as a person. Rows are pre-aggregated so that
    date parsing and currency conversion run once per group rather than once per row.
    """
    grouped = fact.groupBy(CUSTOMER, "sex", "signup_date", "currency").agg(
        count("*").alias("fact_rows"),
        count("total_premium").alias("filled_rows"),
        F.sum("total_premium").alias("total_premium"),
    )
    premium = convert_to_soles("total_premium", usd_rate)
    partials = {
        "last_signup": parse_date("signup_date"),
        "frequency": col("fact_rows"),
        "premium": premium,
        "priced_rows": when(premium.isNotNull(), col("filled_rows")),
    }
    totals = grouped.groupBy(CUSTOMER).agg(
        F.sum("fact_rows").alias("fact_rows"),
        total(premium).alias("fact_premium"),
        *(
            _MERGE_AGGREGATES[name](when(is_person(), expr)).alias(name)
            for name, expr in partials.items()
        ),
    )
    return totals.select(
        CUSTOMER, "fact_rows", "fact_premium", *_metric_columns(lit(as_of))
    )


def monthly_metrics(
    fact: DataFrame, period: Period = CLOSED_MONTHS, usd_rate: Decimal = USD_RATE
) -> DataFrame:
    """Compute the metrics as of the end of each ``as_of_month`` in a single fact table scan.

    Rows are aggregated by person and month before computing running totals, so a window partition
    holds at most one row per month. Totals are forward-filled into months with no rows.
    """
    month_index = band(col(MONTH), period.months, range(len(period) + 1)).alias(
        "position"
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("position")
    running_totals = (
        filter_persons(fact)
        .filter(col(MONTH) <= period.last)
        .groupBy(CUSTOMER, month_index)
        .agg(*_base_aggregates(usd_rate))
        .withColumns(
            {
                name: agg_fn(name).over(customer_window)
                for name, agg_fn in _MERGE_AGGREGATES.items()
            }
        )
        .withColumn(
            "next_position", lead("position", default=len(period)).over(customer_window)
        )
    )
    months_to_fill = F.slice(
        lit(period.months), col("position") + 1, col("next_position") - col("position")
    )
    as_of = add_months(to_date("as_of_month", "yyyyMM"), 1)
    return running_totals.withColumn("as_of_month", explode(months_to_fill)).select(
        "as_of_month", CUSTOMER, *_metric_columns(as_of)
    )


def save_state(
    database: Database,
    fact: DataFrame,
    cut_month: str = CUT_MONTH,
    usd_rate: Decimal = USD_RATE,
) -> None:
    """Save each person's aggregates for the finalized months before ``cut_month``."""
    finalized = filter_persons(fact).filter(col(MONTH) < checked_month(cut_month))
    database.replace(
        STATE_TABLE, finalized.groupBy(CUSTOMER).agg(*_base_aggregates(usd_rate))
    )
    database.set_property(STATE_TABLE, _STATE_USD_RATE, str(usd_rate))
    database.set_property(STATE_TABLE, _STATE_CUT_MONTH, cut_month)


def update_metrics(database: Database, fact: DataFrame, as_of: date = AS_OF) -> None:
    """Overwrite ``rfm_metrics`` using the saved state and fact rows from its cutoff month onward.

    The state is not modified, so a corrected reload of the same months is never double-counted.
    """
    cut_month = checked_month(database.get_property(STATE_TABLE, _STATE_CUT_MONTH))
    usd_rate = Decimal(database.get_property(STATE_TABLE, _STATE_USD_RATE))
    reloaded = filter_persons(fact).filter(col(MONTH) >= cut_month)
    reloaded_totals = reloaded.groupBy(CUSTOMER).agg(
        *_base_aggregates(usd_rate), count("*").alias("new_rows")
    )
    totals = (
        union_all([database.read(STATE_TABLE), reloaded_totals])
        .groupBy(CUSTOMER)
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()),
            zeroifnull(F.sum("new_rows")).alias("new_rows"),
        )
    )
    database.replace(
        METRICS_TABLE, totals.select(CUSTOMER, *_metric_columns(lit(as_of)), "new_rows")
    )


def _base_aggregates(usd_rate: Decimal) -> list[Column]:
    premium = convert_to_soles("total_premium", usd_rate)
    return [
        F.max(parse_date("signup_date")).alias("last_signup"),
        count("*").alias("frequency"),
        F.sum(premium).alias("premium"),
        count(premium).alias("priced_rows"),
    ]


def _metric_columns(as_of: Column) -> list[Column]:
    return [
        datediff(as_of, "last_signup").alias("recency"),
        col("frequency"),
        divide_to_cents(col("premium"), col("priced_rows")).alias("monetary"),
    ]
