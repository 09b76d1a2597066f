"""Money arithmetic. Amounts stay decimal, so sums don't depend on row order or partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullifzero,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from policymart.codes import NATIONAL_CURRENCY, US_DOLLAR


def convert_to_soles(amount: str, usd_rate: Decimal) -> Column:
    """Convert an amount from the row's ``currency`` to soles; null if the currency has no rate."""
    currency = col("currency")
    rate = when(currency == NATIONAL_CURRENCY, Decimal(1))
    return col(amount) * rate.when(currency == US_DOLLAR, Decimal(str(usd_rate)))


def total(amount: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def total_in_soles(amount: str, usd_rate: Decimal) -> Column:
    """Aggregate: return the sum in soles, treating nulls and currencies without a rate as 0."""
    return total(convert_to_soles(amount, usd_rate))


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded half away from zero to cents; null if ``count`` is 0.

    Uses integer division to avoid double rounding: decimal division first rounds to six places,
    which can push a value up to exactly half a cent.
    """
    cents = call_function("div", F.abs(amount) * 200 + count, nullifzero(count) * 2)
    return when(amount < 0, -cents).otherwise(cents) * Decimal("0.01")


def mean_to_cents(amount: Column | str) -> Column:
    """Aggregate: return the exact mean rounded to two decimal places."""
    return divide_to_cents(F.sum(amount), F.count(amount))


def truncated_mean(column: Column | str) -> Column:
    """Aggregate: return the mean of an integer column, truncated toward zero."""
    return call_function("div", F.sum(column), nullifzero(F.count(column)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0."""
    return try_divide(
        call_function("double", numerator), call_function("double", denominator)
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the final step before returning a result."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
