"""Parsing of raw feed strings into numbers and dates. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_like,
    substring,
    substring_index,
    trim,
    when,
)

from policymart.schemas import MONEY


def is_valid_month(text: Column | str) -> Column:
    """Check whether the untrimmed text is a valid yyyyMM month."""
    return _matches(text, "[0-9]{4}(0[1-9]|1[0-2])")


def is_parsable_amount(text: Column | str) -> Column:
    """Check for valid ``parse_amount`` input: blank or a plain decimal, up to 12 integer digits."""
    return _matches(trim(text), r"([+-]?[0-9]{1,12}(\.[0-9]+)?)?")


def parse_amount(text: Column | str) -> Column:
    """Parse an amount, rounding half away from zero to cents. Blank text parses as 0."""
    return when(is_parsable_amount(text), _number_or_zero(text, MONEY))


def parse_age(text: Column | str) -> Column:
    """Parse an age in whole years. Blank text parses as 0."""
    return when(
        _matches(trim(text), "([+-]?[0-9]{1,9})?"), _number_or_zero(text, "int")
    )


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in day/month/year format, with or without leading zeros."""
    trimmed = trim(text)
    matches_format = _matches(trimmed, "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}")
    day = substring_index(trimmed, "/", 1)
    year = substring(trimmed, -4, 4)
    month = substring_index(substring_index(trimmed, "/", 2), "/", -1)
    # Casting is faster than pattern-based parsing and is unaffected by time zone or parser config.
    return when(matches_format, concat_ws("-", year, month, day).try_cast("date"))


def _number_or_zero(text: Column | str, data_type: str) -> Column:
    return coalesce(trim(text).try_cast(data_type), lit(0))


def _matches(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(rf"\A{pattern}\z"))
