"""Bucketing of numeric values into bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from policymart.codes import (
    AGE_BOUNDS,
    GENERATION_BOUNDS,
    GENERATION_LABELS,
    INCOME_BOUNDS,
)


def band(value: Column, upper_bounds: Sequence, labels: Sequence) -> Column:
    """Return the label for the first upper bound that is greater than or equal to ``value``.

    ``labels`` has one extra trailing entry, used for nulls and values above every bound.
    """
    (first_bound, first_label), *remaining_bands = zip(
        upper_bounds, labels[:-1], strict=True
    )
    case_expr = when(value <= first_bound, first_label)
    for bound, label in remaining_bands:
        case_expr = case_expr.when(value <= bound, label)
    return case_expr.otherwise(labels[-1])


def age_band_id(age: Column) -> Column:
    """Return the 1-based age band. Nulls and ages under one year map to band 1."""
    return _numbered_band(age, AGE_BOUNDS, is_known=age >= 1)


def income_band_id(income: Column) -> Column:
    """Return the 1-based income band. Null and 0 map to band 1; negative income maps to band 2."""
    return _numbered_band(income, INCOME_BOUNDS, is_known=income != 0)


def generation(age: Column) -> Column:
    """Return the generation label for an age."""
    return band(coalesce(age, lit(0)), GENERATION_BOUNDS, GENERATION_LABELS)


def _numbered_band(
    value: Column, upper_bounds: Sequence[int], is_known: Column
) -> Column:
    band_ids = range(2, len(upper_bounds) + 3)
    return when(is_known, band(value, upper_bounds, band_ids)).otherwise(1)
