"""Helpers for snapshot months (yyyyMM strings) and month ranges."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from policymart.functions.parsing import is_valid_month
from policymart.schemas import MONTH


def checked_month(month: str) -> str:
    """Return the month, or raise ``ValueError`` if it is not a yyyyMM string."""
    if not isinstance(month, str) or not re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"expected a month as yyyyMM text, got {month!r}")
    return month


def add_months(month: str, num_months: int) -> str:
    """Shift a month by ``num_months``, which may be negative."""
    year, month_index = divmod(_ordinal(month) + num_months, 12)
    return f"{year:04d}{month_index + 1:02d}"


def _ordinal(month: str) -> int:
    year, month_of_year = divmod(int(checked_month(month)), 100)
    return year * 12 + month_of_year - 1


@dataclass(frozen=True)
class Period:
    """A range of consecutive months from ``first`` to ``last``, inclusive."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if _ordinal(self.first) > _ordinal(self.last):
            raise ValueError(
                f"the period from {self.first} to {self.last} has no months"
            )

    def __len__(self) -> int:
        return _ordinal(self.last) - _ordinal(self.first) + 1

    @property
    def months(self) -> list[str]:
        """All months in the period, in chronological order."""
        return [add_months(self.first, offset) for offset in range(len(self))]

    def following(self, num_months: int) -> "Period":
        """Return the period of ``num_months`` months immediately after this one."""
        return Period(add_months(self.last, 1), add_months(self.last, num_months))

    def reaching_back(self, df: DataFrame) -> "Period":
        """Return this period extended back to the earliest valid month in ``df``."""
        min_month = df.filter(is_valid_month(MONTH)).agg(F.min(MONTH)).first()[0]
        return Period(min(min_month or self.first, self.first), self.last)

    def contains(self, column: str = MONTH) -> Column:
        """Check whether the month is in the period. Enables partition pruning as a filter."""
        return col(column).isin(self.months)

    def position(self, column: str = MONTH) -> Column:
        """Return the month's 0-based index in the period, or -1 if it is out of range."""
        return array_position(lit(self.months), col(column)).cast("int") - 1

    def month_at(self, index: Column | str) -> Column:
        """Return the month at a 0-based index in the period, or null if it is out of range."""
        return get(lit(self.months), index)
