"""The warehouse database, which stores the history, dimension and fact tables."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from policymart.schemas import FACT_COLUMNS, FACT_TABLE, FEEDS, MONTH, Feed
from policymart.sources.database import BUCKET, Database, TableLayout

HISTORY_LAYOUT = TableLayout(partition_by=[MONTH])

_MONTHLY_TABLES = {
    FACT_TABLE: FACT_COLUMNS,
    **{feed.history: feed.fields for feed in FEEDS},
}

# History table property that lists the months changed since the last fact table refresh.
_CHANGED_MONTHS = "policymart.changed_months"


class Warehouse(Database):
    """A ``Database`` whose month-partitioned tables read back exactly as they were written."""

    def read_buckets(self, table: str, buckets: Iterable[int]) -> DataFrame:
        """Read the given buckets of a table without listing or opening files in other buckets."""
        stored_df = Database(self.spark, self.name).read(table)
        return self._presented(table, stored_df.filter(col(BUCKET).isin(list(buckets))))

    def note_changes(self, feed: Feed, months: Iterable[str]) -> None:
        """Mark months of a history table as needing a fact refresh. Call before writing them."""
        changed_months = sorted({*self._changed(feed), *months})
        self.set_property(feed.history, _CHANGED_MONTHS, json.dumps(changed_months))

    def changed_months(self) -> set[str]:
        """Return the months marked by ``note_changes`` across all history tables."""
        return {month for feed in FEEDS for month in self._changed(feed)}

    def forget_changes(self) -> None:
        """Clear the changed months once the fact table is up to date with the history tables."""
        for feed in filter(self._changed, FEEDS):
            self.set_property(feed.history, _CHANGED_MONTHS, None)

    def _changed(self, feed: Feed) -> list[str]:
        months_json = self.exists(feed.history) and self.get_property(
            feed.history, _CHANGED_MONTHS
        )
        return json.loads(months_json or "[]")

    def _presented(self, table: str, df: DataFrame) -> DataFrame:
        # Partitioning moves the month column last and turns empty strings into nulls; undo both.
        if table not in _MONTHLY_TABLES:
            return df
        return df.withColumn(MONTH, coalesce(MONTH, lit(""))).select(
            *_MONTHLY_TABLES[table]
        )
