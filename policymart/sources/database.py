"""Named Parquet tables in the session catalog, with writes that are safe to retry.

Parquet has no transactions, so every write is designed so that rerunning a failed job recovers
it, and existing rows are replaced only after the new ones are fully written. All tables are
managed tables, which the catalog refuses to create in a non-empty directory.
"""

import hashlib
import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from policymart.operators.sizing import SPLIT_SIZE_SETTING, bytes_per_sorted_split
from policymart.session import overriding
from policymart.sources.filesystem import hadoop_path
from policymart.sources.scratch import Scratch, register_cleanup

# Suffix of the staging table that a full replacement is written to before being renamed.
_STAGING_SUFFIX = "__next"

# Suffix of the revision table that stages new partition data before it is copied to the target.
_REVISION_SUFFIX = "__revision"

BUCKET = "key_bucket"

_BUCKET_COUNT = "policymart.buckets"
_REVISED = "policymart.revised"
_UNFINISHED = "policymart.unfinished"
_OVERWRITE_MODE = "partitionOverwriteMode"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns, file sort columns and table properties.

    If ``buckets`` is set, each partition is subpartitioned by a hash of the sort columns, so a
    lookup on those columns only lists and opens the files of one bucket.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    buckets: int = 0
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """The physical partition columns, including the bucket column if there is one."""
        return [*self.partition_by, BUCKET] if self.buckets else list(self.partition_by)

    def bucket(self) -> Column:
        """Return an expression that hashes the sort columns to a bucket ID."""
        return pmod(xxhash64(*self.sort_by), lit(self.buckets)).cast("int")

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column if the table is bucketed."""
        return rows.withColumn(BUCKET, self.bucket()) if self.buckets else rows

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition columns and sort them, if the table has sort columns.

        Rebalancing is used because range partitioning would compute the rows twice for sampling.
        Input that has the bucket column is assumed to be repartitioned already and is only sorted.
        """
        if not self.sort_by:
            return rows
        if BUCKET not in rows.columns:
            rows = self.with_bucket(rows).hint("rebalance", *self.folders)
        return rows.sortWithinPartitions(*self.folders, *self.sort_by)


UNPARTITIONED = TableLayout()


class Database:
    """A catalog database, created on first use."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Return the database at ``location``, named after the directory and a hash of its path."""
        fs, path = hadoop_path(spark, location)
        qualified_path = fs.makeQualified(path).toString()
        stem = re.sub("[^a-z0-9]+", "_", qualified_path.rpartition("/")[2].lower())
        name = f"{stem}_{hashlib.sha256(qualified_path.encode()).hexdigest()[:10]}"
        register_cleanup(
            qualified_path,
            lambda: spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE"),
        )
        return cls(spark, name, qualified_path)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary database on shared storage with a ``Scratch`` lifetime."""
        return cls.at(spark, Scratch(spark).path("scratch"))

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows, including writes from other sessions.

        If a writer failed partway through publishing new rows, the new rows are returned.
        """
        return self._current(table, self._catalog_rows)

    def snapshot(self, table: str) -> DataFrame:
        """Like ``read``, but pin the file list so reads fail after a rewrite, not mix versions."""
        return self._current(table, self._file_rows)

    def exists(self, table: str) -> bool:
        """Return whether the table exists and was fully written."""
        return self._is_finished(self._holder(table))

    def bucket_count(self, table: str) -> int:
        """Return the number of buckets the table was created with."""
        return int(self.get_property(table, _BUCKET_COUNT) or 0)

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def partitions(self, table: str, column: str) -> list[str]:
        """Return the distinct values of a partition column, sorted as strings."""
        physical_tables = [
            self._holder(table),
            *filter(self._is_finished, [table + _REVISION_SUFFIX]),
        ]
        return sorted(
            {
                part[column]
                for name in physical_tables
                for part in self._partitions(name)
            }
        )

    def recover(self, table: str) -> None:
        """Complete any interrupted table swap or partition revision.

        Every write calls this first. If a write's input reads the table, call it before that read.
        """
        if self._holder(table) != table:
            self._promote_successor(table)
        if self._is_finished(table + _REVISION_SUFFIX):
            self._apply_revision(table)

    def create_if_absent(
        self, table: str, rows: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> bool:
        """Create and populate the table if it does not exist. Return whether it was created."""
        if self.exists(table):
            return False
        self._fill_anew(table, rows, layout)
        self.set_property(table, _UNFINISHED, None)
        return True

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name and casting them to the table's types."""
        self.recover(table)
        self._insert(table, rows, overwrite=False)

    def replace(
        self, table: str, rows: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> None:
        """Replace the whole table, including its schema. ``rows`` may read from the old table."""
        if not self.create_if_absent(table, rows, layout):
            self.recover(table)
            self._fill_anew(table + _STAGING_SUFFIX, rows, layout)
            self._swap_in_successor(table)

    @contextmanager
    def replacing(
        self, table: str, rows: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> Iterator[DataFrame]:
        """Like ``replace``, but yield the staged rows for validation (write-audit-publish).

        The staged rows replace the table when the ``with`` block exits without an exception.
        """
        staging_table = table + _STAGING_SUFFIX
        with self._candidate(table, staging_table, rows, layout) as staged_df:
            yield staged_df
        self._swap_in_successor(table)

    @contextmanager
    def revising(
        self, table: str, rows: DataFrame, layout: TableLayout, values: Iterable[str]
    ) -> Iterator[DataFrame]:
        """Like ``replacing``, but only for the given values of the first partition column.

        ``rows`` fully replaces those partitions and may read from the table. It is computed once
        and kept in a revision table until published, so the change is atomic.
        """
        revision_table = table + _REVISION_SUFFIX
        column = layout.partition_by[0]
        values = sorted(set(values))
        with self._candidate(table, revision_table, rows, layout) as staged_df:
            if unexpected_values := set(self.partitions(revision_table, column)) - set(
                values
            ):
                raise ValueError(
                    f"rows for {table} have another {column}: {sorted(unexpected_values)}"
                )
            yield staged_df
        self.set_property(
            revision_table, _REVISED, json.dumps([column, values, list(layout.sort_by)])
        )
        self.set_property(revision_table, _UNFINISHED, None)
        self._apply_revision(table)

    def revise(
        self, table: str, rows: DataFrame, layout: TableLayout, values: Iterable[str]
    ) -> None:
        """Replace partitions like ``revising``, without the audit step."""
        with self.revising(table, rows, layout, values):
            pass

    def replace_partitions(self, table: str, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.recover(table)
        self._overwrite_partitions(table, rows)

    def replace_from(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout,
        start_partition: str,
        input_partitions: Collection[str] | None = None,
    ) -> None:
        """Replace all partitions from ``start_partition`` onward with ``rows``.

        The table must have a single string partition column. Partitions in the range that receive
        no rows are dropped. Earlier partitions are unchanged and must not appear in ``rows``.
        Pass ``input_partitions``, the partition values in ``rows``, to avoid an extra scan.
        """
        (column,) = layout.partition_by
        if input_partitions is None:
            input_partitions = {
                row[0] or "" for row in rows.select(column).distinct().collect()
            }
        if min(input_partitions, default=start_partition) < start_partition:
            raise ValueError(
                f"rows for {table} must have a {column} from {start_partition} on"
            )
        self.replace_partitions(table, layout.arrange(rows))
        unwritten_partitions = set(self.partitions(table, column)) - set(
            input_partitions
        )
        self.drop_partitions(
            table,
            column,
            (value for value in unwritten_partitions if value >= start_partition),
        )

    def drop_partitions(self, table: str, column: str, values: Iterable[str]) -> None:
        """Drop the partitions where ``column`` has one of the given values."""
        self.recover(table)
        values_to_drop = set(values)
        self._drop_each(
            table,
            [
                part
                for part in self._partitions(table)
                if part[column] in values_to_drop
            ],
        )

    def drop(self, table: str) -> None:
        """Drop the table if it exists."""
        if self._is_registered(table):
            self.spark.sql(f"DROP TABLE {self._qualified(table)}")

    def get_property(self, table: str, key: str) -> str | None:
        """Return a table property, or None if it is not set."""
        properties_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._qualified(self._holder(table))}"
        )
        return dict(properties_df.collect()).get(key)

    def set_property(self, table: str, key: str, value: str | None) -> None:
        """Set a table property, or unset it if ``value`` is None."""
        if value is None:
            self._alter(table, f"UNSET TBLPROPERTIES IF EXISTS ({_quote_literal(key)})")
        else:
            self._alter(
                table,
                f"SET TBLPROPERTIES ({_quote_literal(key)} = {_quote_literal(value)})",
            )

    def _presented(self, table: str, rows: DataFrame) -> DataFrame:
        """Hook for subclasses to transform stored rows on read."""
        return rows

    def _holder(self, table: str) -> str:
        """Resolve the physical table name, which is the staging table's during a swap."""
        is_swapping = not self._is_registered(table) and self._is_finished(
            table + _STAGING_SUFFIX
        )
        return table + _STAGING_SUFFIX if is_swapping else table

    def _current(self, table: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
        rows = read_table(self._holder(table))
        if self._is_finished(table + _REVISION_SUFFIX):
            column, values, _ = json.loads(
                self.get_property(table + _REVISION_SUFFIX, _REVISED)
            )
            is_revised = coalesce(col(column).cast("string"), lit("")).isin(values)
            rows = rows.filter(~is_revised).unionByName(
                read_table(table + _REVISION_SUFFIX)
            )
        return self._presented(table, rows)

    def _catalog_rows(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def _file_rows(self, table: str) -> DataFrame:
        schema = self.spark.table(self._qualified(table)).schema
        return self.spark.read.schema(schema).parquet(self._describe(table)["location"])

    @contextmanager
    def _candidate(
        self, table: str, name: str, rows: DataFrame, layout: TableLayout
    ) -> Iterator[DataFrame]:
        """Stage rows for ``table`` under ``name`` and yield them. Drop the staged table on error."""
        self.recover(table)
        try:
            self._fill_anew(name, rows, layout)
            yield self._presented(table, self._file_rows(name))
        except Exception:
            self.drop(name)
            raise

    def _fill_anew(self, table: str, rows: DataFrame, layout: TableLayout) -> None:
        # Register the table as unfinished before writing any data. Otherwise a crash would leave
        # orphaned files that are unknown to the catalog and block the retry.
        self.drop(table)
        rows = layout.arrange(rows)
        columns_ddl = ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in rows.dtypes
        )
        partition_ddl = ", ".join(map(_quote_identifier, layout.folders))
        properties = {
            **layout.properties,
            _BUCKET_COUNT: str(layout.buckets),
            _UNFINISHED: "true",
        }
        properties_ddl = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table)} ({columns_ddl}) USING parquet "
            f"OPTIONS ({_OVERWRITE_MODE} 'dynamic') "
            + (f"PARTITIONED BY ({partition_ddl}) " if partition_ddl else "")
            + f"TBLPROPERTIES ({properties_ddl})"
        )
        self._insert(table, rows, overwrite=False)

    def _swap_in_successor(self, table: str) -> None:
        self.set_property(table + _STAGING_SUFFIX, _UNFINISHED, None)
        self.drop(table)
        self._promote_successor(table)

    def _apply_revision(self, table: str) -> None:
        revision_table = table + _REVISION_SUFFIX
        column, values, sort_by = json.loads(
            self.get_property(revision_table, _REVISED)
        )
        partition_cols = self._describe(revision_table)["partition_columns"]
        staged_partitions = self._partitions(revision_table)
        rows = self._catalog_rows(revision_table).sortWithinPartitions(
            *partition_cols, *sort_by
        )
        self._overwrite_partitions(table, rows)
        staged_specs = set(map(_partition_spec, staged_partitions))
        target_partitions = (
            part for part in self._partitions(table) if part[column] in values
        )
        self._drop_each(
            table,
            [
                part
                for part in target_partitions
                if _partition_spec(part) not in staged_specs
            ],
        )
        self.set_property(revision_table, _UNFINISHED, "true")
        self.drop(revision_table)

    def _overwrite_partitions(self, table: str, rows: DataFrame) -> None:
        options = self._describe(table).get("storage_properties", {})
        modes = [
            mode
            for key, mode in options.items()
            if key.lower() == _OVERWRITE_MODE.lower()
        ]
        mode = (
            modes[0]
            if modes
            else self.spark.conf.get(f"spark.sql.sources.{_OVERWRITE_MODE}")
        )
        if mode.lower() != "dynamic":
            raise ValueError(
                f"{table} needs {_OVERWRITE_MODE}=dynamic to keep other partitions"
            )
        self._insert(table, rows, overwrite=True)

    def _drop_each(self, table: str, partitions: Sequence[Mapping[str, str]]) -> None:
        # Use full partition specs because not every catalog supports partial ones.
        if partitions:
            self._alter(table, f"DROP {', '.join(map(_partition_spec, partitions))}")

    def _promote_successor(self, table: str) -> None:
        self._alter(table + _STAGING_SUFFIX, f"RENAME TO {self._qualified(table)}")
        # The in-memory catalog moves the table directory but leaves partition locations stale.
        if self._describe(table).get("partition_columns"):
            self.spark.sql(f"REPAIR TABLE {self._qualified(table)} SYNC PARTITIONS")

    def _partitions(self, table: str) -> list[dict[str, str]]:
        paths = self.spark.sql(f"SHOW PARTITIONS {self._qualified(table)}").collect()
        return [
            {
                column: "" if value == _DEFAULT_PARTITION else unquote(value)
                for column, value in re.findall("([^/=]+)=([^/]*)", path)
            }
            for (path,) in paths
        ]

    def _insert(self, table: str, rows: DataFrame, overwrite: bool) -> None:
        columns = self.spark.table(self._qualified(table)).columns
        conf_overrides = {}
        if self._describe(table).get("partition_columns"):
            # Each task sorts by partition columns, and a normal split decompresses to gigabytes.
            conf_overrides[SPLIT_SIZE_SETTING] = str(bytes_per_sorted_split(self.spark))
        with overriding(rows.sparkSession, conf_overrides):
            rows.select(*columns).write.insertInto(self._qualified(table), overwrite)

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._qualified(table)} {clause}")

    def _describe(self, table: str) -> dict:
        metadata_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(table)} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def _is_finished(self, table: str) -> bool:
        return (
            self._is_registered(table) and self.get_property(table, _UNFINISHED) is None
        )

    def _is_registered(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


def _partition_spec(partition: Mapping[str, str]) -> str:
    assignments = (
        f"{_quote_identifier(c)} = {_quote_literal(v or _DEFAULT_PARTITION)}"
        for c, v in partition.items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
