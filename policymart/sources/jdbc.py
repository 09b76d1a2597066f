"""JDBC reads from and staging writes to an external relational database."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from policymart.config import CALENDAR
from policymart.functions.months import Period
from policymart.schemas import INPUT_SCHEMAS, MONTH
from policymart.sources.scratch import is_local_mode

URL_SETTING = "spark.policymart.jdbc.url"
BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcDatabase:
    """A database that every executor can reach, and how many connections it may be given."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "JdbcDatabase":
        """Return the database configured by ``spark.policymart.jdbc.url``.

        If it is unset, local mode falls back to a new in-memory database using Spark's bundled
        Derby. That database is not visible to other processes, so a cluster requires the setting.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if is_local_mode(spark):
            return cls(
                spark, f"jdbc:derby:memory:staging_{uuid.uuid4().hex};create=true"
            )
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )

    def recreate(
        self, table: str, df: DataFrame, varchar_lengths: Mapping[str, int]
    ) -> None:
        """Overwrite a table with ``df``. Columns in ``varchar_lengths`` are created as VARCHAR.

        Each task commits independently, so losing an executor right after a commit duplicates
        that task's rows. The row count is therefore verified and the load retried on a mismatch.
        """
        writer = df.write.options(batchsize=BATCH_SIZE, numPartitions=self.connections)
        if column_types := ", ".join(
            f"{name} VARCHAR({length})" for name, length in varchar_lengths.items()
        ):
            writer = writer.option("createTableColumnTypes", column_types)
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, table, "overwrite", dict(self.properties))
            if (
                self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were loaded"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table by its qualified name over a single connection."""
        reader = self.spark.read.option("fetchsize", BATCH_SIZE)
        return reader.jdbc(self.url, table, properties=dict(self.properties))

    def read_in_ranges(
        self, table: str, column: str, bounds: Sequence[str]
    ) -> DataFrame:
        """Read a table in parallel, with one connection per range of a string column.

        Each range excludes all earlier ones, so every row is read exactly once under any collation.
        """
        partition_col = col(column)
        remaining_df = self.read(table)
        range_dfs = []
        for bound in bounds:
            range_dfs.append(remaining_df.filter(partition_col < bound))
            remaining_df = remaining_df.filter(
                (partition_col >= bound) | partition_col.isNull()
            )
        return reduce(DataFrame.union, [*range_dfs, remaining_df])


@dataclass(frozen=True)
class JdbcSource:
    """History and master tables in an external database, mapped to qualified names by ``names``.

    History tables are read with one query per calendar month, up to the database's connection
    limit. Rows for months outside the calendar are included in the first or last query.
    """

    database: JdbcDatabase
    names: Mapping[str, str]
    calendar: Period = CALENDAR

    @property
    def spark(self) -> SparkSession:
        """The Spark session used for reads."""
        return self.database.spark

    def read(self, table: str) -> DataFrame:
        """Read a table and cast it to its declared schema."""
        schema = StructType.fromDDL(INPUT_SCHEMAS[table])
        bounds = self.calendar.months[1:] if MONTH in schema.names else []
        raw_df = self.database.read_in_ranges(self.names[table], MONTH, bounds)
        typed_df = raw_df.select(
            *(col(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )
        return typed_df.coalesce(self.database.connections)
