"""Sources for reading input tables by name."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policymart.schemas import FEEDS, INPUT_SCHEMAS, POLICY_FEED, Feed


class TableSource(Protocol):
    """Interface for reading tables by name, e.g. a ``ParquetFolder`` or a catalog ``Database``."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""


@dataclass(frozen=True)
class ParquetFolder:
    """A directory that stores each input table as a ``<table>.parquet`` file or subdirectory."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self.path}/{table}.parquet"
        )


@dataclass(frozen=True)
class DataFrameSource:
    """A table source backed by a mapping of table names to DataFrames."""

    spark: SparkSession
    by_name: Mapping[str, DataFrame]

    def read(self, table: str) -> DataFrame:
        """Return the DataFrame for a table name."""
        return self.by_name[table]


def read_histories(source: TableSource) -> list[DataFrame]:
    """Read the customer, policy and flag history tables, in that order."""
    return [source.read(feed.history) for feed in FEEDS]


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the policy history table from a directory of input tables."""
    return ParquetFolder(spark, data_dir).read(POLICY_FEED.history)


def read_deliveries(
    source: TableSource, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, DataFrame]:
    """Read the raw, uncleansed rows of each feed."""
    return {feed: source.read(feed.table) for feed in feeds}


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Arrow makes it a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
