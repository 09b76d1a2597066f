"""Access to the fact table and its dimensions for the data mart, quality checks and reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from policymart.config import USD_RATE
from policymart.functions.money import convert_to_soles
from policymart.operators.aggregates import union_all
from policymart.operators.joins import broadcast_if_small
from policymart.plans.warehouse import dimensions
from policymart.plans.warehouse.dimensions import Dimension
from policymart.plans.warehouse.fact import fact_rows
from policymart.schemas import FACT_TABLE, FEEDS, MONTH, SNAPSHOT_KEY
from policymart.sources.scratch import materialize
from policymart.sources.tables import ParquetFolder, TableSource, read_histories
from policymart.sources.warehouse import Warehouse

_NAME_LEVELS = ("member_name", "parent_name", "top_name")


@dataclass(frozen=True)
class Star:
    """A star schema: fact rows and a function that returns each dimension's members."""

    fact: DataFrame
    members: Callable[[Dimension], DataFrame]

    @classmethod
    def stored(cls, warehouse: Warehouse, fact: DataFrame | None = None) -> "Star":
        """Build a star from stored dimensions and ``fact``, by default a fact table snapshot."""
        df = warehouse.snapshot(FACT_TABLE) if fact is None else fact
        return cls(df, lambda dimension: warehouse.read(dimension.table))

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Build a star from the history and master tables in ``data_dir`` without writing it."""
        source = ParquetFolder(spark, data_dir)
        return cls.with_masters(fact_rows(*read_histories(source)), source)

    @classmethod
    def undated_sums(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Like ``from_inputs``, but for queries that only sum amounts and never count fact rows.

        Aggregating across policy dates yields fewer, narrower rows that are cheaper to shuffle.
        This changes the grain, so all date columns are dropped to make accidental scoring fail.
        """
        source = ParquetFolder(spark, data_dir)
        date_cols = ("start_date", "expiry_date")
        customers, policies, flags = read_histories(source)
        sums = fact_rows(
            customers, policies.withColumns(dict.fromkeys(date_cols, lit(""))), flags
        )
        return cls.with_masters(sums.drop(*date_cols, "signup_date"), source)

    @classmethod
    def with_masters(cls, fact: DataFrame, masters: TableSource) -> "Star":
        """Build a star from ``fact`` and dimensions derived from the master tables."""
        return cls(
            fact, lambda dimension: dimensions.derive_members(dimension, masters)
        )

    def materialized(self) -> "Star":
        """Return a copy with the fact rows materialized, so repeated reads don't recompute them."""
        return Star(materialize(self.fact), self.members)

    def decode(
        self, df: DataFrame, *lookup_dimensions: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Join dimension labels onto ``df``. An inner join drops rows with null or unknown codes."""
        for dimension in lookup_dimensions:
            labels = self.members(dimension).select(dimension.key, *dimension.labels)
            df = df.join(broadcast_if_small(labels), dimension.key, how)
        return df


def labelled_fact(star: Star, usd_rate: Decimal = USD_RATE) -> DataFrame:
    """Replace codes in the fact rows with location names and labels, and add premium in soles."""
    return star.decode(
        star.fact,
        dimensions.DISTRICT,
        dimensions.STATUS,
        dimensions.CHANNEL,
        dimensions.AGE_BAND,
        dimensions.INCOME_BAND,
    ).select(
        *SNAPSHOT_KEY,
        "product_code",
        "department",
        "province",
        "district",
        "status",
        "channel",
        "age_band",
        "income_band",
        "currency",
        "total_premium",
        convert_to_soles("total_premium", usd_rate).alias("premium_pen"),
    )


def master_members(warehouse: Warehouse) -> DataFrame:
    """Union the members of the four master dimensions, with up to three hierarchy levels."""
    members = union_all(
        to_member_schema(warehouse.read(dimension.table), dimension)
        for dimension in dimensions.MASTER_DIMENSIONS
    )
    return members.select("dimension_name", "code", *_NAME_LEVELS, "is_placeholder")


def to_member_schema(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map a dimension's columns to the common schema used by ``master_members``."""
    renames = {dimension.key: "code", **dict(zip(dimension.labels, _NAME_LEVELS))}
    return members.withColumnsRenamed(renames).withColumn(
        "dimension_name", lit(dimension.name)
    )


def count_fact_rows_by_code(
    fact: DataFrame, selected_dimensions: Sequence[Dimension]
) -> DataFrame:
    """Count fact rows by ``dimension_name`` and ``code`` in a single pass."""
    codes = [
        col(dimension.key).cast("string").alias(dimension.name)
        for dimension in selected_dimensions
    ]
    return (
        fact.unpivot([], codes, "dimension_name", "code")
        .groupBy("dimension_name", "code")
        .agg(count("*").alias("fact_rows"))
    )


def code_usage(star: Star) -> DataFrame:
    """Return every member of the five code dimensions with its fact row count."""
    code_dimensions = dimensions.CODE_DIMENSIONS
    members = union_all(
        star.members(dimension).select(
            lit(dimension.name).alias("dimension_name"),
            col(dimension.key).cast("string").alias("code"),
            col(dimension.labels[0]).alias("label"),
        )
        for dimension in code_dimensions
    )
    usage = count_fact_rows_by_code(star.fact, code_dimensions)
    return members.join(usage, ["dimension_name", "code"], "left").fillna(
        0, "fact_rows"
    )


def calendar_coverage(calendar: DataFrame, histories: TableSource) -> DataFrame:
    """Return every calendar month with its row count in each history table."""
    counts = count_history_rows(histories, MONTH)
    return calendar.join(counts, MONTH, "left").fillna(0)


def count_history_rows(histories: TableSource, *keys: str) -> DataFrame:
    """Count ``customer_rows``, ``policy_rows`` and ``flag_rows`` per key in any history table."""
    tagged = union_all(
        histories.read(feed.history).select(*keys, lit(index).alias("history"))
        for index, feed in enumerate(FEEDS)
    )
    return tagged.groupBy(*keys).agg(
        *(
            count_if(col("history") == index).alias(f"{feed.name}_rows")
            for index, feed in enumerate(FEEDS)
        )
    )
