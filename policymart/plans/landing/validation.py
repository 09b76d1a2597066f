"""Validate and profile raw feeds before loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from policymart.functions.money import total
from policymart.functions.text import is_blank
from policymart.operators.aggregates import union_all
from policymart.schemas import FEEDS, FIELD_SEPARATOR, MAX_FIELD_WIDTH, Feed
from policymart.sources.feed_files import is_feed_file
from policymart.sources.tables import literal_table


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the feed file lines with the wrong field count or a field that is too long.

    ``lines`` holds a directory's files as ``file_path``, ``line_no`` and ``line_text``. Only
    invalid lines are joined to their file's header line number, so valid lines are never shuffled.
    """
    layouts = (
        when(
            is_feed_file("file_path", feed),
            struct(lit(feed.name).alias("feed"), lit(len(feed.fields)).alias("fields")),
        )
        for feed in FEEDS
    )
    feed_lines = lines.withColumn("layout", coalesce(*layouts)).filter(
        isnotnull("layout")
    )
    headers = feed_lines.groupBy("file_path").agg(F.min("line_no").alias("header_no"))

    fields = split("line_text", FIELD_SEPARATOR)
    max_length = array_max(transform(fields, lambda field: length(field)))
    error = when(size(fields) != col("layout.fields"), "field_count")
    return (
        feed_lines.select(
            "file_path",
            "line_no",
            "layout.feed",
            error.when(max_length > MAX_FIELD_WIDTH, "too_long").alias("problem"),
            size(fields).alias("field_count"),
            max_length.alias("longest_field"),
        )
        .filter(isnotnull("problem"))
        .join(headers, "file_path")
        .filter(col("line_no") > col("header_no"))
        .drop("header_no")
    )


def profile_fields(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each raw field: null, blank and distinct counts, maximum length and mode.

    All statistics are derived from one value frequency table, so each feed is scanned once.
    """
    spark = next(iter(feed_dfs.values())).sparkSession
    unpivoted = union_all(
        df.unpivot([], list(feed.fields), "column_name", "value").withColumn(
            "feed", lit(feed.name)
        )
        for feed, df in feed_dfs.items()
    )
    all_fields = literal_table(
        spark,
        [(feed.name, field, 0) for feed in feed_dfs for field in feed.fields],
        "feed string, column_name string, count bigint",
    )
    value, count = col("value"), col("count")
    mode = F.min(when(~is_blank(value), struct((-count).alias("negated_count"), value)))
    return (
        union_all(
            [unpivoted.groupBy("feed", "column_name", "value").count(), all_fields]
        )
        .groupBy("feed", "column_name")
        .agg(
            total(count).alias("row_count"),
            total(when(value.isNull(), count)).alias("null_rows"),
            total(when(is_blank(value), count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            zeroifnull(-mode["negated_count"]).alias("top_rows"),
        )
    )
