"""Readers for feed files: CP1252-encoded and semicolon-delimited, with a header and no quoting.

Spark's CSV reader drops empty lines and misses wrong field counts under column pruning, and both
must be reported. Files are therefore read as plain text in parallel splits and parsed here.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_like,
    replace,
    split,
    url_decode,
    when,
)

from policymart.functions.text import decode_cp1252
from policymart.operators.joins import broadcast_if_small
from policymart.schemas import FIELD_SEPARATOR, Feed
from policymart.sources.filesystem import DirEntry, list_folder
from policymart.sources.scratch import Scratch

# File streams skip files a week older than the newest one, but copied files may keep an old mtime.
NO_FILE_AGE_LIMIT = {"maxFileAge": f"{2**62}ms"}


def list_feed_files(spark: SparkSession, directory: str, feed: Feed) -> list[DirEntry]:
    """List a directory's top-level files that match the feed's pattern, ignoring case."""
    pattern = re.compile(_name_regex(feed))
    entries = list_folder(spark, directory)
    return [
        entry for entry in entries if entry.is_file and pattern.fullmatch(entry.name)
    ]


def is_feed_file(relative_path: Column | str, feed: Feed) -> Column:
    """Return a predicate that matches a path column the same way as ``list_feed_files``."""
    return regexp_like(relative_path, lit(rf"\A{_name_regex(feed)}\z"))


def read_feed(
    spark: SparkSession, directory: str, feed: Feed, scratch: Scratch | None = None
) -> DataFrame:
    """Read all of the feed's files into a DataFrame with ``feed.schema``, skipping headers."""
    files = list_feed_files(spark, directory, feed)
    text_df = spark.read.text(
        [_escape_glob(f"{directory}/{file.name}") for file in files]
    )
    return parse_feed_lines(
        _with_file_metadata(text_df), feed, scratch or Scratch(spark)
    )


def stream_feed_lines(
    spark: SparkSession, directory: str, feed: Feed, batch_bytes: int
) -> DataFrame:
    """Stream raw lines from incoming feed files. Pass each micro-batch to ``parse_feed_lines``."""
    glob = "*".join(
        _case_insensitive_pattern(part) for part in feed.file_pattern.split("*")
    )
    reader = spark.readStream.options(
        pathGlobFilter=glob, maxBytesPerTrigger=batch_bytes
    )
    return _with_file_metadata(
        reader.options(**NO_FILE_AGE_LIMIT).text(f"{_escape_glob(directory)}/{glob}")
    )


def parse_feed_lines(lines_df: DataFrame, feed: Feed, scratch: Scratch) -> DataFrame:
    """Parse raw lines into fields, assign per-file line numbers and drop the headers.

    A large file is read by many tasks, so a line number is the position within the split plus the
    line counts of the preceding splits. The lines are materialized first, which pins the splits
    and gives all downstream steps the same data even if a source file changes.
    """
    parsed_df = scratch.materialize(
        lines_df.select(
            *split_fields(decode_cp1252(col("raw")), feed),
            "file_name",
            "arrived_at",
            "split_start",
            monotonically_increasing_id().alias("scan_order"),
        )
    )
    split_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        parsed_df.groupBy("file_name", "split_start")
        .agg(count("*").alias("lines"), F.max("scan_order").alias("last"))
        .withColumn("shift", F.sum("lines").over(split_window) - col("last"))
    )
    return (
        parsed_df.join(
            broadcast_if_small(scratch.materialize(offsets_df)),
            ["file_name", "split_start"],
        )
        .withColumn("line_no", col("scan_order") + col("shift"))
        .filter(col("line_no") > 1)
        .select(*feed.fields, "file_name", "line_no", "arrived_at")
    )


def split_fields(line: Column, feed: Feed) -> list[Column]:
    """Split a line into columns. Missing fields are null; extra fields stay in the last column."""
    parts = split(line, FIELD_SEPARATOR, len(feed.fields))
    return [get(parts, index).alias(field) for index, field in enumerate(feed.fields)]


def join_fields(feed: Feed) -> Column:
    """Reconstruct a feed row's original line, stopping at the first null field."""
    *leading_fields, last_field = feed.fields
    line = col(last_field)
    for field in reversed(leading_fields):
        line = when(isnotnull(field), concat_ws(FIELD_SEPARATOR, field, line))
    return line


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # File names are percent-encoded, but '+' is literal and must not be decoded as a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return text_df.select(
        col("value").cast("binary").alias("raw"),
        file_name.alias("file_name"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def _name_regex(feed: Feed) -> str:
    return "[^/]*".join(
        _case_insensitive_pattern(part) for part in feed.file_pattern.split("*")
    )


def _case_insensitive_pattern(text: str) -> str:
    """Build a case-insensitive pattern for ``text`` that is valid as both a glob and a regex."""
    return "".join(f"[{char.upper()}{char.lower()}]" for char in text)


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
