"""Recreate the original feed files from archived lines to replay a load."""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from policymart.concurrency import map_concurrently
from policymart.functions.text import encode_cp1252
from policymart.schemas import FEEDS, FIELD_SEPARATOR, INPUT_SCHEMAS, Feed
from policymart.sources.feed_files import join_fields, list_feed_files
from policymart.sources.filesystem import hadoop_path, list_folder, commit_file
from policymart.sources.scratch import Scratch
from policymart.sources.tables import literal_table


def write_line_files(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``line_text`` to one CP1252, CRLF file per ``file_path``, ordered by ``line_no``.

    Files are written in parallel and then renamed into place, so readers never see a partial
    file. ``output_dir`` must be on the same file system as the checkpoint directory.
    """
    spark = lines_df.sparkSession
    fs, jvm_path = hadoop_path(spark, output_dir)
    fs.mkdirs(jvm_path)
    with Scratch(spark) as scratch:
        staging_dir = scratch.path("parts")
        (
            lines_df.repartition("file_path")
            .sortWithinPartitions("file_path", "line_no")
            .select("file_path", encode_cp1252(col("line_text")).cast("string"))
            .write.partitionBy("file_path")
            .options(maxRecordsPerFile=0)
            .text(staging_dir, compression="none", lineSep="\r\n")
        )

        def commit_partition(partition_dir: str) -> None:
            target = _resolve_child_path(
                output_dir, unquote(partition_dir.partition("=")[2])
            )
            commit_file(
                spark,
                _single_part_file(spark, f"{staging_dir}/{partition_dir}"),
                target,
            )

        map_concurrently(
            spark,
            (
                entry.name
                for entry in list_folder(spark, staging_dir)
                if not entry.is_file
            ),
            commit_partition,
        )


def write_feed_files(feed_dfs: Mapping[Feed, DataFrame], output_dir: str) -> None:
    """Write feed rows to one file per ``file_name``, each with a header line."""
    line_dfs = [_format_feed_lines(df, feed) for feed, df in feed_dfs.items()]
    write_line_files(reduce(DataFrame.unionByName, line_dfs), output_dir)


def write_empty_deliveries(spark: SparkSession, output_dir: str) -> None:
    """Write a header-only file for each feed with no files, so a load treats the feed as empty."""
    missing_feeds = [
        feed for feed in FEEDS if not list_feed_files(spark, output_dir, feed)
    ]
    headers = [
        (feed.file_pattern.replace("*", ""), 1, _header(feed)) for feed in missing_feeds
    ]
    if headers:
        write_line_files(
            literal_table(spark, headers, INPUT_SCHEMAS["landing_lines"]), output_dir
        )


def split_by_arrival_time(
    feed_dfs: Mapping[Feed, DataFrame], num_batches: int
) -> Iterator[dict[Feed, DataFrame]]:
    """Split feed rows into batches by quantiles of distinct arrival time, keeping files intact.

    Yields ``num_batches`` batches regardless of file size, unless there are fewer arrival times.
    """
    arrival_micros = unix_micros("arrived_at")
    arrivals_df = reduce(
        DataFrame.union, (df.select("arrived_at") for df in feed_dfs.values())
    )
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        arrivals_df.distinct()
        .agg(percentile_approx(arrival_micros, quantiles))
        .first()[0]
        or []
    )
    for lower, upper in pairwise(
        [-(2**63), *sorted(set(upper_bounds))[:-1], 2**63 - 1]
    ):
        in_batch = (arrival_micros > lower) & (arrival_micros <= upper)
        yield {feed: df.filter(in_batch) for feed, df in feed_dfs.items()}


def _format_feed_lines(df: DataFrame, feed: Feed) -> DataFrame:
    body_df = df.select("file_name", "line_no", join_fields(feed))
    body_df = body_df.toDF("file_path", "line_no", "line_text")
    # Headers get a null line number, so they sort first.
    headers_df = (
        body_df.select("file_path")
        .distinct()
        .withColumn("line_text", lit(_header(feed)))
    )
    return body_df.unionByName(headers_df, allowMissingColumns=True)


def _header(feed: Feed) -> str:
    return FIELD_SEPARATOR.join(feed.fields)


def _single_part_file(spark: SparkSession, directory: str) -> str:
    (part_file,) = (
        entry
        for entry in list_folder(spark, directory)
        if entry.name.startswith("part-")
    )
    return f"{directory}/{part_file.name}"


def _resolve_child_path(base_dir: str, relative_path: str) -> str:
    if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a path inside the folder")
    return f"{base_dir}/{relative_path}"
