"""Input size estimates and task sizing. Nothing in this module triggers a Spark job."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from policymart.session import overriding

TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"

# Approximate shuffle size of one row of these tables.
_SHUFFLED_ROW_BYTES = 128

# Approximate size of one row in a Parquet file.
_STORED_ROW_BYTES = 10

# Bytes of stored fact data per group when grouping by customer.
_STORED_GROUP_BYTES = 50

# The size Spark reports for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Minimum row count that justifies the overhead of a separate task.
MIN_TASK_ROWS = 50_000


def bytes_per_task(spark: SparkSession) -> int:
    """Return the session's target shuffle partition size in bytes."""
    return _size_setting(spark, TASK_SIZE_SETTING)


def rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows that fit in a shuffle partition of the target size."""
    return max(bytes_per_task(spark) // _SHUFFLED_ROW_BYTES, 1)


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return row_count // max(rows_per_task(spark), MIN_TASK_ROWS) + 1


def bytes_per_sorted_split(spark: SparkSession) -> int:
    """Return the Parquet split size for a task that must hold all of its rows in memory."""
    target_bytes = max(rows_per_task(spark), MIN_TASK_ROWS) * _STORED_ROW_BYTES
    return min(target_bytes, _size_setting(spark, SPLIT_SIZE_SETTING))


def splits_for_grouping(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that sizes input splits so grouping by customer does not spill."""
    target_bytes = max(rows_per_task(spark), MIN_TASK_ROWS) * _STORED_GROUP_BYTES
    split_bytes = min(target_bytes, _size_setting(spark, SPLIT_SIZE_SETTING))
    return overriding(spark, {SPLIT_SIZE_SETTING: str(split_bytes)})


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total input file size. A table of unknown size counts as ``_UNKNOWN_BYTES``."""
    scans = _optimized_plan(rows).collectLeaves()
    return sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )


def estimate_scanned_rows(rows: DataFrame) -> int | None:
    """Estimate the row count of the input files, or return None if their size is unknown."""
    size_bytes = scanned_bytes(rows)
    return size_bytes // _STORED_ROW_BYTES if size_bytes < _UNKNOWN_BYTES else None


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's output size in bytes."""
    return _optimized_plan(rows).stats().sizeInBytes()


def _size_setting(spark: SparkSession, name: str) -> int:
    parse_size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return parse_size(spark.conf.get(name))


def _optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()
