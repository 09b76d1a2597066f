"""Scratch storage and Spark settings for an operator's intermediate results."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from policymart.session import overriding
from policymart.sources.scratch import Scratch

_LOW_FOOTPRINT_SETTINGS = {
    # A materialized step is never recomputed, so its shuffle files can be deleted once it finishes.
    # Peak disk usage is then that of the largest step rather than the sum of all steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python holds several copies of it in memory, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


def low_footprint_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce disk and memory usage for jobs that materialize their results.

    Contexts may overlap, e.g. across threads. The session's original settings are restored when
    the last one exits.
    """
    return overriding(spark, _LOW_FOOTPRINT_SETTINGS)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory on shared storage, with ``low_footprint_settings`` applied."""
    with low_footprint_settings(spark), Scratch(spark) as scratch:
        yield scratch
