"""Helpers for inspecting physical plans and temporarily overriding session settings."""

import io
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def fixed_partitions_conf(num_partitions: int) -> dict[str, str]:
    """Return settings that disable AQE and fix the shuffle partition count."""
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
