"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a sketch per product and channel in memory; above this, use sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # One load generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack of previous values per (session, setting), one per active override, original value first.
_overridden_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = Lock()


def build_session(
    app_name: str = "policymart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Use only for settings that do not affect results.

    Overrides may overlap, e.g. across threads. Original values are restored when the last exits.
    """
    with _settings_lock:
        for name, value in settings.items():
            _overridden_settings.setdefault((spark, name), []).append(
                spark.conf.get(name)
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                spark.conf.set(name, _overridden_settings[spark, name].pop())
                if not _overridden_settings[spark, name]:
                    del _overridden_settings[spark, name]
