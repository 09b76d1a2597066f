"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from policymart.sources.filesystem import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Cleanup callbacks for each active scratch directory, keyed by its unique name.
_cleanup_stacks: dict[str, ExitStack] = {}


class Scratch:
    """A new, uniquely named folder inside the one that ``spark.checkpoint.dir`` names.

    The folder is removed at the end of a ``with`` block. Without one it lasts until the enclosing
    ``scratch_scope`` or else the application ends, so that lazy results built on it stay readable.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._name = f"policymart-{uuid.uuid4().hex}"
        self._folder = f"{shared_folder(spark)}/{self._name}"
        self._system, self._location = hadoop_path(spark, self._folder)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        _cleanup_stacks[self._name] = ExitStack()
        if scope := _scope.get():
            scope.enter_context(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        _cleanup_stacks.pop(self._name, ExitStack()).close()
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return f"{self._folder}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, to truncate lineage and get size statistics."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up all scratch directories and databases created in the ``with`` block.

    Consume results inside the block. This stops scratch data accumulating in long-running jobs.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(path: str, callback: Callable[[], object]) -> None:
    """If ``path`` is in a scratch directory, run ``callback`` before that directory is deleted."""
    for segment in path.split("/"):
        if cleanup_stack := _cleanup_stacks.get(segment):
            cleanup_stack.callback(callback)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a new ``Scratch`` so it stays readable after the caller returns."""
    return Scratch(df.sparkSession).materialize(df)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the master is ``local`` or ``local[n]``, with no separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"
