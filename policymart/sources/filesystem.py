"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class DirEntry(NamedTuple):
    """Metadata for a file or subdirectory."""

    name: str
    is_file: bool
    size: int
    modified_ms: int


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def list_folder(spark: SparkSession, directory: str) -> list[DirEntry]:
    """List a directory's entries non-recursively, sorted by name."""
    fs, jvm_path = hadoop_path(spark, directory)
    return sorted(
        DirEntry(
            status.getPath().getName(),
            status.isFile(),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in fs.listStatus(jvm_path)
    )


def commit_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to its final path, failing if the target already exists."""
    fs, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
