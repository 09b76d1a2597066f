"""Store a tokenised corpus as a directory of bit-packed shards, sorted by ascending ``doc_id``.

Tasks write shards directly to any storage accessible to both Spark and pyarrow. Each task attempt
uses a unique file name, and only files listed in the manifest, which Spark commits last, belong to
the corpus. A lost executor can leave an orphaned file but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from policymart.llm.support.arrays import binary_array, iter_slabs
from policymart.llm.support.workspace import low_footprint_settings
from policymart.llm.tokens.encoding import (
    ENCODING_SLAB_BYTES,
    Encoder,
    encode_with_end,
    encoding_tasks,
)
from policymart.llm.tokens.shards import Shard, required_bit_width, write_shard
from policymart.sources.filesystem import hadoop_path

_MANIFEST_SCHEMA = (
    "shard long, file string, first_doc_id long, last_doc_id long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids at the minimum bit width.

    Null text is treated as empty. Rows with a duplicate ``doc_id`` are all written; rows with a
    null ``doc_id`` cannot be ordered and are dropped. Fails if the folder already has a manifest.
    """
    bit_width = required_bit_width(max(encoder.vocabulary_size, end_id + 1))
    folder = _qualified(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slabs = iter_slabs(batches, ENCODING_SLAB_BYTES)
        if (first_slab := next(slabs, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encode = encoder.start()
        file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.bin"
        encoded_batches = (
            (slab["doc_id"].to_numpy(), *encode_with_end(encode, slab["text"], end_id))
            for slab in chain([first_slab], slabs)
        )
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}", compression=None
        ) as file:
            doc_ids, lengths = write_shard(file, bit_width, encoded_batches)
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "file": [file_name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_tokens": [lengths.sum()],
            }
        )

    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    sort_keys = "doc_id", xxhash64("text")
    sharded = texts.repartitionByRange(shards or encoding_tasks(texts), *sort_keys)
    files = sharded.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    # This unpartitioned window only processes one row per file.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    with low_footprint_settings(docs.sparkSession):
        files.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its ``doc_id`` range and global token offset, ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, which can be decoded with ``numpy.frombuffer(ids, "<u4")``.
    """
    folder = _qualified(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shard(f"{folder}/{entry['file']}") as shard:
                for doc_ids, token_ids, offsets in shard.runs():
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": binary_array(token_ids, offsets - offsets[0]),
                        }
                    )

    manifest = read_manifest(spark, folder)
    files = manifest.repartitionById(max(manifest.count(), 1), col("shard").cast("int"))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


@contextmanager
def open_shard(path: str) -> Iterator[Shard]:
    """Open a token file for random access. Does not require a Spark session."""
    filesystem, file_path = _resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        yield Shard(file)


def _qualified(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified folder URI, so pyarrow and Spark resolve the same location."""
    filesystem, path = hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toString()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)
