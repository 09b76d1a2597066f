"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from policymart.llm.support.arrays import (
    binary_array,
    lengths_to_bounds,
    concat_ranges,
    iter_slabs,
)
from policymart.llm.support.workspace import low_footprint_settings
from policymart.llm.tokens.encoding import (
    ENCODING_SLAB_BYTES,
    Encoder,
    encode_with_end,
    encoding_tasks,
)
from policymart.operators.joins import broadcast_if_small
from policymart.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
OPEN_BINS = 512
LOOKAHEAD = 1024
STREAM_PIECES = 16_384


class OpenBins:
    """A best-fit bin packer that keeps at most ``max_open`` bins open.

    Bit n of a bitset is set while some bin has exactly n free slots, so the best fit for a piece is
    the lowest set bit at or above its length. If a new bin would exceed the limit, the fullest bin
    is closed.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity, self._limit = capacity, max_open
        self._by_free: dict[int, list[int]] = {}
        self._free_sizes = self.open = self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a piece to a bin, and return the bin id and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} is not within 1 to {self._capacity}"
            )
        if self._free_sizes >> length:
            bin_id, free = self._take_tightest(length)
        else:
            if self.open == self._limit and length < self._capacity:
                self._take_tightest(1)
            bin_id, free = self.used, self._capacity
            self.used += 1
        if remaining := free - length:
            self._by_free.setdefault(remaining, []).append(bin_id)
            self._free_sizes |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free

    def _take_tightest(self, length: int) -> tuple[int, int]:
        candidate_bits = self._free_sizes >> length
        free = length + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free_sizes ^= 1 << free
        self.open -= 1
        return bin_id, free


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Encode each row's text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (the offset in the document), ``length``, and ``ids``
    as little-endian unsigned 32-bit integers. Null text is treated as empty. Rows with a duplicate
    or null ``doc_id`` are processed like any other.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.start()
        for batch in iter_slabs(batches, ENCODING_SLAB_BYTES):
            ids, bounds = encode_with_end(encode, batch["text"], end_id)
            counts = -(-np.diff(bounds) // capacity)
            rows = np.repeat(np.arange(len(batch)), counts)
            piece_indices = concat_ranges(0, counts)
            lengths = np.minimum(
                np.diff(bounds)[rows] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": binary_array(ids, lengths_to_bounds(lengths)),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.coalesce(encoding_tasks(texts)).mapInArrow(encode_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
    lookahead: int = LOOKAHEAD,
    stream_pieces: int = STREAM_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Pieces are hash-partitioned into streams
    of about ``stream_pieces`` rows, so every stream has the same length distribution regardless of
    source. Each stream is packed independently in document order. The packer buffers ``lookahead``
    pieces at a time and places the longest first, which wastes a tenth as much space as placing
    them one by one. Packing uses only the lengths; other columns, such as the token ids, are joined
    back afterwards. Rows with a duplicate or null ``doc_id`` each get their own placement.
    """

    def pack_stream(key, stream):
        ordered = stream.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "length")]
        )
        batch_ids = np.arange(len(ordered)) // lookahead
        stream = ordered.take(np.lexsort([-ordered["length"].to_numpy(), batch_ids]))
        bins = OpenBins(capacity, open_bins)
        bin_ids, offsets = np.array(
            [bins.place(n) for n in stream["length"].to_pylist()]
        ).T
        sequence_ids = (key[0].as_py() << 32) + bin_ids
        return pa.table(
            {"row": stream["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    # Materialize the row ids before using them so that task retries cannot change them.
    content = pieces.drop("sequence_id", "offset").select(struct("*").alias("content"))
    with low_footprint_settings(pieces.sparkSession):
        indexed = materialize(content.withColumn("row", monotonically_increasing_id()))
    sizes = indexed.select("row", "content.doc_id", "content.piece", "content.length")
    placements = materialize(
        _assign_streams(sizes, stream_pieces)
        .groupBy("stream")
        .applyInArrow(pack_stream, "row long, sequence_id long, offset long")
    )
    packed = indexed.join(broadcast_if_small(placements), "row")
    return packed.select("content.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``.

    Each row has its ``doc_ids`` and ``offsets`` in order, its total ``length`` and its
    concatenated ``ids``.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _assign_streams(sizes: DataFrame, stream_pieces: int) -> DataFrame:
    """Assign a ``stream`` by hashing ``doc_id`` and ``piece``, independent of input partitioning.

    If duplicate ids would make any stream oversized, all pieces are hashed by row id instead.
    """
    num_streams = lit(sizes.count() // stream_pieces + 1)
    by_document = pmod(xxhash64(coalesce("doc_id", "row"), "piece"), num_streams)
    by_row = pmod(xxhash64("row"), num_streams)
    skewed_streams = (
        sizes.groupBy(by_document).count().filter(col("count") > 2 * stream_pieces)
    )
    return sizes.withColumn(
        "stream", by_document if skewed_streams.isEmpty() else by_row
    )
