"""Deduplicate passages across documents using fixed-size blocks as anchors.

A word is removed if it lies in a window of consecutive words that also occurs in a document with a
smaller id. Windows are matched against the original input, not the text left after removal.

1. Anchoring. Each document is indexed by non-overlapping blocks of half a window, so every window
   contains a full block. A block-length rolling window probes that index at every word.
2. Extension. Each hit is extended to every full window around it, on both sides of the match. All
   documents that share an anchor are extended at once by grouping those windows, so even a passage
   with a million copies generates no pairs. Matching windows are then merged into maximal repeats.

Windows are compared by a 64-bit hash within buckets of about a million windows, assigned by an
independent hash. The false match rate is therefore about 1 in 10^13 windows at any corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    octet_length,
    struct,
)

from policymart.llm.support.arrays import list_array, concat_ranges, run_bounds
from policymart.llm.support.columns import WORD, unwrap_document
from policymart.llm.support.exchange import Exchange
from policymart.llm.support.groups import semi_join_by_id, anti_join_by_id
from policymart.llm.support.words import Words, rolling_hashes, mix64
from policymart.llm.support.workspace import workspace
from policymart.operators.joins import broadcast_if_small
from policymart.sources.scratch import materialize

WINDOW_WORDS = 50
BUCKET_TEXT_BYTES = 6 * 2**20

_SPANS_SCHEMA = "doc_id long, text_crc long, spans array<struct<start: int, end: int>>"

# One occurrence of a word sequence in a document. Records with is_settled are already classified
# as repeats and only need to be routed back to their document.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("text_crc", "<u4"),
        ("position", "<i4"),
        ("bucket", "<u4"),
        ("is_block", "?"),
        ("is_settled", "?"),
    ]
)


def find_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text_crc`` and maximal repeated ``spans`` for each text with repeats.

    Spans are sorted, zero-based, end-exclusive word offsets. Rows that share an id are not
    deduplicated against each other; the checksum distinguishes their texts. Rows with a null text
    or id are ignored. Each task handles the probes for ``bucket_bytes`` of text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    block = (window + 1) // 2
    texts = docs.select(col("doc_id").cast("long"), _text_crc(), "text").dropna()
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // bucket_bytes + 1, spark.sparkContext.defaultParallelism
    )
    exchange = Exchange(_OCCURRENCE_DTYPE, buckets)

    def find_spans(
        df: DataFrame, build_records, judge, before: int, after: int
    ) -> DataFrame:
        # Sort so that a retried task gets the same slabs, which determine is_settled.
        shuffled = exchange.send(
            df.sortWithinPartitions("doc_id", "text_crc"), build_records
        )
        matches = exchange.forward(shuffled, partial(_filter_bucket, judge, buckets))
        return exchange.receive(
            matches, partial(_merge_spans, before, after), _SPANS_SCHEMA
        )

    with workspace(spark) as scratch:
        probe = partial(_build_probe_records, block, buckets)
        anchors = scratch.materialize(
            find_spans(texts, probe, _matches_indexed_block, window - block, 1)
        )
        candidate_ids = scratch.materialize(anchors.select("doc_id"))
        anchors = broadcast_if_small(anchors.drop("text_crc"))
        candidates = semi_join_by_id(texts, candidate_ids).join(anchors, "doc_id")
        extend = partial(_build_extension_records, window, buckets)
        return materialize(
            find_spans(candidates, extend, _is_later_occurrence, 0, window)
        )


def strip_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each row as a ``document`` struct with its deduplicated ``text`` and ``n_removed``.

    ``n_removed`` counts words. Each repeated passage is removed along with its trailing whitespace;
    the rest of the text is unchanged.
    """
    repeats = find_repeats(docs, window)
    affected_ids = materialize(repeats.select("doc_id"))
    rows = docs.select(struct("*").alias("document"), "doc_id", _text_crc(), "text")
    n_removed = aggregate(
        "spans", lit(0), lambda total, span: total + span.end - span.start
    )
    affected = semi_join_by_id(rows, affected_ids).join(
        broadcast_if_small(repeats), ["doc_id", "text_crc"], "left"
    )
    return affected.select(
        "document",
        arrow_udf(_remove_spans, "string")("text", "spans").alias("text"),
        coalesce(n_removed, lit(0)).cast("long").alias("n_removed"),
    ).union(anti_join_by_id(rows, affected_ids).select("document", "text", lit(0)))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages and drop documents that lose all their words."""
    has_word = col("text").rlike(WORD)
    # Filter with explode: predicate pushdown would make a regular filter evaluate the UDF twice.
    keep_marker = array_repeat(lit(0), ((col("n_removed") == 0) | has_word).cast("int"))
    return unwrap_document(
        strip_repeated_spans(docs, window).select(
            "document", "text", explode(keep_marker)
        )
    )


def _text_crc() -> Column:
    return crc32(col("text").cast("binary")).alias("text_crc")


def _build_probe_records(block: int, buckets: int, slab: pa.RecordBatch) -> np.ndarray:
    """Build a record for each block-length rolling window, flagging the indexed blocks.

    Windows that repeat within the slab are probed only once to prevent bucket skew. Their
    occurrences get no individual result, so all of them are treated as hits.
    """
    words = Words(slab["text"])
    rows, window_starts = words.windows(block)
    hashes = mix64(rolling_hashes(words.hashes(), block)[window_starts])
    records = np.zeros(len(rows), _OCCURRENCE_DTYPE)
    records["doc_id"] = slab["doc_id"].to_numpy()[rows]
    records["position"] = window_starts - words.bounds[rows]
    # The high 32 bits pick the bucket and the low 32 are the key. Extension filters out collisions.
    records["key"], records["bucket"] = hashes & 0xFFFFFFFF, (hashes >> 32) % buckets
    order = np.argsort(hashes)
    runs = run_bounds(hashes[order])
    is_probe, is_repeated = np.zeros((2, len(rows)), bool)
    is_probe[order[runs[:-1]]] = True
    is_repeated[order] = np.repeat(np.diff(runs) > 1, np.diff(runs))
    is_block = records["position"][order] % block == 0
    records["is_block"][order[runs[:-1]]] = np.logical_or.reduceat(is_block, runs[:-1])
    hits = _rebucket_by_document(records.compress(is_repeated), buckets)
    return np.concatenate([records.compress(is_probe), hits])


def _build_extension_records(
    window: int, buckets: int, slab: pa.RecordBatch
) -> np.ndarray:
    """Build a record for each full window that starts in the ``spans`` around a text's anchors.

    Windows that also occur in an earlier document of the same slab are marked ``is_settled``.
    """
    words = Words(slab["text"])
    spans = slab["spans"].flatten()
    span_rows = np.repeat(np.arange(len(slab)), slab["spans"].value_lengths())
    starts = np.maximum(spans.field("start").to_numpy(), 0)
    ends = np.minimum(
        spans.field("end").to_numpy(), words.counts[span_rows] - window + 1
    )
    lengths = np.maximum(ends - starts, 0)
    rows = np.repeat(span_rows, lengths)
    positions = concat_ranges(starts, lengths)
    hashes = words.hashes()
    window_starts = words.bounds[rows] + positions
    records = np.zeros(len(rows), _OCCURRENCE_DTYPE)
    records["doc_id"], records["position"] = slab["doc_id"].to_numpy()[rows], positions
    records["text_crc"] = slab["text_crc"].to_numpy()[rows]
    records["key"] = rolling_hashes(hashes, window)[window_starts]
    records["bucket"] = (
        mix64(rolling_hashes(mix64(hashes), window)[window_starts]) % buckets
    )
    is_duplicate = _evaluate_by_key(_is_later_occurrence, records)
    return np.concatenate(
        [
            records.compress(~is_duplicate),
            _rebucket_by_document(records.compress(is_duplicate), buckets),
        ]
    )


def _matches_indexed_block(
    records: np.ndarray, order: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    has_block = np.logical_or.reduceat(records["is_block"][order], runs[:-1])
    return np.repeat(has_block & (np.diff(runs) > 1), np.diff(runs))


def _is_later_occurrence(
    records: np.ndarray, order: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    ids = records["doc_id"][order]
    return ids > np.repeat(np.minimum.reduceat(ids, runs[:-1]), np.diff(runs))


def _evaluate_by_key(judge, records: np.ndarray) -> np.ndarray:
    """Apply the ``judge`` predicate to records grouped by key and return a mask in input order."""
    order = np.argsort(np.ascontiguousarray(records["key"]))
    mask = np.empty(len(records), bool)
    mask[order] = judge(records, order, run_bounds(records["key"][order]))
    return mask


def _filter_bucket(judge, buckets: int, records: np.ndarray) -> np.ndarray:
    is_repeated = records["is_settled"].copy()
    is_repeated[~is_repeated] = _evaluate_by_key(judge, records.compress(~is_repeated))
    return _rebucket_by_document(records.compress(is_repeated), buckets)


def _rebucket_by_document(records: np.ndarray, buckets: int) -> np.ndarray:
    """Mark records ``is_settled`` and reassign their buckets by ``doc_id``, in place."""
    records["key"], records["is_settled"] = 0, True
    records["bucket"] = mix64(records["doc_id"].astype(np.uint64)) % buckets
    return records


def _merge_spans(before: int, after: int, records: np.ndarray) -> pa.Table:
    """Merge the intervals ``[position - before, position + after)`` within each text."""
    columns = [records[name] for name in ("position", "text_crc", "doc_id")]
    order = np.lexsort(columns)
    positions, crcs, ids = (column[order] for column in columns)
    span_ids = np.cumsum(np.diff(positions, prepend=0) > before + after)
    span_bounds = run_bounds(ids, crcs, span_ids)
    first_idx = span_bounds[:-1]
    last_idx = span_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [positions[first_idx] - before, positions[last_idx] + after], ["start", "end"]
    )
    text_bounds = run_bounds(ids[first_idx], crcs[first_idx])
    rows = first_idx[text_bounds[:-1]]
    return pa.table(
        {
            "doc_id": ids[rows],
            "text_crc": crcs[rows].astype(np.int64),
            "spans": list_array(spans, text_bounds),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_row(row: int) -> str | None:
        if not spans[row].is_valid:
            return texts[row].as_py()
        words = Words(texts[row : row + 1])
        offsets = np.append(words.starts, len(words.data))
        keep_mask = np.ones(len(words.data) - 1, bool)
        for span in spans[row].as_py():
            keep_mask[offsets[span["start"]] : offsets[span["end"]]] = False
        return words.data[:-1][keep_mask].tobytes().decode(errors="replace")

    return pa.array(map(strip_row, range(len(texts))), pa.string(), size=len(texts))
