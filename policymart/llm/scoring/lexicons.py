"""Count corpus keys, such as words or byte n-grams, and sum their values for each text."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from policymart.llm.support.arrays import list_array, run_bounds, iter_slabs
from policymart.sources.scratch import Scratch

# Maps non-null texts to a flat array of 64-bit keys (at least one per text) and per-text bounds.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_FLUSH = 2**19


@dataclass(frozen=True)
class Lexicon:
    """A materialized lookup table of every corpus ``key``, its count ``n_all`` and its values."""

    keys_of: KeyExtractor
    table: DataFrame

    @property
    def values(self) -> list[str]:
        """The names of the columns to sum."""
        return self.table.drop("key", "n_all").columns


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` in the ``is_training`` texts (``n_train``) and in all texts (``n_all``).

    Counts are pre-aggregated map-side, so a frequent key is shuffled only a few times per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((3, 0), np.int64)]
        for slab in iter_slabs(batches):
            keys, bounds = extract_keys(slab["text"])
            is_training = np.repeat(
                slab["is_training"].to_numpy(False), np.diff(bounds)
            )
            for training_flag in (True, False):
                unique_keys, counts = np.unique(
                    keys[is_training == training_flag], return_counts=True
                )
                buffer.append(np.stack([unique_keys, counts * training_flag, counts]))
            if sum(part.shape[1] for part in buffer) > 2 * _KEYS_PER_FLUSH:
                buffer = [_merge_counts(buffer)]
                if buffer[0].shape[1] > _KEYS_PER_FLUSH:
                    yield _as_batch(buffer[0])
                    buffer = [buffer[0][:, :0].copy()]
        yield _as_batch(_merge_counts(buffer))

    counts = texts.mapInArrow(count_partition, "key long, n_train long, n_all long")
    return counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("n_train", "n_all"))
    )


def sum_values(
    texts: DataFrame, lexicons: Sequence[Lexicon], broadcast_keys: int, scratch: Scratch
) -> DataFrame:
    """Replace each row's text with the sum of each lexicon value over the text's keys.

    The most frequent keys, at most ``broadcast_keys`` per lexicon, are broadcast for map-side
    lookup. Only the remaining rare keys are joined, so the join has no hot keys.
    """
    broadcasts = [_BroadcastLexicon(lexicon, broadcast_keys) for lexicon in lexicons]
    passthrough = texts.drop("text")
    fields = dict(passthrough.dtypes)
    for broadcast in broadcasts:
        fields |= dict.fromkeys(broadcast.values, "double") | {
            broadcast.rare_column: "array<long>"
        }

    def sum_broadcast_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggregators = [broadcast.start() for broadcast in broadcasts]
        for slab in iter_slabs(batches):
            sums = [
                column
                for aggregate in aggregators
                for column in aggregate(slab["text"])
            ]
            yield pa.record_batch(
                [*slab.drop_columns("text").columns, *sums], names=list(fields)
            )

    rows = texts.mapInArrow(
        sum_broadcast_values,
        ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
    )
    # Materialize the nondeterministic row ids before use so that retries cannot change them.
    summed = rows = scratch.materialize(
        rows.withColumn("row", monotonically_increasing_id())
    )
    for lexicon, broadcast in zip(lexicons, broadcasts):
        broadcast.release()
        rare_sums = (
            rows.select("row", explode(broadcast.rare_column).alias("key"))
            .join(lexicon.table.where(col("n_all") < broadcast.least_count), "key")
            .groupBy("row")
            .agg(
                struct(*(F.sum(name).alias(name) for name in broadcast.values)).alias(
                    "rest"
                )
            )
        )
        totals = {
            name: col(name) + zeroifnull(f"rest.{name}") for name in broadcast.values
        }
        summed = (
            summed.join(rare_sums, "row", "left")
            .withColumns(totals)
            .drop("rest", broadcast.rare_column)
        )
    return summed.drop("row")


class _BroadcastLexicon:
    """A broadcast lookup table of the lexicon keys that occur at least ``least_count`` times."""

    def __init__(self, lexicon: Lexicon, max_keys: int) -> None:
        self._keys_of = lexicon.keys_of
        self.values = lexicon.values
        self.rare_column = f"keys_missing_from_{self.values[0]}"
        self.least_count = _min_count_threshold(lexicon.table, max_keys)
        table = lexicon.table.where(col("n_all") >= self.least_count).toArrow()
        # Append a zero sentinel so that missing keys (index -1) add nothing to the sums.
        values = [np.append(table[name].to_numpy(), 0.0) for name in self.values]
        sc = lexicon.table.sparkSession.sparkContext
        self._shared = sc.broadcast((table["key"].to_numpy(), values))

    def start(self) -> Callable[[pa.Array], list[pa.Array]]:
        """Return a function mapping texts to their value sums, followed by their unmatched keys."""
        frequent_keys, values = self._shared.value
        key_index = pd.Index(frequent_keys)

        def aggregate(texts: pa.Array) -> list[pa.Array]:
            keys, bounds = self._keys_of(texts)
            indices = key_index.get_indexer(keys)
            sums = (
                pa.array(np.add.reduceat(value[indices], bounds[:-1]))
                for value in values
            )
            rare_idx = np.flatnonzero(indices < 0)
            return [
                *sums,
                list_array(keys[rare_idx], np.searchsorted(rare_idx, bounds)),
            ]

        return aggregate

    def release(self) -> None:
        """Free the broadcast on all executors."""
        self._shared.destroy()


def _merge_counts(parts: list[np.ndarray]) -> np.ndarray:
    """Sum counts by key across matrices with sorted keys in row 0 and counts in the other rows."""
    merged = np.concatenate(parts, axis=1)
    merged = merged.take(np.argsort(merged[0], kind="stable"), axis=1)
    run_starts = run_bounds(merged[0])[:-1]
    return np.vstack(
        [merged[0, run_starts], np.add.reduceat(merged[1:], run_starts, axis=1)]
    )


def _as_batch(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(counts), names=["key", "n_train", "n_all"])


def _min_count_threshold(table: DataFrame, max_keys: int) -> int:
    """Return the smallest power-of-two count threshold that at most ``max_keys`` keys meet."""
    total_keys = 0
    for bit_length, n_keys in sorted(
        table.groupBy(length(F.bin("n_all"))).count().collect()
    )[::-1]:
        total_keys += n_keys
        if total_keys > max_keys:
            return 2**bit_length
    return 1
