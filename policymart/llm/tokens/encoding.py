"""Text encoding with the tokenizers library, cached so a task encodes each distinct word once."""

import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from policymart.llm.support.arrays import lengths_to_bounds, list_array, release_memory
from policymart.operators.sizing import scanned_bytes

ENCODING_SLAB_BYTES = 7 * 2**20

# Maps non-null texts to a flat array of token ids and the bounds of each text within it.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_CACHE_BYTES = 64 * 2**20
_TASK_BYTES = 128 * 2**20
_UNKNOWN_SIZE = 2**62
_LIBRARY_BATCH = 4096
_WORDS_PER_TEXT = 128
_WORD_MARK = "^"
_SPACING_PROBE = " It's 42,\tsaid  Zoë.\n\n(a-b)\r\n\x0b7 7\x0c! ! a ́e "


class Encoder(Protocol):
    """A tokenizer that can be serialized and sent to executors."""

    vocabulary_size: int

    def start(self) -> Encode:
        """Load the vocabulary and return an encode function. Call once per task."""


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def encoding_tasks(docs: DataFrame) -> int:
    """Return the smallest task count that uses every core with at most 128 MB per task.

    Larger tasks see more repeated words, which improves the cache hit rate.
    """
    spark = docs.sparkSession
    input_bytes = scanned_bytes(docs)
    if input_bytes >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(input_bytes // _TASK_BYTES + 1, spark.sparkContext.defaultParallelism)


def encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode each text without special tokens. The tokenizer may use multiple threads."""
    rows = []
    for start in range(0, len(texts), _LIBRARY_BATCH):
        batch = texts[start : start + _LIBRARY_BATCH].to_pylist()
        rows += [
            row.ids
            for row in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    ids = np.fromiter(chain.from_iterable(rows), np.uint32)
    return list_array(ids, lengths_to_bounds(np.fromiter(map(len, rows), np.int64)))


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Like ``encode_each``, with far less per-word overhead. The tokenizer must drop whitespace.

    Each batch of words is joined with a separator, encoded as one text and split on the separator's
    id. If that id does not occur exactly once per word, e.g. because a word contains the separator,
    the batch falls back to encoding each word individually.
    """
    separator_ids = tokenizer.encode(_WORD_MARK, add_special_tokens=False).ids
    parts = [encode_each(tokenizer, words[:0])]
    for start in range(0, len(words), _WORDS_PER_TEXT):
        batch = words[start : start + _WORDS_PER_TEXT]
        text = f" {_WORD_MARK} ".join([*batch.to_pylist(), ""])
        ids = np.uint32(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        splits = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else []
        )
        if len(splits) == len(batch):
            parts.append(
                list_array(
                    np.delete(ids, splits),
                    lengths_to_bounds(np.diff(splits, prepend=-1) - 1),
                )
            )
        else:
            parts.append(encode_each(tokenizer, batch))
    return pa.concat_arrays(parts)


class SegmentCache:
    """Caches token ids by segment: a word or other substring whose boundaries no token crosses."""

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = _CACHE_BYTES,
    ) -> None:
        self._encode_new = encode_fn
        self._max_bytes = max_bytes
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def __del__(self) -> None:
        self._encode_new = self._segments = self._ids = None
        release_memory()

    def encode(
        self, segments: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as segments and per-text bounds, returning token ids and bounds."""
        dict_encoded = segments.cast(pa.string()).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds].astype(np.int64)

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        while self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half, since frequent segments tend to be cached early.
            half = len(self._ids) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        query_indices = (
            pc.index_in(self._segments, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(misses))
        self._segments = pa.concat_arrays([self._segments, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(misses)])
        return self._ids.take(cache_indices)


class JsonEncoder:
    """An encoder loaded from a ``tokenizer.json`` file. Executors do not need the file.

    If a probe text shows that the tokenizer drops whitespace, texts are encoded word by word
    through a cache, which gives the same result at a fraction of the cost. Otherwise, texts are
    encoded whole.
    """

    def __init__(self, path: str | Path) -> None:
        self._description = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        full_text_ids, per_word_ids = (
            encode_each(tokenizer, pa.array(parts)).flatten()
            for parts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self.drops_white_space = full_text_ids == per_word_ids

    def start(self) -> Encode:
        """Load the tokenizer and return an encode function. Call once per task."""
        encode_fn = encode_words if self.drops_white_space else encode_each
        cache = SegmentCache(partial(encode_fn, self._load()))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if not self.drops_white_space:
                return cache.encode(texts, np.arange(len(texts) + 1))
            words = pc.ascii_split_whitespace(texts)
            return cache.encode(words.flatten(), words.offsets.to_numpy())

        return encode

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode_with_end(
    encode: Encode, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and bounds with ``end_id`` appended to each text. Nulls count as empty."""
    ids, bounds = encode(texts.fill_null(""))
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
