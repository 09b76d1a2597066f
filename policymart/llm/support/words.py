"""Vectorized word splitting and 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import xxhash

from policymart.llm.support.arrays import to_byte_buffer, concat_ranges

GOLDEN_RATIO = 0x9E3779B97F4A7C15

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_RATIO
) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` values.

    Uses recursive doubling. ``base`` must be odd.
    """
    if width == 1:
        return values
    half = width // 2
    half_hashes = rolling_hashes(values, half, base)
    hashes = (
        half_hashes[:-half] * np.uint64(pow(base, half, 2**64)) + half_hashes[half:]
    )
    return hashes[:-1] * np.uint64(base) + values[width - 1 :] if width % 2 else hashes


class Words:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words.

    Word i is ``data[starts[i]:ends[i]]``, and text t has the words ``bounds[t]:bounds[t+1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, text_bounds = to_byte_buffer(texts.fill_null(""))
        self.data = np.insert(data, text_bounds[1:], ord(" "))
        is_whitespace = (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) <= 4)
        word_bounds = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = word_bounds[0::2]
        self.ends = word_bounds[1::2]
        self.bounds = (
            np.searchsorted(word_bounds, text_bounds + np.arange(len(text_bounds))) // 2
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(GOLDEN_RATIO)
        for offset in range(0, _LONG_WORD, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            mask = _LOW_BYTES[np.minimum(lengths[active] - offset, 8)]
            hashes[active] = mix64(
                hashes[active] ^ (chunks[self.starts[active] + offset] & mask)
            )
        for i in np.flatnonzero(lengths > _LONG_WORD):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
