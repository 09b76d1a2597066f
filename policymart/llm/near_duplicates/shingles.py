"""Shingle set construction and exact Jaccard similarity checks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from policymart.llm.support.arrays import lengths_to_bounds, row_numbers, run_bounds
from policymart.llm.support.words import Words, rolling_hashes, mix64

_SHINGLES_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints in canonical order, and their offsets.

    A shingle is ``width`` consecutive words, with A-Z lowercased. A shorter text yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    window_hashes = rolling_hashes(hashes, width)
    sets = [np.empty(0, np.uint64)]
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            sets.append(np.sort(window_hashes[start : start + count - width + 1]))
        else:
            sets.append(rolling_hashes(hashes[start : start + count], max(count, 1)))
    shingles = np.concatenate(sets)
    row_ids = row_numbers(lengths_to_bounds([len(s) for s in sets[1:]]))
    distinct_indices = run_bounds(row_ids, shingles)[:-1]
    sizes = np.bincount(row_ids[distinct_indices], minlength=len(texts))
    return mix64(shingles[distinct_indices]), lengths_to_bounds(sizes)


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether the intersection is at least ``percent`` of the union, using integer math."""
    return 100 * overlap >= percent * (summed_sizes - overlap)


def similar_pairs(
    texts: pa.Array, width: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all similar pairs in a bounded batch of texts that contain words.

    Intersection sizes come from multiplying the incidence matrix of texts and shared shingles by
    its transpose.
    """
    shingles, offsets = shingle_sets(texts, width)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    row_ids = row_numbers(offsets)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    col_ids = row_numbers(lengths_to_bounds(doc_freqs[doc_freqs > 1]))
    overlap = np.zeros((len(texts), len(texts)))
    splits = run_bounds(col_ids // _SHINGLES_PER_PRODUCT)[1:-1]
    for rows, cols in zip(
        np.split(row_ids, splits), np.split(col_ids % _SHINGLES_PER_PRODUCT, splits)
    ):
        matrix = np.zeros((len(texts), cols.max(initial=0) + 1), np.float32)
        matrix[rows, cols] = 1
        overlap += matrix @ matrix.T
    sizes = np.diff(offsets)
    return np.nonzero(
        np.triu(meets_jaccard_threshold(overlap, sizes[:, None] + sizes, percent), 1)
    )


def are_similar(
    left: pa.Array, right: pa.Array, width: int, percent: int
) -> np.ndarray:
    """Check row by row whether two texts are similar. Both must contain words.

    ``right`` is dictionary-encoded, so its repeated texts are shingled only once.
    """

    def to_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = shingle_sets(texts, width)
        return np.split(shingles, offsets[1:-1])

    def is_match(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        return meets_jaccard_threshold(overlap, len(left_set) + len(right_set), percent)

    encoded = right.dictionary_encode()
    right_sets = to_shingle_sets(encoded.dictionary)
    indices = encoded.indices.to_pylist()
    return np.array(
        [is_match(s, right_sets[i]) for s, i in zip(to_shingle_sets(left), indices)]
    )
