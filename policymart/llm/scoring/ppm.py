"""Byte-level prediction by partial matching (PPM) with escape method C and symbol exclusion.

A byte is predicted from the longest context seen in training. If it never followed that context,
an escape is coded with a count equal to the number of distinct successors, and the model backs off
to the next shorter context, excluding the bytes already ruled out. Below the empty context, it
falls back to a uniform distribution over the bytes not seen in training.

The context trie is stored as sorted arrays, level by level. A *gram* packs a context and its next
byte into one integer, oldest byte least significant, so an 8-bit right shift gives the parent node.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from policymart.llm.scoring.lexicons import Lexicon, count_keys
from policymart.llm.support.arrays import to_byte_buffer
from policymart.llm.support.words import sliding_uint64
from policymart.sources.scratch import Scratch

ORDER = 4

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text marker.
BOUNDARY = 0xFF


class Counts:
    """A lookup table of amounts summed by key."""

    def __init__(self, keys: np.ndarray, amounts: np.ndarray) -> None:
        self.keys, indices = np.unique(keys, return_inverse=True)
        self.sums = np.bincount(indices, amounts, len(self.keys))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the sum for each key, or zero if the key is missing."""
        indices = np.searchsorted(self.keys, keys)
        return np.append(self.sums, 0)[indices] * (
            np.append(self.keys, -1)[indices] == keys
        )


def gram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a gram for each ASCII-lowercased byte and end-of-text marker, with per-text bounds."""
    data, bounds = to_byte_buffer(pc.ascii_lower(texts))
    padded = np.insert(data, np.repeat(bounds, order), BOUNDARY)
    lengths = np.diff(bounds) + 1
    run_lengths = np.column_stack([lengths, np.full_like(lengths, order - 1)]).ravel()
    is_gram = np.repeat(np.tile([True, False], len(lengths)), run_lengths)
    grams = sliding_uint64(padded)[: len(is_gram)] & (256 ** (order + 1) - 1)
    return grams[is_gram].view(np.int64), bounds + np.arange(len(bounds))


def log10_probabilities(grams: np.ndarray, levels: Sequence[Counts]) -> np.ndarray:
    """Return the log10 probability of each gram's last byte. ``levels[n]`` counts order-n grams."""
    log_probs = np.zeros(len(grams))
    is_unresolved = np.ones(len(grams), bool)
    excluded_count = excluded_distinct = 0
    for order, level in reversed(list(enumerate(levels))):
        nodes = level.keys % 256**order
        contexts = grams % 256**order
        n_distinct = Counts(nodes, np.ones(len(nodes))).of(contexts)
        gram_counts = level.of(grams)
        escape_counts = n_distinct - excluded_distinct
        total = Counts(nodes, level.sums).of(contexts) - excluded_count + escape_counts
        # Contexts with no symbols left after exclusion are skipped without an escape penalty.
        is_coded = is_unresolved & (escape_counts > 0)
        log_probs[is_coded] += np.log10(
            np.where(gram_counts > 0, gram_counts, escape_counts)[is_coded]
            / total[is_coded]
        )
        is_unresolved &= gram_counts == 0
        if order:
            excluded_count = Counts(nodes, levels[order - 1].of(level.keys >> 8)).of(
                contexts
            )
        excluded_distinct, grams = n_distinct, grams >> 8
    log_probs[is_unresolved] -= np.log10(256 - excluded_distinct[is_unresolved])
    return log_probs


def ppm_lexicon(texts: DataFrame, order: int, scratch: Scratch) -> Lexicon:
    """Train a PPM model and return each corpus gram's contribution to ``score`` and ``n_bytes``.

    The top two trie levels, at most 65,536 grams, are sent to every task. Deeper levels are
    partitioned by the last two context bytes, and each subtree is built independently. A subtree
    has one row per distinct gram regardless of frequency, so at most 256 ** (order - 1) rows.
    """
    if not 2 <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    extract_keys = partial(gram_keys, order=order)
    counts = scratch.materialize(count_keys(texts, extract_keys))
    train_counts = counts.filter("n_train > 0")
    bigram_table = (
        train_counts.groupBy(shiftright("key", 8 * (order - 1)))
        .sum("n_train")
        .toArrow()
    )
    bigrams, bigram_counts = (column.to_numpy() for column in bigram_table.columns)
    top_levels = [Counts(bigrams >> 8, bigram_counts), Counts(bigrams, bigram_counts)]

    def score_subtree(subtree):
        grams = subtree["key"].to_numpy()
        n_train = subtree["n_train"].to_numpy()
        deeper_levels = [
            Counts(grams[n_train > 0] >> 8 * (order - level), n_train[n_train > 0])
            for level in range(2, order + 1)
        ]
        scores = log10_probabilities(grams, top_levels + deeper_levels)
        return pa.table({"key": grams, "n_all": subtree["n_all"], "score": scores})

    last_two_bytes = shiftright("key", 8 * (order - 2)) % 256**2
    subtrees = counts.withColumn("subtree", last_two_bytes).groupBy("subtree")
    table = subtrees.applyInArrow(score_subtree, "key long, n_all long, score double")
    return Lexicon(
        extract_keys, scratch.materialize(table).withColumn("n_bytes", lit(1))
    )
