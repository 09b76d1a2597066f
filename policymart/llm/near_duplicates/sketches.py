"""MinHash signatures of shingle sets, and Chosen Path LSH for candidate generation."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from policymart.llm.support.arrays import to_byte_buffer, concat_ranges, run_bounds
from policymart.llm.support.components import label_components
from policymart.llm.support.words import GOLDEN_RATIO, mix64

TOKENS = 256

# Number of tree levels a document descends between node size checks.
LEVELS_PER_STEP = 4

# Keep candidate pairs whose estimated similarity is up to this many standard deviations below the
# threshold, since a sketch can underestimate it.
_SKETCH_SLACK = 4.75


@dataclass(frozen=True)
class ChosenPaths:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``percent`` percent. The number of trees is chosen so that a pair exactly at the
    threshold is found with probability ``recall``; recall is higher for more similar pairs.

    The other parameters bound the work per task and don't affect which pairs match. A node with
    more than ``node_size`` dissimilar documents is split, at most ``max_steps`` times, and then
    compared in tiles. Exact verification loads blocks of ``block_shingles`` shingles or
    ``block_texts`` texts.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.9999
    node_size: int = 512
    max_steps: int = 6
    block_shingles: int = 256_000
    block_texts: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            50 <= self.percent <= 100 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be 50 to 100, recall below 1, and shingles have words"
            )

    @property
    def _stay_together(self) -> float:
        return (self.percent / 100) ** LEVELS_PER_STEP

    @property
    def branches(self) -> int:
        """Fan-out of an oversized node, set so a matching pair shares 1.5 branches on average."""
        return math.ceil(1.5 / self._stay_together)

    @property
    def trees(self) -> int:
        """Number of trees needed to reach ``recall`` even if a pair's nodes split at every step."""
        survival_prob = 1.0
        for _ in range(self.max_steps):
            survival_prob = (
                1 - (1 - self._stay_together * survival_prob) ** self.branches
            )
        miss_prob = 1 - self._stay_together * survival_prob
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    def first_nodes(self, tokens: np.ndarray) -> np.ndarray:
        """Return each document's node per tree after one step. Node ids select the next token."""
        roots = np.random.default_rng(self.seed).integers(
            2**64, size=self.trees, dtype=np.uint64
        )
        nodes = np.tile(roots, (len(tokens), 1))
        for _ in range(LEVELS_PER_STEP):
            token_idx = (nodes % np.uint64(TOKENS)).astype(np.intp)
            nodes = mix64(nodes ^ np.take_along_axis(tokens, token_idx, axis=1))
        return nodes.view(np.int64)

    def look_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a row-wise mask of the sketch pairs similar enough to be candidate matches."""
        jaccard = self.percent / 100
        min_matches = TOKENS * jaccard - _SKETCH_SLACK * math.sqrt(
            TOKENS * jaccard * (1 - jaccard)
        )
        return (
            np.bitwise_count((left == right).view(np.uint64)).sum(axis=1) >= min_matches
        )

    def alike_in_nodes(self, nodes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Label each row with the first row of its connected component of similar sketches.

        Rows must be sorted by node. All pairs within a node are considered in order of increasing
        row offset, skipping pairs that are already in the same component.
        """
        bounds = run_bounds(nodes)
        node_end = np.repeat(bounds[1:], np.diff(bounds))
        labels = rows = np.arange(len(nodes))
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < node_end[rows]]
            unmerged = rows[labels[rows] != labels[rows + offset]]
            matched = unmerged[
                self.look_alike(sketches[unmerged], sketches[unmerged + offset])
            ]
            if len(matched):
                merged = label_components(
                    len(nodes), labels[matched], labels[matched + offset]
                )
                labels = merged[labels]
        return labels


def minwise_tokens(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of ``TOKENS`` tokens for each shingle set.

    Two sets agree on a token with probability equal to their Jaccard similarity. Uses fast
    similarity sketching (Dahlgaard et al., 2017): each round hashes every shingle to a random bin,
    and a bin keeps the minimum hash from the earliest round that fills it.
    """
    sentinel = np.iinfo(np.uint64).max
    sizes = np.diff(bounds)
    tokens = np.full((len(sizes), TOKENS), sentinel)
    pending, n_passes = np.flatnonzero(sizes), 0
    while len(pending):
        rounds = -(-2 * TOKENS // sizes[pending])
        rows = np.repeat(pending, rounds)
        salts = np.repeat(
            concat_ranges(n_passes * rounds, rounds).astype(np.uint64), sizes[rows]
        )
        repeated_shingles = shingles[concat_ranges(bounds[rows], sizes[rows])]
        hashes = mix64(repeated_shingles + salts * np.uint64(GOLDEN_RATIO))
        bins = np.repeat(rows * TOKENS, sizes[rows]) + hashes.astype(np.uint8)
        np.minimum.at(
            tokens.ravel(), bins, salts << np.uint64(48) | hashes >> np.uint64(16)
        )
        pending = pending[(tokens[pending] == sentinel).any(axis=1)]
        n_passes = n_passes + 1
    return tokens


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    """Convert stored sketches (the low byte of each token) to a matrix with one row per sketch."""
    return to_byte_buffer(sketches)[0].reshape(-1, TOKENS)
