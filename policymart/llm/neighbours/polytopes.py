"""Multiprobe cross-polytope LSH (Andoni et al., 2015).

A unit vector is randomly rotated and hashed to the nearest signed axis. The rotation is
approximated by three rounds of sign flips and a Hadamard transform. A table's bucket id
concatenates several such hashes. The last one uses fewer axes, which allows the bucket count to be
any power of two.
"""

from collections.abc import Iterator

import numpy as np

_ROUNDS = 3
_SCORES_PER_BATCH = 2**21


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column, in place."""
    width, stride = len(columns), 1
    while stride < width:
        pairs = columns.reshape(width // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    columns /= np.sqrt(width, dtype=columns.dtype)
    return columns


class CrossPolytopes:
    """LSH functions for ``tables`` hash tables over vectors with norm at most ``max_norm``.

    Each table has at least ``min_buckets`` buckets and at least one full polytope. To reduce
    maximum inner product search to angular search, indexed vectors are augmented with an extra
    component that equalizes their norms. That component is zero for queries.
    """

    def __init__(
        self, dimension: int, max_norm: float, min_buckets: int, tables: int, seed: int
    ) -> None:
        self.dimension = dimension
        self.tables = tables
        self._max_norm = max_norm
        self._width = 1 << dimension.bit_length()
        hash_bits = self._width.bit_length()
        n_full, extra_bits = divmod(
            max((min_buckets - 1).bit_length(), hash_bits), hash_bits
        )
        self._axes = [self._width] * n_full + (
            [2 ** (extra_bits - 1)] if extra_bits else []
        )
        self.bucket_count = 2 ** (n_full * hash_bits + extra_bits)
        shape = tables, len(self._axes), _ROUNDS, self._width, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each indexed vector in each table."""
        scaled = vectors / self._max_norm
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        unit_vectors = np.column_stack([scaled, extra_component])
        buckets = np.zeros((len(vectors), self.tables), np.int64)
        for table in range(self.tables):
            for scores in self._nearness(unit_vectors, table):
                buckets[:, table] = buckets[:, table] * scores.shape[1] + scores.argmax(
                    axis=1
                )
        return buckets

    def probes(self, queries: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each query's ``n_probes`` highest-scoring buckets in a table, best first."""
        vecs = queries / np.abs(queries).max(axis=1, keepdims=True)
        scores, buckets = np.zeros((len(vecs), 1), np.float32), np.zeros(
            (len(vecs), 1), np.int64
        )
        for projections in self._nearness(vecs, table):
            axes = np.argsort(-projections, axis=1, kind="stable")[:, :n_probes]
            # Prune by rank: i * j - 1 other pairs outrank the i-th best prefix with the j-th axis.
            ranks = np.outer(
                np.arange(scores.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            prefix, axis_idx = np.nonzero(ranks <= n_probes)
            scores = scores[:, prefix] + np.take_along_axis(
                projections, axes[:, axis_idx], axis=1
            )
            buckets = buckets[:, prefix] * projections.shape[1] + axes[:, axis_idx]
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            scores, buckets = (
                np.take_along_axis(x, top_idx, axis=1) for x in (scores, buckets)
            )
        return buckets

    def rows_at_once(self, n_probes: int = 1) -> int:
        """Return a batch size that keeps the memory use of one hashing call bounded."""
        return max(
            1, _SCORES_PER_BATCH // (2 * self._width + n_probes * n_probes.bit_length())
        )

    def _nearness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated vectors' projections onto the signed axes, per polytope of a table."""
        for n_axes, round_signs in zip(self._axes, self._signs[table]):
            columns = np.zeros((self._width, len(vectors)), np.float32)
            columns[: vectors.shape[1]] = vectors.T
            for signs in round_signs:
                columns *= signs
                hadamard(columns)
            yield np.concatenate([columns[:n_axes], -columns[:n_axes]]).T
