"""Deterministic k-means from given initial centres.

Spark ML initialises its centres from a sample of each partition, so its results depend on the
partitioning. This implementation uses exact sums and no randomness, so results are reproducible.
Each iteration is one aggregation, and only the centres are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    struct,
)

Centre = tuple[float, ...]

# Stop iterating once less than this fraction of the points would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005
MAX_STEPS = 1000

# Coordinates are summed as fixed-point integers with this scale factor.
_FIXED_POINT_SCALE = 2**36


def k_means(
    points: DataFrame, features: Sequence[str], k: int, start: Column
) -> tuple[Column, dict[int, Centre]]:
    """Run k-means from the initial assignment ``start``. Features should be standardised.

    Returns a cluster assignment expression and the mean of each cluster. There are fewer than
    ``k`` clusters only if there are fewer than ``k`` distinct points. Raises ``RuntimeError`` if
    the clusters have not converged after ``MAX_STEPS`` iterations.
    """
    assignment = lit(0)
    means, _ = _group_means(points, features, start, previous=lit(None))
    if not means:
        return assignment, means
    for _ in range(MAX_STEPS):
        centres = _add_missing_centres(
            points, features, list(dict.fromkeys(means.values())), k
        )
        nearest = _nearest_centre(features, centres)
        next_means, reassigned_ratio = _group_means(
            points, features, nearest, previous=assignment
        )
        if reassigned_ratio < CONVERGENCE_THRESHOLD and len(means) == len(centres):
            return assignment, means
        assignment, means = nearest, next_means
    raise RuntimeError(f"the clusters have not settled after {MAX_STEPS} steps")


def squared_distance(features: Sequence[str], centre: Centre | Column) -> Column:
    """Return each point's squared Euclidean distance to ``centre``, a tuple or an array column."""
    diffs = [col(feature) - centre[index] for index, feature in enumerate(features)]
    return sum(diff * diff for diff in diffs)


def _nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    distances = _distances(features, centres)
    return array_position(distances, array_min(distances))


def _distances(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    return array(*(squared_distance(features, centre) for centre in centres))


def _group_means(
    points: DataFrame, features: Sequence[str], group: Column, previous: Column
) -> tuple[dict, float]:
    """Return each group's mean, sorted by group, and the fraction of points reassigned."""
    scaled_features = (
        (col(feature) * _FIXED_POINT_SCALE).cast("long") for feature in features
    )
    sums = array(*(F.sum(scaled.cast("decimal(18,0)")) for scaled in scaled_features))
    groups = sorted(
        points.groupBy(group.alias("group"))
        .agg(count("*").alias("size"), count_if(group != previous).alias("moved"), sums)
        .collect()
    )
    means = {
        row.group: tuple(int(s) / (row.size * _FIXED_POINT_SCALE) for s in row[-1])
        for row in groups
    }
    return means, sum(row.moved for row in groups) / max(
        sum(row.size for row in groups), 1
    )


def _add_missing_centres(
    points: DataFrame, features: Sequence[str], centres: list[Centre], k: int
) -> list[Centre]:
    """Add centres by farthest-first traversal until there are ``k`` or no new point remains."""
    while len(centres) < k:
        min_distance = array_min(_distances(features, centres))
        max_distance, *farthest = points.agg(
            F.max(struct(min_distance, *features))
        ).first()[0]
        if max_distance < 1e-20:
            break
        centres = [*centres, tuple(farthest)]
    return centres
