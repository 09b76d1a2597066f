"""Cluster customers on their RFM metrics, as an alternative to fixed score thresholds."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, sqrt, struct

from policymart.codes import RFM_SEGMENTS
from policymart.operators.clustering import k_means, squared_distance
from policymart.plans.rfm.scoring import METRICS
from policymart.schemas import CUSTOMER
from policymart.sources.scratch import materialize


def rfm_clusters(scored: DataFrame) -> DataFrame:
    """Return each person's cluster, numbered by ascending monetary value, and centroid distance.

    K-means on the standardised metrics is initialised from the RFM segments, so its fit is at least
    as good as theirs. Rows with a missing metric are dropped.
    """
    non_null = scored.dropna(subset=list(METRICS))
    points = materialize(
        non_null.select(CUSTOMER, "rfm_segment", *_standardise_metrics(non_null))
    )
    assignment, means = k_means(
        points, METRICS, len(RFM_SEGMENTS), start=col("rfm_segment")
    )

    sorted_ids = sorted(means, key=lambda cluster: means[cluster][::-1])
    cluster_id = array_position(lit(sorted_ids).cast("array<long>"), assignment).cast(
        "int"
    )
    centroids = lit([list(means[cluster]) for cluster in sorted_ids]).cast(
        "array<array<double>>"
    )
    centroid = get(centroids, col("cluster_id") - 1)
    return points.withColumn("cluster_id", cluster_id).select(
        CUSTOMER,
        "rfm_segment",
        "cluster_id",
        sqrt(squared_distance(METRICS, centroid)).alias("distance"),
    )


def _standardise_metrics(df: DataFrame) -> list[Column]:
    """Return each metric as a z-score, using exact decimal sums so row order has no effect."""
    values = [col(metric).cast("decimal(18,2)") for metric in METRICS]
    moments = (struct(F.sum(value), F.sum(value * value)) for value in values)
    count, *sums = df.agg(F.count("*"), *moments).first()
    scaled = []
    for metric, metric_sums in zip(METRICS, sums, strict=True):
        mean, mean_square = (
            Fraction(value or 0) / max(count, 1) for value in metric_sums
        )
        stddev = math.sqrt(mean_square - mean**2)
        centered = col(metric).cast("double") - float(mean)
        scaled.append((centered / stddev if stddev else lit(0.0)).alias(metric))
    return scaled
