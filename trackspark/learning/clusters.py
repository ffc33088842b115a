"""K-means clustering with MLlib on an array column of coordinates."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    get,
    greatest,
    least,
    lit,
    struct,
)

# Fitting has converged when no centre moves further than this, in metres.
CONVERGENCE_TOLERANCE_METRES = 0.05


def with_clusters(
    df: DataFrame, coordinates: Column, k: int, seed: int = 0
) -> tuple[DataFrame, list[np.ndarray]]:
    """Add ``cluster`` and ``centre`` columns, and also return the centres indexed by cluster.

    Returns fewer than ``k`` centres only if there are fewer than ``k`` distinct points. MLlib may
    find fewer when points are close together; the farthest points are then added as extra centres.
    ``df`` should be materialized.
    """
    if df.isEmpty():
        return df.withColumns({"cluster": lit(0), "centre": coordinates}), []
    vectors = df.withColumn("features", array_to_vector(coordinates))
    # Use the row solver: the block solver fails when it finds fewer than k centres.
    estimator = KMeans(
        k=k, seed=seed, tol=CONVERGENCE_TOLERANCE_METRES, maxIter=300, solver="row"
    )
    centres = estimator.fit(vectors).clusterCenters()
    while True:
        nearest = _nearest_centre(coordinates, centres)
        means, (max_squared_distance, farthest_point) = _summarize_clusters(
            df.select(coordinates.alias("at"), nearest), centres
        )
        if len(means) < k and max_squared_distance > 0:
            centres = [*means, np.array(farthest_point)]
        elif len(means) < len(centres) or not np.allclose(
            means, centres, 0, CONVERGENCE_TOLERANCE_METRES
        ):
            centres = means
        else:
            break
    centre_lookup = lit([centre.tolist() for centre in centres])
    clustered_df = df.withColumn("cluster", nearest["cluster"])
    return clustered_df.withColumn("centre", get(centre_lookup, "cluster")), centres


def _nearest_centre(coordinates: Column, centres: list[np.ndarray]) -> Column:
    """Return a struct of the nearest centre's squared distance (``miss``) and ``cluster`` index."""

    def build_distance_struct(cluster: int, centre: np.ndarray) -> Column:
        squared_distance = sum(
            (coordinates[axis] - float(value)) ** 2 for axis, value in enumerate(centre)
        )
        return struct(squared_distance.alias("miss"), lit(cluster).alias("cluster"))

    return array_min(
        array(*(build_distance_struct(*pair) for pair in enumerate(centres)))
    ).alias("nearest")


def _summarize_clusters(
    clustered_df: DataFrame, centres: list[np.ndarray]
) -> tuple[list[np.ndarray], tuple]:
    """Return the means of the non-empty clusters, and the row farthest from its centre."""
    axes = [col("at")[axis] for axis in range(len(centres[0]))]
    # Clamp to [min, max] so that floating-point error cannot shift the mean of identical points.
    means = (least(greatest(avg(axis), F.min(axis)), F.max(axis)) for axis in axes)
    stats_df = clustered_df.groupBy("nearest.cluster").agg(
        array(*means).alias("mean"),
        F.max(struct("nearest.miss", "at")).alias("farthest"),
    )
    clusters = sorted(stats_df.collect())
    return [np.array(row.mean) for row in clusters], max(
        row.farthest for row in clusters
    )
