"""Identify typical zones of play by clustering mean positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from trackspark.analytics.spread import centroids
from trackspark.functions.pitch import is_on_pitch
from trackspark.functions.time_classes import TWO_MINUTES
from trackspark.learning.clusters import with_clusters
from trackspark.sources.scratch import materialize


def position_zones(
    positions: DataFrame, num_zones: int = 12, seed: int = 0
) -> DataFrame:
    """Return each person's 2-minute on-pitch centroids with the k-means ``zone`` and its centre."""
    means = materialize(
        centroids(positions.filter(is_on_pitch() & TWO_MINUTES.covers()))
    )
    clustered, _ = with_clusters(means, array("x", "y"), num_zones, seed)
    return clustered.select(
        "match_id",
        TWO_MINUTES.label().alias("spread_class"),
        "trackable_object",
        col("x").alias("mean_x"),
        col("y").alias("mean_y"),
        col("cluster").alias("zone"),
        col("centre")[0].alias("zone_x"),
        col("centre")[1].alias("zone_y"),
    )
