"""Infer each team's attacking direction, which the source tables do not record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, when

from trackspark.operators.joins import null_safe_join

TEAM_KEYS = ["match_id", "team_id"]


def team_centres(player_means: DataFrame) -> DataFrame:
    """Return ``centre_x``, ``centre_y`` and attacking ``direction`` (1 or -1) per match and team.

    ``player_means`` holds each player's mean ``x`` and ``y``, normalized for changes of ends. A
    team is assumed to be closer to its own goal than its opponents are. If only one team is
    tracked, it is assumed to defend the half containing its centre.
    """
    centres = player_means.groupBy(*TEAM_KEYS).agg(
        avg("x").alias("centre_x"), avg("y").alias("centre_y")
    )
    midpoints = centres.groupBy("match_id").agg(
        expr("if(count(centre_x) > 1, avg(centre_x), 0) AS midway")
    )
    direction = when(col("centre_x") > col("midway"), -1).otherwise(1)
    return (
        null_safe_join(centres, midpoints, ["match_id"])
        .withColumn("direction", direction)
        .drop("midway")
    )
