"""Build tracks from stored detections: deduplicated points, step metrics and team lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, sqrt, struct

from trackspark.functions.pitch import has_coordinates, is_person, squared_distance
from trackspark.operators.joins import null_safe_join, salted_join
from trackspark.operators.ordered import with_adjacent_rows

TRACK_KEYS = ["trackable_object", "match_id", "period"]
# The timestamp comes first because it resolves most comparisons when sorting by these keys.
INSTANT_KEYS = ["timestamp", "match_id", "period"]
# A longer gap between consecutive points starts a new track segment.
MAX_STEP_SECONDS = 2
# Maximum plausible speed in metres per second; faster steps are tracking errors.
MAX_HUMAN_SPEED = 12


def points(positions: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate detections with coordinates, keeping the lowest (x, y) per object and instant."""
    return (
        positions.filter(has_coordinates())
        .groupBy(*INSTANT_KEYS, "trackable_object")
        .agg(F.min(struct("x", "y", *extra_cols)).alias("point"))
        .select(*INSTANT_KEYS, "trackable_object", "point.*")
    )


def points_with_neighbours(
    positions: DataFrame,
    before: Sequence[str] = ("previous",),
    after: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated points with their adjacent points in the track, nearest first.

    Deduplication happens first, map-side, so duplicate detections cannot skew a window partition.
    """
    return with_adjacent_rows(
        points(positions), TRACK_KEYS, ["x", "y"], MAX_STEP_SECONDS, before, after
    )


def point_steps(
    positions: DataFrame, lag_names: Sequence[str] = ("previous",)
) -> DataFrame:
    """Return each point with the ``seconds``, ``length`` and ``speed`` since the previous, if any.

    ``lag_names`` names the earlier points to add, nearest first; it must start with ``previous``.
    """
    step_exprs = {
        "seconds": col("timestamp") - col("previous.timestamp"),
        "length": sqrt(squared_distance("previous.x", "previous.y")),
    }
    steps = points_with_neighbours(positions, lag_names).withColumns(step_exprs)
    return steps.withColumn("speed", col("length") / col("seconds"))


def deduplicate_performances(performances: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the row with the lowest id for each match and player."""
    deduplicated = performances.groupBy("match_id", "player_id").agg(
        min_by(struct(*columns), "id").alias("first")
    )
    return deduplicated.select("match_id", "player_id", "first.*")


def with_trackable_objects(df: DataFrame, players: DataFrame) -> DataFrame:
    """Look up ``trackable_object`` by ``player_id``, dropping rows with no matching player."""
    object_lookup = players.selectExpr("id AS player_id", "trackable_object")
    return salted_join(df, object_lookup, ["player_id"], "inner")


def object_teams(performances: DataFrame, players: DataFrame) -> DataFrame:
    """Map each player's trackable object to a ``team_id`` per match, using the lowest on conflict."""
    return (
        with_trackable_objects(performances, players)
        .filter(is_person())
        .groupBy("match_id", "trackable_object")
        .agg(F.min("team_id").alias("team_id"))
    )


def with_teams(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Join to ``teams``, dropping the ball, referees and other objects without a team."""
    return null_safe_join(df, teams, ["match_id", "trackable_object"], "inner")
