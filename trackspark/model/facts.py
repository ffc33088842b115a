"""The performance, position and possession fact tables.

Rows are deduplicated before their hash ids are computed, to avoid shuffling 64-character ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackspark.functions.clock import clock_seconds, playing_time
from trackspark.functions.content_ids import performance_id, position_id, possession_id
from trackspark.model.documents import explode_rosters
from trackspark.model.frames import frame_seconds, match_lengths, samples
from trackspark.operators.joins import null_safe_join
from trackspark.schemas import PERFORMANCE_FACT, POSSESSION_FACT, SPATIAL_FACT

POSITION_COLUMNS = [name for name in SPATIAL_FACT.columns if name != "id"]


def _roster_with_playing_time(documents: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the roster entries with their unrounded playing time in ``time``."""
    entries = null_safe_join(
        explode_rosters(documents), match_lengths(frames), ["match_id"]
    )
    seconds_played = playing_time(
        col("start_time"), col("end_time"), col("match_seconds")
    )
    return entries.withColumnRenamed("id", "player_id").withColumns(
        {"player_role": col("player_role.name"), "time": seconds_played}
    )


def playing_times(documents: DataFrame, frames: DataFrame) -> DataFrame:
    """Return each roster entry's start and end times, which the performance fact does not store."""
    return _roster_with_playing_time(documents, frames).select(
        "match_id",
        "player_index",
        "player_id",
        "team_id",
        "trackable_object",
        "player_role",
        clock_seconds(col("start_time")).alias("start_seconds"),
        clock_seconds(col("end_time")).alias("end_seconds"),
        col("time").alias("seconds_played"),
    )


def performance_fact(documents: DataFrame, frames: DataFrame) -> DataFrame:
    """Build the performance fact: one row per roster entry.

    The end time for players who finished the match is derived from ``frames``.
    """
    derived_cols = {
        "id": performance_id(col("time")),
        "seconds_played": F.round("time").cast("long"),
    }
    return (
        _roster_with_playing_time(documents, frames)
        .withColumns(derived_cols)
        .select(*PERFORMANCE_FACT.columns)
    )


def extract_detections(frames: DataFrame) -> DataFrame:
    """Return the samples with a non-null ``trackable_object``, including duplicates."""
    return (
        samples(frames).filter("trackable_object IS NOT NULL").select(*POSITION_COLUMNS)
    )


def positions(frames: DataFrame) -> DataFrame:
    """Return deduplicated detections, so redelivered frames add no rows."""
    return extract_detections(frames).distinct()


def is_complete() -> Column:
    """Check that a frame has the parseable clock and non-null period needed to store its positions."""
    return frame_seconds().isNotNull() & col("period").isNotNull()


def with_position_id(df: DataFrame) -> DataFrame:
    return df.select(position_id().alias("id"), *POSITION_COLUMNS)


def spatial_fact(frames: DataFrame) -> DataFrame:
    """Build the spatial fact: one row per distinct detection of a player, referee or ball."""
    return with_position_id(positions(frames))


def extract_ball_possessions(frames: DataFrame) -> DataFrame:
    """Return the match, ball holder and timestamp of each frame with a known ball holder."""
    possessions = frames.select(
        "match_id", "possession.trackable_object", frame_seconds().alias("timestamp")
    )
    return possessions.filter("trackable_object IS NOT NULL")


def with_roster_teams(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``team_id`` by joining to the rosters on match and trackable object.

    Each row appears once per matching team; unmatched rows are dropped.
    """
    team_lookup = explode_rosters(documents).select(
        "match_id", "trackable_object", "team_id"
    )
    return null_safe_join(
        df, team_lookup.dropna().distinct(), ["match_id", "trackable_object"], "inner"
    )


def possession_fact(documents: DataFrame, frames: DataFrame) -> DataFrame:
    """Build the possession fact: the ball holder at each timestamp.

    The team comes from the roster, not from the tracking feed.
    """
    possessions = with_roster_teams(
        extract_ball_possessions(frames).distinct(), documents
    )
    return possessions.withColumn("id", possession_id()).select(
        *POSSESSION_FACT.columns
    )
