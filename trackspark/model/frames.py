"""Views of the decoded tracking frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from trackspark.functions.clock import clock_minute, clock_seconds
from trackspark.operators.joins import null_safe_join, broadcast_if_small

# Labels the feed uses for the team in possession.
HOME_SIDE = "home team"
AWAY_SIDE = "away team"


def frame_seconds() -> Column:
    """Return the frame timestamp in seconds, or null if it is missing or malformed."""
    return clock_seconds(col("timestamp"))


def sample_count() -> Column:
    """Return the number of samples in the frame, or 0 if the sample array is null."""
    # Counting a single nested field lets the Parquet scan prune the other fields.
    return zeroifnull(array_size("data.trackable_object"))


def possession_fields() -> list[Column]:
    return [
        col("possession.group").alias("possession_group"),
        col("possession.trackable_object").alias("possession_object"),
    ]


def samples(frames: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode frames into one row per sample.

    Each row has the match, period, ``timestamp`` in seconds, ``extra_cols`` and the sample fields.
    """
    parsed = frames.withColumn("timestamp", frame_seconds())
    return parsed.select("match_id", "period", "timestamp", *extra_cols, inline("data"))


def flatten(frames: DataFrame) -> DataFrame:
    """Flatten to one wide row per sample, without deduplicating. An empty frame keeps one row."""
    keys = ["match_id", "frame", "period"]
    parsed = frames.select(
        *keys, frame_seconds().alias("seconds"), "data", *possession_fields()
    )
    exploded = parsed.select(
        "*", posexplode_outer("data").alias("sample_index", "sample")
    )
    return exploded.select(
        *keys,
        "seconds",
        "sample_index",
        "sample.*",
        "possession_group",
        "possession_object",
    )


def summarize_frames(frames: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per frame, with sample counts in place of the sample array."""
    located_samples = expr(
        "filter(data, s -> s.trackable_object IS NOT NULL AND s.x IS NOT NULL AND s.y IS NOT NULL)"
    )
    return frames.select(
        *extra_cols,
        "match_id",
        "frame",
        "period",
        frame_seconds().alias("seconds"),
        sample_count().alias("samples"),
        zeroifnull(array_size(located_samples)).alias("located_samples"),
        *possession_fields(),
    )


def match_lengths(frames: DataFrame) -> DataFrame:
    """Return each match's maximum timestamp as ``match_seconds``, including empty frames."""
    return frames.groupBy("match_id").agg(F.max(frame_seconds()).alias("match_seconds"))


def last_frames(frames: DataFrame) -> DataFrame:
    """Return each match's length and last frame, breaking ties by earliest ``received_at``."""
    sort_key = struct(
        -col("seconds"),
        "received_at",
        isnull("frame"),
        "frame",
        isnull("period"),
        "period",
        "seconds",
    )
    return (
        frames.withColumn("seconds", frame_seconds())
        .groupBy("match_id")
        .agg(
            F.min(when(isnotnull("seconds"), sort_key)).alias("last"),
            count_if(isnull("seconds")).alias("unclocked_frames"),
        )
        .selectExpr(
            "match_id",
            "last.seconds AS match_seconds",
            "last.frame",
            "last.period",
            "unclocked_frames",
        )
    )


def coverage_by_minute(frames: DataFrame) -> DataFrame:
    """Count frames and samples per rounded match minute (null for frames without a timestamp)."""
    minute = clock_minute(col("timestamp")).alias("match_minute")
    return frames.groupBy("match_id", minute).agg(
        count("*").alias("frames"),
        count_if(sample_count() == 0).alias("empty_frames"),
        F.sum(sample_count()).alias("samples"),
    )


def resolve_possession_teams(frames: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each frame's possession, with the home or away label resolved to a team id.

    ``team`` is the team id as a string, or the original possession group for any other label.
    ``documents`` must contain one document per match.
    """
    teams = documents.selectExpr(
        "id AS match_id",
        "string(home_team.id) AS home_id",
        "string(away_team.id) AS away_id",
    )
    group = col("possession_group")
    team = (
        when(group == HOME_SIDE, col("home_id"))
        .when(group == AWAY_SIDE, col("away_id"))
        .otherwise(group)
    )
    possession = frames.select("match_id", "frame", *possession_fields())
    joined = null_safe_join(possession, broadcast_if_small(teams), ["match_id"])
    return joined.select(
        "match_id", "frame", "possession_object", group, team.alias("team")
    )
