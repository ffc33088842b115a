"""Streaming plans. Each runs a job over all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.sources.warehouse import Warehouse
from trackspark.streaming.ingest import MatchUpsert, PositionIngest
from trackspark.streaming.monitors import FeedSessions, LatestPositions
from trackspark.streaming.reports import LiveIntensity, LivePossessionShare, LiveSpread


def stream_tracking_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tracking stream into a position table, writing each position exactly once."""
    return PositionIngest(data_dir, Warehouse.trial(spark)).catch_up()


def stream_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the intensity report as frames arrive."""
    return LiveIntensity(data_dir, Warehouse.trial(spark)).catch_up()


def stream_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the spread report as frames arrive."""
    return LiveSpread(data_dir, Warehouse.trial(spark)).catch_up()


def stream_possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's possession share from the ball holder stream and the rosters."""
    return LivePossessionShare(data_dir, Warehouse.trial(spark)).catch_up()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest known position of each object in each match."""
    return (
        LatestPositions(data_dir, Warehouse.trial(spark)).catch_up().drop("received_at")
    )


def stream_match_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected match documents into a copy of the match dimension."""
    return MatchUpsert(data_dir, Warehouse.trial(spark, base=data_dir)).catch_up()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match's live feed by arrival time, splitting on inactivity gaps."""
    return FeedSessions(data_dir, Warehouse.trial(spark)).catch_up()
