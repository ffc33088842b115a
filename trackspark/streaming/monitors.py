"""Streaming feed monitors: latest object positions and frame arrival sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
)

from trackspark.model.frames import sample_count, samples
from trackspark.operators.joins import semi_join_on_key
from trackspark.schemas import BIGINT, DOUBLE, TIMESTAMP, INT, TableSpec, build_struct
from trackspark.sources.scratch import Scratch
from trackspark.streaming.job import StreamJob

SESSION_GAP_SECONDS = 60


class LatestPositions(StreamJob):
    """Tracks each object's latest position, applying corrections and ignoring older frames."""

    target = TableSpec(
        "latest_positions",
        build_struct(
            match_id=BIGINT,
            trackable_object=BIGINT,
            period=INT,
            seconds=DOUBLE,
            x=DOUBLE,
            y=DOUBLE,
            received_at=TIMESTAMP,
        ),
        unit=("match_id", "trackable_object"),
    )
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        samples_df = samples(stream, "received_at").withColumnRenamed(
            "timestamp", "seconds"
        )
        position = struct("period", "seconds", "x", "y", "received_at")
        sort_key = struct("period", "seconds", "received_at", -col("x"), -col("y"))
        return (
            samples_df.dropna(subset=self.target.columns)
            .groupBy(*self.target.unit)
            .agg(max_by(position, sort_key).alias("latest"))
            .select(*self.target.unit, "latest.*")
        )

    def apply(self, batch: DataFrame, scratch: Scratch, label: str) -> None:
        # No label: a replay must re-execute to rebuild the state store. The upsert is idempotent.
        self.table.replace(batch)


class FeedSessions(StreamJob):
    """Sessionizes frame arrivals per match. A late row can merge two existing sessions."""

    target = TableSpec(
        "feed_sessions",
        build_struct(
            match_id=BIGINT,
            first_received=TIMESTAMP,
            last_received=TIMESTAMP,
            frames=BIGINT,
            empty_frames=BIGINT,
        ),
        unit=("match_id",),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "match_id", "received_at", (sample_count() == 0).alias("is_empty")
        )

    def apply(self, batch: DataFrame, scratch: Scratch, label: str) -> None:
        incoming_df = scratch.keep(aggregate_arrivals_by_minute(batch))
        existing_df = semi_join_on_key(self.table.read(), incoming_df, "match_id")
        self.table.replace(merge_sessions(existing_df.unionByName(incoming_df)), label)


def aggregate_arrivals_by_minute(arrivals_df: DataFrame) -> DataFrame:
    """Aggregate arrivals by match and minute. A minute is too short to span two sessions."""
    minute = floor(unix_seconds("received_at") / SESSION_GAP_SECONDS).alias("minute")
    aggregated_df = arrivals_df.groupBy("match_id", minute).agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        count("*").alias("frames"),
        count_if("is_empty").alias("empty_frames"),
    )
    return aggregated_df.drop("minute")


def merge_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are at most ``SESSION_GAP_SECONDS`` apart into sessions.

    Window partitions hold at most two rows per minute of a match's feed, regardless of frame count.
    """
    window = Window.partitionBy("match_id").orderBy("first_received")
    previous_end = F.max("last_received").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_received") - unix_micros(previous_end)
    return (
        intervals_df.withColumn(
            "after_silence", gap_micros > SESSION_GAP_SECONDS * 1_000_000
        )
        .withColumn("session", count_if("after_silence").over(window))
        .groupBy("match_id", "session")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("frames").alias("frames"),
            F.sum("empty_frames").alias("empty_frames"),
        )
        .drop("session")
    )
