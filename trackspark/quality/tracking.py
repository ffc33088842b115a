"""Data quality checks for the tracking feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trackspark.functions.clock import clock_seconds
from trackspark.functions.pitch import is_person
from trackspark.model.documents import explode_rosters
from trackspark.model.frames import samples
from trackspark.operators.joins import null_safe_join
from trackspark.operators.ordered import with_running_aggregates
from trackspark.schemas import SAMPLE_SCHEMA
from trackspark.sources.tracking_files import LINE_FAULTS, UNDECODABLE

# Frame numbers are processed in slices of 2**13.
FRAME_SLICE_BITS = 13


def validate_tracking_files(parsed_lines: DataFrame) -> DataFrame:
    """Count each file's valid frames and its invalid lines by fault type.

    A file is ``loadable`` if it has frames and no fatal faults. Only undecodable lines can be
    skipped; any other fault indicates a format change.
    """
    counts = parsed_lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *(count_if(col("fault") == fault).alias(fault) for fault in LINE_FAULTS),
        count_if(isnull("fault")).alias("frames"),
    )
    return counts.withColumn(
        "loadable", expr(f"frames > 0 AND frames + {UNDECODABLE} = line_count")
    )


def _content_hash() -> Column:
    """Hash a frame's content, including null indicators because Spark's hash skips nulls."""
    frame_fields = [
        "timestamp",
        "period",
        "possession",
        "possession.group",
        "possession.trackable_object",
    ]
    sample_fields = ["sample", *(f"sample.{name}" for name in SAMPLE_SCHEMA.names)]
    null_checks = ", ".join(f"isnull({field})" for field in sample_fields)
    return xxhash64(
        *(isnull(field) for field in [*frame_fields, "data"]),
        "timestamp",
        "period",
        "possession",
        "data",
        expr(f"transform(data, sample -> array({null_checks}))"),
    )


def frame_sequence(frames: DataFrame) -> DataFrame:
    """Summarize missing, duplicate, corrected and late-arriving frames per match.

    Frame versions are compared by hash to avoid shuffling the samples.
    """
    hashed_frames = frames.withColumn("content", _content_hash())
    frame_stats = hashed_frames.groupBy("match_id", "frame").agg(
        count("*").alias("copies"),
        (F.min("content") != F.max("content")).alias("differs"),
        F.min("received_at").alias("arrived"),
    )
    running_stats = with_running_aggregates(
        frame_stats.withColumn("numbered", isnotnull("frame")),
        keys=["match_id", "numbered"],
        order=[desc("frame")],
        slice_of=-shiftright(zeroifnull("frame"), FRAME_SLICE_BITS),
        next_frame=("min", col("frame")),
        overtaken_at=("min", col("arrived")),
    )
    return (
        running_stats.withColumn("missing", expr("try_subtract(next_frame - 1, frame)"))
        .groupBy("match_id")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(numbered, 0, copies)) AS unnumbered"),
            expr("count(frame) AS frames"),
            expr("count_if(next_frame - 1 > frame) AS gaps"),
            expr("coalesce(max(missing), 0) AS longest_gap"),
            expr("count_if(numbered AND copies > 1) AS repeated"),
            expr("count_if(numbered AND differs) AS corrected"),
            expr("count_if(arrived > overtaken_at) AS late"),
        )
    )


def find_samples_outside_playing_time(
    frames: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find people tracked at timestamps when no roster entry lists them as playing.

    ``documents`` must contain one document per match; matches without one are excluded.
    """
    person_keys = ["match_id", "trackable_object"]
    detections = (
        samples(frames)
        .filter(is_person())
        .select(*person_keys, "timestamp")
        .dropna()
        .distinct()
    )
    interval = struct(
        clock_seconds(col("start_time")).alias("came_on"),
        clock_seconds(col("end_time")).alias("went_off"),
    )
    # collect_set is bounded by one document's roster, which already fits in a single input value.
    playing_intervals = (
        explode_rosters(documents)
        .groupBy(*person_keys)
        .agg(collect_set(interval).alias("stints"))
    )
    is_playing = expr(
        "exists(stints, stint -> timestamp >= stint.came_on"
        " AND (stint.went_off IS NULL OR timestamp <= stint.went_off))"
    )
    violations = (
        null_safe_join(detections, playing_intervals, person_keys)
        .withColumn(
            "uncovered_at", when(~is_playing.eqNullSafe(True), col("timestamp"))
        )
        .groupBy(*person_keys)
        .agg(
            F.max(isnotnull("stints")).alias("on_roster"),
            count("*").alias("sightings"),
            count("uncovered_at").alias("uncovered"),
            F.min("uncovered_at").alias("first_uncovered"),
            F.max("uncovered_at").alias("last_uncovered"),
        )
        .filter("uncovered > 0")
    )
    return null_safe_join(
        violations, documents.selectExpr("id AS match_id"), ["match_id"], "left_semi"
    )
