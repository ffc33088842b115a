"""Intensity reports: the number of ball and person detections with coordinates per time bucket.

Every report starts with an aggregation that is mostly completed map-side, so raw positions are
never shuffled and a skewed match costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    row_number,
    sequence,
)

from trackspark.functions.pitch import has_coordinates
from trackspark.functions.time_classes import FIVE_MINUTES, TimeClasses
from trackspark.operators.joins import salted_join
from trackspark.operators.ranking import top_per_key
from trackspark.sources.scratch import materialize


def count_actions_by_class(
    positions: DataFrame, classes: TimeClasses = FIVE_MINUTES
) -> DataFrame:
    """Count ``actions`` per match and ``class_no``; out-of-range timestamps get a null bucket."""
    by_bucket = positions.groupBy("match_id", classes.number().alias("class_no"))
    return by_bucket.agg(count_if(has_coordinates()).alias("actions"))


def intensity_by_class(
    positions: DataFrame, classes: TimeClasses = FIVE_MINUTES
) -> DataFrame:
    """Return the unsorted intensity report, with one row per match and time bucket."""
    label = classes.label().alias("intense_class")
    return count_actions_by_class(positions, classes).select(
        "match_id", label, "actions"
    )


def intensity_report(
    positions: DataFrame, classes: TimeClasses = FIVE_MINUTES
) -> DataFrame:
    """Return the time buckets of all matches, sorted by descending intensity."""
    report = intensity_by_class(positions, classes)
    return report.orderBy(desc("actions"), "match_id", "intense_class")


def peak_classes(
    positions: DataFrame, matches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most intense 5-minute buckets of each competition."""
    fixtures = matches.selectExpr(
        "id AS match_id", "competition", "home_team", "away_team"
    )
    counts = count_actions_by_class(positions.filter(FIVE_MINUTES.covers())).join(
        fixtures, "match_id"
    )
    order_by = [desc("actions"), "match_id", "class_no"]
    peaks = top_per_key(counts, ["competition"], order_by, top_n)
    label = FIVE_MINUTES.label().alias("intense_class")
    return peaks.select(
        "competition", "place", "match_id", "home_team", "away_team", label, "actions"
    )


def sliding_intensity(
    positions: DataFrame, window_minutes: int = 5, max_start: int = 150
) -> DataFrame:
    """Compute intensity over sliding windows starting every minute, and flag each match's peak.

    Rows are pre-aggregated per minute; only those counts are exploded into overlapping windows.
    """
    minute_buckets = TimeClasses(60, horizon=(max_start + window_minutes - 1) * 60)
    counts = (
        positions.filter(has_coordinates() & minute_buckets.covers())
        .groupBy(
            "match_id", "trackable_object", minute_buckets.number().alias("minute")
        )
        .count()
    )
    minute = col("minute")
    window_starts = sequence(
        greatest(minute - (window_minutes - 1), lit(0)), least(minute, lit(max_start))
    )
    window_counts = (
        counts.withColumn("start_minute", explode(window_starts))
        .groupBy("match_id", "start_minute")
        .agg(
            F.sum("count").alias("actions"),
            count_distinct("trackable_object").alias("objects"),
        )
    )
    # Each match has at most ``max_start + 1`` rows here, so window partitions stay small.
    rank_window = Window.partitionBy("match_id").orderBy(
        desc("actions"), "start_minute"
    )
    return window_counts.withColumn("is_peak", row_number().over(rank_window) == 1)


def intensity_rollup(positions: DataFrame, matches: DataFrame) -> DataFrame:
    """Cube intensity by competition and 5-minute bucket; ``grain`` names the aggregation level."""
    counts = materialize(
        positions.filter(has_coordinates() & FIVE_MINUTES.covers())
        .groupBy(
            "match_id", "trackable_object", FIVE_MINUTES.number().alias("class_no")
        )
        .count()
    )
    grains = lit(["competition_class", "competition", "class", "total"])
    cube = (
        salted_join(
            counts, matches.selectExpr("id AS match_id", "competition"), ["match_id"]
        )
        .cube("competition", "class_no")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("count").alias("actions"),
            count_distinct("match_id").alias("matches"),
            count_distinct("trackable_object").alias("objects"),
        )
    )
    return cube.select(
        "grain",
        "competition",
        FIVE_MINUTES.label().alias("intense_class"),
        "actions",
        "matches",
        "objects",
        (col("actions") / col("matches")).alias("actions_per_match"),
    )
