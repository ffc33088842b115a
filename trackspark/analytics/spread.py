"""Spread metrics: the sum of pairwise distances between per-person centroids in a time bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    expr,
    lit,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from trackspark.analytics.intensity import count_actions_by_class
from trackspark.analytics.tracks import with_teams
from trackspark.functions.pitch import has_coordinates, is_person
from trackspark.functions.time_classes import FIVE_MINUTES, TWO_MINUTES, TimeClasses
from trackspark.operators.joins import null_safe_join, with_group_sum
from trackspark.operators.pairwise import pairwise_distance_sums
from trackspark.sources.scratch import Scratch, materialize

CLASS_KEYS = ["match_id", "class_no"]
# Grouping keys for an object in the intersection of a 2-minute and a 5-minute bucket.
OVERLAP_KEYS = ["match_id", "trackable_object", "spread_no", "class_no"]


def centroids(
    positions: DataFrame, classes: TimeClasses = TWO_MINUTES, *extra_aggs: Column
) -> DataFrame:
    """Compute each person's mean ``x`` and ``y`` per match and ``class_no``, plus ``extra_aggs``.

    Nulls are ignored independently for each axis.
    """
    return (
        positions.filter(is_person())
        .groupBy("match_id", classes.number().alias("class_no"), "trackable_object")
        .agg(avg("x").alias("x"), avg("y").alias("y"), *extra_aggs)
    )


def class_spreads(
    positions: DataFrame,
    classes: TimeClasses = TWO_MINUTES,
    count_per_period: bool = True,
    periods: Column | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Compute ``spread`` per match and ``class_no``; it is 0 with fewer than two centroids.

    Stoppage time shares a bucket with the start of the next period. By default, a person detected
    in both periods counts twice in that bucket, for consistency with previously published reports.
    Set ``count_per_period=False`` to count each person once.

    ``periods`` optionally supplies a cheaper aggregate for the number of periods per centroid. The
    centroids are materialized in ``scratch``, if provided.
    """
    periods = count_distinct("period") if periods is None else periods
    weight = periods if count_per_period else lit(1)
    weighted_centroids = centroids(positions, classes, weight.alias("weight"))
    distance_sums = pairwise_distance_sums(
        weighted_centroids, CLASS_KEYS, "trackable_object", scratch=scratch
    )
    return distance_sums.select(*CLASS_KEYS, col("distance_sum").alias("spread"))


def spread_by_class(
    positions: DataFrame,
    classes: TimeClasses = TWO_MINUTES,
    count_per_period: bool = True,
    periods: Column | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the unsorted rows of the spread report."""
    spreads = class_spreads(positions, classes, count_per_period, periods, scratch)
    return spreads.select("match_id", classes.label().alias("spread_class"), "spread")


def spread_report(
    positions: DataFrame,
    classes: TimeClasses = TWO_MINUTES,
    count_per_period: bool = True,
) -> DataFrame:
    """Return the time buckets of all matches, sorted by descending spread."""
    spreads = spread_by_class(positions, classes, count_per_period)
    return spreads.orderBy(desc("spread"), "match_id", "spread_class")


def intensity_and_spread(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute intensity and spread report rows with default buckets, scanning positions once."""
    partial_sums = _materialize_partial_sums(
        _with_class_numbers(positions), *OVERLAP_KEYS, "period"
    )
    actions = partial_sums.groupBy(*CLASS_KEYS).agg(F.sum("located").alias("actions"))
    means = (
        try_divide(F.sum(f"sum_{axis}"), F.sum(f"count_{axis}")).alias(axis)
        for axis in "xy"
    )
    weighted_centroids = (
        partial_sums.filter(is_person())
        .groupBy("match_id", "spread_no", "trackable_object")
        .agg(*means, count_distinct("period").alias("weight"))
    )
    spreads = pairwise_distance_sums(
        weighted_centroids, ["match_id", "spread_no"], "trackable_object"
    )
    spread_class = TWO_MINUTES.label("spread_no").alias("spread_class")
    return (
        actions.select(
            "match_id", FIVE_MINUTES.label().alias("intense_class"), "actions"
        ),
        spreads.select("match_id", spread_class, col("distance_sum").alias("spread")),
    )


def team_spread(positions: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute spread per team, counting each player once. ``teams`` comes from ``object_teams``."""
    team_centroids = with_teams(centroids(positions), teams).withColumn(
        "weight", lit(1)
    )
    distance_sums = pairwise_distance_sums(
        team_centroids, [*CLASS_KEYS, "team_id"], "trackable_object"
    )
    return distance_sums.filter("points > 0").select(
        "match_id",
        TWO_MINUTES.label().alias("spread_class"),
        "team_id",
        col("points").alias("players"),
        col("distance_sum").alias("spread"),
        expr("try_divide(distance_sum, points * (points - 1) / 2) AS mean_distance"),
    )


def centroid_lists(positions: DataFrame) -> DataFrame:
    """Collect each 2-minute bucket's centroids into three parallel arrays, sorted by object.

    The arrays are the final output and hold one element per object, regardless of position count.
    """
    centroid = struct("trackable_object", "x", "y")
    valid_centroids = centroids(positions).filter(has_coordinates())
    centroid_arrays = valid_centroids.groupBy(*CLASS_KEYS).agg(
        sort_array(collect_list(centroid)).alias("entries")
    )
    return centroid_arrays.select(
        "match_id",
        TWO_MINUTES.label().alias("spread_class"),
        size("entries").alias("object_count"),
        col("entries.trackable_object").alias("objects"),
        col("entries.x").alias("xs"),
        col("entries.y").alias("ys"),
    )


def with_class_context(positions: DataFrame) -> DataFrame:
    """Enrich each position with its 5-minute action count and its object's 2-minute centroid.

    Windowing over the buckets would sort every position twice and send a skewed bucket to a single
    task. Instead, both metrics are pre-aggregated into a small lookup table that is joined once.
    """
    bucketed = _with_class_numbers(positions)
    partial_sums = _materialize_partial_sums(bucketed, *OVERLAP_KEYS)
    context_columns = {
        "intense_class": FIVE_MINUTES.label(),
        "spread_class": TWO_MINUTES.label("spread_no"),
    }
    # A 2-minute bucket overlaps at most two 5-minute buckets, so a partition has at most two rows.
    centroid_window = Window.partitionBy("match_id", "trackable_object", "spread_no")
    for axis in "xy":
        total, count = (
            F.sum(f"{stat}_{axis}").over(centroid_window) for stat in ("sum", "count")
        )
        context_columns[f"mean_{axis}"] = when(is_person(), try_divide(total, count))
    context = with_group_sum(
        partial_sums.withColumns(context_columns), CLASS_KEYS, "located", "actions"
    )
    return null_safe_join(bucketed, context, OVERLAP_KEYS).select(
        "id",
        "match_id",
        "trackable_object",
        "intense_class",
        "actions",
        "spread_class",
        "mean_x",
        "mean_y",
    )


def intensity_spread_correlation(positions: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of actions and spread over each match's 2-minute buckets.

    The correlation is null if there are fewer than three buckets or either metric is constant.
    """
    in_play = positions.filter(TWO_MINUTES.covers())
    bucket_metrics = null_safe_join(
        class_spreads(in_play), count_actions_by_class(in_play, TWO_MINUTES), CLASS_KEYS
    )
    is_defined = expr(
        "count(*) >= 3 AND min(actions) < max(actions) AND min(spread) < max(spread)"
    )
    pearson = try_divide(
        covar_pop("actions", "spread"), stddev_pop("actions") * stddev_pop("spread")
    )
    return bucket_metrics.groupBy("match_id").agg(
        F.count("*").alias("classes"),
        avg("actions").alias("mean_actions"),
        avg("spread").alias("mean_spread"),
        when(is_defined, pearson).alias("correlation"),
    )


def _with_class_numbers(positions: DataFrame) -> DataFrame:
    bucket_columns = {
        "class_no": FIVE_MINUTES.number(),
        "spread_no": TWO_MINUTES.number(),
    }
    return positions.withColumns(bucket_columns)


def _materialize_partial_sums(positions: DataFrame, *keys: str) -> DataFrame:
    """Materialize the partial aggregates used to compute intensity and centroids.

    Each group holds the number of rows with coordinates, plus a sum and non-null count per axis.
    """
    return materialize(
        positions.groupBy(*keys).agg(
            count_if(has_coordinates()).alias("located"),
            *(F.sum(axis).alias(f"sum_{axis}") for axis in "xy"),
            *(F.count(axis).alias(f"count_{axis}") for axis in "xy"),
        )
    )
