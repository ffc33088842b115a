"""Query plans for speed, distance and territory metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.analytics import movement, networks, territory
from trackspark.plans.inputs import read_object_teams, read_positions


def distance_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, tracked time and top speed per match and person, excluding tracking jumps."""
    return movement.distance_and_speed(read_positions(spark, data_dir))


def speed_band_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each person's distance by speed band: walking, jogging, running, high speed, sprinting."""
    return movement.speed_band_distances(read_positions(spark, data_dir))


def high_speed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-speed run with its start time, end time, distance and top speed."""
    return movement.high_speed_runs(read_positions(spark, data_dir))


def peak_running_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak distance over rolling 1-, 3- and 5-minute windows per match and person."""
    return movement.peak_distances(read_positions(spark, data_dir))


def repair_tracking_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-point position outliers with their interpolated replacement coordinates."""
    return movement.repair_position_outliers(read_positions(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a common one-second grid, interpolating across short gaps."""
    return movement.resample_tracks(read_positions(spark, data_dir))


def object_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap for each player, each referee and the ball across all matches."""
    return movement.heatmap(read_positions(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each object's median, 90th and 99th percentile speed."""
    return movement.speed_quantiles(read_positions(spark, data_dir))


def approx_pitch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations each object visited, per match and overall."""
    return movement.pitch_coverage(read_positions(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person, find the five others with the most similar position distributions."""
    return networks.similar_players(read_positions(spark, data_dir))


def team_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean length, width and covered area per period."""
    return territory.team_shape(
        read_positions(spark, data_dir), read_object_teams(spark, data_dir)
    )


def pitch_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's share of the pitch by assigning grid cells to the nearest player."""
    object_teams = read_object_teams(spark, data_dir)
    return territory.pitch_control(read_positions(spark, data_dir), object_teams)
