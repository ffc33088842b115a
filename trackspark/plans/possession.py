"""Query plans for ball possession, passing and tactics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.analytics import networks, possession, tactics
from trackspark.plans.inputs import (
    read_object_teams,
    read_positions,
    read_possession,
    read_warehouse_tables,
)
from trackspark.schemas import (
    ATTACK_DIRECTIONS,
    PERFORMANCE_FACT,
    PLAYER_DIM,
    POSSESSION_FACT,
    SPATIAL_FACT,
)


def possession_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each match's possession rows in timestamp order and add the previous ball holder."""
    return possession.timeline(read_possession(spark, data_dir))


def possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's possession share per 5-minute interval and per match."""
    return possession.shares(read_possession(spark, data_dir))


def possession_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match into spells of continuous possession by one team."""
    return possession.spells(read_possession(spark, data_dir))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes and turnovers between each pair of players per match."""
    return possession.pass_network(read_possession(spark, data_dir))


def pass_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in the pass network across all matches."""
    return networks.pass_centrality(read_possession(spark, data_dir))


def ball_positions_with_last_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ball position to the most recent ball holder (as-of join)."""
    tables = read_warehouse_tables(spark, data_dir, SPATIAL_FACT, POSSESSION_FACT)
    return possession.ball_with_last_holder(*tables)


def pressure_on_ball_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pressure on the ball holder from opponent distances at each timestamp."""
    tables = read_warehouse_tables(spark, data_dir, SPATIAL_FACT, POSSESSION_FACT)
    return possession.pressure(*tables, read_object_teams(spark, data_dir))


def ball_zone_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pitch zone by how quickly the ball reaches a penalty area from it."""
    return networks.zone_threat(read_positions(spark, data_dir))


def pass_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start position, end position and distance of each pass and turnover."""
    return possession.pass_vectors(
        *read_warehouse_tables(spark, data_dir, SPATIAL_FACT, POSSESSION_FACT)
    )


def ball_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's ball recovery counts and mean recovery time after a turnover."""
    return possession.recovery_times(read_possession(spark, data_dir))


def defensive_line_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's defensive line height in and out of possession."""
    specs = (
        SPATIAL_FACT,
        POSSESSION_FACT,
        PERFORMANCE_FACT,
        PLAYER_DIM,
        ATTACK_DIRECTIONS,
    )
    return tactics.defensive_line_heights(
        *read_warehouse_tables(spark, data_dir, *specs)
    )


def opponents_bypassed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the opponents bypassed by each player's forward passes per match."""
    specs = (SPATIAL_FACT, POSSESSION_FACT, ATTACK_DIRECTIONS)
    *facts, directions = read_warehouse_tables(spark, data_dir, *specs)
    return tactics.bypassed_opponents(
        *facts, read_object_teams(spark, data_dir), directions
    )
