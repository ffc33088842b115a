"""Query plans for match results, competitions and player careers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.analytics import networks, players, ratings, results
from trackspark.jobs.reports import publish_match_summary
from trackspark.plans.inputs import (
    read_documents,
    read_frames,
    read_matches,
    read_warehouse_tables,
    read_warehouse_table,
)
from trackspark.schemas import MATCH_DIM, PERFORMANCE_FACT, PLAYER_DIM, SPATIAL_FACT
from trackspark.sources.warehouse import Warehouse


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per match that combines the match dimension with all three fact tables."""
    return publish_match_summary(Warehouse.trial(spark, base=data_dir))


def competition_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each competition."""
    return results.standings(read_matches(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings for all teams across leagues and cups, processing matches in date order."""
    return ratings.team_ratings(read_matches(spark, data_dir))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate playing time, goals and cards per player and competition, ranked by goals."""
    tables = read_warehouse_tables(
        spark, data_dir, PERFORMANCE_FACT, MATCH_DIM, PLAYER_DIM
    )
    return players.season_totals(*tables)


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's team history with validity ranges (SCD Type 2)."""
    return players.team_history(
        *read_warehouse_tables(spark, data_dir, PERFORMANCE_FACT, MATCH_DIM)
    )


def player_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's rolling 7-day and 28-day playing time for each day played."""
    return players.workload(
        *read_warehouse_tables(spark, data_dir, PERFORMANCE_FACT, MATCH_DIM)
    )


def player_tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's tracked share of playing time and metres per tracked minute."""
    tables = read_warehouse_tables(
        spark, data_dir, SPATIAL_FACT, PERFORMANCE_FACT, PLAYER_DIM
    )
    return players.tracking_coverage(*tables)


def shared_playing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlapping playing time for each pair of teammates."""
    documents = read_documents(spark, data_dir)
    return players.shared_playing_time(documents, read_frames(spark, data_dir))


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer markets as connected components of teams linked by shared players."""
    return networks.transfer_markets(
        read_warehouse_table(spark, data_dir, PERFORMANCE_FACT)
    )
