"""Data quality checks on the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.plans.inputs import (
    read_frames,
    read_positions,
    read_warehouse_tables,
    read_warehouse_table,
)
from trackspark.quality import swaps, warehouse
from trackspark.schemas import (
    MATCH_DIM,
    PERFORMANCE_FACT,
    POSSESSION_FACT,
    RAW_POSITIONS,
    SPATIAL_FACT,
    STAR_SCHEMA,
    TEAM_DIM,
)


def check_warehouse_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match, team, player and object foreign keys with no matching dimension row."""
    tables = {
        spec.name: read_warehouse_table(spark, data_dir, spec) for spec in STAR_SCHEMA
    }
    return warehouse.find_orphan_keys(tables)


def check_scores_against_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored match score with its players' goals and own goals."""
    tables = read_warehouse_tables(
        spark, data_dir, MATCH_DIM, TEAM_DIM, PERFORMANCE_FACT
    )
    return warehouse.reconcile_scores_with_goals(*tables)


def check_period_clock_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp overlap between stoppage time and the next period."""
    tables = read_warehouse_tables(spark, data_dir, SPATIAL_FACT, POSSESSION_FACT)
    return warehouse.period_clock_overlap(*tables)


def check_position_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or off-pitch positions, out-of-range timestamps, duplicates and jumps per match."""
    return warehouse.summarize_position_quality(read_positions(spark, data_dir))


def check_resent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positions that reloading each redelivered match would keep, add and remove."""
    return warehouse.diff_redelivered_positions(
        read_frames(spark, data_dir), read_positions(spark, data_dir)
    )


def check_identity_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect object ID swaps between nearby people in stored and unreviewed tracks."""
    stored_df, unreviewed_df = read_warehouse_tables(
        spark, data_dir, SPATIAL_FACT, RAW_POSITIONS
    )
    return swaps.detect_identity_swaps(stored_df.drop("id").unionByName(unreviewed_df))
