"""Machine learning plans. These have no SQL equivalent, so tests measure held-out accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.learning.anonymous import identify_samples
from trackspark.learning.ball_holder import predict_holders
from trackspark.learning.formations import formation_spells
from trackspark.learning.next_position import predict_positions
from trackspark.learning.outcomes import forecast_latest
from trackspark.learning.roles import predict_roles
from trackspark.learning.zones import position_zones
from trackspark.plans.inputs import (
    read_documents,
    read_frames,
    read_matches,
    read_positions,
    read_warehouse_tables,
)
from trackspark.schemas import (
    PERFORMANCE_FACT,
    PLAYER_DIM,
    POSSESSION_FACT,
    SPATIAL_FACT,
)


def learn_player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each tracked player's role in a match from position data."""
    return predict_roles(
        *read_warehouse_tables(
            spark, data_dir, SPATIAL_FACT, PERFORMANCE_FACT, PLAYER_DIM
        )
    )


def learn_ball_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ball holder at every timestamp, including those unlabeled in the feed."""
    return predict_holders(
        *read_warehouse_tables(spark, data_dir, SPATIAL_FACT, POSSESSION_FACT)
    )


def learn_next_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's next position from their previous positions."""
    return predict_positions(read_positions(spark, data_dir))


def learn_position_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 2-minute centroids from all matches into twelve pitch zones."""
    return position_zones(read_positions(spark, data_dir))


def learn_match_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for the latest matches."""
    return forecast_latest(read_matches(spark, data_dir))


def detect_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each team's formations and their change points in each match."""
    tables = read_warehouse_tables(
        spark, data_dir, SPATIAL_FACT, PERFORMANCE_FACT, PLAYER_DIM
    )
    return formation_spells(*tables)


def identify_anonymous_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link samples without an object ID into tracks and assign them to roster players."""
    return identify_samples(
        read_frames(spark, data_dir), read_documents(spark, data_dir)
    )
