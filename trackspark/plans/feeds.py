"""Views and data quality checks on the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.model import frames
from trackspark.model.star import build_table
from trackspark.operators.constraints import count_violations
from trackspark.operators.unions import union_all
from trackspark.plans.inputs import (
    read_deliveries,
    read_documents,
    read_frames,
    read_warehouse_tables,
)
from trackspark.quality import metadata, tracking
from trackspark.schemas import MATCH_DIM, PLAYER_DIM, STAR_SCHEMA, TEAM_DIM
from trackspark.sources.tracking_files import parse_lines, read_lines


def flatten_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten frames to one row per sample, preserving empty frames and possession fields."""
    return frames.flatten(read_frames(spark, data_dir))


def possession_side_to_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possession per frame, with 'home team' and 'away team' resolved to team IDs."""
    return frames.resolve_possession_teams(
        read_frames(spark, data_dir), read_documents(spark, data_dir)
    )


def frames_per_match_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracking coverage by rounded match minute."""
    return frames.coverage_by_minute(read_frames(spark, data_dir))


def last_frame_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's duration and the frame with the latest timestamp."""
    return frames.last_frames(read_frames(spark, data_dir))


def check_tracking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skippable and fatal line errors per tracking file and flag whether it is loadable."""
    return tracking.validate_tracking_files(parse_lines(read_lines(spark, data_dir)))


def check_frame_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, corrected and late-arriving frames per match."""
    return tracking.frame_sequence(read_frames(spark, data_dir))


def check_samples_outside_playing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that were tracked while not playing according to the roster."""
    documents_df = read_documents(spark, data_dir)
    return tracking.find_samples_outside_playing_time(
        read_frames(spark, data_dir), documents_df
    )


def check_metadata_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match document values that are missing, too long or malformed."""
    return metadata.find_rule_violations(read_deliveries(spark, data_dir))


def check_document_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that differ between deliveries of the same match document."""
    return metadata.find_corrected_fields(read_deliveries(spark, data_dir))


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team, player and match IDs that would violate the primary key on a plain append."""
    dim_tables = read_warehouse_tables(spark, data_dir, TEAM_DIM, PLAYER_DIM, MATCH_DIM)
    return metadata.find_key_conflicts(read_deliveries(spark, data_dir), *dim_tables)


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, length and key constraint in tables built from the feed."""
    source_dfs = read_documents(spark, data_dir), read_frames(spark, data_dir)
    return union_all(
        count_violations(build_table(spec, *source_dfs), spec) for spec in STAR_SCHEMA
    )
