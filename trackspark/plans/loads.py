"""Queries that ingest source files, build the star schema and load it into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.jobs import export, intake, load, mirror, players, positions, reports
from trackspark.model import dimensions, documents, facts, frames
from trackspark.plans.inputs import read_documents, read_frames
from trackspark.schemas import MATCH_DIM, SPATIAL_FACT, STAR_SCHEMA
from trackspark.sources.csv_reports import CsvReportStore
from trackspark.sources.database import DatabaseSettings, open_database
from trackspark.sources.editions import VersionedDirectory
from trackspark.sources.metadata_files import read_bodies
from trackspark.sources.scratch import Scratch, materialize
from trackspark.sources.tracking_files import (
    filter_match_files,
    read_lines,
    get_valid_frames,
    with_line_numbers,
)
from trackspark.sources.warehouse import Warehouse


def match_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into a warehouse copy and return one summary row per table."""
    warehouse = Warehouse.trial(spark, base=data_dir)
    return load.load_summary(warehouse, load.load_match_files(data_dir, warehouse))


def match_files_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after ``match_dim``, resume it and return the final row counts per match."""
    warehouse = Warehouse.trial(spark, base=data_dir)
    initial_tables = STAR_SCHEMA[: STAR_SCHEMA.index(MATCH_DIM) + 1]
    load_id = load.load_match_files(data_dir, warehouse, tables=initial_tables)
    load.load_match_files(data_dir, warehouse, load_id)
    return load.match_inventory(warehouse)


def tracking_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tracking files into a new positions table and report intensity and spread per match."""
    report_store = CsvReportStore(spark, Scratch(spark).path)
    return reports.reports_from_lines(
        read_lines(spark, data_dir), Warehouse.trial(spark), report_store
    )


def read_tracking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tracking files into one typed row per frame, quarantining invalid lines."""
    lines_df = filter_match_files(read_lines(spark, data_dir))
    parsed_df = intake.ingest_lines(lines_df, Warehouse.trial(spark), Scratch(spark))
    return frames.summarize_frames(
        get_valid_frames(with_line_numbers(parsed_df)), "file_name", "line_no"
    )


def read_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest parseable document per match, quarantining malformed documents."""
    bodies_df = read_bodies(spark, data_dir)
    deliveries_df = intake.ingest_documents(
        bodies_df, Warehouse.trial(spark), Scratch(spark)
    )
    return documents.summarize_documents(documents.get_latest_documents(deliveries_df))


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append positions to the database set in the environment and read back control totals."""
    with open_database(spark, DatabaseSettings.from_environment()) as database:
        mirror.mirror_tables(Warehouse(spark, data_dir), database, [SPATIAL_FACT])
        return materialize(mirror.position_totals(database.read(SPATIAL_FACT)))


def export_tracking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored matches as tracking files and read them back as one row per line."""
    output_dir = VersionedDirectory(spark, Scratch(spark).path)
    return export.export_tracking(Warehouse.trial(spark, base=data_dir), output_dir)


def build_team_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from the home and away teams of all match documents."""
    return dimensions.team_dim(read_documents(spark, data_dir))


def build_player_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension from the rosters of all match documents."""
    return dimensions.player_dim(read_documents(spark, data_dir))


def build_match_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match dimension: venue, competition, kick-off, teams, coaches and score."""
    return dimensions.match_dim(read_documents(spark, data_dir))


def build_playing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start, end and unrounded playing time in seconds for each roster entry."""
    return facts.playing_times(
        read_documents(spark, data_dir), read_frames(spark, data_dir)
    )


def build_performance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per roster entry: role, goals, cards, seconds played and hash key."""
    return facts.performance_fact(
        read_documents(spark, data_dir), read_frames(spark, data_dir)
    )


def build_spatial_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per distinct player, referee or ball detection, with a hash key."""
    return facts.spatial_fact(read_frames(spark, data_dir))


def build_possession_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows for the player in possession per timestamp, with roster team and hash key."""
    return facts.possession_fact(
        read_documents(spark, data_dir), read_frames(spark, data_dir)
    )


def append_positions_or_refuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append positions to a warehouse copy, all or nothing per match, and return batch statuses."""
    warehouse = Warehouse.trial(spark, base=data_dir)
    return positions.append_whole_matches(read_frames(spark, data_dir), warehouse)


def append_new_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only new positions to a warehouse copy and return row counts per match."""
    return positions.append_new(
        read_frames(spark, data_dir), Warehouse.trial(spark, base=data_dir)
    )


def replace_match_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload delivered matches into a warehouse copy and return the refreshed intensity report."""
    warehouse = Warehouse.trial(spark, base=data_dir)
    return positions.replace_matches(read_frames(spark, data_dir), warehouse)


def upsert_player_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rosters into a copy of the player dimension and return each player's outcome."""
    warehouse = Warehouse.trial(spark, base=data_dir)
    return players.upsert_players(read_documents(spark, data_dir), warehouse)
