"""Input readers shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark import schemas
from trackspark.analytics.tracks import object_teams
from trackspark.model.documents import get_latest_documents
from trackspark.schemas import TableSpec
from trackspark.sources.tables import read_table
from trackspark.sources.warehouse import Warehouse


def read_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed tracking frames."""
    return read_table(spark, data_dir, schemas.TRACKING_FRAMES)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parsed match documents, including superseded versions."""
    return read_table(spark, data_dir, schemas.MATCH_METADATA)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest document for each match."""
    return get_latest_documents(read_deliveries(spark, data_dir))


def read_warehouse_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a warehouse table, including rows added by loads. Raise if it does not exist."""
    return Warehouse(spark, data_dir).read_existing(spec)


def read_warehouse_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple warehouse tables in the order given."""
    return [read_warehouse_table(spark, data_dir, spec) for spec in specs]


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_warehouse_table(spark, data_dir, schemas.SPATIAL_FACT)


def read_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_warehouse_table(spark, data_dir, schemas.POSSESSION_FACT)


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_warehouse_table(spark, data_dir, schemas.MATCH_DIM)


def read_object_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team of each tracked player, per match."""
    tables = read_warehouse_tables(
        spark, data_dir, schemas.PERFORMANCE_FACT, schemas.PLAYER_DIM
    )
    return object_teams(*tables)
