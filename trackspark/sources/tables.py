"""Batch and streaming readers for plain Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackspark.schemas import TableSpec

FILES_PER_BATCH = 10_000


def get_table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the table's path under ``data_dir``. The table may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema to avoid reading Parquet footers during planning."""
    return spark.read.schema(spec.schema).parquet(get_table_path(data_dir, spec))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from the plan."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    # The file stream source requires a directory unless the path is a glob, so use a glob.
    glob_pattern = f"{str(data_dir).rstrip('/')}/{{{spec.name}.parquet}}"
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob_pattern)
