"""Read and parse tracking files: one file per match, one JSON frame per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    expr,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    when,
)

from trackspark.functions.clock import is_malformed_clock
from trackspark.functions.strict_json import decode_object, is_json_value
from trackspark.operators.joins import null_safe_join
from trackspark.schemas import (
    FRAME_SCHEMA,
    STRING,
    TRACKING_LINES,
    TableSpec,
    extend_schema,
)
from trackspark.sources.filesystem import Location
from trackspark.sources.tables import read_table, stream_table, get_table_path

FILE_SUFFIX = "_tracking.txt"
FILE_NAME_PATTERN = r"\A([0-9]{1,18})_tracking\.txt\z"

# Fault types for invalid lines, in the order they are checked.
UNDECODABLE = "undecodable"
MISSING_KEY = "missing_key"
WRONG_TYPE = "wrong_type"
BAD_CLOCK = "bad_clock"
LINE_FAULTS = (UNDECODABLE, MISSING_KEY, WRONG_TYPE, BAD_CLOCK)

QUARANTINED_LINES = TableSpec(
    "quarantined_lines",
    extend_schema(TRACKING_LINES.schema, fault=STRING),
    unit=("file_name",),
)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each tracking ``line`` in ``data_dir`` with its ``file_name`` and position in the file.

    The directory contains either the ``tracking_lines`` table, which includes ``line_no``, or raw
    tracking files, whose lines are numbered later by ``with_line_numbers``.
    """
    if _has_lines_table(spark, data_dir):
        return read_table(spark, data_dir, TRACKING_LINES)
    return _with_file_metadata(
        spark.read.text(str(data_dir), pathGlobFilter=f"*{FILE_SUFFIX}")
    )


def stream_lines(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    """Read tracking lines as a stream. See ``read_lines`` for the supported inputs."""
    if _has_lines_table(spark, data_dir):
        return stream_table(spark, data_dir, TRACKING_LINES, files_per_batch)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(str(data_dir), pathGlobFilter=f"*{FILE_SUFFIX}")
    )


def _has_lines_table(spark: SparkSession, data_dir: str) -> bool:
    return Location(spark, get_table_path(data_dir, TRACKING_LINES)).exists()


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def extract_match_id() -> Column:
    """The match id in ``file_name``; null unless that is exactly ``<digits>_tracking.txt``."""
    return regexp_extract("file_name", FILE_NAME_PATTERN, 1).try_cast("bigint")


def filter_match_files(lines: DataFrame) -> DataFrame:
    """Keep only lines from files matching ``FILE_NAME_PATTERN``, to avoid parsing the rest."""
    return lines.filter(col("file_name").rlike(FILE_NAME_PATTERN))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a frame, flagging invalid lines instead of failing the read.

    The result contains the line's file name and position, ``match_id`` and the five frame fields.
    ``fault`` and the raw ``line`` are populated only for invalid lines.
    """
    if "line_no" not in lines.columns:
        lines = lines.withColumn("scan_order", monotonically_increasing_id())
    line, value = col("line"), col("value")
    all_non_null = expr(
        " AND ".join(f"value.{key} IS NOT NULL" for key in FRAME_SCHEMA.names)
    )
    missing_keys = array_except(lit(FRAME_SCHEMA.names), json_object_keys(line))
    # The conditions short-circuit, so only the few lines with null results are parsed again.
    fault = (
        when(value.isNull() & ~is_json_value(line), UNDECODABLE)
        .when(~all_non_null & ~size(missing_keys).eqNullSafe(0), MISSING_KEY)
        .when(value.isNull(), WRONG_TYPE)
        .when(is_malformed_clock(value["timestamp"]), BAD_CLOCK)
    )
    parsed_lines = lines.select("*", decode_object(line, FRAME_SCHEMA).alias("value"))
    return parsed_lines.withColumn("fault", fault).select(
        *(name for name in lines.columns if name != "line"),
        extract_match_id().alias("match_id"),
        "value.*",
        "fault",
        when(col("fault").isNotNull(), line).alias("line"),
    )


def with_line_numbers(parsed_lines: DataFrame) -> DataFrame:
    """Add a zero-based ``line_no`` per file, even if the file was read by multiple tasks.

    Each split's starting line number is the total line count of the preceding splits.
    ``parsed_lines`` must be materialized, since a second scan might split the files differently.
    """
    if "line_no" in parsed_lines.columns:
        return parsed_lines
    split_keys = ["file_name", "split_start"]
    cumulative_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        parsed_lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.min("scan_order").alias("first"))
        .select(
            *split_keys, (cumulative_count - col("lines") - col("first")).alias("shift")
        )
    )
    numbered_lines = null_safe_join(parsed_lines, offsets, split_keys).withColumn(
        "line_no", expr("scan_order + shift")
    )
    return numbered_lines.drop("split_start", "scan_order", "shift")


def get_valid_frames(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid frames from correctly named files."""
    return parsed_lines.filter("fault IS NULL AND match_id IS NOT NULL").drop(
        "fault", "line"
    )


def get_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their line number, raw text and fault.

    ``parsed_lines`` must be materialized; see ``with_line_numbers``.
    """
    return (
        with_line_numbers(parsed_lines)
        .filter("fault IS NOT NULL")
        .select(*QUARANTINED_LINES.columns)
    )
