"""Export stored matches as tracking files, for replay tools and for loading elsewhere."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    floor,
    format_string,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    to_json,
)

from trackspark.analytics.possession import holders
from trackspark.analytics.tracks import INSTANT_KEYS
from trackspark.jobs.positions import QUARANTINED_POSITIONS
from trackspark.model.frames import possession_fields, sample_count
from trackspark.operators.joins import null_safe_join
from trackspark.schemas import (
    MATCH_DIM,
    POSSESSION_FACT,
    SAMPLE_SCHEMA,
    SPATIAL_FACT,
    TEAM_DIM,
)
from trackspark.session import run_concurrently
from trackspark.sources.editions import VersionedDirectory
from trackspark.sources.filesystem import Location
from trackspark.sources.tracking_files import FILE_SUFFIX, parse_lines, read_lines
from trackspark.sources.warehouse import Warehouse

# The largest whole number of seconds that can be formatted as HH:MM:SS.
MAX_CLOCK_SECONDS = 359_999
# (centiseconds per unit, modulus) for hours, minutes, seconds and centiseconds.
CLOCK_PARTS = ((360_000, 100), (6000, 60), (100, 60), (1, 100))
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def export_tracking(warehouse: Warehouse, output: VersionedDirectory) -> DataFrame:
    """Replace the previous export with one file per match; read it back and summarize each line.

    Positions with a timestamp outside the range of the clock format are quarantined.
    """
    positions = warehouse.read_existing(SPATIAL_FACT)
    in_range = col("timestamp").between(0, MAX_CLOCK_SECONDS)
    invalid_positions = positions.filter(~in_range).withColumn(
        "fault", lit("out_of_range:timestamp")
    )
    warehouse.table(QUARANTINED_POSITIONS).append_missing(invalid_positions)

    tables = map(warehouse.read_existing, (POSSESSION_FACT, MATCH_DIM, TEAM_DIM))
    version_dir = output.new_edition()
    _write_files(
        _build_json_lines(positions.filter(in_range), _holders_with_sides(*tables)),
        version_dir,
    )
    output.make_current(version_dir)

    located_samples = F.filter(
        "data", lambda sample: sample.x.isNotNull() & sample.y.isNotNull()
    )
    return parse_lines(read_lines(warehouse.spark, output.current().path)).select(
        "file_name",
        "frame",
        "period",
        col("timestamp").alias("clock"),
        sample_count().alias("samples"),
        size(located_samples).alias("located_samples"),
        *possession_fields(),
    )


def _holders_with_sides(
    possession: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the ball ``holder`` per match and timestamp, with its ``side`` matched by team name."""
    holder_teams = null_safe_join(
        holders(possession), teams.selectExpr("id AS team_id", "name"), ["team_id"]
    )
    match_teams = matches.selectExpr("id AS match_id", "home_team", "away_team")
    return null_safe_join(holder_teams, match_teams, ["match_id"]).selectExpr(
        "match_id",
        "timestamp",
        "trackable_object AS holder",
        "CASE name WHEN home_team THEN 'home team' WHEN away_team THEN 'away team' END AS side",
    )


def _build_json_lines(positions: DataFrame, holder_sides: DataFrame) -> DataFrame:
    """Serialize each match's frames as JSON lines.

    Frames are built and serialized in parallel, so each file's single writer task only numbers them.
    """
    samples = sort_array(collect_list(struct(*SAMPLE_SCHEMA.names))).alias("data")
    frames = null_safe_join(
        positions.groupBy(*INSTANT_KEYS).agg(samples),
        holder_sides,
        ["timestamp", "match_id"],
    )
    possession = struct(
        col("side").alias("group"), col("holder").alias("trackable_object")
    )
    fields = struct(
        _format_clock().alias("timestamp"),
        "period",
        possession.alias("possession"),
        "data",
    )
    json_suffix = substr(to_json(fields, KEEP_NULLS_OPTIONS), lit(2))
    serialized_frames = frames.select(*INSTANT_KEYS, json_suffix.alias("rest"))
    frame_number = (
        row_number().over(Window.partitionBy("match_id").orderBy("period", "timestamp"))
        - 1
    )
    lines = serialized_frames.withColumn(
        "line", concat(lit('{"frame":'), frame_number, lit(","), "rest")
    )
    sorted_lines = lines.sortWithinPartitions("match_id", "period", "timestamp")
    return sorted_lines.select("match_id", "line")


def _format_clock() -> Column:
    centiseconds = floor(col("timestamp") * 100 + 0.5)
    parts = (floor(centiseconds / unit) % modulus for unit, modulus in CLOCK_PARTS)
    return format_string("%02d:%02d:%02d.%02d", *parts)


def _write_files(lines: DataFrame, version_dir: Location) -> None:
    """Write the lines partitioned by match, then rename each part file after its match id."""
    staging_dir = version_dir / "_parts"
    lines.write.partitionBy("match_id").option("maxRecordsPerFile", 0).text(
        staging_dir.path
    )

    def rename_part_file(match_id: str) -> None:
        partition_dir = staging_dir / f"match_id={match_id}"
        [part_file] = (
            name for name in partition_dir.names() if name.startswith("part-")
        )
        (partition_dir / part_file).move_to(version_dir / f"{match_id}{FILE_SUFFIX}")

    match_ids = (
        name.partition("=")[2]
        for name in staging_dir.names()
        if name.startswith("match_id=")
    )
    run_concurrently(
        version_dir.spark,
        [partial(rename_part_file, match_id) for match_id in match_ids],
    )
