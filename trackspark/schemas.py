"""Schemas and constraints for the source feeds and the six warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# Maximum string lengths in the warehouse, in characters.
MAX_TEXT_LENGTH = 255
MAX_ACRONYM_LENGTH = 10


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *build_struct(**fields)])


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and constraints.

    Attributes:
        unit: Key columns identifying a group of rows that are rejected or replaced together.
        optional: Columns that a load may leave null.
        shorter: Length limits for string columns restricted to less than ``MAX_TEXT_LENGTH``.
    """

    name: str
    schema: StructType
    unit: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    shorter: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def text_limits(self) -> dict[str, int]:
        string_columns = [
            column.name for column in self.schema if column.dataType == STRING
        ]
        return {
            name: self.shorter.get(name, MAX_TEXT_LENGTH) for name in string_columns
        }


SAMPLE_SCHEMA = build_struct(trackable_object=BIGINT, x=DOUBLE, y=DOUBLE, z=DOUBLE)
FRAME_SCHEMA = build_struct(
    data=ArrayType(SAMPLE_SCHEMA),
    possession=build_struct(group=STRING, trackable_object=BIGINT),
    frame=BIGINT,
    timestamp=STRING,
    period=INT,
)

NAMED_ENTITY_SCHEMA = build_struct(name=STRING)
TEAM_SCHEMA = build_struct(id=BIGINT, name=STRING, short_name=STRING, acronym=STRING)
COACH_SCHEMA = build_struct(first_name=STRING, last_name=STRING)
ROSTER_ENTRY_SCHEMA = build_struct(
    id=BIGINT,
    first_name=STRING,
    last_name=STRING,
    short_name=STRING,
    birthday=STRING,
    gender=STRING,
    trackable_object=BIGINT,
    team_id=BIGINT,
    start_time=STRING,
    end_time=STRING,
    player_role=NAMED_ENTITY_SCHEMA,
    goal=INT,
    yellow_card=INT,
    red_card=INT,
    injured=BOOLEAN,
    own_goal=INT,
)
MATCH_DOCUMENT_SCHEMA = build_struct(
    id=BIGINT,
    home_team=TEAM_SCHEMA,
    away_team=TEAM_SCHEMA,
    home_team_score=INT,
    away_team_score=INT,
    date_time=STRING,
    stadium=NAMED_ENTITY_SCHEMA,
    competition_edition=NAMED_ENTITY_SCHEMA,
    competition_round=NAMED_ENTITY_SCHEMA,
    home_team_coach=COACH_SCHEMA,
    away_team_coach=COACH_SCHEMA,
    players=ArrayType(ROSTER_ENTRY_SCHEMA),
)

TRACKING_LINES = TableSpec(
    "tracking_lines", build_struct(file_name=STRING, line_no=BIGINT, line=STRING)
)
METADATA_FILES = TableSpec(
    "metadata_files", build_struct(delivery_id=BIGINT, file_name=STRING, body=STRING)
)
TRACKING_FRAMES = TableSpec(
    "tracking_frames",
    extend_schema(FRAME_SCHEMA, match_id=BIGINT, received_at=TIMESTAMP),
)
MATCH_METADATA = TableSpec(
    "match_metadata", extend_schema(MATCH_DOCUMENT_SCHEMA, delivery_id=BIGINT)
)

TEAM_DIM = TableSpec(
    "team_dim",
    TEAM_SCHEMA,
    unit=("id",),
    optional=("acronym",),
    shorter={"acronym": MAX_ACRONYM_LENGTH},
)
PLAYER_DIM = TableSpec(
    "player_dim",
    build_struct(
        id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        short_name=STRING,
        birthday=DATE,
        gender=STRING,
        trackable_object=BIGINT,
    ),
    unit=("id",),
    optional=("short_name", "birthday"),
)
MATCH_DIM = TableSpec(
    "match_dim",
    build_struct(
        id=BIGINT,
        stadium=STRING,
        competition=STRING,
        round=STRING,
        date_played=TIMESTAMP_NTZ,
        home_team=STRING,
        away_team=STRING,
        home_team_coach=STRING,
        away_team_coach=STRING,
        home_team_score=INT,
        away_team_score=INT,
    ),
    unit=("id",),
)
PERFORMANCE_FACT = TableSpec(
    "player_performance_fact",
    build_struct(
        id=STRING,
        match_id=BIGINT,
        player_id=BIGINT,
        team_id=BIGINT,
        player_role=STRING,
        seconds_played=BIGINT,
        goal=INT,
        yellow_card=INT,
        red_card=INT,
        injured=BOOLEAN,
        own_goal=INT,
    ),
    unit=("match_id",),
)
SPATIAL_FACT = TableSpec(
    "spatial_fact",
    build_struct(
        id=STRING,
        match_id=BIGINT,
        timestamp=DOUBLE,
        trackable_object=BIGINT,
        period=INT,
        x=DOUBLE,
        y=DOUBLE,
        z=DOUBLE,
    ),
    unit=("match_id",),
    optional=("x", "y", "z"),
)
POSSESSION_FACT = TableSpec(
    "possession_fact",
    build_struct(
        id=STRING,
        match_id=BIGINT,
        team_id=BIGINT,
        trackable_object=BIGINT,
        timestamp=DOUBLE,
    ),
    unit=("match_id",),
    optional=("timestamp",),
)

# Supplementary inputs for stored matches; loads never write these tables.
ATTACK_DIRECTIONS = TableSpec(
    "attack_directions",
    build_struct(match_id=BIGINT, period=INT, team_id=BIGINT, attacks_right=BOOLEAN),
)
RAW_POSITIONS = TableSpec("raw_positions", SPATIAL_FACT.schema[1:])

# The warehouse tables, in load order.
STAR_SCHEMA = (
    TEAM_DIM,
    PLAYER_DIM,
    PERFORMANCE_FACT,
    MATCH_DIM,
    SPATIAL_FACT,
    POSSESSION_FACT,
)
