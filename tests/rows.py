"""Builders for small test input rows. All names and values are synthetic."""

import hashlib
import itertools
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trackspark import schemas

FEEDS = (
    schemas.TRACKING_LINES,
    schemas.METADATA_FILES,
    schemas.TRACKING_FRAMES,
    schemas.MATCH_METADATA,
    schemas.ATTACK_DIRECTIONS,
    schemas.RAW_POSITIONS,
)
FEED_START = datetime(2025, 9, 1, 18, tzinfo=timezone.utc)

_id_counter = itertools.count()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def new_id():
    return digest(str(next(_id_counter)))


def clock(seconds):
    minutes, remaining_seconds = divmod(seconds, 60)
    return f"{int(minutes // 60):02d}:{int(minutes % 60):02d}:{remaining_seconds:05.2f}"


def sample(trackable_object, x=0.0, y=0.0, z=None):
    return {"trackable_object": trackable_object, "x": x, "y": y, "z": z}


def frame(*samples, holder=None, arrival=0, **fields):
    """Build a ``tracking_frames`` row received ``arrival`` seconds after ``FEED_START``."""
    return {
        "match_id": 1,
        "frame": 1,
        "timestamp": "00:00:01",
        "period": 1,
        "data": list(samples),
        "possession": {"group": None, "trackable_object": holder},
        "received_at": FEED_START + timedelta(seconds=arrival),
        **fields,
    }


def to_tracking_line(row):
    """Serialize a frame as one JSON line of a tracking file."""
    return json.dumps({key: row[key] for key in schemas.FRAME_SCHEMA.names})


def team(number, **fields):
    return {
        "id": number,
        "name": f"Team {number}",
        "short_name": "T",
        "acronym": "TM",
        **fields,
    }


def player(number, **fields):
    return {
        "id": number,
        "first_name": "Alex",
        "last_name": f"Player {number}",
        "short_name": None,
        "birthday": "2000-02-29",
        "gender": "x",
        "trackable_object": number,
        "team_id": 100,
        "start_time": "00:00:00",
        "end_time": None,
        "player_role": {"name": "Left Back"},
        "goal": 0,
        "yellow_card": 0,
        "red_card": 0,
        "injured": False,
        "own_goal": 0,
        **fields,
    }


def document(match_id, *roster, **fields):
    """Build a ``match_metadata`` row."""
    return {
        "delivery_id": match_id,
        "id": match_id,
        "home_team": team(100),
        "away_team": team(200),
        "home_team_score": 1,
        "away_team_score": 0,
        "date_time": "2025-09-01T20:00:00+02:00",
        "stadium": {"name": "Park"},
        "competition_edition": {"name": "League"},
        "competition_round": {"name": "Day 1"},
        "home_team_coach": {"first_name": "Kim", "last_name": "Home"},
        "away_team_coach": {"first_name": "Sam", "last_name": "Away"},
        "players": list(roster),
        **fields,
    }


def to_metadata_body(row):
    """Serialize a match document as the JSON body of a metadata file."""
    return json.dumps(
        {key: row[key] for key in schemas.MATCH_DOCUMENT_SCHEMA.names}, indent=1
    )


def position(trackable_object, timestamp, x, y, **fields):
    """Build a ``spatial_fact`` row."""
    position_fields = {"timestamp": timestamp, **sample(trackable_object, x, y)}
    return {"id": new_id(), "match_id": 1, "period": 1, **position_fields, **fields}


def possession_row(trackable_object, timestamp, team_id=100, match_id=1):
    """Build a ``possession_fact`` row."""
    return {
        "id": new_id(),
        "match_id": match_id,
        "team_id": team_id,
        "trackable_object": trackable_object,
        "timestamp": timestamp,
    }


def direction(team_id, attacks_right, period=1, match_id=1):
    """Build an ``attack_directions`` row."""
    return dict(
        match_id=match_id, period=period, team_id=team_id, attacks_right=attacks_right
    )


def performance_row(player_id, **fields):
    """Build a ``player_performance_fact`` row."""
    appearance_fields = {
        "player_id": player_id,
        "player_role": "Left Back",
        "seconds_played": 5400,
    }
    return {
        **player(player_id),
        "id": new_id(),
        "match_id": 1,
        **appearance_fields,
        **fields,
    }


def stored_player(number, **fields):
    """Build a ``player_dim`` row."""
    return {**player(number), "birthday": None, **fields}


def result(match_id, home_team, away_team, home_goals=0, away_goals=0, day=0, **fields):
    """Build a ``match_dim`` row."""
    return {
        "id": match_id,
        "stadium": "Park",
        "competition": "League",
        "round": "Day 1",
        "date_played": datetime(2024, 1, 1, 15) + timedelta(days=day),
        "home_team": home_team,
        "away_team": away_team,
        "home_team_coach": "Kim Home",
        "away_team_coach": "Sam Away",
        "home_team_score": home_goals,
        "away_team_score": away_goals,
        **fields,
    }


def arrow_table(spec, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def table(spark, spec, rows):
    """Create a DataFrame from dictionaries using the schema of ``spec``."""
    return spark.createDataFrame(arrow_table(spec, rows), spec.schema)


def write_part(data_dir, spec, rows):
    """Append one part file to the table at ``<data_dir>/<name>.parquet``."""
    table_dir = Path(data_dir) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(spec, rows), table_dir / f"part-{next(_id_counter):06d}.parquet"
    )


def write_tables(data_dir, **rows):
    """Write all input tables (empty unless rows are provided) and return the directory path."""
    for spec in (*FEEDS, *schemas.STAR_SCHEMA):
        write_part(data_dir, spec, rows.pop(spec.name, []))
    assert not rows
    return str(data_dir)


def write_match_files(data_dir, documents, frames):
    """Write per-match metadata and tracking files and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for row in documents:
        (data_dir / f"{row['id']}_metadata.json").write_text(to_metadata_body(row))
    for row in frames:
        with (data_dir / f"{row['match_id']}_tracking.txt").open("a") as file:
            print(to_tracking_line(row), file=file)
    return str(data_dir)
