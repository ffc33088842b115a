"""DuckDB SQL equivalents of the file readers, table builders and load jobs."""

import json

from trackspark.plans.inputs_sql import (
    DELIVERED_POSITIONS,
    DOCUMENTS,
    FRAMES,
    HAS_COORDINATES,
    DEDUPLICATE_BY_ID,
    ROSTER,
    day,
    intensity_report_sql,
    kick_off,
    latest,
    seconds,
    spread_report_sql,
)
from trackspark.schemas import STAR_SCHEMA, TableSpec

_FRAME_SCHEMA = {
    "data": [
        {"trackable_object": "BIGINT", "x": "DOUBLE", "y": "DOUBLE", "z": "DOUBLE"}
    ],
    "possession": {"group": "TEXT", "trackable_object": "BIGINT"},
    "frame": "BIGINT",
    "timestamp": "TEXT",
    "period": "INT",
}
_NAMED_ENTITY_SCHEMA = {"name": "TEXT"}
_PERSON_SCHEMA = {"first_name": "TEXT", "last_name": "TEXT"}
_TEAM_SCHEMA = {"id": "BIGINT", "name": "TEXT", "short_name": "TEXT", "acronym": "TEXT"}
_PLAYER_SCHEMA = {
    **_PERSON_SCHEMA,
    **dict.fromkeys(["id", "trackable_object", "team_id"], "BIGINT"),
    **dict.fromkeys(
        ["short_name", "birthday", "gender", "start_time", "end_time"], "TEXT"
    ),
    **dict.fromkeys(["goal", "yellow_card", "red_card", "own_goal"], "INT"),
    "player_role": _NAMED_ENTITY_SCHEMA,
    "injured": "BOOLEAN",
}
_DOCUMENT_SCHEMA = {
    "id": "BIGINT",
    "date_time": "TEXT",
    **dict.fromkeys(["home_team", "away_team"], _TEAM_SCHEMA),
    **dict.fromkeys(["home_team_score", "away_team_score"], "INT"),
    **dict.fromkeys(["home_team_coach", "away_team_coach"], _PERSON_SCHEMA),
    **dict.fromkeys(
        ["stadium", "competition_edition", "competition_round"], _NAMED_ENTITY_SCHEMA
    ),
    "players": [_PLAYER_SCHEMA],
}
_JSON_TYPE_CHECKS = {
    "BIGINT": "json_type(v) LIKE '%BIGINT' AND try(v::BIGINT) IS NOT NULL",
    "INT": "json_type(v) LIKE '%BIGINT' AND try(v::INT) IS NOT NULL",
    "DOUBLE": "json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    "TEXT": "json_type(v) = 'VARCHAR'",
    "BOOLEAN": "json_type(v) = 'BOOLEAN'",
}


def _schema_check_sql(schema, path: str = "$") -> str:
    """Return a predicate that recursively checks JSON column ``j`` at ``path`` against ``schema``."""
    if isinstance(schema, dict):
        type_check = "json_type(v) = 'OBJECT'"
        nested_checks = [
            _schema_check_sql(field_schema, f"{path}.{key}")
            for key, field_schema in schema.items()
        ]
    elif isinstance(schema, list):
        type_check = "json_type(v) = 'ARRAY'"
        nested_checks = [_schema_check_sql(schema[0], f"{path}[*]")]
    else:
        type_check = _JSON_TYPE_CHECKS[schema]
        nested_checks = []
    values = (
        f"json_extract(j, '{path}')" if "*" in path else f"[json_extract(j, '{path}')]"
    )
    invalid_values = (
        f"[v FOR v IN {values} IF json_type(v) <> 'NULL' AND NOT ({type_check})]"
    )
    return "\n AND ".join([f"len({invalid_values}) = 0", *nested_checks])


VALIDATED_LINES = rf"""lines AS (
    SELECT *, try(regexp_extract(file_name, '^(\d{{1,18}})_tracking\.txt$', 1)::BIGINT) AS match_id,
        CASE WHEN j IS NULL THEN 'undecodable'
            WHEN NOT list_has_all(json_keys(j), {list(_FRAME_SCHEMA)}) THEN 'missing_key'
            WHEN NOT ({_schema_check_sql(_FRAME_SCHEMA)}) THEN 'wrong_type'
            WHEN (j->>'timestamp') IS NOT NULL AND {seconds("(j->>'timestamp')")} IS NULL
                THEN 'bad_clock'
            ELSE 'frame' END AS kind
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM tracking_lines)),
files AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER (kind = 'undecodable') AS undecodable,
        count(*) FILTER (kind = 'missing_key') AS missing_key,
        count(*) FILTER (kind = 'wrong_type') AS wrong_type,
        count(*) FILTER (kind = 'bad_clock') AS bad_clock,
        count(*) FILTER (kind = 'frame') AS frames,
        frames > 0 AND missing_key + wrong_type + bad_clock = 0 AS loadable
    FROM lines GROUP BY file_name),
file_frames AS (
    SELECT file_name, line_no, match_id, f.* REPLACE ({seconds("f.timestamp")} AS timestamp)
    FROM (SELECT *, from_json(j, '{json.dumps(_FRAME_SCHEMA)}') AS f FROM lines)
    WHERE kind = 'frame' AND match_id IS NOT NULL)"""

_PARSED_DOCUMENTS = f"""readable AS (
    SELECT delivery_id, unnest(from_json(j, '{json.dumps(_DOCUMENT_SCHEMA)}'))
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM metadata_files)
    WHERE {_schema_check_sql(_DOCUMENT_SCHEMA)})"""

FILE_POSITIONS = (
    f"{VALIDATED_LINES}, frames AS (FROM file_frames), {DELIVERED_POSITIONS}"
)

READ_TRACKING_FILES = f"""
WITH {VALIDATED_LINES}
SELECT file_name, line_no, match_id, frame, period, timestamp AS seconds,
    coalesce(len(data), 0)::INT AS samples,
    coalesce(len([s FOR s IN data IF s.trackable_object + s.x + s.y IS NOT NULL]), 0)::INT
        AS located_samples,
    possession."group" AS possession_group, possession.trackable_object AS possession_object
FROM file_frames
"""

READ_METADATA_FILES = f"""
WITH {_PARSED_DOCUMENTS}
SELECT id AS match_id, delivery_id, d.home_team.id AS home_team_id, d.away_team.id AS away_team_id,
    d.home_team.name AS home_team, d.away_team.name AS away_team, d.stadium.name AS stadium,
    home_team_score, away_team_score, date_time, coalesce(len(players), 0)::INT AS roster_size
FROM ({latest("readable")}) d
"""


def _coach_name_sql(side: str) -> str:
    name_columns = f"d.{side}_team_coach.first_name, d.{side}_team_coach.last_name"
    return f"if(coalesce({name_columns}) IS NULL, NULL, concat_ws(' ', {name_columns})) AS {side}_team_coach"


MATCH_COLUMNS = f"""id, d.stadium.name AS stadium, competition_edition.name AS competition,
    competition_round.name AS round, {kick_off("date_time")} AS date_played,
    d.home_team.name AS home_team, d.away_team.name AS away_team, {_coach_name_sql("home")},
    {_coach_name_sql("away")}, home_team_score, away_team_score"""
_PLAYER_COLUMNS = f"""id, first_name, last_name, short_name, {day("birthday")} AS birthday, gender,
    trackable_object"""

BUILT_TABLES = f"""{ROSTER}, {DELIVERED_POSITIONS},
built_team_dim AS (
    SELECT t.* FROM (SELECT delivery_id, 0 AS side, home_team AS t FROM documents
        UNION ALL SELECT delivery_id, 1, away_team FROM documents)
    WHERE t.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY delivery_id DESC, side) = 1),
built_player_dim AS (
    SELECT {_PLAYER_COLUMNS} FROM roster WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC, player_index) = 1),
built_match_dim AS (SELECT {MATCH_COLUMNS} FROM documents d),
timed AS (
    SELECT *, {seconds("start_time")} AS came_on, {seconds("end_time")} AS went_off,
        CASE WHEN start_time IS NOT NULL AND came_on IS NULL THEN NULL
            WHEN end_time IS NOT NULL AND went_off IS NULL THEN NULL
            WHEN start_time IS NULL THEN 0.0
            WHEN end_time IS NULL THEN match_length - came_on
            ELSE went_off - came_on END AS played
    FROM roster LEFT JOIN (SELECT match_id, max(timestamp) AS match_length FROM frames GROUP BY ALL)
        USING (match_id)),
built_player_performance_fact AS (
    SELECT sha256(replace(match_id::TEXT || t.id || team_id || played || t.player_role.name || goal
            || yellow_card || red_card || ['False', 'True'][injured::INT + 1] || own_goal, ' ', ''))
            AS id,
        match_id, t.id AS player_id, team_id, t.player_role.name AS player_role,
        round(played)::BIGINT AS seconds_played, goal, yellow_card, red_card, injured, own_goal
    FROM timed t),
built_spatial_fact AS (FROM delivered),
built_possession_fact AS (
    SELECT DISTINCT sha256(r.trackable_object || '.0' || coalesce(timestamp::TEXT, 'nan')
            || r.match_id || '.0' || team_id || '.0') AS id,
        r.match_id, team_id, r.trackable_object, timestamp
    FROM frames f JOIN roster r
        ON f.match_id = r.match_id AND f.possession.trackable_object = r.trackable_object
    WHERE team_id IS NOT NULL)"""

_BUILD_CTES = f"WITH {DOCUMENTS}, {FRAMES}, {BUILT_TABLES}"
BUILD_TEAM_DIM = f"{_BUILD_CTES} SELECT * FROM built_team_dim"
BUILD_PLAYER_DIM = f"{_BUILD_CTES} SELECT * FROM built_player_dim"
BUILD_MATCH_DIM = f"{_BUILD_CTES} SELECT * FROM built_match_dim"
BUILD_PLAYING_TIMES = f"""{_BUILD_CTES}
SELECT match_id, player_index, id AS player_id, team_id, trackable_object,
    t.player_role.name AS player_role, came_on AS start_seconds, went_off AS end_seconds,
    played AS seconds_played
FROM timed t
"""
BUILD_PERFORMANCE_FACT = f"{_BUILD_CTES} SELECT * FROM built_player_performance_fact"
BUILD_SPATIAL_FACT = f"{_BUILD_CTES} SELECT * FROM built_spatial_fact"
BUILD_POSSESSION_FACT = f"{_BUILD_CTES} SELECT * FROM built_possession_fact"


def _post_load_table_sql(spec: TableSpec) -> str:
    """Return a CTE of the loaded table: existing rows plus new load units with no invalid rows."""
    violation_conditions = [f"{column} IS NULL" for column in spec.required]
    violation_conditions += [
        f"length({column}) > {limit}" for column, limit in spec.text_limits.items()
    ]
    violation_conditions += [
        f"id IN (SELECT id FROM {spec.name})",
        "count(*) OVER (PARTITION BY id) > 1",
    ]
    return f"""final_{spec.name} AS (
    FROM {spec.name} UNION ALL BY NAME
    FROM built_{spec.name} WHERE {spec.unit[0]} NOT IN (
        SELECT {spec.unit[0]} FROM built_{spec.name} QUALIFY {" OR ".join(violation_conditions)}))"""


_LOAD_CTES = f"""WITH {VALIDATED_LINES}, {_PARSED_DOCUMENTS},
documents AS (
    FROM ({latest("readable")})
    WHERE id || '_tracking.txt' IN (SELECT file_name FROM files WHERE loadable)),
frames AS (FROM file_frames WHERE file_name IN (SELECT id || '_tracking.txt' FROM documents)),
{BUILT_TABLES},
{", ".join(_post_load_table_sql(spec) for spec in STAR_SCHEMA)}
"""

MATCH_FILES_LOAD = _LOAD_CTES + "\nUNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, offered, rows_after - rows_before AS appended,
        offered - appended AS refused, rows_after
    FROM (SELECT (SELECT count(*) FROM built_{spec.name}) AS offered,
        (SELECT count(*) FROM {spec.name}) AS rows_before,
        (SELECT count(*) FROM final_{spec.name}) AS rows_after)"""
    for spec in STAR_SCHEMA
)

MATCH_FILES_LOAD_RESUME = f"""{_LOAD_CTES}
SELECT match_id, bool_or(part = 'match') AS in_match_dim,
    count(*) FILTER (part = 'performance') AS performance_rows,
    count(*) FILTER (part = 'spatial') AS spatial_rows,
    count(*) FILTER (part = 'possession') AS possession_rows
FROM (SELECT id AS match_id, 'match' AS part FROM final_match_dim
    UNION ALL SELECT match_id, 'performance' FROM final_player_performance_fact
    UNION ALL SELECT match_id, 'spatial' FROM final_spatial_fact
    UNION ALL SELECT match_id, 'possession' FROM final_possession_fact)
GROUP BY ALL
"""

TRACKING_FILES_TO_REPORTS = f"""
WITH {FILE_POSITIONS}
SELECT match_id, 'actions' AS report, intense_class AS time_class, actions::DOUBLE AS value
FROM ({intensity_report_sql("complete")})
UNION ALL SELECT match_id, 'spread', spread_class, spread FROM ({spread_report_sql("complete")})
"""

DATABASE_ROUND_TRIP = f"""
SELECT match_id, count(*) AS row_count, count(DISTINCT trackable_object) AS objects,
    count(*) FILTER ({HAS_COORDINATES}) AS located_rows, count(z) AS height_rows,
    min(timestamp) AS first_clock, max(timestamp) AS last_clock, min(id) AS lowest_id
FROM spatial_fact GROUP BY ALL
"""

APPEND_POSITIONS_OR_REFUSE = f"""
WITH {FRAMES}, {DELIVERED_POSITIONS},
judged AS (
    SELECT *, id IN (SELECT id FROM spatial_fact) OR count(*) OVER (PARTITION BY id) > 1 AS taken
    FROM delivered),
batches AS (
    SELECT match_id, count(*) AS offered,
        count(*) FILTER (timestamp IS NULL OR period IS NULL) AS incomplete,
        count(*) FILTER (taken) AS conflicting, incomplete + conflicting = 0 AS accepted
    FROM judged GROUP BY match_id)
SELECT *, if(accepted, offered, 0)
    + (SELECT count(*) FROM spatial_fact s WHERE s.match_id = batches.match_id) AS rows_after
FROM batches
"""

APPEND_NEW_POSITIONS = f"""
WITH {FRAMES}, {DELIVERED_POSITIONS}
SELECT match_id, count(*) FILTER (fate = 'stored') AS rows_before,
    count(*) FILTER (fate = 'quarantined') AS quarantined,
    count(*) FILTER (fate = 'skipped') AS skipped,
    count(DISTINCT id) FILTER (fate = 'new') AS appended, rows_before + appended AS rows_after
FROM (SELECT match_id, id, 'stored' AS fate FROM spatial_fact
    UNION ALL
    SELECT match_id, id, CASE WHEN timestamp IS NULL OR period IS NULL THEN 'quarantined'
        WHEN id IN (SELECT id FROM spatial_fact) THEN 'skipped' ELSE 'new' END
    FROM delivered)
GROUP BY match_id
"""

REPLACE_MATCH_POSITIONS = f"""
WITH {FRAMES}, {DELIVERED_POSITIONS},
untouched AS (FROM spatial_fact WHERE match_id NOT IN (SELECT match_id FROM complete)),
winners AS (FROM complete WHERE id NOT IN (SELECT id FROM untouched) {DEDUPLICATE_BY_ID})
SELECT *, true AS reloaded FROM ({intensity_report_sql("winners")})
UNION ALL SELECT *, false FROM ({intensity_report_sql("untouched")})
"""

UPSERT_PLAYER_DIM = f"""
WITH {DOCUMENTS}, {ROSTER},
incoming AS (
    SELECT {_PLAYER_COLUMNS} FROM roster
    WHERE id IS NOT NULL AND trackable_object IS NOT NULL AND length(first_name) <= 255
        AND length(last_name) <= 255 AND length(gender) <= 255
        AND coalesce(length(short_name), 0) <= 255
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC, player_index) = 1)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM player_dim) THEN 'inserted'
    WHEN id IN (SELECT id FROM (FROM incoming EXCEPT FROM player_dim)) THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM incoming
UNION ALL SELECT *, 'unchanged' FROM player_dim WHERE id NOT IN (SELECT id FROM incoming)
"""

EXPORT_TRACKING_FILES = f"""
WITH instants AS (
    SELECT match_id, period, timestamp, floor(timestamp * 100 + 0.5)::BIGINT AS h,
        count(*)::INT AS samples, (count(*) FILTER ({HAS_COORDINATES}))::INT AS located_samples
    FROM spatial_fact WHERE timestamp BETWEEN 0 AND 359999 GROUP BY ALL),
holders AS (
    FROM possession_fact QUALIFY 1 = row_number() OVER (
        PARTITION BY match_id, timestamp ORDER BY trackable_object, team_id))
SELECT match_id || '_tracking.txt' AS file_name,
    row_number() OVER (PARTITION BY match_id ORDER BY period, timestamp) - 1 AS frame, period,
    printf('%02d:%02d:%02d.%02d', h // 360000, h // 6000 % 60, h // 100 % 60, h % 100) AS clock,
    samples, located_samples,
    CASE name WHEN home_team THEN 'home team' WHEN away_team THEN 'away team' END
        AS possession_group,
    trackable_object AS possession_object
FROM instants LEFT JOIN holders USING (match_id, timestamp)
LEFT JOIN team_dim ON team_dim.id = team_id LEFT JOIN match_dim ON match_dim.id = match_id
"""
