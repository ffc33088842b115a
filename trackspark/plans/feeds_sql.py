"""DuckDB SQL equivalents of the source feed views and data quality checks."""

from trackspark.plans.inputs_sql import (
    DOCUMENTS,
    FRAMES,
    ROSTER,
    day,
    kick_off,
    unnest_players_sql,
    seconds,
)
from trackspark.plans.loads_sql import BUILT_TABLES, VALIDATED_LINES
from trackspark.schemas import MATCH_DOCUMENT_SCHEMA, STAR_SCHEMA

FLATTEN_FRAMES = f"""
WITH {FRAMES}
SELECT match_id, frame, period, timestamp AS seconds, (i - 1)::INT AS sample_index,
    data[i].trackable_object AS trackable_object, data[i].x AS x, data[i].y AS y, data[i].z AS z,
    possession."group" AS possession_group, possession.trackable_object AS possession_object
FROM (SELECT *, unnest(if(len(data) > 0, range(1, len(data) + 1), [NULL])) AS i FROM frames)
"""

POSSESSION_SIDE_TO_TEAM = f"""
WITH {DOCUMENTS}
SELECT match_id, frame, possession.trackable_object AS possession_object,
    possession."group" AS possession_group,
    CASE possession_group WHEN 'home team' THEN home_team.id::TEXT
        WHEN 'away team' THEN away_team.id::TEXT ELSE possession_group END AS team
FROM tracking_frames LEFT JOIN documents ON id = match_id
"""

FRAMES_PER_MATCH_MINUTE = f"""
SELECT match_id,
    CASE WHEN {seconds("timestamp")} IS NOT NULL THEN round_even(
        (timestamp[1:2]::INT * 60 + timestamp[4:5]::INT) + timestamp[7:]::DOUBLE / 60, 0)::INT
    END AS match_minute,
    count(*) AS frames, count(*) FILTER (coalesce(len(data), 0) = 0) AS empty_frames,
    coalesce(sum(len(data)), 0)::BIGINT AS samples
FROM tracking_frames GROUP BY ALL
"""

LAST_FRAME_PER_MATCH = f"""
WITH {FRAMES},
last AS (
    SELECT * FROM frames WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id
        ORDER BY timestamp DESC, received_at, frame NULLS LAST, period NULLS LAST) = 1)
SELECT match_id, timestamp AS match_seconds, frame, period, unclocked_frames
FROM (SELECT match_id, count(*) - count(timestamp) AS unclocked_frames FROM frames GROUP BY ALL)
LEFT JOIN last USING (match_id)
"""

CHECK_TRACKING_FILES = f"WITH {VALIDATED_LINES} SELECT * FROM files"

CHECK_FRAME_SEQUENCE = """
WITH numbers AS (
    SELECT match_id, frame, count(*) AS copies, min(received_at) AS arrived,
        count(DISTINCT (timestamp, period, data, possession)) AS versions
    FROM tracking_frames WHERE frame IS NOT NULL GROUP BY ALL),
linked AS (
    SELECT *, lag(frame) OVER downwards - frame - 1 AS missing,
        arrived > min(arrived) OVER downwards AS is_late
    FROM numbers WINDOW downwards AS (PARTITION BY match_id ORDER BY frame DESC))
SELECT match_id, row_count, unnumbered, count(frame) AS frames,
    count(*) FILTER (missing > 0) AS gaps, coalesce(max(missing), 0) AS longest_gap,
    count(*) FILTER (copies > 1) AS repeated, count(*) FILTER (versions > 1) AS corrected,
    count(*) FILTER (is_late) AS late
FROM (SELECT match_id, count(*) AS row_count, count(*) - count(frame) AS unnumbered
    FROM tracking_frames GROUP BY ALL)
LEFT JOIN linked USING (match_id) GROUP BY ALL
"""

CHECK_SAMPLES_OUTSIDE_PLAYING_TIME = f"""
WITH {DOCUMENTS}, {ROSTER}, {FRAMES},
seen AS (
    SELECT DISTINCT match_id, s.trackable_object, timestamp
    FROM (SELECT match_id, timestamp, unnest(data) AS s FROM frames)
    WHERE s.trackable_object <> 55 AND timestamp IS NOT NULL
        AND match_id IN (SELECT id FROM documents)),
judged AS (
    SELECT match_id, trackable_object, timestamp, count(player_index) > 0 AS on_roster,
        count(*) FILTER ({seconds("start_time")} <= timestamp
            AND coalesce({seconds("end_time")} >= timestamp, true)) = 0 AS outside
    FROM seen LEFT JOIN roster USING (match_id, trackable_object) GROUP BY ALL)
SELECT match_id, trackable_object, on_roster, count(*) AS sightings,
    count(*) FILTER (outside) AS uncovered, min(timestamp) FILTER (outside) AS first_uncovered,
    max(timestamp) FILTER (outside) AS last_uncovered
FROM judged GROUP BY ALL HAVING uncovered > 0
"""


def _rule_violation_queries(rule: str, condition: str, fields: str) -> list[str]:
    return [f"""SELECT delivery_id, player_index, '{field}' AS field, '{rule}' AS rule
        FROM {"listed" if field.startswith("players.") else "whole"}
        WHERE {condition.replace("@", field)}""" for field in fields.split()]


_NAME_FIELDS = """stadium.name competition_edition.name competition_round.name home_team.name
    home_team.short_name away_team.name away_team.short_name home_team_coach.first_name
    home_team_coach.last_name away_team_coach.first_name away_team_coach.last_name
    players.first_name players.last_name players.gender players.player_role.name"""
_VALUE_FIELDS = """id date_time home_team_score away_team_score home_team.id away_team.id players.id
    players.trackable_object players.team_id players.goal players.yellow_card players.red_card
    players.injured players.own_goal"""

CHECK_METADATA_RULES = f"""
WITH whole AS (SELECT *, -1 AS player_index FROM match_metadata),
listed AS (SELECT *, p AS players FROM ({unnest_players_sql("match_metadata")}))
""" + "\nUNION ALL ".join(
    _rule_violation_queries("missing", "@ IS NULL", f"{_NAME_FIELDS} {_VALUE_FIELDS}")
    + _rule_violation_queries(
        "too_long", "length(@) > 255", f"{_NAME_FIELDS} players.short_name"
    )
    + _rule_violation_queries(
        "too_long", "length(@) > 10", "home_team.acronym away_team.acronym"
    )
    + _rule_violation_queries(
        "malformed", f"@ IS NOT NULL AND {kick_off('@')} IS NULL", "date_time"
    )
    + _rule_violation_queries(
        "malformed", f"@ IS NOT NULL AND {day('@')} IS NULL", "players.birthday"
    )
    + _rule_violation_queries(
        "malformed", f"@ IS NOT NULL AND {seconds('@')} IS NULL", "players.start_time"
    )
    + _rule_violation_queries(
        "malformed", f"@ IS NOT NULL AND {seconds('@')} IS NULL", "players.end_time"
    )
)

CHECK_DIMENSION_KEYS = f"""
WITH mentioned AS (
    SELECT 'team_dim' AS table_name, t.id, to_json(t) AS version,
        t.id IN (SELECT id FROM team_dim) AS already_stored
    FROM (SELECT unnest([home_team, away_team]) AS t FROM match_metadata)
    UNION ALL
    SELECT 'player_dim', p.id, json_array(
        p.first_name, p.last_name, p.short_name, p.birthday, p.gender, p.trackable_object),
        p.id IN (SELECT id FROM player_dim)
    FROM ({unnest_players_sql("match_metadata")})
    UNION ALL
    SELECT 'match_dim', id, json_array(date_time, home_team_score, away_team_score),
        id IN (SELECT id FROM match_dim)
    FROM match_metadata)
SELECT table_name, id, count(*) AS mentions, already_stored, count(DISTINCT version) AS versions
FROM mentioned WHERE id IS NOT NULL GROUP BY ALL HAVING mentions > 1 OR already_stored
"""


def _constraint_violation_queries() -> list[str]:
    queries = []
    for spec in STAR_SCHEMA:
        cte_name = f"built_{spec.name}"
        rules = [
            *((column, "missing", f"{column} IS NULL") for column in spec.required),
            *(
                (column, "too_long", f"length({column}) > {limit}")
                for column, limit in spec.text_limits.items()
            ),
            (
                "id",
                "repeated",
                f"id IN (SELECT id FROM {cte_name} GROUP BY id HAVING count(*) > 1)",
            ),
        ]
        queries += [
            f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
            count(*) AS violations FROM {cte_name} WHERE {condition}"""
            for column, rule, condition in rules
        ]
    return queries


CHECK_TABLE_CONSTRAINTS = (
    f"WITH {DOCUMENTS}, {FRAMES}, {BUILT_TABLES}\n"
    + "\nUNION ALL ".join(_constraint_violation_queries())
)

CHECK_DOCUMENT_CORRECTIONS = "\nUNION ALL ".join(
    f"""SELECT id AS match_id, '{field}' AS field, sum(copies)::BIGINT AS deliveries,
        count(*) AS versions
    FROM (SELECT id, {field}, count(*) AS copies FROM match_metadata GROUP BY ALL)
    WHERE id IS NOT NULL GROUP BY id HAVING versions > 1"""
    for field in MATCH_DOCUMENT_SCHEMA.names
    if field != "id"
)
