"""DuckDB SQL equivalents of the warehouse data quality checks."""

from trackspark.plans.inputs_sql import (
    DELIVERED_POSITIONS,
    FRAMES,
    DEDUPLICATED_PERFORMANCES,
    HAS_COORDINATES,
    ON_PITCH,
)
from trackspark.plans.movement_sql import DISTANCE_AND_SPEED

_MATCH_IDS = "SELECT id FROM match_dim"
_TEAM_IDS = "SELECT id FROM team_dim"
_OBJECT_IDS = "SELECT trackable_object FROM player_dim UNION SELECT 55"

CHECK_WAREHOUSE_REFERENCES = "\nUNION ALL ".join(
    f"""SELECT '{fact_table}' AS fact_table, '{column}' AS fact_column, {column} AS missing_id,
        count(*) AS row_count, count(DISTINCT match_id) AS matches
    FROM {fact_table} WHERE {column} NOT IN ({valid_ids_sql}) GROUP BY ALL"""
    for fact_table, column, valid_ids_sql in [
        ("player_performance_fact", "match_id", _MATCH_IDS),
        ("player_performance_fact", "team_id", _TEAM_IDS),
        ("player_performance_fact", "player_id", "SELECT id FROM player_dim"),
        ("spatial_fact", "match_id", _MATCH_IDS),
        ("spatial_fact", "trackable_object", _OBJECT_IDS),
        ("possession_fact", "match_id", _MATCH_IDS),
        ("possession_fact", "team_id", _TEAM_IDS),
        ("possession_fact", "trackable_object", _OBJECT_IDS),
    ]
)

CHECK_SCORES_AGAINST_GOALS = f"""
WITH {DEDUPLICATED_PERFORMANCES},
sided AS (
    SELECT m.id AS match_id, home_team_score, away_team_score, goal, own_goal,
        CASE WHEN t.name = home_team THEN 'home' WHEN t.name = away_team THEN 'away' END AS side
    FROM match_dim m LEFT JOIN kept ON kept.match_id = m.id
    LEFT JOIN team_dim t ON t.id = kept.team_id)
SELECT match_id, home_team_score, away_team_score,
    sum(CASE side WHEN 'home' THEN goal WHEN 'away' THEN own_goal ELSE 0 END)::BIGINT AS home_goals,
    sum(CASE side WHEN 'away' THEN goal WHEN 'home' THEN own_goal ELSE 0 END)::BIGINT AS away_goals,
    count(goal) FILTER (side IS NULL) AS unassigned_players,
    home_goals = home_team_score AND away_goals = away_team_score AS agrees
FROM sided GROUP BY 1, 2, 3
"""

CHECK_PERIOD_CLOCK_OVERLAP = """
WITH moments AS (SELECT DISTINCT match_id, period, timestamp FROM spatial_fact),
judged AS (
    SELECT *,
        EXISTS (FROM moments o WHERE o.match_id = m.match_id AND o.timestamp = m.timestamp
            AND o.period <> m.period) AS is_shared,
        (SELECT count(*) FROM possession_fact p
            WHERE p.match_id = m.match_id AND p.timestamp = m.timestamp) AS held
    FROM moments m)
SELECT match_id, period, min(timestamp) AS first_clock, max(timestamp) AS last_clock,
    count(*) AS instants, count(*) FILTER (is_shared) AS shared_instants,
    sum(if(is_shared, held, 0))::BIGINT AS ambiguous_possession_rows
FROM judged GROUP BY ALL
"""

CHECK_POSITION_QUALITY = f"""
SELECT match_id, count(*) AS row_count, count(*) FILTER (NOT ({HAS_COORDINATES})) AS unlocated,
    count(*) FILTER ({HAS_COORDINATES} AND NOT ({ON_PITCH})) AS off_pitch,
    count(*) FILTER (timestamp < 0 OR timestamp >= 9300) AS runaway_clocks,
    coalesce(min(match_jumps), 0)::BIGINT AS jumps,
    count(x + y) - count(DISTINCT (period, timestamp, trackable_object)) FILTER ({HAS_COORDINATES})
        AS surplus
FROM spatial_fact
LEFT JOIN (SELECT match_id, sum(jumps) AS match_jumps FROM ({DISTANCE_AND_SPEED}) GROUP BY ALL)
    USING (match_id)
GROUP BY match_id
"""

CHECK_RESENT_POSITIONS = f"""
WITH {FRAMES}, {DELIVERED_POSITIONS},
held AS (SELECT match_id, timestamp, trackable_object, period, x, y, z FROM spatial_fact),
sent AS (SELECT match_id, timestamp, trackable_object, period, x, y, z FROM complete)
SELECT match_id, count(*) FILTER (fate = 'kept') AS kept, count(*) FILTER (fate = 'added') AS added,
    count(*) FILTER (fate = 'removed') AS removed
FROM (SELECT match_id, 'kept' AS fate FROM (FROM held INTERSECT FROM sent)
    UNION ALL SELECT match_id, 'added' FROM (FROM sent EXCEPT FROM held)
    UNION ALL SELECT match_id, 'removed' FROM (FROM held EXCEPT FROM sent))
WHERE match_id IN (SELECT match_id FROM held INTERSECT SELECT match_id FROM sent) GROUP BY ALL
"""

CHECK_IDENTITY_SWAPS = f"""
WITH points AS (
    FROM (FROM spatial_fact UNION ALL BY NAME FROM raw_positions)
    WHERE {HAS_COORDINATES} AND trackable_object <> 55
    QUALIFY row_number() OVER (
        PARTITION BY match_id, period, timestamp, trackable_object ORDER BY x, y) = 1),
linked AS (
    SELECT *, lag({{t: timestamp, x: x, y: y}}) OVER track AS p,
        lag({{t: timestamp, x: x, y: y}}, 2) OVER track AS q
    FROM points
    WINDOW track AS (PARTITION BY match_id, period, trackable_object ORDER BY timestamp)),
cases AS (
    SELECT *, p.x + (p.x - q.x) / (p.t - q.t) * (timestamp - p.t) AS ex,
        p.y + (p.y - q.y) / (p.t - q.t) * (timestamp - p.t) AS ey
    FROM linked WHERE timestamp - p.t <= 2 AND p.t - q.t <= 2),
pairs AS (
    SELECT match_id, period, timestamp, a.trackable_object AS object_a,
        b.trackable_object AS object_b,
        sqrt((a.x - a.ex) ** 2 + (a.y - a.ey) ** 2) + sqrt((b.x - b.ex) ** 2 + (b.y - b.ey) ** 2)
            AS own_error,
        sqrt((a.x - b.ex) ** 2 + (a.y - b.ey) ** 2) + sqrt((b.x - a.ex) ** 2 + (b.y - a.ey) ** 2)
            AS swapped_error
    FROM cases a JOIN cases b USING (match_id, period, timestamp)
    WHERE object_a < object_b AND (a.p.x - b.p.x) ** 2 + (a.p.y - b.p.y) ** 2 <= 25)
SELECT * EXCLUDE swapped_error, own_error - swapped_error AS gain
FROM pairs WHERE own_error > 1.5 * swapped_error + 0.5
"""
