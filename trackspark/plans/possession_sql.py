"""The possession reports in DuckDB SQL."""

from trackspark.plans.inputs_sql import INTENSE_CLASS, OBJECT_TEAMS, ON_PITCH, POINTS

_BALL_HOLDERS_CTE = """holders AS (
    SELECT match_id, timestamp, trackable_object, team_id FROM possession_fact
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id, timestamp ORDER BY trackable_object, team_id) = 1),
chained AS (
    SELECT *, lag(trackable_object) OVER play AS from_object, lag(team_id) OVER play AS from_team,
        lag(timestamp) OVER play AS from_clock, timestamp - from_clock AS pause,
        lead(timestamp) OVER play - timestamp AS next_pause
    FROM holders WINDOW play AS (PARTITION BY match_id ORDER BY timestamp))"""

POSSESSION_TIMELINE = """
SELECT id, match_id, timestamp, trackable_object, team_id, row_number() OVER play AS sequence_no,
    lag(trackable_object) OVER play AS previous_object,
    timestamp - lag(timestamp) OVER play AS seconds_since_previous
FROM possession_fact
WINDOW play AS (PARTITION BY match_id ORDER BY timestamp NULLS LAST, trackable_object, team_id, id)
"""

POSSESSION_SHARE = f"""
SELECT *, held / sum(held) OVER (PARTITION BY match_id, time_class) AS class_share,
    sum(held) OVER (PARTITION BY match_id, team_id) / sum(held) OVER (PARTITION BY match_id)
        AS match_share
FROM (SELECT match_id, {INTENSE_CLASS} AS time_class, team_id, count(*) AS held
    FROM possession_fact GROUP BY ALL)
"""

POSSESSION_SPELLS = f"""
WITH {_BALL_HOLDERS_CTE}
SELECT match_id, spell_no, team_id, min(timestamp) AS start_clock, max(timestamp) AS end_clock,
    count(*) AS instants, count(DISTINCT trackable_object) AS players,
    last(coalesce(next_pause <= 3, false) ORDER BY timestamp) AS ended_by_turnover
FROM (SELECT *, count(*) FILTER (pause IS NULL OR pause > 3 OR from_team <> team_id)
    OVER (PARTITION BY match_id ORDER BY timestamp) AS spell_no FROM chained)
GROUP BY ALL
"""

PASS_NETWORK = f"""
WITH {_BALL_HOLDERS_CTE}
SELECT match_id, from_object, trackable_object AS to_object,
    if(from_team = team_id, 'pass', 'turnover') AS kind, count(*) AS handovers,
    avg(pause) AS mean_seconds
FROM chained WHERE pause <= 3 AND from_object <> trackable_object GROUP BY ALL
"""

BALL_POSITIONS_WITH_LAST_HOLDER = f"""
WITH {_BALL_HOLDERS_CTE}
SELECT id, b.match_id, b.timestamp, h.trackable_object AS holder_object, team_id,
    b.timestamp - h.timestamp AS seconds_since
FROM (FROM spatial_fact WHERE trackable_object = 55) b
ASOF LEFT JOIN holders h ON b.match_id = h.match_id AND b.timestamp >= h.timestamp
"""

PRESSURE_ON_BALL_HOLDER = f"""
WITH {POINTS}, {OBJECT_TEAMS},
others AS (FROM points JOIN object_teams USING (match_id, trackable_object)),
gaps AS (
    SELECT p.id AS possession_id, h.period, p.match_id, p.trackable_object AS holder_object,
        o.trackable_object AS opponent,
        (o.x - h.x) * (o.x - h.x) + (o.y - h.y) * (o.y - h.y) AS gap
    FROM possession_fact p JOIN points h USING (match_id, timestamp, trackable_object)
    LEFT JOIN others o ON o.match_id = h.match_id AND o.period = h.period
        AND o.timestamp = h.timestamp AND o.team_id <> p.team_id
        AND o.trackable_object <> h.trackable_object)
SELECT possession_id, period, match_id, holder_object, count(gap) AS opponents,
    count(*) FILTER (gap <= 25) AS pressing,
    first(opponent ORDER BY gap, opponent) AS nearest_object, sqrt(min(gap)) AS nearest_distance
FROM gaps GROUP BY ALL
"""

PASS_VECTORS = f"""
WITH {_BALL_HOLDERS_CTE}, {POINTS}
SELECT h.match_id, team_id, from_object, h.trackable_object AS to_object,
    if(from_team = team_id, 'pass', 'turnover') AS kind, from_clock, h.timestamp AS to_clock,
    a.period, a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y,
    sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2) AS metres
FROM chained h JOIN points b USING (match_id, timestamp, trackable_object)
JOIN points a ON a.match_id = h.match_id AND a.period = b.period AND a.timestamp = from_clock
    AND a.trackable_object = from_object
WHERE pause <= 3 AND from_object <> h.trackable_object
"""

BALL_RECOVERY_TIMES = f"""
SELECT match_id, team_id, count(*) AS losses, count(seconds) AS recoveries,
    count(*) FILTER (seconds <= 5) AS quick_recoveries, avg(seconds) AS mean_seconds
FROM (SELECT *, CASE WHEN lead(ended_by_turnover) OVER play AND lead(team_id, 2) OVER play = team_id
        THEN lead(start_clock, 2) OVER play - end_clock END AS seconds
    FROM ({POSSESSION_SPELLS}) WINDOW play AS (PARTITION BY match_id ORDER BY spell_no))
WHERE ended_by_turnover GROUP BY ALL
"""

_TEAM_POSITIONS_CTE = f"""{POINTS}, {OBJECT_TEAMS},
team_points AS (FROM points JOIN object_teams USING (match_id, trackable_object)),
directions AS (SELECT DISTINCT * FROM attack_directions WHERE attacks_right IS NOT NULL)"""

DEFENSIVE_LINE_HEIGHT = f"""
WITH {_BALL_HOLDERS_CTE}, {_TEAM_POSITIONS_CTE},
keepers AS (
    SELECT match_id, trackable_object FROM player_performance_fact
    JOIN player_dim ON player_dim.id = player_id WHERE player_role = 'Goalkeeper'),
heights AS (
    SELECT match_id, period, timestamp, team_id,
        list_avg(min(if(attacks_right, 52.5 + x, 52.5 - x), 3)) AS height
    FROM team_points JOIN directions USING (match_id, period, team_id)
    ANTI JOIN keepers USING (match_id, trackable_object)
    WHERE {ON_PITCH} GROUP BY ALL HAVING count(*) >= 3)
SELECT l.match_id, period, l.team_id,
    CASE WHEN h.timestamp IS NULL OR l.timestamp - h.timestamp > 3 THEN 'unknown'
        WHEN h.team_id = l.team_id THEN 'with_ball' ELSE 'without_ball' END AS phase,
    count(*) AS instants, avg(height) AS mean_height, max(height) AS max_height
FROM heights l ASOF LEFT JOIN holders h ON l.match_id = h.match_id AND l.timestamp >= h.timestamp
GROUP BY ALL
"""

OPPONENTS_BYPASSED = f"""
WITH {_BALL_HOLDERS_CTE}, {_TEAM_POSITIONS_CTE},
passes AS (
    FROM chained WHERE pause <= 3 AND from_object <> trackable_object AND from_team = team_id),
located AS (
    SELECT p.match_id, from_clock, g.period, g.x AS from_x, r.x AS to_x,
        if(attacks_right, r.x > g.x, r.x < g.x) AS forward
    FROM passes p
    JOIN team_points g ON (g.match_id, g.timestamp, g.trackable_object)
        = (p.match_id, from_clock, from_object)
    JOIN team_points r ON (r.match_id, r.period, r.timestamp, r.trackable_object)
        = (p.match_id, g.period, p.timestamp, p.trackable_object)
    JOIN directions d ON (d.match_id, d.period, d.team_id) = (p.match_id, g.period, p.team_id)
    QUALIFY row_number() OVER (PARTITION BY p.match_id, from_clock ORDER BY g.period) = 1)
SELECT match_id, team_id, from_object AS trackable_object, count(*) AS passes,
    count(period) AS located_passes, count(*) FILTER (forward) AS forward_passes,
    sum((SELECT count(*) FROM team_points o
        WHERE forward AND o.match_id = p.match_id AND o.period = l.period
            AND o.timestamp = p.from_clock AND o.team_id <> p.team_id
            AND o.x > least(from_x, to_x) AND o.x < greatest(from_x, to_x)))::BIGINT AS bypassed
FROM passes p LEFT JOIN located l USING (match_id, from_clock) GROUP BY 1, 2, 3
"""
