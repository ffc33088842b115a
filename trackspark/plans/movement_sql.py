"""The movement reports in DuckDB SQL."""

from trackspark.plans.inputs_sql import OBJECT_TEAMS, ON_PITCH, POINTS

STEPS = f"""{POINTS},
steps AS (
    SELECT *, lag(timestamp) OVER track AS t0, lag(x) OVER track AS x0, lag(y) OVER track AS y0,
        sqrt((x - x0) * (x - x0) + (y - y0) * (y - y0)) AS metres,
        CASE WHEN timestamp - t0 <= 2 THEN metres / (timestamp - t0) END AS speed
    FROM points
    WINDOW track AS (PARTITION BY match_id, period, trackable_object ORDER BY timestamp))"""

DISTANCE_AND_SPEED = f"""
WITH {STEPS}
SELECT match_id, trackable_object, count(*) AS points, count(*) FILTER (speed > 12) AS jumps,
    sum(if(speed <= 12, metres, 0)) AS distance,
    sum(if(speed <= 12, timestamp - t0, 0)) AS tracked_seconds,
    max(speed) FILTER (speed <= 12) AS top_speed
FROM steps WHERE trackable_object <> 55 GROUP BY ALL
"""

SPEED_BAND_DISTANCES = f"""
WITH {STEPS}
SELECT *, distance / nullif(sum(distance) OVER (PARTITION BY match_id, trackable_object), 0)
    AS distance_share
FROM (SELECT match_id, trackable_object,
        CASE WHEN speed < 2 THEN 'walking' WHEN speed < 4 THEN 'jogging'
            WHEN speed < 5.5 THEN 'running' WHEN speed < 7 THEN 'high_speed'
            ELSE 'sprinting' END AS band,
        sum(metres) AS distance, sum(timestamp - t0) AS seconds
    FROM steps WHERE trackable_object <> 55 AND speed <= 12 GROUP BY ALL)
"""

HIGH_SPEED_RUNS = f"""
WITH {STEPS},
chains AS (
    SELECT *, count(*) FILTER (speed IS NULL OR speed NOT BETWEEN 5.5 AND 12)
        OVER (PARTITION BY match_id, period, trackable_object ORDER BY timestamp) AS chain
    FROM steps WHERE trackable_object <> 55)
SELECT match_id, period, trackable_object,
    row_number() OVER (PARTITION BY match_id, period, trackable_object ORDER BY chain) AS run_no,
    min(t0) AS start_clock, max(timestamp) AS end_clock, sum(metres) AS distance,
    max(speed) AS top_speed
FROM chains WHERE speed BETWEEN 5.5 AND 12 GROUP BY match_id, period, trackable_object, chain
"""

PEAK_RUNNING_DEMANDS = f"""
WITH {STEPS}
SELECT match_id, trackable_object, max(one) AS metres_1min, max(three) AS metres_3min,
    max(five) AS metres_5min
FROM (SELECT *, sum(metres) OVER (run RANGE 59 PRECEDING) AS one,
        sum(metres) OVER (run RANGE 179 PRECEDING) AS three,
        sum(metres) OVER (run RANGE 299 PRECEDING) AS five
    FROM steps WHERE trackable_object <> 55 AND speed <= 12
    WINDOW run AS (PARTITION BY match_id, period, trackable_object ORDER BY floor(timestamp)))
GROUP BY ALL
"""

REPAIR_TRACKING_JUMPS = f"""
WITH {STEPS}
SELECT match_id, period, trackable_object, a.timestamp, a.x, a.y,
    a.x0 + (b.x - a.x0) * (a.timestamp - a.t0) / (b.timestamp - a.t0) AS repaired_x,
    a.y0 + (b.y - a.y0) * (a.timestamp - a.t0) / (b.timestamp - a.t0) AS repaired_y
FROM steps a JOIN steps b USING (match_id, period, trackable_object)
WHERE b.t0 = a.timestamp AND trackable_object <> 55 AND a.speed > 12 AND b.speed > 12
    AND sqrt((b.x - a.x0) ** 2 + (b.y - a.y0) ** 2) / (b.timestamp - a.t0) <= 12
"""

RESAMPLE_TRACKS = f"""
WITH {STEPS}
SELECT match_id, period, trackable_object, timestamp::BIGINT AS clock_second, x, y,
    false AS interpolated
FROM points WHERE timestamp = floor(timestamp)
UNION ALL
SELECT match_id, period, trackable_object, s, x0 + (x - x0) * (s - t0) / (timestamp - t0),
    y0 + (y - y0) * (s - t0) / (timestamp - t0), true
FROM (SELECT *, floor(t0)::BIGINT + unnest([1, 2]) AS s FROM steps WHERE speed IS NOT NULL)
WHERE s < timestamp
"""

OBJECT_HEATMAP = f"""
SELECT *, samples / sum(samples) OVER (PARTITION BY trackable_object) AS share
FROM (SELECT trackable_object, floor(if(period % 2 = 0, -x, x) / 5)::INT AS cell_x,
        floor(if(period % 2 = 0, -y, y) / 5)::INT AS cell_y, count(*) AS samples,
        count(DISTINCT match_id) AS matches
    FROM spatial_fact WHERE {ON_PITCH} GROUP BY ALL)
"""

PITCH_CONTROL = f"""
WITH {POINTS}, {OBJECT_TEAMS},
contested AS (
    FROM points JOIN object_teams USING (match_id, trackable_object)
    QUALIFY count(DISTINCT team_id) OVER (PARTITION BY match_id, period, timestamp) > 1),
winners AS (
    SELECT match_id, period, timestamp, cx, cy,
        min({{'gap': (x - cx) * (x - cx) + (y - cy) * (y - cy), 'team': team_id}}).team AS team_id
    FROM contested, range(-50, 51, 5) xs(cx), range(-32, 33, 4) ys(cy) GROUP BY 1, 2, 3, 4, 5)
SELECT match_id, period, team_id, instants, coalesce(won, 0) AS cells,
    cells / (357 * instants) AS share
FROM (SELECT match_id, period, team_id, count(DISTINCT timestamp) AS instants
    FROM contested GROUP BY ALL)
LEFT JOIN (SELECT match_id, period, team_id, count(*) AS won FROM winners GROUP BY ALL)
    USING (match_id, period, team_id)
"""
