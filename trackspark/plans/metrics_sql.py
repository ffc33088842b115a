"""The intensity and spread reports in DuckDB SQL."""

from trackspark.plans.inputs_sql import (
    DELIVERED_POSITIONS,
    FRAMES,
    INTENSE_CLASS,
    HAS_COORDINATES,
    DEDUPLICATE_BY_ID,
    OBJECT_TEAMS,
    SPREAD_CLASS,
    intensity_report_sql,
    spread_report_sql,
)

_CENTROIDS = f"""centroids AS (
    SELECT match_id, {SPREAD_CLASS} AS spread_class, trackable_object, avg(x) AS cx, avg(y) AS cy
    FROM spatial_fact WHERE trackable_object <> 55
    GROUP BY ALL HAVING cx IS NOT NULL AND cy IS NOT NULL)"""

INTENSITY_REPORT = f"{intensity_report_sql('spatial_fact')} ORDER BY actions DESC"

SPREAD_REPORT = f"{spread_report_sql('spatial_fact')} ORDER BY spread DESC"

MATCH_REPORTS_EXPORT = f"""
SELECT 'actions' AS report, intense_class AS time_class, actions::DOUBLE AS value
FROM ({INTENSITY_REPORT})
UNION SELECT 'spread', spread_class, spread::FLOAT::DOUBLE FROM ({SPREAD_REPORT})
"""

PUBLISH_CURRENT_REPORTS = f"""
WITH {FRAMES}, {DELIVERED_POSITIONS},
loaded AS (
    FROM spatial_fact UNION ALL BY NAME (
        FROM complete WHERE id NOT IN (SELECT id FROM spatial_fact) {DEDUPLICATE_BY_ID})),
lines AS (
    SELECT false AS later, 'actions' AS report, intense_class, actions::DOUBLE AS value
    FROM ({intensity_report_sql("spatial_fact")})
    UNION SELECT false, 'spread', spread_class, spread::FLOAT FROM ({spread_report_sql("spatial_fact")})
    UNION SELECT true, 'actions', intense_class, actions FROM ({intensity_report_sql("loaded")})
    UNION SELECT true, 'spread', spread_class, spread::FLOAT FROM ({spread_report_sql("loaded")}))
SELECT run_no, report, count(value) AS line_count, coalesce(sum(value), 0) AS total_value,
    max(value) AS first_value
FROM (VALUES (1, false), (2, false), (3, true)) runs(run_no, later)
CROSS JOIN (VALUES ('actions'), ('spread')) reports(report)
LEFT JOIN lines USING (later, report) GROUP BY ALL
"""

POSITIONS_WITH_CLASS_CONTEXT = f"""
SELECT id, match_id, trackable_object, intense_class,
    count(x + y) OVER (PARTITION BY match_id, intense_class) AS actions, spread_class,
    CASE WHEN trackable_object <> 55 THEN avg(x) OVER person END AS mean_x,
    CASE WHEN trackable_object <> 55 THEN avg(y) OVER person END AS mean_y
FROM (SELECT *, {INTENSE_CLASS} AS intense_class, {SPREAD_CLASS} AS spread_class FROM spatial_fact)
WINDOW person AS (PARTITION BY match_id, spread_class, trackable_object)
"""

CLASS_CENTROID_LISTS = f"""
WITH {_CENTROIDS}
SELECT match_id, spread_class, count(*)::INT AS object_count,
    list(trackable_object ORDER BY trackable_object) AS objects,
    list(cx ORDER BY trackable_object) AS xs, list(cy ORDER BY trackable_object) AS ys
FROM centroids GROUP BY ALL
"""

TEAM_SPREAD = f"""
WITH {_CENTROIDS}, {OBJECT_TEAMS},
members AS (FROM centroids JOIN object_teams USING (match_id, trackable_object))
SELECT a.match_id, a.spread_class, a.team_id, count(DISTINCT a.trackable_object) AS players,
    sum(sqrt((a.cx - b.cx) ** 2 + (a.cy - b.cy) ** 2)) / 2 AS spread,
    spread / nullif(players * (players - 1) / 2, 0) AS mean_distance
FROM members a JOIN members b ON a.match_id = b.match_id AND a.team_id = b.team_id
    AND a.spread_class IS NOT DISTINCT FROM b.spread_class
GROUP BY 1, 2, 3
"""

PEAK_INTENSITY_CLASSES = f"""
SELECT competition,
    (row_number() OVER (PARTITION BY competition
        ORDER BY actions DESC, match_id, split_part(intense_class, '-', 1)::INT))::INT AS place,
    match_id, home_team, away_team, intense_class, actions
FROM ({INTENSITY_REPORT}) JOIN match_dim ON id = match_id
WHERE intense_class IS NOT NULL QUALIFY place <= 10
"""

SLIDING_INTENSITY = f"""
SELECT match_id, start_minute::INT AS start_minute, count(*) AS actions,
    count(DISTINCT trackable_object) AS objects,
    row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, start_minute) = 1 AS is_peak
FROM spatial_fact JOIN range(151) starts(start_minute)
    ON timestamp >= 60 * start_minute AND timestamp < 60 * start_minute + 300
WHERE {HAS_COORDINATES} GROUP BY match_id, starts.start_minute
"""

INTENSITY_ROLLUP = f"""
WITH counted AS (
    SELECT match_id, trackable_object, competition, {INTENSE_CLASS} AS intense_class
    FROM spatial_fact LEFT JOIN match_dim ON match_dim.id = match_id
    WHERE {HAS_COORDINATES} AND intense_class IS NOT NULL)
SELECT ['competition_class', 'competition', 'class', 'total']
        [grouping(competition, intense_class) + 1] AS grain,
    competition, intense_class, count(*) AS actions, count(DISTINCT match_id) AS matches,
    count(DISTINCT trackable_object) AS objects, actions / matches AS actions_per_match
FROM counted GROUP BY CUBE (competition, intense_class) HAVING actions > 0
"""

INTENSITY_SPREAD_CORRELATION = f"""
SELECT match_id, count(*) AS classes, avg(actions) AS mean_actions, avg(spread) AS mean_spread,
    CASE WHEN classes >= 3 AND count(DISTINCT actions) > 1 AND count(DISTINCT spread) > 1
        THEN corr(actions, spread) END AS correlation
FROM ({SPREAD_REPORT})
JOIN (SELECT match_id, {SPREAD_CLASS} AS spread_class, count(x + y) AS actions
    FROM spatial_fact GROUP BY ALL) USING (match_id, spread_class)
GROUP BY match_id
"""
