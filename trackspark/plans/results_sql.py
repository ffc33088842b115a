"""The reports on matches, competitions and careers in DuckDB SQL."""

from trackspark.plans.inputs_sql import (
    DOCUMENTS,
    FRAMES,
    DEDUPLICATED_PERFORMANCES,
    HAS_COORDINATES,
    ROSTER,
    seconds,
)
from trackspark.plans.movement_sql import DISTANCE_AND_SPEED

MATCH_SUMMARY = f"""
WITH fixtures AS (SELECT id AS match_id, * FROM match_dim),
squads AS (
    SELECT match_id, count(DISTINCT player_id) FILTER (seconds_played > 0) AS used
    FROM player_performance_fact GROUP BY ALL),
tracking AS (
    SELECT match_id, count(*) FILTER ({HAS_COORDINATES}) AS located,
        count(DISTINCT (period, timestamp)) FILTER (trackable_object = 55 AND {HAS_COORDINATES})
            / count(DISTINCT (period, timestamp)) AS ball_visible_share
    FROM spatial_fact GROUP BY ALL),
holding AS (
    SELECT match_id, sum(n)::BIGINT AS held,
        first(team_id ORDER BY n DESC, team_id) AS dominant_team_id
    FROM (SELECT match_id, team_id, count(*) AS n FROM possession_fact GROUP BY ALL) GROUP BY ALL)
SELECT match_id, competition, home_team, away_team, coalesce(used, 0) AS players_used,
    coalesce(located, 0) AS actions, ball_visible_share, coalesce(held, 0) AS possession_rows,
    dominant_team_id, id IS NOT NULL AND used + located + held IS NOT NULL AS fully_loaded
FROM fixtures FULL JOIN squads USING (match_id) FULL JOIN tracking USING (match_id)
FULL JOIN holding USING (match_id)
"""

COMPETITION_STANDINGS = """
WITH sides AS (
    SELECT competition, home_team AS team, home_team_score AS own, away_team_score AS other
    FROM match_dim
    UNION ALL SELECT competition, away_team, away_team_score, home_team_score FROM match_dim),
totals AS (
    SELECT competition, team, count(*) AS played, count(*) FILTER (own > other) AS won,
        count(*) FILTER (own = other) AS drawn, count(*) FILTER (own < other) AS lost,
        sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against,
        3 * won + drawn AS points
    FROM sides GROUP BY 1, 2)
SELECT *, (rank() OVER (PARTITION BY competition
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC))::INT AS place
FROM totals
"""

PLAYER_SEASON_TOTALS = f"""
WITH {DEDUPLICATED_PERFORMANCES},
totals AS (
    SELECT competition, player_id, last_name, count(*) FILTER (seconds_played > 0) AS appearances,
        sum(seconds_played)::BIGINT AS seconds_played, sum(goal)::BIGINT AS goals,
        sum(yellow_card)::BIGINT AS yellow_cards, sum(red_card)::BIGINT AS red_cards
    FROM kept JOIN match_dim m ON m.id = match_id LEFT JOIN player_dim p ON p.id = player_id
    GROUP BY ALL)
SELECT *, CASE WHEN seconds_played > 0 THEN goals * 5400 / seconds_played END AS goals_per_90,
    (rank() OVER (PARTITION BY competition ORDER BY goals DESC))::INT AS scorer_rank
FROM totals
"""

PLAYER_TEAM_HISTORY = """
WITH appearances AS (
    SELECT player_id, match_id, date_played, min(team_id) AS team_id
    FROM player_performance_fact JOIN match_dim m ON m.id = match_id GROUP BY ALL),
changes AS (
    SELECT *, team_id IS DISTINCT FROM
        lag(team_id) OVER (PARTITION BY player_id ORDER BY date_played, match_id) AS moved
    FROM appearances),
stints AS (
    SELECT player_id, stint_no, team_id, count(*) AS matches, min(date_played) AS valid_from
    FROM (SELECT *, (sum(moved::INT) OVER (PARTITION BY player_id ORDER BY date_played, match_id))
        ::INT AS stint_no FROM changes)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY player_id ORDER BY stint_no) AS valid_to FROM stints
"""

PLAYER_WORKLOAD = f"""
WITH {DEDUPLICATED_PERFORMANCES},
days AS (
    SELECT player_id, date_played::DATE AS day, sum(seconds_played)::BIGINT AS seconds_played
    FROM kept JOIN match_dim ON match_dim.id = match_id WHERE seconds_played > 0 GROUP BY ALL)
SELECT player_id, a.day, a.seconds_played,
    min(nullif(a.day - b.day, 0))::INT AS days_since_previous,
    (sum(b.seconds_played) FILTER (a.day - b.day < 7))::BIGINT AS seconds_7_days,
    (sum(b.seconds_played) FILTER (a.day - b.day < 28))::BIGINT AS seconds_28_days,
    if(seconds_28_days > seconds_7_days, 4 * seconds_7_days / seconds_28_days, NULL) AS load_ratio
FROM days a JOIN days b USING (player_id) WHERE b.day <= a.day GROUP BY 1, 2, 3
"""

PLAYER_TRACKING_COVERAGE = f"""
WITH {DEDUPLICATED_PERFORMANCES}
SELECT match_id, player_id, seconds_played, seen AS tracked_seconds,
    seen / seconds_played AS coverage, 60 * distance / nullif(seen, 0) AS metres_per_minute
FROM (SELECT *, if(player_dim.id IS NULL, NULL, coalesce(tracked_seconds, 0)) AS seen
    FROM kept LEFT JOIN player_dim ON player_dim.id = player_id
    LEFT JOIN ({DISTANCE_AND_SPEED}) USING (match_id, trackable_object))
WHERE seconds_played > 0 AND match_id IN (SELECT match_id FROM spatial_fact)
"""

SHARED_PLAYING_TIME = f"""
WITH {DOCUMENTS}, {ROSTER}, {FRAMES},
entries AS (
    SELECT match_id, team_id, id, {seconds("start_time")} AS came_on,
        coalesce({seconds("end_time")},
            (SELECT max(timestamp) FROM frames WHERE frames.match_id = roster.match_id)) AS went_off
    FROM roster QUALIFY row_number() OVER (PARTITION BY match_id, id ORDER BY player_index) = 1),
playing AS (FROM entries WHERE came_on IS NOT NULL AND went_off IS NOT NULL)
SELECT team_id, player_a, player_b, count(*) AS matches, sum(together) AS shared_seconds
FROM (SELECT team_id, a.id AS player_a, b.id AS player_b,
        least(a.went_off, b.went_off) - greatest(a.came_on, b.came_on) AS together
    FROM playing a JOIN playing b USING (match_id, team_id))
WHERE player_a < player_b AND together > 0 GROUP BY ALL
"""

TRANSFER_COMPONENTS = """
WITH RECURSIVE members AS (SELECT DISTINCT player_id, team_id FROM player_performance_fact),
links AS (
    SELECT DISTINCT a.team_id, b.team_id AS other FROM members a JOIN members b USING (player_id)),
reached AS (
    FROM links UNION SELECT r.team_id, l.other FROM reached r JOIN links l ON l.team_id = r.other),
markets AS (SELECT team_id, min(other) AS market_id FROM reached GROUP BY ALL)
SELECT team_id, market_id, market_teams, market_players
FROM markets JOIN (
    SELECT market_id, count(DISTINCT team_id) AS market_teams,
        count(DISTINCT player_id) AS market_players
    FROM markets JOIN members USING (team_id) GROUP BY ALL) USING (market_id)
"""
