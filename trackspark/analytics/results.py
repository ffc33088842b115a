"""Match-level analytics: league standings and match summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, min_by, struct

from trackspark.analytics.tracks import INSTANT_KEYS
from trackspark.functions.pitch import is_ball, has_coordinates
from trackspark.operators.ranking import with_rank

POINTS_FOR_WIN = 3


def team_results(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each match into two rows of ``team``, ``opponent``, ``scored`` and ``conceded``."""
    return matches.selectExpr(
        *extra_columns,
        """stack(2,
            home_team, away_team, home_team_score, away_team_score,
            away_team, home_team, away_team_score, home_team_score
        ) AS (team, opponent, scored, conceded)""",
    )


def standings(matches: DataFrame) -> DataFrame:
    """Rank teams per competition by points, goal difference and goals scored; ties share a rank."""
    team_totals = (
        team_results(matches, "competition")
        .groupBy("competition", "team")
        .agg(
            count("*").alias("played"),
            expr("count_if(scored > conceded) AS won"),
            expr("count_if(scored = conceded) AS drawn"),
            expr("count_if(scored < conceded) AS lost"),
            F.sum("scored").alias("goals_for"),
            F.sum("conceded").alias("goals_against"),
        )
        .withColumn("points", col("won") * POINTS_FOR_WIN + col("drawn"))
        .withColumn("difference", col("goals_for") - col("goals_against"))
    )
    rank_columns = ["points", "difference", "goals_for"]
    return with_rank(team_totals, ["competition"], rank_columns, "place").drop(
        "difference"
    )


def match_summary(
    matches: DataFrame,
    performances: DataFrame,
    positions: DataFrame,
    possession: DataFrame,
) -> DataFrame:
    """Return one summary row per match that appears in any of the four tables.

    Each fact table is aggregated to one row per match before joining, to avoid fan-out.
    """
    fixtures = matches.selectExpr(
        "id AS match_id", "competition", "home_team", "away_team"
    )
    player_counts = performances.groupBy("match_id").agg(
        expr("count(DISTINCT if(seconds_played > 0, player_id, NULL)) AS players_used")
    )
    tracking_stats = (
        positions.groupBy(*INSTANT_KEYS)
        .agg(
            count_if(has_coordinates()).alias("actions"),
            F.max((is_ball() & has_coordinates()).cast("int")).alias("ball_visible"),
        )
        .groupBy("match_id")
        .agg(
            F.sum("actions").alias("actions"),
            avg("ball_visible").alias("ball_visible_share"),
        )
    )
    possession_stats = (
        possession.groupBy("match_id", "team_id")
        .count()
        .groupBy("match_id")
        .agg(
            F.sum("count").alias("possession_rows"),
            min_by("team_id", struct(-col("count"), "team_id")).alias(
                "dominant_team_id"
            ),
        )
    )
    summaries = [fixtures, player_counts, tracking_stats, possession_stats]
    joined = reduce(lambda left, right: left.join(right, "match_id", "full"), summaries)
    presence_columns = ["competition", "players_used", "actions", "possession_rows"]
    return joined.selectExpr(
        "match_id",
        "competition",
        "home_team",
        "away_team",
        "coalesce(players_used, 0) AS players_used",
        "coalesce(actions, 0) AS actions",
        "ball_visible_share",
        "coalesce(possession_rows, 0) AS possession_rows",
        "dominant_team_id",
        " AND ".join(f"{name} IS NOT NULL" for name in presence_columns)
        + " AS fully_loaded",
    )
