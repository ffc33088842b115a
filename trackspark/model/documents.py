"""Views of the decoded match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from trackspark.operators.ranking import first_per_key


def get_latest_documents(deliveries: DataFrame) -> DataFrame:
    """Return the most recently delivered document for each match."""
    return first_per_key(
        deliveries.filter("id IS NOT NULL"), ["id"], [desc("delivery_id")]
    )


def explode_rosters(documents: DataFrame) -> DataFrame:
    """Flatten each roster entry into a row with ``match_id``, ``delivery_id`` and ``player_index``."""
    entries = documents.selectExpr(
        "id AS match_id", "delivery_id", "posexplode(players) AS (player_index, player)"
    )
    non_null_entries = entries.filter("player IS NOT NULL")
    return non_null_entries.select(
        "match_id", "delivery_id", "player_index", "player.*"
    )


def extract_team_records(documents: DataFrame) -> DataFrame:
    """Flatten each team that has an id into a row with ``delivery_id`` and ``side`` (0 home, 1 away)."""
    teams = documents.selectExpr(
        "delivery_id", "posexplode(array(home_team, away_team)) AS (side, team)"
    )
    return teams.select("delivery_id", "side", "team.*").filter("id IS NOT NULL")


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with teams, venue, score, raw kick-off time and roster size."""
    return documents.selectExpr(
        "id AS match_id",
        "delivery_id",
        "home_team.id AS home_team_id",
        "away_team.id AS away_team_id",
        "home_team.name AS home_team",
        "away_team.name AS away_team",
        "stadium.name AS stadium",
        "home_team_score",
        "away_team_score",
        "date_time",
        "coalesce(array_size(players), 0) AS roster_size",
    )
