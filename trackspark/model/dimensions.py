"""The team, player and match dimension tables.

Builders pass nulls and overlong strings through unchanged; the load step validates and records them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, lit

from trackspark.functions.dates import calendar_day, wall_clock
from trackspark.model.documents import explode_rosters, extract_team_records
from trackspark.operators.ranking import first_per_key
from trackspark.schemas import PLAYER_DIM, TEAM_DIM


def team_dim(documents: DataFrame) -> DataFrame:
    """Build the team dimension: one row per team, taken from its latest delivery."""
    latest = first_per_key(
        extract_team_records(documents), ["id"], [desc("delivery_id"), "side"]
    )
    return latest.select(*TEAM_DIM.columns)


def extract_player_records(documents: DataFrame) -> DataFrame:
    """Return each roster entry as a ``player_dim`` row with ``delivery_id`` and ``player_index``."""
    entries = explode_rosters(documents).withColumn(
        "birthday", calendar_day(col("birthday"))
    )
    return entries.select(*PLAYER_DIM.columns, "delivery_id", "player_index")


def get_latest_players(player_records: DataFrame) -> DataFrame:
    """Return each player's first record from the latest delivery that lists them."""
    order_by = [desc("delivery_id"), "player_index"]
    latest = first_per_key(player_records.filter("id IS NOT NULL"), ["id"], order_by)
    return latest.select(*PLAYER_DIM.columns)


def player_dim(documents: DataFrame) -> DataFrame:
    """Build the player dimension: one row per rostered player, including unused substitutes."""
    return get_latest_players(extract_player_records(documents))


def full_name(person_col: str) -> Column:
    """Concatenate first and last name, falling back to whichever is present, or null if neither is."""
    first = col(f"{person_col}.first_name")
    last = col(f"{person_col}.last_name")
    return coalesce(concat(first, lit(" "), last), first, last)


def match_dim(documents: DataFrame, *carried: str) -> DataFrame:
    """Build one match row per document: venue, competition, kick-off, teams, coaches and score."""
    return documents.select(
        "id",
        col("stadium.name").alias("stadium"),
        col("competition_edition.name").alias("competition"),
        col("competition_round.name").alias("round"),
        wall_clock(col("date_time")).alias("date_played"),
        col("home_team.name").alias("home_team"),
        col("away_team.name").alias("away_team"),
        full_name("home_team_coach").alias("home_team_coach"),
        full_name("away_team_coach").alias("away_team_coach"),
        "home_team_score",
        "away_team_score",
        *carried,
    )
