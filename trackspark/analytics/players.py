"""Player metrics across matches: season totals, team history and shared playing time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    struct,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from trackspark.analytics.movement import distance_and_speed
from trackspark.analytics.tracks import deduplicate_performances
from trackspark.functions.clock import clock_seconds
from trackspark.model.documents import explode_rosters
from trackspark.model.frames import match_lengths
from trackspark.operators.joins import null_safe_join
from trackspark.operators.ordered import sessionize, with_running_aggregates
from trackspark.operators.ranking import first_per_key, with_rank
from trackspark.sources.scratch import materialize

FULL_MATCH_SECONDS = 5400


def season_totals(
    performances: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Aggregate playing time, goals and cards per competition and player, and rank by goals."""
    deduplicated = deduplicate_performances(
        performances, "seconds_played", "goal", "yellow_card", "red_card"
    )
    totals = materialize(
        null_safe_join(
            deduplicated,
            matches.selectExpr("id AS match_id", "competition"),
            ["match_id"],
            "inner",
        )
        .groupBy("competition", "player_id")
        .agg(
            count_if(col("seconds_played") > 0).alias("appearances"),
            F.sum("seconds_played").alias("seconds_played"),
            F.sum("goal").alias("goals"),
            F.sum("yellow_card").alias("yellow_cards"),
            F.sum("red_card").alias("red_cards"),
        )
    )
    ranked = with_rank(totals, ["competition"], ["goals"], "scorer_rank")
    with_names = null_safe_join(
        ranked, players.selectExpr("id AS player_id", "last_name"), ["player_id"]
    )
    seconds = col("seconds_played")
    return with_names.select(
        "competition",
        "player_id",
        "last_name",
        "appearances",
        "seconds_played",
        "goals",
        "yellow_cards",
        "red_cards",
        when(seconds > 0, col("goals") * FULL_MATCH_SECONDS / seconds).alias(
            "goals_per_90"
        ),
        "scorer_rank",
    )


def team_history(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Build each player's team history as SCD Type 2 rows, one per stint.

    A stint is a run of consecutive matches for one team and is valid until the next stint starts.
    """
    player_teams = performances.groupBy("match_id", "player_id").agg(
        F.min("team_id").alias("team_id")
    )
    match_dates = matches.selectExpr("id AS match_id", "date_played")
    order_by = ["date_played", "match_id"]
    day = to_date("date_played")
    with_previous = with_running_aggregates(
        null_safe_join(player_teams, match_dates, ["match_id"], "inner"),
        ["player_id"],
        order_by,
        day,
        previous=("max", struct(*order_by, "team_id")),
    )
    flagged = with_previous.withColumn(
        "starts", expr("NOT (previous.team_id <=> team_id)")
    )
    sessionized = sessionize(
        materialize(flagged.drop("previous")),
        ["player_id"],
        order_by,
        day,
        "starts",
        "stint_no",
    )
    stints = sessionized.groupBy(
        "player_id", col("stint_no").cast("int").alias("stint_no")
    ).agg(
        F.min("team_id").alias("team_id"),
        count("*").alias("matches"),
        F.min("date_played").alias("valid_from"),
    )
    end_dates = stints.selectExpr(
        "player_id", "stint_no - 1 AS stint_no", "valid_from AS valid_to"
    )
    return stints.join(end_dates, ["player_id", "stint_no"], "left")


def workload(performances: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day playing time for each player and day played.

    ``load_ratio`` is the acute:chronic workload ratio: the last week's load over the four-week
    mean. High values indicate injury risk. It is null if the player had no load in the preceding
    three weeks, as there is no baseline to compare against.
    """
    appearances = deduplicate_performances(performances, "seconds_played").filter(
        "seconds_played > 0"
    )
    match_days = matches.selectExpr("id AS match_id", "date(date_played) AS day")
    # After aggregation, each window partition has at most one row per day.
    player_window = Window.partitionBy("player_id").orderBy(unix_date("day"))

    def rolling_seconds(num_days: int) -> Column:
        return F.sum("seconds_played").over(player_window.rangeBetween(1 - num_days, 0))

    return (
        null_safe_join(appearances, match_days, ["match_id"], "inner")
        .groupBy("player_id", "day")
        .agg(F.sum("seconds_played").alias("seconds_played"))
        .withColumns(
            {
                "days_since_previous": datediff("day", lag("day").over(player_window)),
                "seconds_7_days": rolling_seconds(7),
                "seconds_28_days": rolling_seconds(28),
            }
        )
        .withColumn(
            "load_ratio",
            expr("4 * seconds_7_days / nullif(seconds_28_days, seconds_7_days)"),
        )
    )


def tracking_coverage(
    positions: DataFrame, performances: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute the share of time tracked and metres per minute per appearance in a tracked match.

    Coverage is 0 for a player who was never detected, and null if their trackable object is
    unknown. Camera coverage varies widely, so only metres per minute is comparable across players.
    """
    appearances = deduplicate_performances(performances, "seconds_played").filter(
        "seconds_played > 0"
    )
    appearances = null_safe_join(
        appearances, positions.select("match_id").distinct(), ["match_id"], "semi"
    )
    with_objects = null_safe_join(
        appearances,
        players.selectExpr("id AS player_id", "trackable_object"),
        ["player_id"],
    )
    with_movement = null_safe_join(
        with_objects, distance_and_speed(positions), ["match_id", "trackable_object"]
    )
    tracked_seconds = when(isnotnull("trackable_object"), zeroifnull("tracked_seconds"))
    with_tracked_time = with_movement.withColumn("tracked_seconds", tracked_seconds)
    return with_tracked_time.selectExpr(
        "match_id",
        "player_id",
        "seconds_played",
        "tracked_seconds",
        "tracked_seconds / seconds_played AS coverage",
        "try_divide(60 * distance, tracked_seconds) AS metres_per_minute",
    )


def shared_playing_time(documents: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute overlapping playing time per team and pair of teammates.

    ``documents`` must contain one document per match. The output is pairwise, so a self-join is
    needed; it is limited to teammates who played in the same match.
    """
    rosters = explode_rosters(documents).filter("id IS NOT NULL")
    deduplicated = first_per_key(rosters, ["match_id", "id"], ["player_index"])
    intervals = null_safe_join(
        deduplicated, match_lengths(frames), ["match_id"]
    ).select(
        "match_id",
        "team_id",
        "id",
        clock_seconds(col("start_time")).alias("came_on"),
        coalesce(clock_seconds(col("end_time")), col("match_seconds")).alias(
            "went_off"
        ),
    )
    intervals = intervals.filter("team_id IS NOT NULL AND went_off > came_on")
    overlaps = (
        intervals.alias("a")
        .join(intervals.alias("b"), ["match_id", "team_id"])
        .filter("a.id < b.id")
        .selectExpr(
            "team_id",
            "a.id AS player_a",
            "b.id AS player_b",
            "least(a.went_off, b.went_off) - greatest(a.came_on, b.came_on) AS seconds",
        )
        .filter("seconds > 0")
    )
    return overlaps.groupBy("team_id", "player_a", "player_b").agg(
        count("*").alias("matches"), F.sum("seconds").alias("shared_seconds")
    )
