"""Metrics that depend on attack direction: defensive line height and opponents bypassed by passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from trackspark.analytics.possession import (
    HANDOVER_SECONDS,
    handovers,
    pass_vectors,
    with_last_holder,
)
from trackspark.analytics.tracks import (
    INSTANT_KEYS,
    object_teams,
    points,
    with_trackable_objects,
    with_teams,
)
from trackspark.functions.pitch import HALF_LENGTH, is_on_pitch, is_person
from trackspark.operators.joins import null_safe_join, sieve
from trackspark.operators.ranking import first_per_key, top_per_key
from trackspark.operators.unions import count_rows_by_key
from trackspark.sources.scratch import materialize

GOALKEEPER = "Goalkeeper"
DEFENSIVE_LINE_SIZE = 3
TEAM_PERIOD_KEYS = ["match_id", "period", "team_id"]
PERSON_KEYS = ["match_id", "trackable_object"]


def with_attack_direction(df: DataFrame, directions: DataFrame) -> DataFrame:
    """Add the team's attack ``direction`` along x (1 or -1), dropping rows where it is unknown."""
    grouped_directions = directions.filter("attacks_right IS NOT NULL").groupBy(
        *TEAM_PERIOD_KEYS
    )
    direction_signs = grouped_directions.agg(
        expr("if(max(attacks_right), 1, -1) AS direction")
    )
    return null_safe_join(df, direction_signs, TEAM_PERIOD_KEYS, "inner")


def defensive_line_heights(
    positions: DataFrame,
    possession: DataFrame,
    performances: DataFrame,
    players: DataFrame,
    directions: DataFrame,
) -> DataFrame:
    """Compute the defensive line's distance from its own goal line per team, period and ``phase``.

    The line is the three deepest outfield players on the pitch at an instant. The phase is
    ``with_ball`` or ``without_ball`` depending on the last ball holder's team, or ``unknown`` if
    there was no holder in the last three seconds.
    """
    goalkeepers = with_trackable_objects(
        performances.filter(col("player_role") == GOALKEEPER), players
    )
    outfield = null_safe_join(
        object_teams(performances, players),
        goalkeepers.select(*PERSON_KEYS),
        PERSON_KEYS,
        "anti",
    )
    on_pitch = points(positions.filter(is_person())).filter(is_on_pitch())
    depths = with_attack_direction(
        with_teams(on_pitch, materialize(outfield)), directions
    ).select(
        *INSTANT_KEYS,
        "team_id",
        (HALF_LENGTH + col("direction") * col("x")).alias("depth"),
    )
    heights = (
        top_per_key(depths, [*INSTANT_KEYS, "team_id"], ["depth"], DEFENSIVE_LINE_SIZE)
        .groupBy(*INSTANT_KEYS, "team_id")
        .agg(avg("depth").alias("height"), count("*").alias("players"))
        .filter(col("players") == DEFENSIVE_LINE_SIZE)
    )
    has_recent_holder = expr("timestamp - holder.timestamp") <= HANDOVER_SECONDS
    phase = when(
        has_recent_holder,
        expr("if(holder.team_id = team_id, 'with_ball', 'without_ball')"),
    )
    return (
        with_last_holder(materialize(heights), possession)
        .groupBy(*TEAM_PERIOD_KEYS, phase.otherwise("unknown").alias("phase"))
        .agg(
            count("*").alias("instants"),
            avg("height").alias("mean_height"),
            F.max("height").alias("max_height"),
        )
    )


def bypassed_opponents(
    positions: DataFrame, possession: DataFrame, teams: DataFrame, directions: DataFrame
) -> DataFrame:
    """Count total, located and forward passes, and bypassed opponents, per match and player.

    A pass is located in the first period in which both players have a position and the attack
    direction is known. An opponent is bypassed if their x lies strictly between the passer's and
    the receiver's when the pass starts.
    """
    teams = materialize(teams)
    tracked_passes = pass_vectors(positions, possession).filter("kind = 'pass'")
    for object_col in ("from_object", "to_object"):
        tracked_passes = null_safe_join(
            tracked_passes,
            teams.select(*PERSON_KEYS).toDF("match_id", object_col),
            ["match_id", object_col],
            "semi",
        )
    directed_passes = with_attack_direction(
        tracked_passes, directions
    ).withColumnRenamed("from_clock", "timestamp")
    located_passes = materialize(
        first_per_key(directed_passes, ["timestamp", "match_id"], ["period"])
    )
    forward_passes = located_passes.filter("direction * to_x > direction * from_x")

    player_points = with_teams(
        points(sieve(positions, forward_passes, INSTANT_KEYS)), teams
    )
    player_pass_pairs = null_safe_join(
        player_points.withColumnRenamed("team_id", "other_team"),
        forward_passes,
        INSTANT_KEYS,
        "inner",
    )
    is_between = expr("x > least(from_x, to_x) AND x < greatest(from_x, to_x)")
    counts = count_rows_by_key(
        ["match_id", "team_id", "from_object"],
        passes=handovers(possession).filter("kind = 'pass'"),
        located_passes=located_passes,
        forward_passes=forward_passes,
        bypassed=player_pass_pairs.filter(is_between & expr("other_team != team_id")),
    )
    return counts.withColumnRenamed("from_object", "trackable_object")
