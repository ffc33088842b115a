"""Possession analytics: shares, spells, passes, turnovers and pressure on the ball holder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from trackspark.analytics.tracks import INSTANT_KEYS, points, with_teams
from trackspark.functions.pitch import is_ball, squared_distance
from trackspark.functions.time_classes import FIVE_MINUTES
from trackspark.operators.joins import (
    null_safe_join,
    attach_in_tiles,
    salted_join,
    sieve,
    with_group_sum,
)
from trackspark.operators.ordered import (
    clock_slice,
    sessionize,
    with_range_slice,
    with_adjacent_rows,
    with_running_aggregates,
)
from trackspark.operators.unions import union_all
from trackspark.sources.scratch import materialize

# Maximum gap between consecutive holders for the change to count as a pass or turnover.
HANDOVER_SECONDS = 3
PRESSING_METRES = 5
QUICK_RECOVERY_SECONDS = 5
# Join keys between possession and positions; possession has no period column.
DETECTION_KEYS = ["timestamp", "match_id", "trackable_object"]


def holders(possession: DataFrame) -> DataFrame:
    """Deduplicate to one holder per match and timestamp, keeping the lowest (object, team)."""
    return (
        possession.filter("timestamp IS NOT NULL")
        .groupBy("timestamp", "match_id")
        .agg(F.min(struct("trackable_object", "team_id")).alias("holder"))
        .select("match_id", "timestamp", "holder.*")
    )


def _with_coordinates(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Inner join track points on ``DETECTION_KEYS`` to add ``period``, ``x`` and ``y``."""
    return null_safe_join(
        points(sieve(positions, df, DETECTION_KEYS)), df, DETECTION_KEYS, "inner"
    )


def timeline(possession: DataFrame) -> DataFrame:
    """Number each match's possession rows in timestamp order, nulls last.

    Any number of rows may share a timestamp, so they are range-partitioned on the full sort key.
    """
    order_by = [asc_nulls_last("timestamp"), "trackable_object", "team_id", "id"]
    sort_key = struct(isnull("timestamp"), "timestamp", "trackable_object")
    ordered = with_running_aggregates(
        with_range_slice(possession, ["match_id", *order_by]),
        ["match_id"],
        order_by,
        col("slice"),
        rows_before=("sum", lit(1)),
        previous=("max", sort_key),
    )
    return ordered.selectExpr(
        "id",
        "match_id",
        "timestamp",
        "trackable_object",
        "team_id",
        "rows_before + 1 AS sequence_no",
        "previous.trackable_object AS previous_object",
        "timestamp - previous.timestamp AS seconds_since_previous",
    )


def shares(possession: DataFrame) -> DataFrame:
    """Compute each team's share of possession rows per 5-minute bucket and per match."""
    counts = possession.groupBy(
        "match_id", FIVE_MINUTES.number().alias("class_no"), "team_id"
    ).agg(count("*").alias("held"))
    team_totals = counts.groupBy("match_id", "team_id").agg(
        F.sum("held").alias("team_held")
    )
    team_totals = with_group_sum(team_totals, ["match_id"], "team_held", "match_held")
    bucket_totals = with_group_sum(
        counts, ["match_id", "class_no"], "held", "class_held"
    )
    return null_safe_join(bucket_totals, team_totals, ["match_id", "team_id"]).select(
        "match_id",
        FIVE_MINUTES.label().alias("time_class"),
        "team_id",
        "held",
        expr("held / class_held AS class_share"),
        expr("team_held / match_held AS match_share"),
    )


def match_shares(possession: DataFrame) -> DataFrame:
    """Compute each team's share of a match's possession rows and its latest timestamp."""
    counts = possession.groupBy("match_id", "team_id").agg(
        count("*").alias("held"), F.max("timestamp").alias("last_clock")
    )
    return with_group_sum(counts, ["match_id"], "held", "match_held").selectExpr(
        "match_id", "team_id", "held", "held / match_held AS share", "last_clock"
    )


def _spells_with_turnovers(possession: DataFrame) -> DataFrame:
    """Return spells with the team and timestamp of any opposing holder directly before or after."""
    with_adjacent = with_adjacent_rows(
        holders(possession), ["match_id"], ["team_id"], HANDOVER_SECONDS, after=["next"]
    )
    flagged = with_adjacent.withColumn(
        "starts", expr("NOT (previous.team_id <=> team_id)")
    )
    sessionized = sessionize(
        flagged,
        ["match_id"],
        ["timestamp"],
        col("clock_slice"),
        starts="starts",
        name="spell_no",
    )
    return sessionized.groupBy("match_id", "spell_no", "team_id").agg(
        F.min("timestamp").alias("start_clock"),
        F.max("timestamp").alias("end_clock"),
        count("*").alias("instants"),
        count_distinct("trackable_object").alias("players"),
        expr("max(nullif(previous.team_id, team_id)) AS won_from"),
        expr("max(nullif(next.team_id, team_id)) AS lost_to"),
        F.min("previous.timestamp").alias("clock_before"),
        F.max("next.timestamp").alias("clock_after"),
    )


def spells(possession: DataFrame) -> DataFrame:
    """Sessionize possession into single-team spells, ended by a turnover or a pause in play."""
    return (
        _spells_with_turnovers(possession)
        .withColumn("ended_by_turnover", isnotnull("lost_to"))
        .drop("won_from", "lost_to", "clock_before", "clock_after")
    )


def recovery_times(possession: DataFrame) -> DataFrame:
    """Compute possession losses, recoveries and mean recovery time per match and team.

    Recovery time runs from the team's last holder to its next, across a single opposing spell.
    """
    recovery_seconds = when(
        expr("lost_to = won_from"), expr("clock_after - clock_before")
    )
    return (
        _spells_with_turnovers(possession)
        .filter("won_from IS NOT NULL")
        .groupBy("match_id", col("won_from").alias("team_id"))
        .agg(
            count("*").alias("losses"),
            count(recovery_seconds).alias("recoveries"),
            count_if(recovery_seconds <= QUICK_RECOVERY_SECONDS).alias(
                "quick_recoveries"
            ),
            avg(recovery_seconds).alias("mean_seconds"),
        )
    )


def handovers(possession: DataFrame) -> DataFrame:
    """Return one row per holder change: a ``pass`` within ``team_id`` or a ``turnover`` to it."""
    with_previous = with_adjacent_rows(
        holders(possession),
        ["match_id"],
        ["trackable_object", "team_id"],
        HANDOVER_SECONDS,
    )
    return with_previous.filter(
        "previous.trackable_object != trackable_object"
    ).selectExpr(
        "match_id",
        "team_id",
        "previous.trackable_object AS from_object",
        "trackable_object AS to_object",
        "if(previous.team_id = team_id, 'pass', 'turnover') AS kind",
        "previous.timestamp AS from_clock",
        "timestamp AS to_clock",
    )


def pass_network(possession: DataFrame) -> DataFrame:
    """Aggregate passes and turnovers per match and ordered pair of players."""
    return (
        handovers(possession)
        .groupBy("match_id", "from_object", "to_object", "kind")
        .agg(
            count("*").alias("handovers"),
            expr("avg(to_clock - from_clock) AS mean_seconds"),
        )
    )


def pass_vectors(positions: DataFrame, possession: DataFrame) -> DataFrame:
    """Return each pass or turnover with its start and end coordinates and its length in metres.

    There is one row per period in which both players were detected at their respective timestamps.
    Both endpoints are looked up in a single join, so the positions are scanned only once.
    """
    handover_events = handovers(possession)
    endpoints = handover_events.selectExpr(
        "*",
        "stack(2, true, from_object, from_clock, false, to_object, to_clock)"
        " AS (gives, trackable_object, timestamp)",
    )
    return (
        _with_coordinates(materialize(endpoints), positions)
        .groupBy(*handover_events.columns, "period")
        .agg(
            expr("min(struct(x, y)) FILTER (WHERE gives) AS giver"),
            expr("min(struct(x, y)) FILTER (WHERE NOT gives) AS receiver"),
        )
        .filter("giver IS NOT NULL AND receiver IS NOT NULL")
        .selectExpr(
            *handover_events.columns,
            "period",
            "giver.x AS from_x",
            "giver.y AS from_y",
            "receiver.x AS to_x",
            "receiver.y AS to_y",
            "hypot(receiver.x - giver.x, receiver.y - giver.y) AS metres",
        )
    )


def with_last_holder(df: DataFrame, possession: DataFrame) -> DataFrame:
    """Add the latest ``holder`` (timestamp, object and team) at or before each row, if any.

    This as-of join merges the distinct timestamps of both inputs into one timeline and
    forward-fills the holder, so each row matches at most one holder.
    """
    join_keys = ["timestamp", "match_id"]
    holder_events = possession.filter("timestamp IS NOT NULL").select(
        *join_keys, struct("timestamp", "trackable_object", "team_id").alias("holder")
    )
    timestamps = materialize(
        union_all([holder_events, df])
        .groupBy(*join_keys)
        .agg(F.min("holder").alias("holder"), count("*").alias("count"))
    )
    with_previous = with_running_aggregates(
        timestamps,
        ["match_id"],
        ["timestamp"],
        clock_slice(col("timestamp")),
        earlier=("max", col("holder")),
    )
    last_holders = with_previous.select(
        *join_keys, coalesce("holder", "earlier").alias("holder")
    )
    return salted_join(df, last_holders, join_keys, sizes=timestamps)


def ball_with_last_holder(positions: DataFrame, possession: DataFrame) -> DataFrame:
    """Return each ball position with its most recent holder, with no lookback limit."""
    ball_positions = positions.filter(is_ball()).select("id", "match_id", "timestamp")
    return with_last_holder(ball_positions, possession).selectExpr(
        "id",
        "match_id",
        "timestamp",
        "holder.trackable_object AS holder_object",
        "holder.team_id",
        "timestamp - holder.timestamp AS seconds_since",
    )


def pressure(
    positions: DataFrame, possession: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count visible and pressing opponents and find the nearest one for each possession row.

    Rows whose holder was not detected are dropped.
    """
    holder_events = possession.filter("timestamp IS NOT NULL").withColumnRenamed(
        "team_id", "holder_team"
    )
    distinct_holders = holder_events.select(*DETECTION_KEYS, "holder_team").distinct()
    # Materialize both small join inputs so Spark knows their sizes before shuffling any positions.
    teams = materialize(teams)
    holder_points = materialize(
        _with_coordinates(distinct_holders, positions)
    ).selectExpr(
        *INSTANT_KEYS,
        "trackable_object AS holder_object",
        "holder_team",
        "struct(x, y) AS holder",
    )

    is_opponent = expr("team_id != holder_team AND trackable_object != holder_object")
    distance_sq = squared_distance("holder.x", "holder.y")
    visible_points = attach_in_tiles(
        with_teams(points(positions), teams), holder_points, INSTANT_KEYS
    )
    pressure_metrics = (
        union_all(
            [
                visible_points.filter(is_opponent).withColumn("gap", distance_sq),
                holder_points,
            ]
        )
        .groupBy(*INSTANT_KEYS, "holder_object", "holder_team")
        .agg(
            count("gap").alias("opponents"),
            count_if(col("gap") <= PRESSING_METRES**2).alias("pressing"),
            expr(
                "min(struct(gap, trackable_object)) FILTER (WHERE gap IS NOT NULL) AS nearest"
            ),
        )
    )
    possession_rows = holder_events.withColumnRenamed(
        "trackable_object", "holder_object"
    )
    join_keys = ["timestamp", "match_id", "holder_object", "holder_team"]
    return null_safe_join(
        possession_rows, pressure_metrics, join_keys, "inner"
    ).selectExpr(
        "id AS possession_id",
        "period",
        "match_id",
        "holder_object",
        "opponents",
        "pressing",
        "nearest.trackable_object AS nearest_object",
        "sqrt(nearest.gap) AS nearest_distance",
    )
