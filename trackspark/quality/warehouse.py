"""Data quality checks for warehouse tables, which lack foreign keys and may be partially loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from trackspark.analytics.tracks import (
    INSTANT_KEYS,
    MAX_HUMAN_SPEED,
    deduplicate_performances,
    point_steps,
)
from trackspark.functions.pitch import BALL, has_coordinates, is_on_pitch, is_person
from trackspark.functions.time_classes import FIVE_MINUTES
from trackspark.model.facts import POSITION_COLUMNS, extract_detections, is_complete
from trackspark.operators.joins import null_safe_join, broadcast_if_small
from trackspark.operators.unions import count_rows_by_key, union_all
from trackspark.schemas import (
    MATCH_DIM,
    PERFORMANCE_FACT,
    PLAYER_DIM,
    POSSESSION_FACT,
    SPATIAL_FACT,
    TEAM_DIM,
)
from trackspark.sources.scratch import materialize

# Maps each foreign key column to the dimension table and column it references.
FOREIGN_KEY_TARGETS = {
    "match_id": (MATCH_DIM.name, "id"),
    "team_id": (TEAM_DIM.name, "id"),
    "player_id": (PLAYER_DIM.name, "id"),
    "trackable_object": (PLAYER_DIM.name, "trackable_object"),
}


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values with no matching dimension row, scanning each fact table once."""
    fact_key_dfs = []
    for spec in (PERFORMANCE_FACT, SPATIAL_FACT, POSSESSION_FACT):
        foreign_keys = [
            column for column in FOREIGN_KEY_TARGETS if column in spec.columns
        ]
        counts = (
            tables[spec.name]
            .groupBy(*foreign_keys)
            .count()
            .withColumn("seen_in", col("match_id"))
        )
        key_values = counts.unpivot(
            ["seen_in", "count"], foreign_keys, "fact_column", "missing_id"
        )
        fact_key_dfs.append(key_values.withColumn("fact_table", lit(spec.name)))
    dimension_key_dfs = [
        tables[dimension].select(
            lit(column).alias("fact_column"), col(key).alias("missing_id")
        )
        for column, (dimension, key) in FOREIGN_KEY_TARGETS.items()
    ]
    return (
        union_all(fact_key_dfs)
        .filter(f"fact_column != 'trackable_object' OR missing_id != {BALL}")
        .groupBy("fact_table", "fact_column", "missing_id")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("seen_in").alias("matches"),
        )
        .join(
            union_all(dimension_key_dfs).distinct(),
            ["fact_column", "missing_id"],
            "left_anti",
        )
        .select("fact_table", "fact_column", "missing_id", "row_count", "matches")
    )


def reconcile_scores_with_goals(
    matches: DataFrame, teams: DataFrame, performances: DataFrame
) -> DataFrame:
    """Compare each match's stored score with the goals and own goals credited to its players."""
    team_totals = (
        deduplicate_performances(performances, "team_id", "goal", "own_goal")
        .groupBy("match_id", "team_id")
        .agg(
            count("*").alias("players"),
            F.sum("goal").alias("goals"),
            F.sum("own_goal").alias("own_goals"),
        )
    )
    totals_with_names = null_safe_join(
        team_totals, teams.selectExpr("id AS team_id", "name"), ["team_id"]
    )
    side = expr("CASE name WHEN home_team THEN 'home' WHEN away_team THEN 'away' END")
    return (
        null_safe_join(
            totals_with_names,
            matches.withColumnRenamed("id", "match_id"),
            ["match_id"],
            "inner",
        )
        .withColumn("side", side)
        .groupBy("match_id")
        .agg(
            expr(
                "sum(CASE side WHEN 'home' THEN goals WHEN 'away' THEN own_goals END) AS home"
            ),
            expr(
                "sum(CASE side WHEN 'away' THEN goals WHEN 'home' THEN own_goals END) AS away"
            ),
            expr("sum(players) FILTER (WHERE side IS NULL) AS unassigned"),
        )
        .join(matches.withColumnRenamed("id", "match_id"), "match_id", "right")
        .selectExpr(
            "match_id",
            "home_team_score",
            "away_team_score",
            "coalesce(home, 0) AS home_goals",
            "coalesce(away, 0) AS away_goals",
            "coalesce(unassigned, 0) AS unassigned_players",
        )
        .withColumn(
            "agrees",
            expr("home_goals = home_team_score AND away_goals = away_team_score"),
        )
    )


def period_clock_overlap(positions: DataFrame, possession: DataFrame) -> DataFrame:
    """Count each period's timestamps that overlap another period, and their possession rows."""
    clock_keys = ["timestamp", "match_id"]
    # Each window partition has one row per period in which the timestamp occurs.
    is_shared = count("*").over(Window.partitionBy(*clock_keys)) > 1
    return (
        positions.select(*INSTANT_KEYS)
        .distinct()
        .withColumn("shared", is_shared)
        .join(
            possession.groupBy(*clock_keys).agg(count("*").alias("held")),
            clock_keys,
            "left",
        )
        .groupBy("match_id", "period")
        .agg(
            F.min("timestamp").alias("first_clock"),
            F.max("timestamp").alias("last_clock"),
            count("*").alias("instants"),
            count_if("shared").alias("shared_instants"),
            expr("sum(if(shared, coalesce(held, 0), 0)) AS ambiguous_possession_rows"),
        )
    )


def summarize_position_quality(positions: DataFrame) -> DataFrame:
    """Count the stored positions with each type of tracking defect, per match.

    ``surplus`` counts duplicate detections of an object at one instant; ``jumps`` counts steps in
    which a person exceeds ``MAX_HUMAN_SPEED``.
    """
    defect_counts = positions.groupBy("match_id").agg(
        count("*").alias("row_count"),
        count_if(~has_coordinates()).alias("unlocated"),
        count_if(has_coordinates() & ~is_on_pitch()).alias("off_pitch"),
        count_if(~FIVE_MINUTES.covers()).alias("runaway_clocks"),
    )
    exceeds_max_speed = is_person() & (col("speed") > MAX_HUMAN_SPEED)
    track_stats = (
        point_steps(positions)
        .groupBy("match_id")
        .agg(count("*").alias("points"), count_if(exceeds_max_speed).alias("jumps"))
    )
    summary = defect_counts.join(track_stats, "match_id", "left").fillna(0)
    return summary.withColumn("surplus", expr("row_count - unlocated - points")).drop(
        "points"
    )


def diff_redelivered_positions(frames: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the positions a reload would keep, add and remove for each redelivered match.

    Only matches present in both the existing and incoming data are compared.
    """
    incoming = extract_detections(frames.filter(is_complete()))
    row_counts = count_rows_by_key(["match_id"], stored=existing, delivered=incoming)
    common_match_ids = row_counts.filter("stored > 0 AND delivered > 0").select(
        "match_id"
    )
    redelivered_ids = broadcast_if_small(materialize(common_match_ids))
    existing, incoming = (
        null_safe_join(df, redelivered_ids, ["match_id"], "semi")
        for df in (existing, incoming)
    )
    return (
        count_rows_by_key(POSITION_COLUMNS, stored=existing, delivered=incoming)
        .groupBy("match_id")
        .agg(
            expr("count_if(stored > 0 AND delivered > 0) AS kept"),
            expr("count_if(stored = 0) AS added"),
            expr("count_if(delivered = 0) AS removed"),
        )
    )
