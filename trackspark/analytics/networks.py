"""Cross-match analytics: pass centrality, transfer markets, zone threat and player similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
)

from trackspark.analytics.possession import handovers
from trackspark.analytics.tracks import MAX_STEP_SECONDS, points
from trackspark.functions.pitch import (
    NUM_ZONES,
    NUM_ZONES_Y,
    is_ball,
    is_on_pitch,
    is_person,
    mirrored_zone,
)
from trackspark.operators.components import component_roots
from trackspark.operators.joins import null_safe_join
from trackspark.operators.neighbours import nearest_neighbours
from trackspark.operators.ordered import with_adjacent_rows
from trackspark.operators.pagerank import pagerank
from trackspark.sources.scratch import materialize

# Penalty area bounds in mirrored zone coordinates, and the threat discount factor per move.
PENALTY_MIN_ZONE_X = 6
PENALTY_MAX_ZONE_Y = 3
THREAT_DISCOUNT = 0.9


def pass_centrality(possession: DataFrame) -> DataFrame:
    """Compute each player's PageRank in the graph of all passes, which mostly clusters by team."""
    edges = (
        handovers(possession)
        .filter("kind = 'pass'")
        .groupBy(col("from_object").alias("source"), col("to_object").alias("target"))
        .agg(count("*").alias("weight"), F.min("team_id").alias("community"))
    )
    return pagerank(edges).selectExpr(
        "node AS trackable_object",
        "weight_out AS passes_made",
        "weight_in AS passes_received",
        "score",
    )


def transfer_markets(performances: DataFrame) -> DataFrame:
    """Assign each team to a market: a connected component of teams linked by shared players.

    Each of a player's teams gets a single edge to that player's lowest team ID, which yields the
    same components as adding an edge for every pair.
    """
    memberships = performances.select("player_id", "team_id").distinct()
    min_team_ids = memberships.groupBy("player_id").agg(F.min("team_id").alias("home"))
    edges = (
        null_safe_join(memberships, min_team_ids, ["player_id"])
        .groupBy("team_id", "home")
        .count()
    )
    edges = materialize(edges)
    roots = component_roots(edges.selectExpr("team_id AS a", "home AS b"))
    teams = (
        edges.groupBy("team_id")
        .agg(expr("sum(if(team_id = home, count, 0)) AS own_players"))
        .join(roots.withColumnRenamed("node", "team_id"), "team_id", "left")
        .withColumn("market_id", coalesce("root", "team_id"))
    )
    market_sizes = teams.groupBy("market_id").agg(
        count("*").alias("market_teams"), F.sum("own_players").alias("market_players")
    )
    team_markets = null_safe_join(teams, market_sizes, ["market_id"])
    return team_markets.select("team_id", "market_id", "market_teams", "market_players")


def zone_threat(positions: DataFrame) -> DataFrame:
    """Compute each mirrored zone's discounted probability of the ball reaching a penalty area.

    Spark aggregates ball movements into transition counts between the 63 zones. Only this
    fixed-size matrix is collected to the driver, where the linear system is solved exactly.
    """
    ball_points = points(positions.filter(is_ball())).filter(is_on_pitch())
    with_previous = with_adjacent_rows(
        ball_points.withColumn("zone", mirrored_zone()),
        ["match_id", "period"],
        ["zone"],
        MAX_STEP_SECONDS,
    )
    transitions = with_previous.groupBy(
        coalesce("previous.zone", "zone").alias("origin"), "zone"
    ).count()
    origins, destinations, counts = (
        column.to_numpy() for column in transitions.toArrow().columns
    )

    transition_counts = np.zeros((NUM_ZONES, NUM_ZONES), dtype=np.int64)
    transition_counts[origins, destinations] = counts
    np.fill_diagonal(transition_counts, 0)
    exit_counts = transition_counts.sum(axis=1)
    zone_x, zone_y = np.divmod(np.arange(NUM_ZONES, dtype=np.int32), NUM_ZONES_Y)
    in_penalty_area = (zone_x >= PENALTY_MIN_ZONE_X) & (zone_y <= PENALTY_MAX_ZONE_Y)
    discounted_probs = (
        THREAT_DISCOUNT * transition_counts / np.maximum(exit_counts, 1)[:, None]
    )
    discounted_probs[in_penalty_area] = 0
    threat = np.linalg.solve(
        np.eye(NUM_ZONES) - discounted_probs, in_penalty_area.astype(float)
    ).clip(0, 1)

    zones = pa.table(
        {"zone_x": zone_x, "zone_y": zone_y, "moves": exit_counts, "threat": threat}
    )
    return positions.sparkSession.createDataFrame(zones.take(np.unique(destinations)))


def zone_profiles(positions: DataFrame) -> DataFrame:
    """Build a ``vector`` of sample counts per mirrored zone for each person (``id``)."""
    zone_counts = (
        positions.filter(is_person() & is_on_pitch())
        .groupBy(col("trackable_object").alias("id"), mirrored_zone().alias("zone"))
        .count()
    )
    count_maps = zone_counts.groupBy("id").agg(
        map_from_entries(collect_list(struct("zone", "count"))).alias("counts")
    )
    vector_expr = f"transform(sequence(0, {NUM_ZONES - 1}), zone -> coalesce(counts[zone], 0)) AS vector"
    return count_maps.selectExpr("id", vector_expr)


def similar_players(positions: DataFrame, k: int = 5) -> DataFrame:
    """Find each person's exact ``k`` nearest neighbours by cosine similarity of zone profiles."""
    return nearest_neighbours(zone_profiles(positions), k).selectExpr(
        "id AS trackable_object", "place", "neighbour AS neighbour_object", "similarity"
    )
