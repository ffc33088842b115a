"""Team shape and pitch control metrics, computed per instant and aggregated per period."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from trackspark.analytics.tracks import INSTANT_KEYS, points, with_teams
from trackspark.functions import geometry
from trackspark.functions.pitch import is_person
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize

SHARD_OBJECTS = 4096
SHARDS_PER_MERGE = 16


def team_shape(
    positions: DataFrame, teams: DataFrame, shard_objects: int = SHARD_OBJECTS
) -> DataFrame:
    """Compute each team's mean length, width and convex hull area per period.

    Only instants with at least three of the team's players are included.
    """
    keys = [*INSTANT_KEYS, "team_id"]
    shapes = _collect_player_points(
        positions, teams, keys, ["x", "y"], geometry.hull_points, shard_objects
    )
    shape_metrics = shapes.filter("players >= 3").withColumns(
        {
            "length": array_max("points.x") - array_min("points.x"),
            "width": array_max("points.y") - array_min("points.y"),
            "area": arrow_udf(geometry.hull_area, "double")("points"),
        }
    )
    return shape_metrics.groupBy("match_id", "period", "team_id").agg(
        count("*").alias("shapes"),
        avg("length").alias("mean_length"),
        avg("width").alias("mean_width"),
        avg("area").alias("mean_area"),
        F.max("area").alias("max_area"),
    )


def pitch_control(
    positions: DataFrame, teams: DataFrame, shard_objects: int = SHARD_OBJECTS
) -> DataFrame:
    """Count the grid cells each team controls per period.

    At every instant, each cell is assigned to the nearest player. Only instants with at least two
    teams are included. Cells are counted inside a UDF and never exploded into rows.
    """
    fields = ["team_id", "x", "y"]
    instants = _collect_player_points(
        positions,
        teams,
        INSTANT_KEYS,
        fields,
        geometry.controlling_points,
        shard_objects,
    )
    multi_team_instants = instants.filter(
        "array_min(points.team_id) < array_max(points.team_id)"
    )
    team_cells_udf = arrow_udf(
        geometry.team_cells, "array<struct<team_id: bigint, cells: bigint>>"
    )
    return (
        multi_team_instants.withColumn("won", team_cells_udf("points"))
        .select("match_id", "period", inline("won"))
        .groupBy("match_id", "period", "team_id")
        .agg(count("*").alias("instants"), F.sum("cells").alias("cells"))
        .withColumn("share", col("cells") / (geometry.NUM_CELLS * col("instants")))
    )


def _collect_player_points(
    positions: DataFrame,
    teams: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    prune_points: Callable[[pa.Array], pa.Array],
    shard_objects: int,
) -> DataFrame:
    """Group by ``keys`` and return the ``players`` count and a sorted ``points`` array.

    The array size is bounded by the match's player count, which is checked first. Matches with more
    than ``shard_objects`` players are sharded and merged by tree aggregation, with ``prune_points``
    dropping the points that cannot affect the metric.
    """
    agg_exprs = [
        F.sum("players").alias("players"),
        sort_array(collect_list("point")).alias("points"),
    ]
    teams = materialize(teams)
    shard_counts = teams.groupBy("match_id").agg(
        ceil(count("*") / shard_objects).alias("shards")
    )
    num_shards = shard_counts.agg(F.max("shards")).first()[0] or 1
    if num_shards > 1:
        teams = null_safe_join(teams, shard_counts, ["match_id"])
    player_points = with_teams(
        points(positions.filter(is_person())), teams
    ).withColumns({"point": struct(*fields), "players": lit(1)})
    columns = [*keys, "point", "players"]
    if num_shards == 1:
        # Repartition first: partial aggregation into lists would not reduce the shuffle size.
        return (
            player_points.select(*columns)
            .repartition(*keys)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )

    shard_id = pmod(xxhash64("trackable_object"), col("shards"))
    sharded_points = player_points.filter("shards > 1").withColumn("shard", shard_id)
    prune_udf = arrow_udf(
        prune_points, f"array<{player_points.schema['point'].dataType.simpleString()}>"
    )
    while num_shards > 1:
        sharded_points = (
            sharded_points.groupBy(*keys, "shard")
            .agg(*agg_exprs)
            .withColumn("points", prune_udf("points"))
            .select(
                *keys, "shard", "players", posexplode("points").alias("place", "point")
            )
            .withColumn("players", expr("if(place = 0, players, 0)"))
            .withColumn("shard", expr(f"shard DIV {SHARDS_PER_MERGE}"))
        )
        num_shards = math.ceil(num_shards / SHARDS_PER_MERGE)
    combined_points = (
        player_points.filter("shards = 1")
        .select(*columns)
        .union(sharded_points.select(*columns))
    )
    return combined_points.groupBy(*keys).agg(*agg_exprs)
