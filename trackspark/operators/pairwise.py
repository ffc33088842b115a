"""Exact sums of pairwise distances within groups, without generating a row per pair."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from trackspark.functions.arrow import register_pickle_by_value
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import Scratch

MAX_SMALL_GROUP_SIZE = 64
BLOCK_POINTS = 2048
STRIP_POINTS = 32


def pairwise_distance_sums(
    points: DataFrame,
    keys: Sequence[str],
    id_col: str,
    small_group: int = MAX_SMALL_GROUP_SIZE,
    block_points: int = BLOCK_POINTS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return one row per group with ``keys``, its number of ``points`` and their ``distance_sum``.

    ``points`` has ``x``, ``y``, a ``weight`` (the point's multiplicity) and a column named by
    ``id_col`` that is unique within a group. Rows with a null coordinate are not counted as points,
    but their group still appears in the result.

    Groups of up to ``small_group`` points, the usual case, are summed in the JVM from a single
    array. Larger groups are split into blocks of about ``block_points``, and each tile (a pair of
    blocks) is summed independently, which distributes both memory and compute across the cluster.

    If ``scratch`` is given, the points are computed once and materialized there. Large groups are
    then identified up front, and the joins are skipped if there are none.
    """
    point = struct("x", "y", col("weight").cast("double").alias("weight"))
    has_coordinates = col("x").isNotNull() & col("y").isNotNull()
    rows = points.select(*keys, id_col, when(has_coordinates, point).alias("point"))
    if scratch:
        rows = scratch.keep(rows)
    large_groups = (
        rows.groupBy(*keys)
        .agg(count("point").alias("points"))
        .filter(col("points") > small_group)
        .select(*keys, ceil(col("points") / block_points).alias("blocks"))
    )
    if scratch:
        large_groups = scratch.keep(large_groups)
        if large_groups.isEmpty():
            return _sum_small_groups(rows, keys)
    small_sums = _sum_small_groups(
        null_safe_join(rows, large_groups, keys, "left_anti"), keys
    )
    tile_sums = _sum_tile_distances(
        null_safe_join(rows, large_groups, keys, "inner"), keys, id_col
    )
    large_sums = tile_sums.groupBy(*keys).agg(F.sum("points"), F.sum("part"))
    return small_sums.union(large_sums)


def _sum_small_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = rows.groupBy(*keys).agg(sort_array(collect_list("point")).alias("members"))
    total = _sum_distances_within("members").alias("distance_sum")
    return groups.select(*keys, size("members").alias("points"), total)


def _sum_distances_within(points_col: str) -> Column:
    def sum_distances_to_preceding(point: Column, index: Column) -> Column:
        def add_distance(acc: Column, other: Column) -> Column:
            dx, dy = point.x - other.x, point.y - other.y
            return acc + other.weight * sqrt(dx * dx + dy * dy)

        return point.weight * aggregate(
            F.slice(points_col, 1, index), lit(0.0), add_distance
        )

    per_point = transform(points_col, sum_distances_to_preceding)
    return aggregate(per_point, lit(0.0), lambda acc, x: acc + x)


def _sum_tile_distances(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    replicated = rows.select(
        *keys,
        "point",
        pmod(xxhash64(id_col), col("blocks")).alias("block"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("partner"),
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    tiles = replicated.groupBy(*keys, low.alias("low"), high.alias("high")).agg(
        expr("collect_list(point) FILTER (WHERE block <= partner) AS lows"),
        expr("collect_list(point) FILTER (WHERE block >= partner) AS highs"),
    )
    tile_sum = arrow_udf(_sum_distances_between, "double")("lows", "highs")
    # Diagonal tiles include every pair twice, so halve their sum. Points are counted only there.
    is_diagonal = col("low") == col("high")
    return tiles.select(
        *keys,
        when(is_diagonal, size("lows")).otherwise(0).alias("points"),
        (tile_sum * when(is_diagonal, 0.5).otherwise(1.0)).alias("part"),
    )


def _sum_distances_between(lows: pa.Array, highs: pa.Array) -> pa.Array:
    sums = np.zeros(len(lows))
    for tile, (low, high) in enumerate(zip(lows, highs)):
        x, y, weight = (field.to_numpy() for field in low.values.flatten())
        other_x, other_y, other_weight = (
            field.to_numpy() for field in high.values.flatten()
        )
        for start in range(0, len(x), STRIP_POINTS):
            chunk = slice(start, start + STRIP_POINTS)
            distances = np.sqrt(
                (x[chunk, None] - other_x) ** 2 + (y[chunk, None] - other_y) ** 2
            )
            sums[tile] += np.einsum("ij,j->i", distances, other_weight) @ weight[chunk]
    return pa.array(sums)


register_pickle_by_value(__name__)
