"""Detect identity swaps, where the tracker exchanges the object IDs of two people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from trackspark.analytics.tracks import INSTANT_KEYS, points_with_neighbours
from trackspark.functions.pitch import is_person
from trackspark.operators.joins import attach_in_tiles
from trackspark.sources.scratch import materialize

PROXIMITY_METRES = 5
# A pair is flagged when own_error > ERROR_RATIO * swapped_error + MARGIN_METRES.
ERROR_RATIO = 1.5
MARGIN_METRES = 0.5
CELL_SIZE_METRES = 20
# Coordinates further than this from the centre spot are clamped to the outermost grid cells.
GRID_EXTENT_METRES = 1e6


def detect_identity_swaps(positions: DataFrame) -> DataFrame:
    """Find pairs that were close one step ago and are now much nearer each other's predictions.

    Positions are predicted assuming constant velocity from each person's last two points.
    ``own_error`` is the sum of both prediction errors, and ``gain`` is the reduction in error from
    swapping the two IDs. Each pair is evaluated independently.

    At least one point in a swapped pair has an error above half the margin, so only those points
    are candidates, and they are joined only to points in nearby grid cells.
    """
    previous = col("previous")
    earlier = col("earlier")

    def predict_coordinate(axis: str) -> Column:
        velocity = (previous[axis] - earlier[axis]) / (
            previous.timestamp - earlier.timestamp
        )
        return (
            previous[axis] + velocity * (col("timestamp") - previous.timestamp)
        ).alias(axis)

    point_struct = struct(
        col("trackable_object").alias("object"),
        previous.dropFields("timestamp").alias("was"),
        struct("x", "y").alias("seen"),
        struct(*map(predict_coordinate, "xy")).alias("expected"),
    )
    lagged_points = points_with_neighbours(
        positions.filter(is_person()), ("previous", "earlier")
    )
    predictions = materialize(
        lagged_points.filter(earlier.isNotNull()).select(
            *INSTANT_KEYS, point_struct.alias("one")
        )
    )

    left, right = col("one"), col("other")
    candidates = predictions.filter(_prediction_error(left, left) >= MARGIN_METRES / 2)
    neighbours = predictions.withColumnRenamed("one", "other")
    for axis in "xy":
        # The extra metre allows for rounding errors at cell boundaries.
        cell_bounds = (
            _grid_cell_index(left.was[axis] + sign * (PROXIMITY_METRES + 1))
            for sign in (-1, 1)
        )
        candidates = candidates.withColumn(
            f"cell_{axis}", explode(sequence(*cell_bounds))
        )
        neighbours = neighbours.withColumn(
            f"cell_{axis}", _grid_cell_index(right.was[axis])
        )

    own_error = _prediction_error(left, left) + _prediction_error(right, right)
    swapped_error = _prediction_error(left, right) + _prediction_error(right, left)
    # Deduplicate pairs: if both points are candidates, the join matches them in both directions.
    is_canonical_pair = (_prediction_error(right, right) < MARGIN_METRES / 2) | (
        left.object < right.object
    )
    return (
        attach_in_tiles(neighbours, candidates, [*INSTANT_KEYS, "cell_x", "cell_y"])
        .filter(
            is_canonical_pair
            & (_squared_distance(left.was, right.was) <= PROXIMITY_METRES**2)
        )
        .filter(own_error > ERROR_RATIO * swapped_error + MARGIN_METRES)
        .select(
            "match_id",
            "period",
            "timestamp",
            least(left.object, right.object).alias("object_a"),
            greatest(left.object, right.object).alias("object_b"),
            own_error.alias("own_error"),
            (own_error - swapped_error).alias("gain"),
        )
    )


def _squared_distance(start: Column, end: Column) -> Column:
    dx, dy = end.x - start.x, end.y - start.y
    return dx * dx + dy * dy


def _prediction_error(point: Column, reference: Column) -> Column:
    """Return the distance from ``point``'s observed position to ``reference``'s predicted one."""
    return sqrt(_squared_distance(point.seen, reference.expected))


def _grid_cell_index(coordinate: Column) -> Column:
    clamped = least(
        greatest(coordinate, lit(-GRID_EXTENT_METRES)), lit(GRID_EXTENT_METRES)
    )
    return floor(clamped / CELL_SIZE_METRES)
