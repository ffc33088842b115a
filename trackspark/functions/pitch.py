"""Pitch dimensions and position expressions. Coordinates are in metres from the centre spot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, try_divide, when

# The ball's trackable object id.
BALL = 55
HALF_LENGTH = 52.5
HALF_WIDTH = 34.0
# Mirrored zones use absolute coordinates, mapping the whole pitch onto one quadrant.
ZONE_LENGTH = 6
ZONE_WIDTH = 5
NUM_ZONES_X = int(HALF_LENGTH // ZONE_LENGTH) + 1
NUM_ZONES_Y = int(HALF_WIDTH // ZONE_WIDTH) + 1
NUM_ZONES = NUM_ZONES_X * NUM_ZONES_Y


def is_ball() -> Column:
    return col("trackable_object") == BALL


def is_person() -> Column:
    """Return true for players and referees."""
    return col("trackable_object") != BALL


def has_coordinates() -> Column:
    """Return true if both ``x`` and ``y`` are non-null."""
    return col("x").isNotNull() & col("y").isNotNull()


def is_on_pitch() -> Column:
    x_in_bounds = col("x").between(-HALF_LENGTH, HALF_LENGTH)
    return x_in_bounds & col("y").between(-HALF_WIDTH, HALF_WIDTH)


def normalize_to_first_period(coordinate: str) -> Column:
    """Negate a coordinate in even periods to account for the teams changing ends."""
    return when(col("period") % 2 == 0, -col(coordinate)).otherwise(col(coordinate))


def mirrored_zone() -> Column:
    """Return the row's zone index, ``zone_x * NUM_ZONES_Y + zone_y``; null if off the pitch."""
    zone_x = floor(F.abs("x") / ZONE_LENGTH)
    zone_y = floor(F.abs("y") / ZONE_WIDTH)
    return when(is_on_pitch(), (zone_x * NUM_ZONES_Y + zone_y).cast("int"))


def squared_distance(other_x: str, other_y: str) -> Column:
    """Compute the squared distance from ``x`` and ``y`` to another pair of coordinate columns."""
    dx = col("x") - col(other_x)
    dy = col("y") - col(other_y)
    return dx * dx + dy * dy


def speed_between(start: Column, end: Column) -> Column:
    """Compute the speed in m/s from ``start`` to a later ``end``, both (timestamp, x, y) structs."""
    dx, dy, seconds = (end[field] - start[field] for field in ("x", "y", "timestamp"))
    return sqrt(dx * dx + dy * dy) / seconds


def interpolate_coordinate(
    start: Column, end: Column, axis: str, clock: str = "timestamp"
) -> Column:
    """Linearly interpolate a coordinate between ``start`` and ``end`` at the row's ``clock``."""
    start_time = start["timestamp"]
    fraction = try_divide(col(clock) - start_time, end["timestamp"] - start_time)
    return start[axis] + (end[axis] - start[axis]) * fraction
