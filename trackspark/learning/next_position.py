"""Predict each tracked person's next position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, when

from trackspark.analytics.tracks import MAX_HUMAN_SPEED, point_steps
from trackspark.functions.pitch import is_person
from trackspark.learning.halves import WEIGHT_DIGITS, cross_predict
from trackspark.sources.scratch import materialize

CASE = ["match_id", "period", "trackable_object", "timestamp", "x", "y"]


def predict_positions(positions: DataFrame) -> DataFrame:
    """Return the actual and predicted position for each point with at least two predecessors.

    The prediction extrapolates the last plausible step, scaling its velocity by a damping factor
    fitted by least squares. A point far from its prediction is likely a tracking jump.
    """
    lag_columns = ("previous", "earlier", "earliest")
    steps = point_steps(positions.filter(is_person()), lag_columns).filter(
        "earlier IS NOT NULL"
    )
    stationary = struct(
        "previous.x", "previous.y", lit(0.0).alias("ahead_x"), lit(0.0).alias("ahead_y")
    )
    motion = coalesce(
        _extrapolate_step("earlier", "previous"),
        _extrapolate_step("earliest", "earlier"),
        stationary,
    )
    cases = materialize(steps.select(*CASE, "speed", motion.alias("course")))
    return cross_predict(cases, _fit_and_predict)


def _extrapolate_step(start: str, end: str) -> Column:
    """Return a step's endpoint and displacement extrapolated to the row's time; null for a jump."""
    dx, dy, dt = (
        col(end)[field] - col(start)[field] for field in ("x", "y", "timestamp")
    )
    horizon = col("timestamp") - col(end)["timestamp"]
    motion = struct(
        f"{end}.x",
        f"{end}.y",
        (dx / dt * horizon).alias("ahead_x"),
        (dy / dt * horizon).alias("ahead_y"),
    )
    return when(sqrt(dx * dx + dy * dy) <= MAX_HUMAN_SPEED * dt, motion)


def _fit_and_predict(training: DataFrame, cases: DataFrame) -> DataFrame:
    least_squares = """try_divide(
        sum((x - course.x) * course.ahead_x + (y - course.y) * course.ahead_y),
        sum(course.ahead_x * course.ahead_x + course.ahead_y * course.ahead_y)
    )"""
    estimate = (
        training.filter(col("speed") <= MAX_HUMAN_SPEED)
        .selectExpr(least_squares)
        .first()[0]
    )
    damping = 1.0 if estimate is None else round(estimate, WEIGHT_DIGITS)
    motion = col("course")
    predictions = {
        f"predicted_{axis}": motion[axis] + damping * motion[f"ahead_{axis}"]
        for axis in "xy"
    }
    return cases.withColumns(predictions).select(*CASE, *predictions)
