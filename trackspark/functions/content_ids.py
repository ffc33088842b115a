"""Deterministic fact ids: the SHA-256 hash of a row's values, so duplicate rows get the same id.

Value formatting and order must stay compatible with the ids already stored in warehouses.
Values are concatenated without a separator, so different rows can collide; loads check for this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    initcap,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

NULL_TEXT = "nan"
# A double round-trips with at most 17 significant digits. Precision 15 also covers shorter forms,
# padded with trailing zeros; precision 1 is only needed for the very smallest doubles.
CANDIDATE_PRECISIONS = (1, 15, 16, 17)
# Longer than the run of zeros between the decimal point and the significant digits of any double.
ZERO_PADDING = "0" * 330


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip decimal, with no exponent: ``3.0``, ``0.0005``.

    Negative zero is normalized to ``0.0`` because it represents the same position.
    """
    magnitude = F.abs(value)
    uses_exponent = (magnitude >= 1e7) | ((magnitude < 1e-3) & (magnitude > 0))
    return when(uses_exponent, _format_shortest_decimal(value)).otherwise(
        (value + 0.0).cast("string")
    )


def _format_shortest_decimal(value: Column) -> Column:
    """Format a very large or small double, for which the JVM's output is not always the shortest."""
    candidates = [
        format_string(f"%.{precision - 1}e", F.abs(value))
        for precision in CANDIDATE_PRECISIONS
    ]
    shortest = coalesce(
        *(when(text.cast("double") == F.abs(value), text) for text in candidates)
    )
    padded_digits = regexp_replace(
        shortest, r"(\d)\.?(\d*)e.*", rf"{ZERO_PADDING}$1$2\{ZERO_PADDING}"
    )
    decimal_pos = (
        substring_index(shortest, "e", -1).try_cast("int") + len(ZERO_PADDING) + 2
    )
    unsigned = regexp_replace(
        overlay(padded_digits, lit("."), decimal_pos, 0), r"^0+(?=\d)|(?<=\d)0+$", ""
    )
    return concat(when(value < 0, "-").otherwise(""), unsigned)


def _format_integer(col_name: str) -> Column:
    return coalesce(concat(col(col_name).cast("string"), lit(".0")), lit(NULL_TEXT))


def _format_decimal(col_name: str) -> Column:
    return coalesce(plain_decimal(col(col_name)), lit(NULL_TEXT))


def position_id() -> Column:
    """Compute the content hash id of a ``spatial_fact`` row."""
    hash_input = concat(
        _format_integer("trackable_object"),
        _format_integer("period"),
        _format_decimal("timestamp"),
        _format_decimal("x"),
        _format_decimal("y"),
        _format_decimal("z"),
        _format_integer("match_id"),
    )
    return sha2(hash_input, 256)


def possession_id() -> Column:
    """Compute the content hash id of a ``possession_fact`` row."""
    hash_input = concat(
        _format_integer("trackable_object"),
        _format_decimal("timestamp"),
        _format_integer("match_id"),
        _format_integer("team_id"),
    )
    return sha2(hash_input, 256)


def performance_id(unrounded_seconds: Column) -> Column:
    """Compute the content hash id of a ``player_performance_fact`` row; null if any input is null."""
    values = [
        col("match_id"),
        col("player_id"),
        col("team_id"),
        plain_decimal(unrounded_seconds),
        replace(col("player_role"), lit(" ")),
        col("goal"),
        col("yellow_card"),
        col("red_card"),
        initcap(col("injured").cast("string")),
        col("own_goal"),
    ]
    return sha2(concat(*(value.cast("string") for value in values)), 256)
