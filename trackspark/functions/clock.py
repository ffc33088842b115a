"""Parse match clock strings: ``HH:MM:SS`` with optional fractional seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, substr, when

CLOCK_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# End of each period in clock seconds, excluding stoppage time; also the start of the next period.
PERIOD_ENDS = {1: 2700, 2: 5400, 3: 6300, 4: 7200}


def _parts(clock: Column) -> tuple[Column, Column, Column]:
    return (
        clock.substr(1, 2).cast("int"),
        clock.substr(4, 2).cast("int"),
        substr(clock, lit(7)).cast("double"),
    )


def clock_seconds(clock: Column) -> Column:
    """Convert the clock to seconds; null if it is missing or malformed."""
    hours, minutes, seconds = _parts(clock)
    return when(clock.rlike(CLOCK_PATTERN), (hours * 3600 + minutes * 60) + seconds)


def clock_minute(clock: Column) -> Column:
    """Round the clock to the nearest minute (half to even); null if it is missing or malformed."""
    hours, minutes, seconds = _parts(clock)
    minute = rint((hours * 60 + minutes) + seconds / 60).cast("int")
    return when(clock.rlike(CLOCK_PATTERN), minute)


def is_malformed_clock(clock: Column) -> Column:
    """Return true if the string does not match the clock format. Null is not malformed."""
    return clock.isNotNull() & ~clock.rlike(CLOCK_PATTERN)


def playing_time(start: Column, end: Column, match_seconds: Column) -> Column:
    """Compute the seconds played between a roster entry's start and end clocks.

    A null start means an unused substitute (0 seconds); a null end defaults to ``match_seconds``.
    The result is null if either clock is malformed.
    """
    seconds_played = coalesce(clock_seconds(end), match_seconds) - clock_seconds(start)
    is_valid = ~is_malformed_clock(start) & ~is_malformed_clock(end)
    return when(is_valid, when(start.isNull(), 0.0).otherwise(seconds_played))
