"""Strict date parsers for match documents, since Spark's casts alone are too permissive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})?"


def calendar_day(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null for any other format or an invalid date."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def wall_clock(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[zone]`` as local time, ignoring the zone; null if invalid."""
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    return when(
        text.rlike(rf"\A{DATE_PATTERN}T{TIME_PATTERN}{TIMEZONE_PATTERN}\z"), local_time
    )
