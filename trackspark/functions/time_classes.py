"""Fixed-width time buckets over the match clock, used to group reports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, floor, lit, rint, when


@dataclass(frozen=True)
class TimeClasses:
    """Time buckets of ``width`` seconds, from 0 through the bucket that contains ``horizon``.

    Jobs group by bucket number and build the label last, once per output row.
    """

    width: int
    horizon: int = 9000

    @property
    def end(self) -> int:
        """The exclusive upper bound of the last bucket, in seconds."""
        return (self.horizon // self.width + 1) * self.width

    def covers(self, time_col: str = "timestamp") -> Column:
        return (col(time_col) >= 0) & (col(time_col) < self.end)

    def number(self, time_col: str = "timestamp") -> Column:
        """Return the zero-based bucket number of a clock value; null if out of range."""
        return when(
            self.covers(time_col), floor(col(time_col) / self.width).cast("int")
        )

    def among(
        self, buckets: Iterable[int | None], time_col: str = "timestamp"
    ) -> Column:
        """Build a filter for ``buckets``, using ranges to allow Parquet predicate pushdown."""

        def is_in_bucket(bucket: int | None) -> Column:
            if bucket is None:
                return ~self.covers(time_col)
            start = bucket * self.width
            return (col(time_col) >= start) & (col(time_col) < start + self.width)

        return reduce(or_, map(is_in_bucket, buckets), lit(False))

    def label(self, bucket_col: str = "class_no") -> Column:
        """Format the bucket's bounds in rounded minutes, such as ``5-10``; null for a null bucket."""
        start = col(bucket_col) * self.width
        bounds = [
            rint(seconds / 60).cast("int")
            for seconds in (start, start + self.width - 1)
        ]
        return concat(bounds[0].cast("string"), lit("-"), bounds[1].cast("string"))


FIVE_MINUTES = TimeClasses(300)
TWO_MINUTES = TimeClasses(120)
