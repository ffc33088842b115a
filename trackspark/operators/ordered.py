"""Window functions over groups too large for one task.

A window partitioned by match alone would sort a skewed match in a single task. These operators
split each group into slices along its sort order, process the slices in parallel and correct for
the slice boundaries, so the results equal those of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from trackspark.sources.scratch import materialize

SLICE_SECONDS = 60

# Maps each aggregation name to its aggregate function and a combiner for two partial results.
RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def clock_slice(seconds: Column) -> Column:
    """Return the one-minute bucket that contains a match clock value."""
    return floor(seconds / SLICE_SECONDS)


def with_range_slice(
    rows: DataFrame, order: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order`` and add the zero-based partition id as ``slice``.

    Slices are roughly equal in size regardless of skew. Spark chooses ``num_slices`` if omitted.
    Boundaries are sampled, so the result is materialized to give all readers the same slices.
    """
    ranged = (
        rows.repartitionByRange(num_slices, *order)
        if num_slices
        else rows.repartitionByRange(*order)
    )
    return materialize(ranged.withColumn("slice", spark_partition_id()))


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global zero-based row number by ``order``. Only the slice sizes are collected."""
    sliced = with_range_slice(rows, order)
    sizes = dict(sliced.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = get(lit(list(offsets)).cast("array<bigint>"), "slice")
    local_index = row_number().over(Window.partitionBy("slice").orderBy(*order)) - 1
    return sliced.withColumn(name, offset + local_index).drop("slice")


def with_adjacent_rows(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_gap: float,
    before: Sequence[str] = ("previous",),
    after: Sequence[str] = (),
) -> DataFrame:
    """Add lag and lead rows within each key, ordered by ``timestamp``.

    Each name in ``before`` and ``after``, nearest first, becomes a struct of ``timestamp`` and
    ``columns``. It is null if any intervening gap between rows exceeds ``max_gap`` seconds.
    Timestamps must be unique within a key.

    Rows near a slice boundary are replicated to the adjacent slice, so one shuffle is enough. The
    result is partitioned by ``keys`` and a new column ``clock_slice``.
    """

    def overlap(names: Sequence[str]) -> float:
        # The extra second allows for rounding error when comparing gaps.
        return max_gap * len(names) + 1 if names else 0

    ts = col("timestamp")
    target_slices = sequence(
        clock_slice(ts - overlap(after)), clock_slice(ts + overlap(before))
    )
    window = Window.partitionBy(*keys, "clock_slice").orderBy(ts)

    adjacent = {}
    for shift, names in ((lag, before), (lead, after)):
        last_ts, is_contiguous = ts, lit(True)
        for offset, name in enumerate(names, start=1):
            shifted_ts = shift(ts, offset).over(window)
            values = (
                shift(column, offset).over(window).alias(column) for column in columns
            )
            is_contiguous = is_contiguous & (F.abs(last_ts - shifted_ts) <= max_gap)
            adjacent[name] = when(
                is_contiguous, struct(shifted_ts.alias("timestamp"), *values)
            )
            last_ts = shifted_ts

    replicated = rows.withColumn("clock_slice", explode(target_slices))
    return replicated.withColumns(adjacent).filter(
        col("clock_slice") == clock_slice(ts)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_of: Column,
    **aggregations: tuple[str, Column],
) -> DataFrame:
    """Add running aggregates over all preceding rows of the same key, excluding the current row.

    Each keyword is a new column, given as ``("sum" | "min" | "max", value)``. With no preceding
    rows, a sum is 0 and the others are null. A sum of ones gives a row number; the maximum of a
    struct that starts with the sort columns gives the previous row.

    ``slice_of`` must be non-decreasing along ``order``; neither it nor the keys may be null. The
    per-key sort covers only one summary row per slice. ``rows`` is read twice, so materialize it
    first if it is expensive to compute.
    """
    values = {f"_value_{name}": value for name, (_, value) in aggregations.items()}
    sliced = rows.withColumns({"_slice": slice_of, **values})
    slice_keys = [*keys, "_slice"]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*slice_keys).orderBy(*order).rowsBetween(*frame_bounds)
    )
    preceding_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame_bounds)
    )

    slice_aggs = []
    carry_cols = {}
    local_cols = {}
    combined_cols = {}
    for name, (agg_name, _) in aggregations.items():
        aggregate, combine = RUNNING_AGGREGATES[agg_name]
        value_col = f"_value_{name}"
        carry_col = f"_carry_{name}"
        slice_aggs.append(aggregate(value_col).alias(carry_col))
        carry_cols[carry_col] = aggregate(carry_col).over(preceding_slices)
        local_cols[name] = aggregate(value_col).over(preceding_rows)
        combined_cols[name] = combine(col(name), col(carry_col))

    slice_prefixes = (
        sliced.groupBy(*slice_keys).agg(*slice_aggs).withColumns(carry_cols)
    )
    joined = sliced.withColumns(local_cols).join(slice_prefixes, slice_keys)
    return joined.withColumns(combined_cols).select(*rows.columns, *aggregations)


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_of: Column,
    starts: str,
    name: str,
) -> DataFrame:
    """Number each key's sessions from 1. A session begins where the ``starts`` column is true."""
    start_flag = col(starts).cast("long")
    counted = with_running_aggregates(
        rows, keys, order, slice_of, **{name: ("sum", start_flag)}
    )
    return counted.withColumn(name, col(name) + start_flag)
