"""Top-N selection and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from trackspark.operators.joins import null_safe_join
from trackspark.operators.ordered import with_running_aggregates


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a one-based row number in ``place``.

    Spark plans this as a window group limit that every map task applies before the shuffle, so a
    hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key, never mixing values from different rows."""
    return top_per_key(rows, keys, order, 1).drop("place")


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_cols: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank within its key by descending ``score_cols``, like SQL ``RANK``.

    Only the histogram of the scores is sorted, never a key's rows.
    """
    histogram = rows.groupBy(*keys, *score_cols).agg(count("*").alias("_tied"))
    ranked = with_running_aggregates(
        histogram,
        keys,
        order=[desc(column) for column in score_cols],
        slice_of=-col(score_cols[0]),
        _ahead=("sum", col("_tied")),
    )
    ranks = ranked.select(
        *keys, *score_cols, (col("_ahead") + 1).cast("int").alias(name)
    )
    return null_safe_join(rows, ranks, [*keys, *score_cols])
