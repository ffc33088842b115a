"""Mergeable quantile sketches stored as DataFrames.

See Masson, Rim and Lee, "DDSketch: A Fast and Fully-Mergeable Quantile Sketch with Relative-Error
Guarantees" (2019). A sketch counts values in buckets that grow geometrically. Sketches merge by
adding counts, so the result is independent of row order and partitioning, and a stored sketch can
be merged with one from the next crawl.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    get,
    greatest,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from trackspark.llm.expressions import running

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold are treated as zero.
MIN_INDEXABLE_VALUE = 1e-6


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch (``bucket``, ``count``) of the non-null, non-negative values for each key."""
    scaled = greatest(col(value_col) / MIN_INDEXABLE_VALUE, lit(1.0))
    bucket = ceil(log(scaled) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return one row per key with its value ``count`` and a column for each named quantile.

    Each estimate is within ``RELATIVE_ERROR`` of the lowest value that has the requested fraction
    of values at or below it. A key has at most a few thousand buckets, regardless of its count.
    """
    buckets = sort_array(collect_list(struct("bucket", "count"))).alias("buckets")
    histograms = sketches.groupBy(*keys).agg(F.sum("count").alias("count"), buckets)

    def estimate_quantile(probability: float) -> Column:
        counts_below = F.filter(
            "reached", lambda cumulative: cumulative / col("count") < probability
        )
        bucket = get("buckets.bucket", size(counts_below))
        estimate = (
            MIN_INDEXABLE_VALUE
            * 2
            / (1 + BUCKET_GROWTH_FACTOR)
            * F.pow(lit(BUCKET_GROWTH_FACTOR), bucket)
        )
        return when(bucket > 0, estimate).otherwise(0.0)

    quantile_cols = (
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    cumulative_histograms = histograms.withColumn(
        "reached", running(col("buckets.count"))
    )
    return cumulative_histograms.select(*keys, "count", *quantile_cols)
