"""Two-fold out-of-sample prediction: no match is scored by a model trained on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod

from trackspark.operators.unions import union_all
from trackspark.session import run_concurrently

# Round fitted weights to this many digits to make predictions reproducible. Task completion order
# only affects the less significant digits.
WEIGHT_DIGITS = 4


def cross_predict(
    df: DataFrame, fit_and_predict: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Train on odd match ids to predict even ones, and vice versa.

    ``fit_and_predict`` receives the training set, which may be empty, and the rows to predict. It
    scans them several times, so ``df`` should be materialized.
    """
    even, odd = (df.filter(pmod("match_id", lit(2)) == fold) for fold in (0, 1))
    jobs = [partial(fit_and_predict, odd, even), partial(fit_and_predict, even, odd)]
    return union_all(run_concurrently(df.sparkSession, jobs))


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble ``columns`` into the ``features`` vector expected by MLlib estimators."""
    return df.withColumn("features", array_to_vector(array(*columns)))
