"""Predict the ball holder from position data alone."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    min_by,
    rint,
    sqrt,
    struct,
)

from trackspark.analytics.tracks import (
    INSTANT_KEYS,
    MAX_STEP_SECONDS,
    TRACK_KEYS,
    points,
)
from trackspark.functions.pitch import HALF_LENGTH, is_ball, is_person, squared_distance
from trackspark.learning.halves import WEIGHT_DIGITS, cross_predict, with_features
from trackspark.operators.joins import null_safe_join
from trackspark.operators.ordered import with_adjacent_rows
from trackspark.sources.scratch import Scratch, materialize

# Distance to the ball at the current and two previous detections. The median ignores one outlier.
FEATURES = {
    "now": "log1p(gap)",
    "before": "log1p(gap_1)",
    "typical": "log1p(greatest(least(gap, gap_1), least(greatest(gap, gap_1), gap_2)))",
}
# Training quantizes features to this many steps per unit, leaving at most 25 values per feature.
FEATURE_STEPS = 5
# Fallback when the training data has fewer than two classes: predict the nearest candidate.
BASELINE_WEIGHTS = (-1.0, 0.0, 0.0)


def predict_holders(positions: DataFrame, possession: DataFrame) -> DataFrame:
    """Return the labelled and predicted holder for each instant with the ball and a person in view.

    A logistic regression model scores every visible person, and the highest scorer is predicted.
    """
    labels = possession.groupBy("timestamp", "match_id").agg(
        F.min("trackable_object").alias("labelled_object")
    )
    ball_df = points(positions.filter(is_ball())).selectExpr(
        *INSTANT_KEYS, "x AS ball_x", "y AS ball_y"
    )
    labelled_ball_df = materialize(
        null_safe_join(ball_df, labels, ["timestamp", "match_id"])
    )
    ball_distance = least(
        sqrt(squared_distance("ball_x", "ball_y")), lit(2 * HALF_LENGTH)
    )
    people_df = null_safe_join(
        points(positions.filter(is_person())), labelled_ball_df, INSTANT_KEYS, "inner"
    )
    lag_cols = ["previous", "earlier"]
    candidates = (
        with_adjacent_rows(
            people_df.withColumn("gap", ball_distance),
            TRACK_KEYS,
            ["gap"],
            MAX_STEP_SECONDS,
            lag_cols,
        )
        .withColumn("gap_1", coalesce("previous.gap", "gap"))
        .withColumn("gap_2", coalesce("earlier.gap", "gap"))
        .withColumns({name: expr(formula) for name, formula in FEATURES.items()})
        .select(*INSTANT_KEYS, "trackable_object", "labelled_object", *FEATURES)
    )
    top_candidate = min_by(
        "trackable_object", struct(-col("score"), "trackable_object")
    )
    # There are about as many candidates as positions, so only the result is kept after this call.
    with Scratch(positions.sparkSession) as scratch:
        predictions = materialize(
            cross_predict(scratch.keep(candidates), _fit_and_score)
            .groupBy(*INSTANT_KEYS, "labelled_object")
            .agg(
                count("*").alias("candidates"), top_candidate.alias("predicted_object")
            )
        )
    return predictions.select(
        "match_id",
        "period",
        "timestamp",
        "candidates",
        "labelled_object",
        "predicted_object",
    )


def _fit_and_score(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fit on a bounded histogram, so iterations never rescan the data, and score ``candidates``."""
    label = expr("int(trackable_object = labelled_object) AS label")
    quantized_features = (
        rint(col(name) * FEATURE_STEPS) / FEATURE_STEPS for name in FEATURES
    )
    labelled_df = training.filter("labelled_object IS NOT NULL")
    histogram = materialize(
        labelled_df.groupBy(label, *quantized_features)
        .count()
        .toDF("label", *FEATURES, "n")
    )
    weights = BASELINE_WEIGHTS
    if histogram.selectExpr("min(label) < max(label)").first()[0]:
        estimator = LogisticRegression(
            weightCol="n", regParam=1e-3, tol=1e-4, maxIter=30
        )
        coefficients = estimator.fit(
            with_features(histogram, list(FEATURES))
        ).coefficients
        weights = coefficients.toArray().round(WEIGHT_DIGITS).tolist()
    score = sum(col(name) * weight for name, weight in zip(FEATURES, weights))
    return candidates.withColumn("score", score)
