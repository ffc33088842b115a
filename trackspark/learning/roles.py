"""Classify each player's role in a match from their tracked positions."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, get, lit, when, zeroifnull

from trackspark.analytics.tracks import deduplicate_performances, with_trackable_objects
from trackspark.functions.pitch import (
    normalize_to_first_period,
    has_coordinates,
    is_on_pitch,
)
from trackspark.learning.halves import cross_predict, with_features
from trackspark.learning.orientation import TEAM_KEYS, team_centres
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize

UNUSED_ROLE = "Substitute"
MIN_SAMPLES = 10
# Mean position normalized by attacking direction, both absolute and relative to the team centre.
FEATURES = {
    "depth": "x * direction",
    "side": "y * direction",
    "depth_in_team": "(x - centre_x) * direction",
    "side_in_team": "(y - centre_y) * direction",
}


def predict_roles(
    positions: DataFrame, performances: DataFrame, players: DataFrame
) -> DataFrame:
    """Return each tracked player's recorded and predicted role per match.

    Mean positions for a role cluster in one region of the pitch, so Gaussian naive Bayes suits the
    task. It also trains in a single pass.
    """
    position_aggs = (
        avg(when(is_on_pitch(), normalize_to_first_period(axis))).alias(axis)
        for axis in "xy"
    )
    means = (
        positions.filter(has_coordinates())
        .groupBy("match_id", "trackable_object")
        .agg(count("*").alias("samples"), *position_aggs)
    )
    roster = with_trackable_objects(
        deduplicate_performances(performances, "team_id", "player_role"), players
    )
    tracked_players = materialize(
        null_safe_join(roster, means, ["match_id", "trackable_object"], "inner")
    )
    cases = materialize(
        null_safe_join(tracked_players, team_centres(tracked_players), TEAM_KEYS)
        .filter((col("player_role") != UNUSED_ROLE) & (col("samples") >= MIN_SAMPLES))
        .withColumns(
            {name: zeroifnull(expr(formula)) for name, formula in FEATURES.items()}
        )
    )
    return cross_predict(with_features(cases, list(FEATURES)), _fit_and_predict)


def _fit_and_predict(training: DataFrame, cases: DataFrame) -> DataFrame:
    indexer = StringIndexer(inputCol="player_role", outputCol="label")
    indexer_model = indexer.setStringOrderType("alphabetAsc").fit(training)
    if len(indexer_model.labels) > 1:
        cases = (
            NaiveBayes(modelType="gaussian")
            .fit(indexer_model.transform(training))
            .transform(cases)
        )
    else:
        cases = cases.withColumn("prediction", lit(0))
    role = get(
        lit(indexer_model.labels).cast("array<string>"), col("prediction").cast("int")
    )
    return cases.select(
        "match_id", "player_id", "samples", "player_role", role.alias("predicted_role")
    )
