"""Forecast match outcomes (home win, draw or away win) from historical results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, var_pop, when, zeroifnull

from trackspark.operators.joins import null_safe_join
from trackspark.operators.ordered import with_row_number

# The most recent 1 / HOLDOUT_DIVISOR of the matches form the holdout set.
HOLDOUT_DIVISOR = 5
# Estimates use a prior equivalent to this many matches between equally strong teams.
PRIOR_MATCHES = 3
PRIOR_VARIANCE = 3.0
# Probability floor for every outcome, however one-sided the match.
MIN_PROBABILITY = 0.005


def forecast_latest(matches: DataFrame) -> DataFrame:
    """Forecast the most recent fifth of the matches, training on all earlier ones."""
    num_matches = matches.count()
    numbered = with_row_number(matches, ["date_played", "id"], "earlier")
    is_training = col("earlier") < num_matches - math.ceil(
        num_matches / HOLDOUT_DIVISOR
    )
    return forecast(numbered.filter(is_training), numbered.filter(~is_training))


def forecast(training: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return each fixture's actual ``outcome`` and predicted ``p_home``, ``p_draw`` and ``p_away``.

    A team's strength is its mean goal margin adjusted for home advantage and shrunk towards 0.
    Unknown teams have strength 0. A fixture's margin follows a logistic distribution centred on the
    home advantage plus the strength difference; a margin within half a goal of 0 is a draw.
    """
    margin = col("home_team_score").cast("double") - col("away_team_score")
    num_matches, home_advantage, variance = training.agg(
        count("*"), zeroifnull(avg(margin)), zeroifnull(var_pop(margin))
    ).first()
    data_weight = num_matches / (num_matches + PRIOR_MATCHES)
    home_advantage *= data_weight
    scale = (
        math.sqrt(3 * (data_weight * variance + (1 - data_weight) * PRIOR_VARIANCE))
        / math.pi
    )

    strengths = (
        training.withColumn("surplus", margin - home_advantage)
        .selectExpr(
            "stack(2, home_team, surplus, away_team, -surplus) AS (team, surplus)"
        )
        .groupBy("team")
        .agg((F.sum("surplus") / (count("*") + PRIOR_MATCHES)).alias("strength"))
    )
    for side in ("home", "away"):
        fixtures = null_safe_join(
            fixtures, strengths.toDF(f"{side}_team", side), [f"{side}_team"]
        )
    expected_margin = home_advantage + zeroifnull("home") - zeroifnull("away")

    def margin_cdf(goals: float) -> Column:
        return 1 / (1 + exp((expected_margin - goals) / scale))

    probabilities = {
        "p_home": 1 - margin_cdf(0.5),
        "p_draw": margin_cdf(0.5) - margin_cdf(-0.5),
        "p_away": margin_cdf(-0.5),
    }
    outcome = (
        when(margin > 0, "home").when(margin < 0, "away").when(margin == 0, "draw")
    )
    return fixtures.select(
        col("id").alias("match_id"),
        outcome.alias("outcome"),
        *(
            (MIN_PROBABILITY + (1 - 3 * MIN_PROBABILITY) * probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
