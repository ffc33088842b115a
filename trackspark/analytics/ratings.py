"""Elo ratings for all teams on a single scale.

Each match depends on the ratings from earlier matches, and cup matches connect all leagues, so the
recurrence cannot be partitioned by team. Instead, matches are range-partitioned by date into chunks
of bounded size that are replayed in parallel. Each iteration seeds a team with the end rating of
its preceding chunk from the previous iteration, and replays only chunks whose seeds changed.

The fixed point equals the sequential result. Each iteration finalizes at least one more chunk and
at least one more match in the longest dependency chain, so the number of iterations grows with the
length of the history rather than with the number of leagues.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, max_by

from trackspark.functions.arrow import register_pickle_by_value
from trackspark.operators.ordered import with_range_slice
from trackspark.schemas import BIGINT, DOUBLE, INT, STRING, build_struct
from trackspark.sources.scratch import IterationCheckpoint
from trackspark.sources.tables import create_empty_df

INITIAL_RATING = 1500.0
K_FACTOR = 20
# Rating difference at which a team's expected score is ten times its opponent's.
ELO_SCALE = 400
MATCHES_PER_CHUNK = 250_000
MIN_CHUNKS = 4
# Changes in a starting rating of up to this many points are treated as rounding error.
CONVERGENCE_TOLERANCE = 1e-11
# Replay output: one row per chunk and team.
REPLAY_SCHEMA = build_struct(
    slice=INT, team=STRING, matches=BIGINT, start=DOUBLE, end=DOUBLE, peak=DOUBLE
)


def team_ratings(
    matches: DataFrame, matches_per_chunk: int = MATCHES_PER_CHUNK
) -> DataFrame:
    """Compute each team's match count, final rating and peak rating (initial rating included)."""
    spark = matches.sparkSession
    games = matches.filter("home_team != away_team").selectExpr(
        # Use epoch microseconds, because pandas cannot represent every date the table can store.
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', date_played) AS kick_off",
        "id",
        "home_team",
        "away_team",
        "(sign(bigint(home_team_score) - away_team_score) + 1) / 2 AS result",
    )
    num_chunks = max(math.ceil(games.count() / matches_per_chunk), MIN_CHUNKS)
    games = with_range_slice(games, ["kick_off", "id"], num_chunks)
    # Each window partition has at most one row per chunk, regardless of the team's match count.
    previous_end_rating = lag("end", 1, INITIAL_RATING).over(
        Window.partitionBy("team").orderBy("slice")
    )

    checkpoint, stale_chunks = IterationCheckpoint(spark), list(range(num_chunks))
    chunk_ratings = starts = create_empty_df(spark, REPLAY_SCHEMA)
    while stale_chunks:
        is_stale = col("slice").isin(stale_chunks)
        grouped_games, grouped_starts = (
            df.filter(is_stale)
            .repartition(2 * len(stale_chunks), "slice")
            .groupBy("slice")
            for df in (games, starts)
        )
        recomputed = grouped_games.cogroup(grouped_starts).applyInPandas(
            _replay_matches, REPLAY_SCHEMA
        )
        chunk_ratings = checkpoint.advance(
            chunk_ratings.filter(~is_stale).union(recomputed)
        )
        starts = chunk_ratings.withColumns(
            {"start": previous_end_rating, "assumed": col("start")}
        )
        changed = starts.filter(expr("abs(start - assumed)") > CONVERGENCE_TOLERANCE)
        stale_chunks = [
            row.slice for row in changed.select("slice").distinct().collect()
        ]
    return chunk_ratings.groupBy("team").agg(
        F.sum("matches").alias("matches"),
        max_by("end", "slice").alias("rating"),
        F.max("peak").alias("peak_rating"),
    )


def _replay_matches(games: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    games = games.sort_values(["kick_off", "id"])
    codes, teams = pd.concat([games["home_team"], games["away_team"]]).factorize()
    start_by_team = dict(zip(starts["team"], starts["start"].tolist()))
    start_ratings = [start_by_team.get(team, INITIAL_RATING) for team in teams]

    ratings = start_ratings.copy()
    peak_ratings = start_ratings.copy()
    for home, away, result in zip(
        *codes.reshape(2, -1).tolist(), games["result"].tolist()
    ):
        expected = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / ELO_SCALE))
        delta = K_FACTOR * (result - expected)
        ratings[home] += delta
        ratings[away] -= delta
        improved_team = home if delta > 0 else away
        peak_ratings[improved_team] = max(
            peak_ratings[improved_team], ratings[improved_team]
        )
    match_counts = {
        "slice": games["slice"].iat[0],
        "team": teams,
        "matches": np.bincount(codes),
    }
    return pd.DataFrame(
        {**match_counts, "start": start_ratings, "end": ratings, "peak": peak_ratings}
    )


register_pickle_by_value(__name__)
