"""Detect team formations and formation changes from tracking data.

1. Average each outfield player's depth over five-minute windows.
2. Segment each team's match into phases with a moving-sum change point test. Depth changes are
   scaled by the players' own variance, so sparse tracking does not cause false change points.
3. Classify each lineup in a phase by the lines that best fit its depths, such as ``4-2-3-1``.
4. Assign each phase a formation by a vote of its lineups, weighted by observation count.

The method uses neither recorded player roles nor a list of known formations.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from trackspark.analytics.tracks import with_trackable_objects, with_teams
from trackspark.functions.arrow import register_pickle_by_value
from trackspark.functions.clock import PERIOD_ENDS
from trackspark.functions.pitch import (
    HALF_LENGTH,
    normalize_to_first_period,
    is_on_pitch,
    is_person,
)
from trackspark.functions.time_classes import FIVE_MINUTES
from trackspark.learning.orientation import TEAM_KEYS, team_centres
from trackspark.operators.joins import null_safe_join
from trackspark.operators.ranking import first_per_key
from trackspark.operators.unions import union_all
from trackspark.sources.scratch import materialize

PLAYER_KEYS = [*TEAM_KEYS, "trackable_object"]
PHASE_KEYS = [*TEAM_KEYS, "phase"]
OUTFIELD_PLAYERS = 10
# Players whose mean position is within this many metres of their own goal line are goalkeepers.
GOALKEEPER_METRES = 11
# Positions are pre-aggregated into time buckets ("moments") short enough that a team barely moves.
MOMENT_SECONDS = 5
# Number of windows compared on each side of a candidate change point.
COMPARED_WINDOWS = 6
# Change point threshold, in standard deviations above the value expected by chance.
CHANGE_DEVIATIONS = 4
# Lines are curved: full backs play higher than centre backs, wingers deeper than the striker. At
# this lateral offset, in metres, a line's depth relative to the team mean is half its central one.
BEND_METRES = 35
# Baseline depth variance, in square metres, assumed even for a perfect line.
MIN_VARIANCE = 1.0
# Multiplicative penalties for each additional line and for an unusual formation. Usual formations
# have three or four lines, three to five defenders and up to three forwards.
LINE_COST = 2.0
UNUSUAL_FORMATION_COST = 2.5
# Minimum gap between distinct lines, in metres.
LINE_GAP_METRES = 3


def formation_spells(
    positions: DataFrame, performances: DataFrame, players: DataFrame
) -> DataFrame:
    """Return each team's consecutive formation spells, computed independently per match.

    Each spell has a ``formation``, a ``previous_formation``, start and end clock times, and
    ``misfit``: the RMS distance of players from their lines, in metres. Every team with a tracked
    player gets a row. If no lineup of exactly ten outfield players is observed, the formation is
    null and ``reason`` explains why.
    """
    roster = materialize(
        with_trackable_objects(performances, players)
        .groupBy("match_id", "trackable_object")
        .agg(F.min("team_id").alias("team_id"), F.max("seconds_played").alias("played"))
    )
    moments = materialize(
        with_teams(_mean_positions_by_moment(positions), roster.drop("played"))
    )
    depths = materialize(_window_depths(moments.filter("x IS NOT NULL")))
    phase_depths = materialize(
        null_safe_join(depths, _detect_phases(depths), [*TEAM_KEYS, "window"])
    )
    spells = _merge_consecutive_phases(
        _classify_formations(phase_depths, _infer_stints(depths, roster))
    )
    null_reason = when(isnull("formation"), coalesce("reason", lit("too_few_players")))
    teams = null_safe_join(moments.select(*TEAM_KEYS).distinct(), spells, TEAM_KEYS)
    return teams.withColumn("reason", null_reason).fillna({"spell_no": 1})


def fit_lines(lineups: pa.Array) -> pa.Array:
    """Return the best ``formation`` and within-line ``variance`` per list of ten sorted depths."""
    depths = lineups.flatten().to_numpy().reshape(-1, OUTFIELD_PLAYERS)
    boundaries = range(OUTFIELD_PLAYERS + 1)
    means = {
        (a, b): depths[:, a:b].mean(axis=1) for a, b in combinations(boundaries, 2)
    }
    sum_squares = {(a, b): depths[:, a:b].var(axis=1) * (b - a) for a, b in means}
    names, variances, costs = [], [], []
    for num_splits in range(OUTFIELD_PLAYERS):
        for splits in combinations(boundaries[1:-1], num_splits):
            lines = list(pairwise((0, *splits, OUTFIELD_PLAYERS)))
            sizes = [b - a for a, b in lines]
            is_usual = len(sizes) in (3, 4) and 3 <= sizes[0] <= 5 and sizes[-1] <= 3
            has_gaps = (
                np.diff([means[line] for line in lines], axis=0) >= LINE_GAP_METRES
            ).all(0)
            names.append("-".join(map(str, sizes)))
            variances.append(sum(map(sum_squares.get, lines)) / OUTFIELD_PLAYERS)
            penalty = LINE_COST**num_splits * (
                1 if is_usual else UNUSUAL_FORMATION_COST
            )
            costs.append(
                np.where(has_gaps, (variances[-1] + MIN_VARIANCE) * penalty, np.inf)
            )
    variances = np.stack(variances, axis=1)
    best = np.argmin(costs, axis=0)
    fields = [
        pa.array(names).take(best),
        pa.array(variances[np.arange(len(best)), best]),
    ]
    return pa.StructArray.from_arrays(fields, ["formation", "variance"])


def _window_number() -> Column:
    """Return a moment's 5-minute window index, clamping stoppage time to the end of its period."""
    period = col("period")
    period_end = coalesce(
        *(when(period == number, end) for number, end in PERIOD_ENDS.items())
    )
    return floor(least("first", period_end - 1) / FIVE_MINUTES.width)


def _mean_positions_by_moment(positions: DataFrame) -> DataFrame:
    """Return each person's mean position per moment, or null if there are no on-pitch samples."""
    moment = floor(col("timestamp") / MOMENT_SECONDS).alias("moment")
    return (
        positions.filter(is_person())
        .groupBy("match_id", "trackable_object", "period", moment)
        .agg(
            *(
                avg(when(is_on_pitch(), normalize_to_first_period(axis))).alias(axis)
                for axis in "xy"
            ),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )


def _window_depths(moments: DataFrame) -> DataFrame:
    """Return each outfield player's mean ``side`` and shift-corrected ``depth`` per window.

    Cameras follow the ball, so defenders are tracked when the team is deep and forwards when it is
    high. The team's shift is estimated from the visible players' offsets from their mean depths.
    """
    baseline = moments.groupBy(*PLAYER_KEYS).agg(
        avg("x").alias("x"), avg("y").alias("y")
    )
    baseline = null_safe_join(baseline, team_centres(baseline), TEAM_KEYS).selectExpr(
        *PLAYER_KEYS, "direction", "x * direction AS usual_depth"
    )
    outfield = baseline.filter(col("usual_depth") > GOALKEEPER_METRES - HALF_LENGTH)
    observations = null_safe_join(moments, outfield, PLAYER_KEYS, "inner").withColumn(
        "depth", expr("x * direction")
    )
    moment_keys = [*TEAM_KEYS, "period", "moment"]
    shifts = observations.groupBy(*moment_keys).agg(
        expr("avg(depth - usual_depth) AS shift")
    )
    return (
        null_safe_join(observations, shifts, moment_keys)
        .groupBy(*PLAYER_KEYS, _window_number().alias("window"))
        .agg(
            expr("avg(depth - shift) AS depth"),
            avg("y").alias("side"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _detect_phases(depths: DataFrame) -> DataFrame:
    """Return the ``phase`` per team and window: the count of change points up to its start."""
    pooled_variance = (
        depths.groupBy(*PLAYER_KEYS)
        .agg(
            expr("var_pop(depth) * count(*) AS squares"),
            expr("count(*) - 1 AS freedom"),
        )
        .groupBy(*TEAM_KEYS)
        .agg(expr("greatest(try_divide(sum(squares), sum(freedom)), 1) AS variance"))
    )
    window = col("window")
    boundaries = sequence(window - COMPARED_WINDOWS + 1, window + COMPARED_WINDOWS)
    depth_changes = (
        depths.withColumn("border", explode(boundaries))
        .withColumn("later", window >= col("border"))
        .groupBy(*PLAYER_KEYS, "border")
        .agg(
            expr(
                "avg(depth) FILTER (WHERE later) - avg(depth) FILTER (WHERE NOT later) AS move"
            ),
            expr("count_if(later) * count_if(NOT later) / count(*) AS weight"),
        )
        .groupBy(*TEAM_KEYS, "border")
        .agg(expr("sum(weight * move * move) AS moved"), count("move").alias("players"))
    )
    # Without a change, moved / variance is chi-squared with one degree of freedom per player.
    score = expr("round(try_divide(moved / variance - players, sqrt(2 * players)), 6)")
    # Window partitions are small: each team has one row per five-minute boundary.
    team_window = Window.partitionBy(*TEAM_KEYS).orderBy("border")
    local_window = team_window.rangeBetween(
        -COMPARED_WINDOWS // 2, COMPARED_WINDOWS // 2
    )
    is_local_max = F.max(struct("score", "border")).over(local_window)["border"] == col(
        "border"
    )
    return (
        depth_changes.join(pooled_variance, TEAM_KEYS)
        .withColumn("score", score)
        .withColumn("changes", is_local_max & (col("score") > CHANGE_DEVIATIONS))
        .withColumn("phase", count_if("changes").over(team_window))
        .selectExpr(*PHASE_KEYS, "border AS window")
    )


def _infer_stints(depths: DataFrame, roster: DataFrame) -> DataFrame:
    """Infer each player's ``came_on`` and ``went_off`` times; the source only has time played.

    A player first tracked too early to have played until the end is assumed to be a starter.
    """
    match_lengths = roster.groupBy("match_id").agg(F.max("played").alias("length"))
    first_seen = (
        depths.groupBy(*PLAYER_KEYS)
        .agg(F.min("first").alias("first"))
        .join(roster, PLAYER_KEYS)
    )
    return (
        null_safe_join(first_seen, match_lengths, ["match_id"])
        .withColumn(
            "came_on", expr("if(ceil(first) < length - played, 0, length - played)")
        )
        .selectExpr(*PLAYER_KEYS, "came_on", "came_on + played AS went_off")
    )


def _classify_formations(phase_depths: DataFrame, stints: DataFrame) -> DataFrame:
    """Return each phase's time range and ``formation``, or the ``reason`` it has none.

    A lineup is the set of players on the pitch in a window. Their positions are averaged over the
    whole phase, so they do not all need to be tracked in that window.
    """
    position_aggs = [avg("depth").alias("depth"), avg("side").alias("side")]
    players = phase_depths.groupBy(*PLAYER_KEYS, "phase").agg(
        *position_aggs, count("*").alias("seen")
    )
    lineup_keys = [*PHASE_KEYS, "window"]
    windows = phase_depths.groupBy(*lineup_keys).agg(F.min("first").alias("clock"))
    on_pitch = null_safe_join(players.join(stints, PLAYER_KEYS), windows, PHASE_KEYS)
    on_pitch = materialize(on_pitch.filter("came_on <= clock AND clock < went_off"))
    lineup_sizes = on_pitch.groupBy(*lineup_keys).count()

    def correct_curvature(position: Column) -> Column:
        correction = ((position["side"] - col("side")) / BEND_METRES) ** 2
        return (position["depth"] - col("depth")) * (1 + correction)

    full_lineups = null_safe_join(
        on_pitch,
        lineup_sizes.filter(col("count") == OUTFIELD_PLAYERS),
        lineup_keys,
        "semi",
    )
    positions = collect_list(struct("depth", "side")).alias("places")
    fit_udf = arrow_udf(fit_lines, "formation STRING, variance DOUBLE")
    votes = (
        full_lineups.groupBy(*lineup_keys)
        .agg(positions, *position_aggs, F.min("seen").alias("seen"))
        .withColumn("fit", fit_udf(sort_array(transform("places", correct_curvature))))
        .groupBy(*PHASE_KEYS, "fit.formation")
        .agg(F.sum("seen").alias("seen"), avg("fit.variance").alias("variance"))
    )
    top_formations = first_per_key(votes, PHASE_KEYS, [desc("seen"), "formation"])
    reason = when(F.max("count") > OUTFIELD_PLAYERS, "too_many_players")
    return (
        union_all([phase_depths, lineup_sizes, top_formations])
        .groupBy(*PHASE_KEYS)
        .agg(
            *(F.max(name).alias(name) for name in ("formation", "variance", "last")),
            F.min("first").alias("first"),
            reason.alias("reason"),
        )
    )


def _merge_consecutive_phases(phases: DataFrame) -> DataFrame:
    """Merge a team's consecutive phases with the same formation into spells."""
    team_window = Window.partitionBy(*TEAM_KEYS).orderBy("phase")
    is_spell_start = (row_number().over(team_window) == 1) | expr(
        "NOT (before <=> formation)"
    )
    return (
        phases.withColumn("before", lag("formation").over(team_window))
        .withColumn("starts", is_spell_start)
        .withColumn("spell_no", count_if("starts").over(team_window))
        .groupBy(*TEAM_KEYS, col("spell_no").cast("int").alias("spell_no"), "formation")
        .agg(
            min_by("before", "phase").alias("previous_formation"),
            F.min("first").alias("start_clock"),
            F.max("last").alias("end_clock"),
            sqrt(avg("variance")).alias("misfit"),
            F.max("reason").alias("reason"),
        )
    )


register_pickle_by_value(__name__)
