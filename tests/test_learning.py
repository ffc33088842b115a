"""Test model accuracy on held-out data and output validity on dirty or synthetic rows."""

import math
import random
from statistics import fmean, median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force, rows
from tests.compare import assert_rows_equal
from trackspark import schemas
from trackspark.learning import anonymous
from trackspark.learning.anonymous import identify_samples
from trackspark.learning.ball_holder import predict_holders
from trackspark.learning.formations import formation_spells
from trackspark.learning.next_position import predict_positions
from trackspark.learning.outcomes import forecast_latest
from trackspark.learning.roles import predict_roles
from trackspark.learning.zones import position_zones
from trackspark.operators.joins import attach_in_tiles
from trackspark.plans import inputs, models


def test_role_accuracy_on_held_out_matches(spark, large_dir):
    predictions = models.learn_player_roles(spark, large_dir).collect()
    assert len(predictions) >= 100
    assert fmean(row.predicted_role == row.player_role for row in predictions) >= 0.3


@pytest.mark.parametrize(
    "roles, expected",
    [
        ({1: ["Back", "Wing"]}, [None, None]),
        ({1: ["Back"], 2: ["Wing"]}, ["Wing", "Back"]),
        ({1: ["Back", "Wing"], 2: ["Substitute", "Back"]}, ["Back", "Back", "Wing"]),
    ],
)
def test_role_predictions_are_out_of_fold(spark, roles, expected):
    roster_entries = [
        (match_id, *entry)
        for match_id, names in roles.items()
        for entry in enumerate(names)
    ]
    position_rows = [
        rows.position(player_id, second, 20.0 * player_id - 30, 0.0, match_id=match_id)
        for match_id, player_id, _ in roster_entries
        for second in range(10)
    ]
    performance_rows = [
        rows.performance_row(player_id, match_id=match_id, player_role=role)
        for match_id, player_id, role in roster_entries
    ]
    predictions_df = predict_roles(
        rows.table(spark, schemas.SPATIAL_FACT, position_rows),
        rows.table(spark, schemas.PERFORMANCE_FACT, performance_rows),
        rows.table(spark, schemas.PLAYER_DIM, map(rows.stored_player, range(2))),
    )
    assert [row.predicted_role for row in sorted(predictions_df.collect())] == expected


def test_ball_holder_accuracy_on_held_out_matches(spark, sample_dir):
    positions_df = inputs.read_positions(spark, sample_dir).dropna(subset=["x", "y"])
    predictions_df = models.learn_ball_holder(spark, sample_dir).join(
        positions_df.withColumnRenamed("trackable_object", "labelled_object"),
        ["match_id", "period", "timestamp", "labelled_object"],
        "semi",
    )
    is_correct = [
        row.predicted_object == row.labelled_object for row in predictions_df.collect()
    ]
    assert len(is_correct) >= 500
    assert fmean(is_correct) >= 0.8


def test_ball_holder_selects_one_candidate_per_timestamp_deterministically(
    spark, dirty, dirty_dir
):
    points_by_timestamp = brute_force.group_by_key(
        brute_force.points(dirty["spatial_fact"]),
        lambda row: (row["match_id"], row["period"], row["timestamp"]),
    )
    objects_by_timestamp = {
        key: {row["trackable_object"] for row in points}
        for key, points in points_by_timestamp.items()
    }
    candidates = {
        key: objects - {55}
        for key, objects in objects_by_timestamp.items()
        if objects > {55}
    }
    predictions = models.learn_ball_holder(spark, dirty_dir).collect()

    assert_rows_equal(
        (row[:4] for row in predictions),
        ((*key, len(objects)) for key, objects in candidates.items()),
    )
    assert all(row.predicted_object in candidates[row[:3]] for row in predictions)
    assert_rows_equal(models.learn_ball_holder(spark, dirty_dir), predictions)


def test_ball_holder_falls_back_to_nearest_player_without_labels(spark):
    position_rows = [
        rows.position(object_id, 1.0, x, 0.0)
        for object_id, x in ((55, 0.0), (1, 9.0), (2, 1.0))
    ]
    empty_labels_df = rows.table(spark, schemas.POSSESSION_FACT, [])
    predictions_df = predict_holders(
        rows.table(spark, schemas.SPATIAL_FACT, position_rows), empty_labels_df
    )
    assert predictions_df.collect() == [(1, 1, 1.0, 2, None, 2)]


def test_position_forecasts_beat_previous_position_baseline(spark, sample_dir):
    position_rows = pq.read_table(f"{sample_dir}/spatial_fact.parquet").to_pylist()
    previous_coords = {
        (*brute_force.track_of(end), end["timestamp"]): brute_force.place(start)
        for start, end in brute_force.steps(brute_force.points(position_rows))
    }
    predictions = models.learn_next_position(spark, sample_dir).collect()
    median_error = median(math.dist(row[4:6], row[6:]) for row in predictions)
    assert (
        median_error
        <= median(math.dist(row[4:6], previous_coords[row[:4]]) for row in predictions)
        / 2
    )


def test_position_forecasts_have_no_target_leakage(spark):
    track = [(0.0, 0.0), (1.0, 2.0), (3.0, 900.0), (4.0, 8.0), (7.0, 9.0)]
    position_rows = [rows.position(1, second, x, 0.0) for second, x in track]
    predictions_df = predict_positions(
        rows.table(spark, schemas.SPATIAL_FACT, position_rows)
    )
    assert_rows_equal(
        predictions_df.select("timestamp", "predicted_x"), [(3.0, 6.0), (4.0, 8.0)]
    )


def test_position_forecasts_are_finite_on_dirty_rows(spark, dirty_dir):
    predictions = models.learn_next_position(spark, dirty_dir).collect()
    assert predictions and all(
        math.isfinite(row.predicted_x + row.predicted_y) for row in predictions
    )


@pytest.mark.parametrize("folder", ["dirty_dir", "sample_dir"])
def test_zone_clustering_converges_to_compact_clusters(spark, request, folder):
    zones_pdf = models.learn_position_zones(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    means = zones_pdf[["mean_x", "mean_y"]].to_numpy()
    assigned_centres = zones_pdf[["zone_x", "zone_y"]].to_numpy()
    centres = np.unique(assigned_centres, axis=0)
    distances = np.linalg.norm(means - assigned_centres, axis=1)

    assert len(centres) == zones_pdf["zone"].nunique() == 12
    assert np.allclose(
        distances, np.linalg.norm(means[:, None] - centres, axis=2).min(axis=1)
    )
    for member_indices in zones_pdf.groupby("zone").indices.values():
        assert (
            np.linalg.norm((means - assigned_centres)[member_indices].mean(axis=0)) <= 1
        )
    assert (distances**2).mean() <= 0.12 * means.var(axis=0).sum()


def test_fewer_distinct_centroids_than_zones(spark):
    position_rows = [
        rows.position(object_id, 1.0, x, 0.0)
        for object_id, x in enumerate([1.0, 1.0, 7.0, 99.0])
    ]
    zones_df = position_zones(rows.table(spark, schemas.SPATIAL_FACT, position_rows))
    assert_rows_equal(
        zones_df.select("trackable_object", "zone_x"), [(0, 1.0), (1, 1.0), (2, 7.0)]
    )


def test_near_duplicate_centroids_leave_no_empty_zones(spark):
    x_coords = [10.0 * step - 40 for step in range(9)] + [
        10.0 * step - 39.9 for step in range(5)
    ]
    position_rows = [
        rows.position(object_id, 1.0, x, 0.0) for object_id, x in enumerate(x_coords)
    ]
    zones = position_zones(
        rows.table(spark, schemas.SPATIAL_FACT, position_rows)
    ).collect()
    assert {row.zone for row in zones} == set(range(12))


def test_outcome_log_loss_beats_uniform_baseline(spark, large_dir):
    forecasts = models.learn_match_outcome(spark, large_dir).collect()
    assert len(forecasts) >= 90
    assert fmean(-math.log(row[f"p_{row.outcome}"]) for row in forecasts) < 1.09


def test_outcome_forecasts_ignore_holdout_scores(spark, dirty, dirty_dir):
    sorted_matches = sorted(
        (row["date_played"], row["id"]) for row in dirty["match_dim"]
    )
    holdout_ids = [
        match_id
        for _, match_id in sorted_matches[-math.ceil(len(sorted_matches) / 5) :]
    ]
    matches_df = inputs.read_matches(spark, dirty_dir)
    perturbed_score = when(col("id").isin(holdout_ids), 99).otherwise(
        col("home_team_score")
    )

    forecasts = forecast_latest(matches_df).drop("outcome").collect()
    assert sorted(row.match_id for row in forecasts) == sorted(holdout_ids)
    assert all(min(row[1:]) > 0 and math.isclose(sum(row[1:]), 1) for row in forecasts)
    perturbed_forecasts_df = forecast_latest(
        matches_df.withColumn("home_team_score", perturbed_score)
    )
    assert_rows_equal(perturbed_forecasts_df.drop("outcome"), forecasts)


def test_detects_synthetic_formations_and_formation_change(spark):
    rng = random.Random(2)

    def generate_team_positions(team_id, direction, line_sizes, second, period):
        depths = [
            -30 + 15 * line for line, size in enumerate(line_sizes) for _ in range(size)
        ]
        shift = rng.uniform(-8, 8)
        period_direction = direction if period == 1 else -direction
        for player_index, depth in enumerate(
            [-48, *(depth + shift for depth in depths)]
        ):
            x = (
                period_direction * (depth + rng.gauss(0, 1.5))
                if rng.random() < 0.8
                else None
            )
            yield rows.position(
                team_id + player_index, second, x, rng.uniform(-30, 30), period=period
            )

    position_rows = [
        rows.position(55, 1.0, 0.0, 0.0),
        rows.position(101, 80_000.0, 0.0, 0.0),
    ]
    for second in range(0, 5400, 30):
        period = 1 + second // 2700
        position_rows += generate_team_positions(
            100, 1, (4, 4, 2) if period == 1 else (3, 4, 3), second, period
        )
        position_rows += generate_team_positions(200, -1, (4, 2, 3, 1), second, period)
    team_by_player = {
        team_id + player_index: team_id
        for team_id in (100, 200)
        for player_index in range(11)
    }
    performance_rows = [
        rows.performance_row(player_id, team_id=team_id)
        for player_id, team_id in team_by_player.items()
    ]
    spells_df = formation_spells(
        rows.table(spark, schemas.SPATIAL_FACT, position_rows),
        rows.table(spark, schemas.PERFORMANCE_FACT, performance_rows),
        rows.table(spark, schemas.PLAYER_DIM, map(rows.stored_player, team_by_player)),
    )
    assert_rows_equal(
        spells_df.select("team_id", "formation", "previous_formation", "start_clock"),
        [
            (100, "4-4-2", None, 0.0),
            (100, "3-4-3", "4-4-2", 2700.0),
            (200, "4-2-3-1", None, 0.0),
        ],
    )


def test_distinguishes_many_distinct_formations(spark):
    formations = "4-4-2 5-4-1 4-5-1 4-3-3 3-4-3 3-5-2 5-3-2 4-2-3-1 4-3-1-2 4-1-4-1 4-4-1-1 3-4-1-2"
    formations = [*formations.split(), "4-2-4", "4-1-2-1-2", "2-3-5"]
    position_rows, performance_rows = [], []
    for match_id, formation in enumerate(formations):
        lines = enumerate(map(int, formation.split("-")))
        depths = [
            -48.0,
            *(10.0 * line - 35 for line, size in lines for _ in range(size)),
        ]
        position_rows += [
            rows.position(player_id, 1.0, x, 0.0, match_id=match_id)
            for player_id, x in enumerate(depths)
        ]
        performance_rows += [
            rows.performance_row(player_id, match_id=match_id)
            for player_id in range(11)
        ]
    spells_df = formation_spells(
        rows.table(spark, schemas.SPATIAL_FACT, position_rows),
        rows.table(spark, schemas.PERFORMANCE_FACT, performance_rows),
        rows.table(spark, schemas.PLAYER_DIM, map(rows.stored_player, range(11))),
    )
    assert_rows_equal(spells_df.select("match_id", "formation"), enumerate(formations))


def test_formations_agree_with_unseen_role_labels(spark, large_dir):
    # Every roster has four backs, two midfielders, three forwards and one of these roles.
    formations_by_role = {
        "Sweeper": {"5-2-3"},
        "Holding Midfield": {"4-1-2-3", "4-3-3"},
        "Attacking Midfield": {"4-2-1-3"},
    }
    performance_rows = pq.read_table(
        f"{large_dir}/player_performance_fact.parquet"
    ).to_pylist()
    expected_formations = {
        (row["match_id"], row["team_id"]): formations_by_role[row["player_role"]]
        for row in performance_rows
        if row["player_role"] in formations_by_role
    }
    spells = (
        models.detect_formations(spark, large_dir).dropna(subset="formation").collect()
    )
    assert len(spells) >= 100
    assert (
        fmean(
            spell.formation in expected_formations.get(spell[:2], ())
            for spell in spells
        )
        >= 0.7
    )


def test_formation_reports_reason_for_team_with_too_few_outfield_players(
    spark, dirty_dir
):
    positions_df = inputs.read_positions(spark, dirty_dir)
    team_positions_df = positions_df.join(
        inputs.read_object_teams(spark, dirty_dir), ["match_id", "trackable_object"]
    )
    expected_df = team_positions_df.selectExpr(
        "match_id", "team_id", "NULL", "'too_few_players'"
    ).distinct()
    spells_df = models.detect_formations(spark, dirty_dir)
    assert_rows_equal(
        spells_df.select("match_id", "team_id", "formation", "reason"), expected_df
    )


def test_recovers_masked_object_ids(spark, sample_dir):
    rng, masked_ids = random.Random(4), {}
    frame_rows = pq.read_table(f"{sample_dir}/tracking_frames.parquet").to_pylist()
    for frame in frame_rows:
        for sample in filter(None, frame["data"] or []):
            if sample["trackable_object"] not in (None, 55) and rng.random() < 0.03:
                masked_ids[frame["match_id"], sample["x"], sample["y"]] = sample[
                    "trackable_object"
                ]
                sample["trackable_object"] = None

    masked_df = rows.table(spark, schemas.TRACKING_FRAMES, frame_rows)
    id_pairs = [
        (row.trackable_object, masked_ids[row.match_id, row.x, row.y])
        for row in identify_samples(
            masked_df, inputs.read_documents(spark, sample_dir)
        ).collect()
        if (row.match_id, row.x, row.y) in masked_ids
    ]
    assert fmean(predicted == actual for predicted, actual in id_pairs) >= 0.85
    assert (
        fmean(predicted == actual for predicted, actual in id_pairs if predicted)
        >= 0.95
    )


def test_consecutive_anonymous_samples_form_one_track_for_missing_player(spark):
    def make_frame(frame_no):
        moving_sample = rows.sample(7 if frame_no < 3 else None, float(frame_no), 0.0)
        noise_samples = [
            rows.sample(None, -40.0, 30.0),
            rows.sample(None, None),
            None,
        ] * (frame_no == 9)
        timestamp = rows.clock(55 + frame_no / 2)
        return rows.frame(
            moving_sample,
            rows.sample(8, 4.0, 1.0),
            *noise_samples,
            frame=frame_no,
            timestamp=timestamp,
        )

    identified_df = identify_samples(
        rows.table(spark, schemas.TRACKING_FRAMES, map(make_frame, range(20))),
        rows.table(spark, schemas.MATCH_METADATA, [rows.document(1, rows.player(7))]),
    )
    tracks_df = identified_df.groupBy(
        "track_id", "track_samples", "player_id", "team_id"
    ).count()
    assert_rows_equal(
        tracks_df.drop("track_id"), [(17, 7, 100, 17), (1, None, None, 1)]
    )


@pytest.fixture
def flickering(spark):
    """Return frames and metadata for 12 moving players, each anonymous in 20 of the 42 frames."""

    def make_frame(frame_no):
        masked_ids = {
            player_id
            for player_id in range(12)
            if 0 < frame_no < 41 and (frame_no + player_id) % 4 < 2
        }
        samples = [
            rows.sample(
                None if player_id in masked_ids else player_id,
                1.5 * frame_no - 30,
                5.0 * player_id - 30,
            )
            for player_id in range(12)
        ]
        return rows.frame(
            *samples, frame=frame_no, timestamp=rows.clock(52 + frame_no / 2)
        )

    document = rows.document(1, *map(rows.player, range(12)))
    return (
        rows.table(spark, schemas.TRACKING_FRAMES, map(make_frame, range(42))),
        rows.table(spark, schemas.MATCH_METADATA, [document]),
    )


def test_candidate_replication_across_tiles_is_low_for_small_input(
    flickering, monkeypatch
):
    def record_replication(spans_df, *args):
        replication_factors.append(
            spans_df.count() / spans_df.select("start", "end").distinct().count()
        )
        return attach_in_tiles(spans_df, *args)

    replication_factors = []
    monkeypatch.setattr(anonymous, "attach_in_tiles", record_replication)
    counts_df = identify_samples(*flickering).groupBy("y", "player_id").count()
    assert_rows_equal(
        counts_df, [(5.0 * player_id - 30, player_id, 20) for player_id in range(12)]
    )
    assert len(replication_factors) == 2 and max(replication_factors) < 1.5


def test_tracks_are_independent_of_grid_resolution(flickering, monkeypatch):
    coarse_result_df = identify_samples(*flickering)
    # The first and last time buckets have 30 samples each; the three between them have 60 each.
    monkeypatch.setattr(anonymous, "TILE_ROWS", 40)
    assert_rows_equal(identify_samples(*flickering), coarse_result_df)
