"""Test reports with no SQL equivalent against brute-force results on the dirty tables."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import group_by_key, place
from tests.compare import assert_matches_sql, assert_rows_equal, sql_rows
from trackspark.analytics import movement, networks, ratings, territory
from trackspark.operators.neighbours import nearest_neighbours
from trackspark.plans import inputs, inputs_sql, movement_sql, possession_sql


@pytest.fixture
def positions(spark, dirty_dir):
    return inputs.read_positions(spark, dirty_dir)


@pytest.fixture
def teams(spark, dirty_dir):
    return inputs.read_object_teams(spark, dirty_dir)


@pytest.fixture(params=["dirty_dir", "large_dir"])
def any_positions(spark, request):
    """Stored positions as a DataFrame and a list of dicts; sketches are exact on small inputs."""
    data_dir = request.getfixturevalue(request.param)
    records = pq.read_table(f"{data_dir}/spatial_fact.parquet").to_pylist()
    return inputs.read_positions(spark, data_dir), records


@pytest.mark.parametrize("shard_objects", [territory.SHARD_OBJECTS, 3])
def test_team_shape(dirty, dirty_dir, positions, teams, shard_objects):
    team_rows = sql_rows(dirty_dir, f"WITH {inputs_sql.OBJECT_TEAMS} FROM object_teams")
    team_lookup = {(match, person): team for match, person, team in team_rows}

    def get_group_key(row):
        team = team_lookup.get((row["match_id"], row["trackable_object"]))
        return row["match_id"], row["period"], team

    def measure_shape(frame):
        xs, ys = zip(*map(place, frame))
        return max(xs) - min(xs), max(ys) - min(ys), brute_force.hull_area(zip(xs, ys))

    expected = []
    for key, points in group_by_key(
        brute_force.points(dirty["spatial_fact"]), get_group_key
    ).items():
        frames = group_by_key(points, lambda row: row["timestamp"]).values()
        shapes = [measure_shape(frame) for frame in frames if len(frame) >= 3]
        if shapes and key[2] is not None:
            max_area = max(area for *_, area in shapes)
            expected.append((*key, len(shapes), *map(fmean, zip(*shapes)), max_area))
    assert_rows_equal(territory.team_shape(positions, teams, shard_objects), expected)


def test_sharded_pitch_control_matches_reference_sql(
    dirty_dir, positions, teams, monkeypatch
):
    monkeypatch.setattr(territory, "SHARDS_PER_MERGE", 2)
    sharded_df = territory.pitch_control(positions, teams, shard_objects=2)
    assert_matches_sql(sharded_df, dirty_dir, movement_sql.PITCH_CONTROL)


def test_zone_threat(dirty, positions):
    assert_rows_equal(
        networks.zone_threat(positions), brute_force.zone_threat(dirty["spatial_fact"])
    )


def test_pass_centrality(spark, dirty_dir):
    pass_counts = Counter()
    for _, passer, receiver, kind, count, _ in sql_rows(
        dirty_dir, possession_sql.PASS_NETWORK
    ):
        if kind == "pass":
            pass_counts[passer, receiver] += count
    centrality = networks.pass_centrality(inputs.read_possession(spark, dirty_dir))
    assert_rows_equal(centrality, brute_force.pagerank(pass_counts))


@pytest.mark.parametrize("stretch_matches", [ratings.MATCHES_PER_CHUNK, 5])
def test_team_ratings(spark, dirty, dirty_dir, stretch_matches):
    result = ratings.team_ratings(
        inputs.read_matches(spark, dirty_dir), stretch_matches
    )
    assert_rows_equal(result, brute_force.elo_ratings(dirty["match_dim"]))


def test_speed_quantile_rank_error_is_within_half_a_percent(any_positions):
    positions, records = any_positions
    steps = brute_force.steps(brute_force.points(records))
    steps_by_object = group_by_key(steps, lambda step: step[0]["trackable_object"])
    actual = movement.speed_quantiles(positions).collect()

    assert {row.trackable_object for row in actual} == set(steps_by_object)
    for object_id, count, *estimates in actual:
        speeds = sorted(
            math.dist(place(start), place(end))
            / (end["timestamp"] - start["timestamp"])
            for start, end in steps_by_object[object_id]
        )
        assert count == len(speeds)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = speeds[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = speeds[min(math.ceil((quantile + 0.005) * count), count - 1)]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_pitch_coverage_is_within_five_percent(any_positions):
    positions, records = any_positions
    visits = [
        (
            (row["trackable_object"], match),
            (math.floor(2 * row["x"]), math.floor(2 * row["y"])),
        )
        for row in filter(brute_force.is_located, records)
        for match in (row["match_id"], None)
    ]
    visits_by_key = group_by_key(visits, lambda visit: visit[0])
    actual = movement.pitch_coverage(positions).collect()

    assert {row[:2] for row in actual} == set(visits_by_key)
    for row in actual:
        assert row.samples == len(visits_by_key[row[:2]])
        assert row.spots == pytest.approx(
            len(set(visits_by_key[row[:2]])), rel=0.05, abs=2
        )


def test_similar_players(dirty, positions):
    similarities = brute_force.cosine_similarities(
        brute_force.zone_profiles(dirty["spatial_fact"])
    )
    expected = [
        (person, rank, neighbour, similarity)
        for person, neighbours in similarities.items()
        for rank, (similarity, neighbour) in enumerate(neighbours[:5], start=1)
    ]
    assert_rows_equal(networks.similar_players(positions), expected)


@pytest.mark.parametrize("people", [2000, 2100])
def test_nearest_neighbours_are_exact_across_input_sizes(spark, people):
    profiles = np.random.default_rng(people).gamma(0.3, size=(people, 63))
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    expected = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    df = spark.createDataFrame(
        pa.table({"id": range(people), "vector": profiles.tolist()})
    )
    actual = sorted(nearest_neighbours(df, 5).collect())
    assert [row.neighbour for row in actual] == expected.ravel().tolist()
