"""Test geometry kernels against brute force on a coarse grid, where ties and collinearity are common."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from trackspark.functions import geometry

PLAYER_TYPE = pa.struct({"team_id": pa.int64(), "x": pa.float64(), "y": pa.float64()})
metres = st.integers(-6, 6).map(lambda step: step * 7.5)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def player_lists_strategy(teams):
    player_strategy = st.tuples(st.integers(1, teams), metres, metres)
    return st.lists(
        st.lists(player_strategy, min_size=1, max_size=12).map(sorted), max_size=5
    )


@deterministic_settings
@given(player_lists_strategy(teams=1))
def test_hull_area(player_lists):
    batch = pa.array(player_lists, pa.list_(PLAYER_TYPE))
    expected = [
        brute_force.hull_area((x, y) for _, x, y in players) for players in player_lists
    ]
    assert geometry.hull_area(batch).to_pylist() == pytest.approx(expected)
    assert geometry.hull_area(geometry.hull_points(batch)).to_pylist() == pytest.approx(
        expected
    )


@deterministic_settings
@given(player_lists_strategy(teams=3))
def test_team_cells(player_lists):
    batch = pa.array(player_lists, pa.list_(PLAYER_TYPE))
    expected = [
        [
            {"team_id": team_id, "cells": count}
            for team_id, count in brute_force.count_cells_by_team(players).items()
        ]
        for players in player_lists
    ]
    assert geometry.team_cells(batch).to_pylist() == expected
    assert (
        geometry.team_cells(geometry.controlling_points(batch)).to_pylist() == expected
    )


def test_team_cells_handles_input_larger_than_batch_size():
    player_lists = [
        [(1, shift / 4, 0.0), (2, 20.0, 9.0)]
        for shift in range(geometry.LISTS_PER_BATCH + 9)
    ]
    cell_counts = geometry.team_cells(
        pa.array(player_lists, pa.list_(PLAYER_TYPE))
    ).to_pylist()
    assert [teams[0]["cells"] for teams in cell_counts] == [
        brute_force.count_cells_by_team(players)[1] for players in player_lists
    ]
