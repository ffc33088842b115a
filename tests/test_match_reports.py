"""Test the intensity and spread reports against hand-computed results."""

import random

import pytest
from pyspark.sql.functions import col

from tests import brute_force, rows
from tests.compare import assert_rows_equal
from trackspark.analytics.intensity import intensity_report
from trackspark.analytics.spread import (
    intensity_and_spread,
    intensity_spread_correlation,
    spread_report,
)
from trackspark.functions.time_classes import TimeClasses
from trackspark.plans.inputs import read_positions
from trackspark.schemas import SPATIAL_FACT


@pytest.fixture
def stored(spark):
    return lambda *positions: rows.table(spark, SPATIAL_FACT, positions)


def test_intensity_counts_rows_with_coordinates_and_ranks_time_buckets(stored):
    positions = stored(
        rows.position(1, 10.0, 1.0, None),
        rows.position(55, 300.0, 1.0, 1.0),
        rows.position(1, 599.9, 1.0, 1.0, period=2),
        rows.position(1, 9300.0, 1.0, 1.0),
    )
    assert intensity_report(positions).collect() == [
        (1, "5-10", 2),
        (1, None, 1),
        (1, "0-5", 0),
    ]
    assert intensity_report(positions, TimeClasses(900)).first() == (1, "0-15", 2)


def test_spread_uses_person_centroids_and_ranks_time_buckets(stored):
    positions = stored(
        rows.position(1, 1.0, -1.0, None),
        rows.position(1, 2.0, 1.0, 0.0),
        rows.position(2, 3.0, 3.0, 4.0),
        rows.position(3, 4.0, 9.0, None),
        rows.position(55, 5.0, 50.0, 30.0),
        rows.position(1, 120.0, 1.0, 1.0),
        rows.position(55, 240.0, 1.0, 1.0),
    )
    assert spread_report(positions).collect() == [(1, "0-2", 5.0), (1, "2-4", 0.0)]


def test_spread_counts_person_once_per_period_by_default(stored):
    positions = stored(
        rows.position(1, 2699.0, 0.0, 0.0),
        rows.position(1, 2700.0, 0.0, 0.0, period=2),
        rows.position(2, 2700.0, 3.0, 4.0, period=2),
    )
    assert spread_report(positions).collect() == [(1, "44-46", 10.0)]
    assert spread_report(positions, count_per_period=False).collect() == [
        (1, "44-46", 5.0)
    ]


def test_spread_is_invariant_to_row_order_and_translation(spark, dirty_dir):
    positions = read_positions(spark, dirty_dir)
    shifted_df = positions.repartition(3).withColumns(
        {"x": col("x") + 17, "y": col("y") - 4}
    )
    assert_rows_equal(spread_report(shifted_df), spread_report(positions))


def test_intensity_and_spread_share_one_scan(spark, dirty_dir):
    positions = read_positions(spark, dirty_dir)
    for df, report_fn in zip(
        intensity_and_spread(positions), (intensity_report, spread_report)
    ):
        assert not set(df.inputFiles()) & set(positions.inputFiles())
        assert df.dtypes == report_fn(positions).dtypes
        assert_rows_equal(df, report_fn(positions))


def test_spread_handles_time_bucket_with_thousands_of_objects(stored):
    rng = random.Random(3)
    coords = [(rng.uniform(-50, 50), rng.uniform(-30, 30)) for _ in range(2500)]
    positions = stored(
        *(rows.position(100 + i, 1.0, *xy) for i, xy in enumerate(coords))
    )
    assert_rows_equal(
        spread_report(positions), [(1, "0-2", brute_force.distance_sum(coords))]
    )


def test_correlation_is_null_for_constant_metric(stored):
    timestamps = [0.0, 120.0, 121.0, 240.0]
    positions = stored(
        *(rows.position(obj, ts, obj, 0.0) for ts in timestamps for obj in (1, 2))
    )
    assert_rows_equal(
        intensity_spread_correlation(positions), [(1, 3, 8 / 3, 1.0, None)]
    )
