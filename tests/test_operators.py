"""Test the skew-safe operators against window functions and brute-force implementations.

Block and slice sizes are set low so that small inputs exercise the hot-key code paths.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, signum, zeroifnull

from tests import brute_force
from tests.compare import assert_rows_equal
from trackspark.operators import constraints, joins, ordered, ranking, unions
from trackspark.operators.components import component_roots
from trackspark.operators.neighbours import nearest_neighbours
from trackspark.operators.pagerank import pagerank
from trackspark.operators.pairwise import pairwise_distance_sums


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def series(spark, chance):
    """Two time series with distinct timestamps across slice boundaries and some null values."""
    timestamps = [half_seconds / 2 for half_seconds in range(-140, 260)]
    records = [
        (key, timestamp, chance.choice([None, *range(9)]))
        for key in (1, 2)
        for timestamp in chance.sample(timestamps, 150)
    ]
    return spark.createDataFrame(
        records, "key int, timestamp double, value int"
    ).cache()


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(1,), (None,), (3,)], "key int")
    lookup = spark.createDataFrame([(1, "one"), (None, "none")], "key int, name string")
    assert_rows_equal(
        joins.null_safe_join(left, lookup, ["key"]),
        [(1, "one"), (None, "none"), (3, None)],
    )


@pytest.mark.parametrize("max_keys, most", [(499, 20_000), (500, 600)])
def test_key_prefilter_has_no_false_negatives(spark, max_keys, most):
    filtered_df = joins.sieve(
        spark.range(20_000), spark.range(0, 20_000, 40), ["id"], max_keys
    )
    ids = {row.id for row in filtered_df.collect()}
    assert ids >= set(range(0, 20_000, 40))
    assert len(ids) <= most


@pytest.mark.parametrize("listed", [2, 10])
def test_semi_join_handles_small_and_large_key_sets(spark, listed):
    matched_df = joins.semi_join_on_key(
        spark.range(10), spark.range(7, 12), "id", listed
    )
    assert_rows_equal(matched_df, [(7,), (8,), (9,)])


def test_tiled_join_matches_inner_join(spark, series):
    right = spark.range(43).selectExpr("if(id < 40, 1, 2) AS key", "id % 30 AS other")
    assert_rows_equal(
        joins.attach_in_tiles(series, right, ["key"], 8), series.join(right, "key")
    )


def test_count_rows_by_key_includes_keys_from_all_tables(spark):
    counts = unions.count_rows_by_key(
        ["id"], a=spark.range(2), b=spark.range(1, 3), c=spark.range(0)
    )
    assert_rows_equal(counts, [(0, 1, 0, 0), (1, 1, 1, 0), (2, 0, 1, 0)])


def test_flags_duplicate_and_existing_keys(spark):
    ids = ["new", "twice", "twice", "stored", "both", "both", None, None]
    incoming_df = spark.createDataFrame([(row_id,) for row_id in ids], "id string")
    existing_df = spark.createDataFrame(
        [("stored", 1), ("both", 2), ("other", 3)], "id string, match_id long"
    )
    expected = [
        None,
        *2 * [constraints.ID_REPEATED],
        *3 * [constraints.ID_STORED],
        None,
        None,
    ]
    assert_rows_equal(
        constraints.flag_key_violations(incoming_df, existing_df), zip(ids, expected)
    )


def test_with_rank_matches_window_function(series):
    scores = series.dropna().withColumn("sign", signum("timestamp"))
    window_rank = F.rank().over(
        Window.partitionBy("key").orderBy(desc("value"), desc("sign"))
    )
    ranked_df = ranking.with_rank(scores, ["key"], ["value", "sign"], "rank")
    assert_rows_equal(ranked_df, scores.withColumn("rank", window_rank))


def test_rows_are_numbered_across_slices(series, configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.with_row_number(series, ["key", "timestamp"], "number")
    assert_rows_equal(
        numbered_df, [(*row, i) for i, row in enumerate(sorted(series.collect()))]
    )


def test_adjacent_rows_are_found_across_slices(series):
    def get_adjacent(track, offset):
        segment = track[: offset + 1]
        gaps = [abs(a.timestamp - b.timestamp) for a, b in zip(segment, segment[1:])]
        return segment[-1][1:] if len(gaps) == offset and max(gaps) <= 2 else None

    expected = []
    for track in brute_force.group_by_key(
        sorted(series.collect()), lambda row: row.key
    ).values():
        for i, row in enumerate(track):
            lags, leads = track[i::-1], track[i:]
            expected.append(
                (
                    *row,
                    get_adjacent(lags, 1),
                    get_adjacent(lags, 2),
                    get_adjacent(leads, 1),
                )
            )

    result = ordered.with_adjacent_rows(
        series, ["key"], ["value"], 2, ["one", "two"], after=["next"]
    )
    assert_rows_equal(result.drop("clock_slice"), expected)


@pytest.mark.parametrize("by_range", [False, True])
def test_running_aggregates_match_window_function(series, by_range):
    if by_range:
        sliced_df = ordered.with_range_slice(series, ["key", "timestamp"], 7)
    else:
        sliced_df = series.withColumn("slice", ordered.clock_slice(series.timestamp))
    aggs = {name: (name, col("value")) for name in ("sum", "min", "max")}
    result = ordered.with_running_aggregates(
        sliced_df, ["key"], ["timestamp"], col("slice"), **aggs
    )

    window = Window.partitionBy("key").orderBy("timestamp")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    sum_col, min_col, max_col = (
        agg("value").over(preceding) for agg in (F.sum, F.min, F.max)
    )
    assert_rows_equal(
        result, sliced_df.select("*", zeroifnull(sum_col), min_col, max_col)
    )


@pytest.mark.parametrize("limits", [{}, {"small_group": 2, "block_points": 7}])
def test_pairwise_distance_sums(spark, chance, limits):
    group_sizes = {"crowd": 90, "few": 3, "alone": 1, None: 5}
    records = [
        (
            group,
            point_id,
            chance.uniform(-50, 50),
            chance.uniform(-30, 30),
            chance.choice([1, 2]),
        )
        for group, size in group_sizes.items()
        for point_id in range(size)
    ]
    expected = [("unseen", 0, 0.0)]
    for group, members in brute_force.group_by_key(
        records, lambda record: record[0]
    ).items():
        coords = [(x, y) for *_, x, y, weight in members for _ in range(weight)]
        expected.append((group, len(members), brute_force.distance_sum(coords)))
    records += [("unseen", 0, None, 1.0, 1), ("crowd", 99, 1.0, None, 1)]

    points = spark.createDataFrame(
        records, "key string, id int, x double, y double, weight int"
    )
    assert_rows_equal(pairwise_distance_sums(points, ["key"], "id", **limits), expected)


@pytest.mark.parametrize("batch_size", [3, 10_000])
def test_component_roots(spark, chance, configured, batch_size):
    path = chance.sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(490, 510)),
        (7, 7),
        (900, 900),
    ]
    edges += [
        (chance.randrange(200, 260), chance.randrange(200, 260)) for _ in range(40)
    ]
    chance.shuffle(edges)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        roots = component_roots(spark.createDataFrame(edges, "a long, b long"))
    expected = brute_force.find_component_roots(edges).items()
    assert_rows_equal(roots, [(node, root) for node, root in expected if node != root])


@pytest.mark.parametrize("block_edges", [10_000, 70])
def test_pagerank(spark, chance, block_edges):
    weights = Counter(
        (team + chance.randrange(5), team + chance.randrange(6))
        for team in range(0, 80, 10)
        for _ in range(2000)
    )
    weights.update((team, (team + 10) % 80) for team in range(0, 80, 10))
    edges = spark.createDataFrame(
        [(*edge, weight, edge[0] // 10) for edge, weight in weights.items()],
        "source long, target long, weight long, community long",
    )
    assert_rows_equal(
        pagerank(edges, block_edges=block_edges), brute_force.pagerank(weights)
    )


@pytest.mark.parametrize("limits", [{}, {"cell_vectors": 10, "tile_vectors": 8}])
def test_nearest_neighbours_are_exact(spark, chance, limits):
    vectors = {key: np.array([chance.random() for _ in range(4)]) for key in range(80)}
    vectors |= {key: np.array([1.0, 0.0, 0.0, 0.0]) for key in range(100, 140)}
    df = spark.createDataFrame(
        [(key, vector.tolist()) for key, vector in vectors.items()],
        "id long, vector array<double>",
    )
    expected = [
        (key, rank, neighbour, similarity)
        for key, neighbours in brute_force.cosine_similarities(vectors).items()
        for rank, (similarity, neighbour) in enumerate(neighbours[:3], start=1)
    ]
    assert_rows_equal(nearest_neighbours(df, 3, **limits), expected)


def test_nearest_neighbours_with_fewer_than_k_vectors(spark):
    vectors = [(1, [1.0, 0.0]), (2, [0.0, 2.0])]
    df = spark.createDataFrame(vectors, "id long, vector array<double>")
    assert_rows_equal(
        nearest_neighbours(df, 5, cell_vectors=1), [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    )
