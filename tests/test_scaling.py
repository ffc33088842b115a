"""Test query plans for scalability: pruning, shuffles, broadcasts and skew handling."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests import brute_force
from tests.compare import assert_rows_equal, physical_plan
from trackspark.analytics import possession, tracks
from trackspark.operators import constraints, joins
from trackspark.operators.joins import (
    attach_in_tiles,
    broadcast_if_small,
    with_group_sum,
)
from trackspark.operators.pagerank import pagerank
from trackspark.operators.ranking import first_per_key
from trackspark.plans.catalog import discover_queries
from trackspark.schemas import SPATIAL_FACT
from trackspark.sources.scratch import Scratch, materialize
from trackspark.sources.warehouse import Warehouse

NUM_ROWS = 60_000
# Simulate cluster-scale data: disable automatic broadcasts and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(spark, dirty_dir):
    return lambda name: physical_plan(discover_queries()[name](spark, dirty_dir))


@pytest.fixture
def one_hot_match(spark, configured):
    """Skewed data usable as positions or possession, with half of the rows in match 0."""
    with configured(LARGE_DATA_CONF):
        yield spark.range(0, NUM_ROWS, 1, 16).selectExpr(
            "string(id) AS id",
            "if(id % 2 = 0, 0, id % 101) AS match_id",
            "double(id DIV 10) AS timestamp",
            "id % 10 AS trackable_object",
            "id % 3 AS team_id",
            "1 AS period",
            "sin(id) AS x",
            "cos(id) AS y",
        )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def count_shuffles(plan):
    return len(re.findall(r"Arguments: (hash|range)partitioning", plan))


def test_reports_prune_columns_and_push_down_filters(plan_of):
    intensity_plan = plan_of("intensity_report")
    spread_plan = plan_of("spread_report")
    assert (
        "ReadSchema: struct<match_id:bigint,timestamp:double,x:double,y:double>"
        in intensity_plan
    )
    assert count_shuffles(intensity_plan) == 2
    assert "Not(EqualTo(trackable_object,55))" in spread_plan
    assert "id:string" not in spread_plan


def test_possession_fact_prunes_samples_column(plan_of):
    assert "data:array" not in plan_of("build_possession_fact")


@pytest.mark.parametrize(
    "name, count",
    [("flatten_frames", 0), ("build_spatial_fact", 1), ("check_tracking_files", 1)],
)
def test_largest_inputs_avoid_python_udfs_and_shuffle_at_most_once(
    plan_of, name, count
):
    plan = plan_of(name)
    assert count_shuffles(plan) == count
    assert "Python" not in plan


def test_ids_per_match_pushes_down_match_id_filter(spark, dirty_dir):
    incoming_df = spark.createDataFrame([(2,), (3,)], "match_id long")
    existing_df = Warehouse(spark, dirty_dir, ids_per_match=True).taken_ids(
        SPATIAL_FACT, incoming_df
    )
    assert "PushedFilters: [In(match_id, [2,3])]" in physical_plan(existing_df)


def test_reading_table_with_reloaded_matches_avoids_shuffle(
    spark, dirty_dir, configured
):
    table = Warehouse.trial(spark, dirty_dir).table(SPATIAL_FACT)
    table.replace(table.read().filter("match_id = 2"))
    with configured(LARGE_DATA_CONF):
        plan = physical_plan(table.read())
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_key_set_is_not_broadcast(spark, configured):
    with configured(LARGE_DATA_CONF):
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(9), most=8), "id"
        )
        assert "Broadcast" not in physical_plan(joined_df)


def test_first_per_key_applies_group_limit_before_shuffle(one_hot_match):
    plan = physical_plan(first_per_key(one_hot_match, ["match_id"], ["id"]))
    assert "row_number(), 1, Partial" in plan


def test_group_sum_splits_hot_key_across_partitions(one_hot_match):
    assert (
        max_partition_share(with_group_sum(one_hot_match, ["match_id"], "x", "total"))
        < 0.15
    )


def test_salted_join_splits_hot_key_from_single_input_partition(
    spark, configured, monkeypatch
):
    monkeypatch.setattr(joins, "SALT_ROWS", 200)
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 101) AS key"
    )
    lookup = spark.range(100).selectExpr("nullif(id, 0) AS key", "-id AS value")
    with configured(LARGE_DATA_CONF):
        unsalted_df = joins.null_safe_join(df, lookup, ["key"])
        salted_df = joins.salted_join(df, lookup, ["key"])
        assert (
            max_partition_share(unsalted_df) >= 0.5
            and max_partition_share(salted_df) < 0.15
        )
        assert sorted(salted_df.collect()) == sorted(unsalted_df.collect())


@pytest.mark.parametrize(
    "name", ["team_spread", "intensity_rollup", "ball_positions_with_last_holder"]
)
def test_salting_preserves_results(spark, dirty_dir, monkeypatch, name):
    unsalted_df = discover_queries()[name](spark, dirty_dir)
    monkeypatch.setattr(joins, "SALT_ROWS", 1)
    salted_df = discover_queries()[name](spark, dirty_dir)
    assert "_salt" in physical_plan(salted_df) and "_salt" not in physical_plan(
        unsalted_df
    )
    assert_rows_equal(salted_df, unsalted_df)


def test_point_steps_splits_hot_track_across_partitions(one_hot_match):
    single_object_df = one_hot_match.withColumn("trackable_object", lit(55))
    assert max_partition_share(tracks.point_steps(single_object_df)) < 0.15


def test_tracks_scan_positions_once(spark, plan_of):
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=0)
    assert plan_of("distance_and_speed").count("ReadSchema") == 1
    assert max(tracker.getJobIdsForGroup(), default=0) == last_job_id


def test_tiled_join_splits_hot_key_across_partitions(spark, configured):
    skewed_df = materialize(spark.range(0, 1500, 1, 1).selectExpr("1.5D AS key", "id"))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs = attach_in_tiles(
            skewed_df, skewed_df.withColumnRenamed("id", "other"), ["key"], 32
        )
        assert max_partition_share(pairs.select("key")) < 0.15


def test_existing_ids_are_not_shuffled_when_prefilter_is_skipped(
    spark, configured, monkeypatch
):
    def make_ids_df(start, stop):
        range_df = spark.range(start, stop)
        return materialize(
            range_df.selectExpr("sha2(string(id), 256) id", "id DIV 100 match_id")
        )

    def capture_plan(df):
        plans.append(physical_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(constraints, "sieve", partial(constraints.sieve, max_keys=10))
    monkeypatch.setattr(constraints, "materialize", capture_plan)
    incoming_df = make_ids_df(4995, 6000).withColumn("match_id", lit(-1))
    with configured(LARGE_DATA_CONF):
        assert (
            constraints.flag_key_violations(incoming_df, make_ids_df(0, 5000))
            .dropna()
            .count()
            == 5
        )
    hash_plan, verification_plan = plans
    assert "Sort" not in hash_plan and not re.search(
        r"Exchange\nInput.*\bid#", hash_plan
    )
    assert (
        "EqualTo(match_id,49)" in verification_plan
        and "SortMergeJoin" not in verification_plan
    )


def test_listing_key_violations_does_not_scan_or_shuffle_valid_rows(spark, configured):
    def make_ids_df(*ids):
        return materialize(
            spark.createDataFrame(enumerate(ids), "match_id BIGINT, id STRING")
        )

    incoming_df = make_ids_df(
        "free", None, None, "twice", "twice", "taken", "taken", ""
    )
    with configured(LARGE_DATA_CONF):
        result = constraints.flag_key_violations(
            incoming_df, make_ids_df("taken", None, "old", "old", "")
        )
        invalid_df = result.filter("key_fault IS NOT NULL")
        assert not set(invalid_df.inputFiles()) & set(incoming_df.inputFiles())
        assert count_shuffles(physical_plan(result)) == 0
        expected = (
            [None] * 3 + [constraints.ID_REPEATED] * 2 + [constraints.ID_STORED] * 3
        )
        assert_rows_equal(result.select("match_id", "key_fault"), enumerate(expected))


def test_pagerank_avoids_broadcast_even_for_small_graphs(spark, monkeypatch):
    def capture_plan(scratch_dir, df):
        plans.append(physical_plan(df))
        return original_keep(scratch_dir, df)

    plans, original_keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", capture_plan)
    edges = spark.range(4).selectExpr(
        "id source", "id + 1 target", "1L weight", "id community"
    )
    assert_rows_equal(
        pagerank(edges),
        brute_force.pagerank({(node, node + 1): 1 for node in range(4)}),
    )
    assert sum("arriving" in plan for plan in plans) > 1
    assert not any("Broadcast" in plan for plan in plans)


def test_timeline_splits_hot_timestamp_across_partitions(one_hot_match):
    skewed_df = one_hot_match.withColumns(
        {"timestamp": lit(1.0), "trackable_object": lit(1)}
    )
    assert max_partition_share(possession.timeline(skewed_df)) < 0.15
