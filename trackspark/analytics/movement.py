"""Movement metrics for tracked objects: distance, speed and pitch coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trackspark.analytics.tracks import (
    MAX_HUMAN_SPEED,
    TRACK_KEYS,
    points_with_neighbours,
    point_steps,
)
from trackspark.functions.pitch import (
    normalize_to_first_period,
    has_coordinates,
    is_on_pitch,
    is_person,
    interpolate_coordinate,
    speed_between,
)
from trackspark.operators.ordered import sessionize
from trackspark.sources.scratch import materialize

HIGH_SPEED = 5.5
# Lower bound of each speed band, in metres per second.
SPEED_BANDS = {
    "walking": 0,
    "jogging": 2,
    "running": 4,
    "high_speed": HIGH_SPEED,
    "sprinting": 7,
}
OVERLAPS_PER_CHUNK = 6
HEATMAP_CELL = 5
COVERAGE_CELLS_PER_METRE = 2
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.2%.
SKETCH_BITS = 13


def distance_and_speed(positions: DataFrame) -> DataFrame:
    """Compute distance, tracked time and top speed per match and person.

    Steps faster than ``MAX_HUMAN_SPEED`` are excluded and counted separately as ``jumps``.
    """
    is_valid = col("speed") <= MAX_HUMAN_SPEED
    return (
        point_steps(positions.filter(is_person()))
        .groupBy("match_id", "trackable_object")
        .agg(
            count("*").alias("points"),
            count_if(~is_valid).alias("jumps"),
            zeroifnull(F.sum(when(is_valid, col("length")))).alias("distance"),
            zeroifnull(F.sum(when(is_valid, col("seconds")))).alias("tracked_seconds"),
            F.max(when(is_valid, col("speed"))).alias("top_speed"),
        )
    )


def speed_band_distances(positions: DataFrame) -> DataFrame:
    """Compute distance, time and share of total distance per match, person and speed band."""
    speed = col("speed")
    band = coalesce(
        *(when(speed >= low, name) for name, low in reversed(SPEED_BANDS.items()))
    )
    band_totals = (
        point_steps(positions.filter(is_person()))
        .filter(speed <= MAX_HUMAN_SPEED)
        .groupBy("match_id", "trackable_object", band.alias("band"))
        .agg(F.sum("length").alias("distance"), F.sum("seconds").alias("seconds"))
    )
    # After aggregation, each window partition has at most one row per band.
    total_distance = F.sum("distance").over(
        Window.partitionBy("match_id", "trackable_object")
    )
    return band_totals.withColumn(
        "distance_share", try_divide("distance", total_distance)
    )


def high_speed_runs(positions: DataFrame, threshold: float = HIGH_SPEED) -> DataFrame:
    """Find runs of consecutive steps at or above ``threshold`` m/s, excluding speed outliers."""

    def is_high_speed(speed: Column) -> Column:
        return coalesce(speed.between(threshold, MAX_HUMAN_SPEED), lit(False))

    steps = point_steps(positions.filter(is_person()), ("previous", "earlier"))
    is_run_start = ~is_high_speed(speed_between(col("earlier"), col("previous")))
    high_speed_steps = materialize(
        steps.filter(is_high_speed(col("speed"))).select(
            *TRACK_KEYS,
            "clock_slice",
            "timestamp",
            "length",
            "speed",
            col("previous.timestamp").alias("since"),
            is_run_start.alias("starts"),
        )
    )
    runs = sessionize(
        high_speed_steps,
        TRACK_KEYS,
        ["timestamp"],
        col("clock_slice"),
        starts="starts",
        name="run_no",
    )
    return runs.groupBy("match_id", "period", "trackable_object", "run_no").agg(
        F.min("since").alias("start_clock"),
        F.max("timestamp").alias("end_clock"),
        F.sum("length").alias("distance"),
        F.max("speed").alias("top_speed"),
    )


def peak_distances(
    positions: DataFrame, window_minutes: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Compute the peak rolling distance in metres per match and person, for each window length.

    Windows never span periods, and each step is assigned to the second in which it ends. Tracks are
    split into time chunks that overlap the end of the previous chunk, so window partitions stay
    bounded regardless of track length.
    """
    overlap = 60 * max(window_minutes)
    chunk_size = OVERLAPS_PER_CHUNK * overlap
    chunk_offset = pmod("clock", lit(chunk_size))
    chunk_id = floor(col("clock") / chunk_size)
    chunk_shift = explode(
        sequence(lit(0), (chunk_offset > chunk_size - overlap).cast("int"))
    )
    distance_by_second = (
        point_steps(positions.filter(is_person()))
        .filter(col("speed") <= MAX_HUMAN_SPEED)
        .groupBy(*TRACK_KEYS, "clock_slice", floor("timestamp").alias("clock"))
        .agg(F.sum("length").alias("metres"))
        .withColumn("lent", chunk_shift)
        .withColumns(
            {
                "stretch": chunk_id + col("lent"),
                "second": chunk_offset - chunk_size * col("lent"),
            }
        )
    )
    chunk_window = Window.partitionBy(*TRACK_KEYS, "stretch").orderBy("second")

    def cumulative_distance(offset: int) -> Column:
        frame = chunk_window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("metres").over(frame))

    rolling_sums = {
        f"metres_{span}min": cumulative_distance(0) - cumulative_distance(-60 * span)
        for span in window_minutes
    }
    return (
        distance_by_second.withColumns(rolling_sums)
        .groupBy("match_id", "trackable_object")
        .agg(*(F.max(name).alias(name) for name in rolling_sums))
    )


def repair_position_outliers(positions: DataFrame) -> DataFrame:
    """Return single-point outliers in each person's track with their repaired coordinates.

    A point is an outlier if the steps into and out of it both exceed ``MAX_HUMAN_SPEED`` but the
    direct step between its neighbours does not. It is repaired by interpolating between them.
    """

    def exceeds_max_speed(start: Column, end: Column) -> Column:
        return speed_between(start, end) > MAX_HUMAN_SPEED

    start = col("previous")
    current = struct("timestamp", "x", "y")
    end = col("next")
    return (
        points_with_neighbours(positions.filter(is_person()), after=["next"])
        .filter(
            exceeds_max_speed(start, current)
            & exceeds_max_speed(current, end)
            & ~exceeds_max_speed(start, end)
        )
        .select(
            "match_id",
            "period",
            "trackable_object",
            "timestamp",
            "x",
            "y",
            *(
                interpolate_coordinate(start, end, axis).alias(f"repaired_{axis}")
                for axis in "xy"
            ),
        )
    )


def resample_tracks(positions: DataFrame) -> DataFrame:
    """Resample tracks to whole seconds, interpolating within steps but not across longer gaps."""
    current_ts = col("timestamp")
    previous_ts = col("previous.timestamp")
    first_second = coalesce(floor(previous_ts) + 1, ceil(current_ts))
    whole_seconds = when(
        first_second <= floor(current_ts), sequence(first_second, floor(current_ts))
    )
    grid = point_steps(positions).withColumn("clock_second", explode(whole_seconds))

    is_interpolated = col("clock_second") != current_ts
    endpoints = col("previous"), struct("timestamp", "x", "y")

    def resample_coordinate(axis: str) -> Column:
        interpolated = interpolate_coordinate(*endpoints, axis, clock="clock_second")
        return when(is_interpolated, interpolated).otherwise(col(axis)).alias(axis)

    return grid.select(
        "match_id",
        "period",
        "trackable_object",
        "clock_second",
        resample_coordinate("x"),
        resample_coordinate("y"),
        is_interpolated.alias("interpolated"),
    )


def heatmap(positions: DataFrame) -> DataFrame:
    """Count samples per object and grid cell across matches, normalized for direction of play."""
    cell_columns = [
        floor(normalize_to_first_period(axis) / HEATMAP_CELL)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in "xy"
    ]
    cell_counts = (
        positions.filter(is_on_pitch())
        .groupBy("trackable_object", *cell_columns)
        .agg(count("*").alias("samples"), count_distinct("match_id").alias("matches"))
    )
    # After aggregation, each window partition has at most one row per grid cell.
    total_samples = F.sum("samples").over(Window.partitionBy("trackable_object"))
    return cell_counts.withColumn("share", col("samples") / total_samples)


def speed_quantiles(positions: DataFrame) -> DataFrame:
    """Estimate each object's p50, p90 and p99 speeds from sketches merged across tasks."""
    quantiles = percentile_approx("speed", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        point_steps(positions)
        .filter("previous IS NOT NULL")
        .groupBy("trackable_object")
        .agg(count("*").alias("step_count"), quantiles.alias("speeds"))
        .selectExpr(
            "trackable_object",
            "step_count",
            "speeds[0] AS speed_p50",
            "speeds[1] AS speed_p90",
            "speeds[2] AS speed_p99",
        )
    )


def pitch_coverage(positions: DataFrame) -> DataFrame:
    """Estimate how many distinct half-metre cells each object visited, per match and overall.

    The overall row has a null ``match_id``. It merges the per-match sketches, so the positions are
    scanned only once.
    """
    cell_hash = xxhash64(
        *(floor(col(axis) * COVERAGE_CELLS_PER_METRE) for axis in "xy")
    )
    match_sketches = (
        positions.filter(has_coordinates())
        .groupBy("trackable_object", "match_id")
        .agg(
            count("*").alias("samples"),
            hll_sketch_agg(cell_hash, SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_rows = match_sketches.withColumn(
        "match_id", expr("explode(array(match_id, NULL))")
    )
    return rollup_rows.groupBy("trackable_object", "match_id").agg(
        F.sum("samples").alias("samples"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("spots"),
    )
