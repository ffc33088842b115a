"""Re-identify samples that the load drops because they have no object id.

1. Match each anonymous sample to a candidate: the nearest object that is undetected at that time.
2. Link samples into tracks, unless their candidates conflict.
3. Assign each track to an object by a weighted vote of its samples. This propagates the identity
   across gaps that are too long for step 1.

Candidates are joined only through a spatiotemporal grid, so the cost per sample depends on local
density, not on the size of the match. The grid is refined only where samples are dense, because a
candidate is replicated to every cell it overlaps. Skewed cells are split across multiple tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    when,
)

from trackspark.analytics.tracks import (
    MAX_STEP_SECONDS,
    MAX_HUMAN_SPEED,
    TRACK_KEYS,
    points,
)
from trackspark.functions.pitch import (
    HALF_LENGTH,
    interpolate_coordinate,
    squared_distance,
)
from trackspark.model.documents import explode_rosters
from trackspark.model.facts import is_complete
from trackspark.model.frames import samples
from trackspark.operators.components import component_roots
from trackspark.operators.joins import (
    TILE_ROWS,
    null_safe_join,
    attach_in_tiles,
    broadcast_if_small,
)
from trackspark.operators.ordered import clock_slice, with_adjacent_rows
from trackspark.operators.ranking import first_per_key
from trackspark.session import run_concurrently
from trackspark.sources.scratch import materialize

SAMPLE = ["match_id", "period", "timestamp", "x", "y"]
STRETCH = ["stretch", "match_id", "period"]
STRETCH_SECONDS = 5
CELL = [*STRETCH, "second", "cell_x", "cell_y"]
CELL_METRES = 12
# Coordinates further than this from the centre spot are clamped to the outermost cells.
GRID_METRES = 4 * HALF_LENGTH
# Maximum time gap between linked samples, and how far a track is extended beyond its endpoints.
LINK_SECONDS = 0.6
# Allowed position error, in addition to the distance the object could have travelled.
NOISE_METRES = 1.5


def identify_samples(frames: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per distinct anonymous sample with coordinates, a timestamp and a period.

    Each row has a ``track_id`` and the track's sample count, ``track_samples``. Identified samples
    also have ``trackable_object``, ``miss_metres`` (the distance between the track and the object's
    expected position) and, if the object is on the roster, ``player_id`` and ``team_id``. An object
    is assigned at most one sample per timestamp, and none where it was already detected.

    ``documents`` must contain one document per match.
    """
    detections = samples(frames.filter(is_complete()), "frame").dropna(
        subset=["x", "y"]
    )
    anonymous_df = (
        detections.filter("trackable_object IS NULL").select(*SAMPLE).distinct()
    )
    input_dfs = (
        anonymous_df.withColumn("node", monotonically_increasing_id()),
        points(detections.filter("trackable_object IS NOT NULL"), "frame"),
    )
    nodes, known_points = run_concurrently(
        frames.sparkSession, [partial(materialize, df) for df in input_dfs]
    )
    candidates = materialize(
        nodes.join(_find_nearest_absent_objects(nodes, known_points), "node", "left")
    )
    tracks = materialize(_assign_tracks(candidates))

    detection_keys = ["timestamp", *TRACK_KEYS]
    assignments = tracks.filter("trackable_object IS NOT NULL")
    eligible_df = null_safe_join(
        assignments, known_points.select(*detection_keys), detection_keys, "anti"
    )
    accepted_df = first_per_key(eligible_df, detection_keys, ["miss_metres", "x", "y"])

    roster_keys = ["match_id", "trackable_object"]
    identity_cols = ["trackable_object", "miss_metres"]
    roster_entries = explode_rosters(documents).dropna(
        subset=["id", "trackable_object"]
    )
    roster = first_per_key(
        roster_entries, roster_keys, ["player_index"]
    ).withColumnRenamed("id", "player_id")
    identified_df = tracks.drop(*identity_cols).join(
        accepted_df.select("node", *identity_cols), "node", "left"
    )
    return null_safe_join(
        identified_df.drop("node"),
        roster.select(*roster_keys, "player_id", "team_id"),
        roster_keys,
    )


def _find_nearest_absent_objects(
    nodes: DataFrame, known_points: DataFrame
) -> DataFrame:
    """Return each node's nearest absent object in range (``guess``) and its distance (``miss``)."""
    start = col("start")
    end = col("end")
    timestamp = col("timestamp")
    expected_position = {
        f"at_{axis}": interpolate_coordinate(start, end, axis) for axis in "xy"
    }
    nearby_df = (
        _join_nearby_samples(_find_absence_intervals(known_points), nodes)
        .filter((timestamp > start["timestamp"]) & (timestamp < end["timestamp"]))
        .withColumns(expected_position)
        .withColumn("miss", sqrt(squared_distance("at_x", "at_y")))
        .filter("miss <= radius")
    )
    nearest = expr("min(struct(miss, trackable_object AS guess)) AS nearest")
    return nearby_df.groupBy("node").agg(nearest).select("node", "nearest.*")


def _find_absence_intervals(known_points: DataFrame) -> DataFrame:
    """Return the intervals in which an object is undetected but its position can be estimated.

    These cover skipped frames between consecutive points, and the time just before and after each
    track segment.
    """

    def build_interval(start: Column, end: Column, seconds: Column | float) -> Column:
        return struct(
            start.alias("start"),
            end.alias("end"),
            _search_radius(seconds).alias("radius"),
        )

    previous = col("previous").dropFields("frame")
    # A person detected at both ends of a gap deviates little from the interpolated path.
    drift_seconds = least(
        (col("timestamp") - previous["timestamp"]) / 4, lit(LINK_SECONDS)
    )
    interval_before = when(
        expr("NOT (try_subtract(frame, previous.frame) <=> 1)"),
        build_interval(
            coalesce(previous, _point(-LINK_SECONDS)), _point(), drift_seconds
        ),
    )
    interval_after = when(
        isnull("next"), build_interval(_point(), _point(LINK_SECONDS), LINK_SECONDS)
    )
    adjacent_df = with_adjacent_rows(
        known_points, TRACK_KEYS, ["x", "y", "frame"], MAX_STEP_SECONDS, after=["next"]
    )
    return adjacent_df.select(
        *TRACK_KEYS, inline(array(interval_before, interval_after))
    ).dropna(subset="radius")


def _link_mutual_neighbours(candidates: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) between mutual nearest neighbours, by time and then distance."""
    search_intervals = candidates.select(
        "match_id",
        "period",
        col("node").alias("a"),
        col("guess").alias("earlier_guess"),
        _point().alias("start"),
        _point(LINK_SECONDS).alias("end"),
        _search_radius(LINK_SECONDS).alias("radius"),
    )
    seconds = col("seconds")
    metres = col("metres")
    pairs = (
        _join_nearby_samples(search_intervals, candidates)
        .withColumn("seconds", expr("timestamp - start.timestamp"))
        .withColumn("metres", sqrt(squared_distance("start.x", "start.y")))
        .filter(
            (seconds > 0)
            & (seconds <= LINK_SECONDS)
            & (metres <= _search_radius(seconds))
        )
        .filter("coalesce(guess = earlier_guess, true)")
    )
    successors = first_per_key(pairs, ["a"], [seconds, metres, "x", "y"])
    edges = first_per_key(successors, ["node"], [seconds, metres, "start"])
    # Partition edges by minute so that most tracks can be merged in one pass.
    partition_keys = ["match_id", "period", clock_slice(col("timestamp"))]
    partitioned_df = edges.repartition(*partition_keys).sortWithinPartitions(
        "match_id", "period", "timestamp"
    )
    return partitioned_df.selectExpr("a", "node AS b")


def _assign_tracks(candidates: DataFrame) -> DataFrame:
    """Return each sample with its track and the track's highest-scoring object, if any.

    The track id is a hash of the track's first sample, so it is stable across reruns.
    """
    components = candidates.join(
        component_roots(_link_mutual_neighbours(candidates)), "node", "left"
    )
    components = components.withColumn("root", coalesce("root", "node"))
    votes = components.groupBy("root", "guess").agg(
        F.min(struct(*SAMPLE)).alias("first"),
        count("*").alias("samples"),
        # Round so that floating-point summation order cannot break a tie between objects.
        expr("round(sum(1 / (1 + miss * miss)), 9) AS support"),
        avg("miss").alias("miss"),
    )
    tracks = votes.groupBy("root").agg(
        expr("md5(to_json(min(first))) AS track_id"),
        expr("sum(samples) AS track_samples"),
        expr("max_by(guess, struct(support, guess)) AS trackable_object"),
        expr("max_by(miss, struct(support, guess)) AS miss_metres"),
    )
    return null_safe_join(
        components.select("node", "root", *SAMPLE), tracks, ["root"]
    ).drop("root")


def _point(offset_seconds: float = 0.0) -> Column:
    return struct((col("timestamp") + offset_seconds).alias("timestamp"), "x", "y")


def _search_radius(seconds: Column | float) -> Column:
    return lit(NOISE_METRES) + MAX_HUMAN_SPEED * seconds


def _cell_index(coordinate: Column) -> Column:
    clamped = least(greatest(coordinate, lit(-GRID_METRES)), lit(GRID_METRES))
    return floor(clamped / CELL_METRES)


def _time_bucket(clock: Column) -> Column:
    return floor(clock / STRETCH_SECONDS)


def _join_nearby_samples(spans: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each interval to the nodes in the cells it overlaps. ``nodes`` should be materialized.

    A time bucket whose samples fit in one tile uses a single cell for the whole pitch, so an
    interval is shuffled to it once. Only ``busy`` buckets are split by second and ``CELL_METRES``.
    """
    nodes = nodes.withColumn("stretch", _time_bucket(col("timestamp")))
    bucket_range = sequence(
        _time_bucket(col("start.timestamp")), _time_bucket(col("end.timestamp"))
    )
    spans = spans.withColumn("stretch", explode(bucket_range))
    buckets = nodes.groupBy(*STRETCH).agg((count("*") > TILE_ROWS).alias("busy"))
    dense_buckets = broadcast_if_small(materialize(buckets.filter("busy")))
    spans, nodes = (null_safe_join(df, dense_buckets, STRETCH) for df in (spans, nodes))
    return attach_in_tiles(_explode_nearby_cells(spans), _with_grid_cell(nodes), CELL)


def _cell_if_dense(cell: Column) -> Column:
    return when(col("busy"), cell).otherwise(0)


def _with_grid_cell(rows: DataFrame) -> DataFrame:
    indices = {
        "second": floor("timestamp"),
        "cell_x": _cell_index(col("x")),
        "cell_y": _cell_index(col("y")),
    }
    return rows.withColumns(
        {name: _cell_if_dense(cell) for name, cell in indices.items()}
    ).drop("busy")


def _explode_nearby_cells(spans: DataFrame) -> DataFrame:
    """Explode each interval into one row per cell within ``radius`` of its bounding box."""
    start = col("start")
    end = col("end")
    radius = col("radius")
    bucket_start = col("stretch") * STRETCH_SECONDS
    first_second = greatest(floor(start["timestamp"]), bucket_start)
    last_second = least(floor(end["timestamp"]), bucket_start + (STRETCH_SECONDS - 1))
    ranges = {"second": (first_second, last_second)}
    for axis in "xy":
        low = least(start[axis], end[axis])
        high = greatest(start[axis], end[axis])
        ranges[f"cell_{axis}"] = (_cell_index(low - radius), _cell_index(high + radius))
    for name, (low, high) in ranges.items():
        spans = spans.withColumn(
            name, explode(sequence(_cell_if_dense(low), _cell_if_dense(high)))
        )
    return spans.drop("busy")
