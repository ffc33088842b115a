"""Nearest neighbours by cosine similarity, using Voronoi cells to avoid comparing all pairs.

Each vector is assigned to the cell of its most similar pivot. A query first searches its own cell,
which gives an upper bound on the distance to its k-th neighbour, and then every other cell whose
boundary is within that distance. There is no fixed number of cells or candidates per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trackspark.functions.arrow import register_pickle_by_value
from trackspark.operators.ranking import top_per_key
from trackspark.sources.scratch import Scratch

CELL_VECTORS = 2048
TILE_VECTORS = 2048
MIN_CELLS = 16
# Bounds what is collected and broadcast: the pivots, and the sizes of their cells.
MAX_CELLS = 16_384
SIMILARITY_BATCH_SIZE = 1 << 22
# Similarities are rounded to this many digits, so that equal cosines tie exactly.
SIMILARITY_DECIMALS = 12


def nearest_neighbours(
    vectors: DataFrame,
    count: int,
    cell_vectors: int = CELL_VECTORS,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each ``id`` by its non-zero ``vector``.

    The result has ``id``, ``place`` (the rank), ``neighbour`` and ``similarity``. If there are
    fewer than ``count`` other ids, all are returned. The search is exact for any input size.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    vectors = scratch.keep(vectors.select("id", col("vector").cast("array<double>")))
    pivots = spark.sparkContext.broadcast(_choose_pivots(vectors, cell_vectors))
    assigned = scratch.keep(_assign_cells(vectors, pivots))
    # Ties are broken by id, so only the lowest ids among duplicate vectors can be neighbours.
    candidates = top_per_key(assigned, ["cell", "vector"], ["id"], count + 1).drop(
        "place"
    )
    candidates = scratch.keep(candidates)

    def select_top_k(pairs: DataFrame) -> DataFrame:
        ranked = top_per_key(pairs, ["id"], [desc("similarity"), "neighbour"], count)
        return ranked.select("id", "place", "neighbour", "similarity")

    same_cell = scratch.keep(
        select_top_k(_search_cells(assigned, candidates, count, tile_vectors))
    )
    thresholds = same_cell.filter(col("place") == count).selectExpr(
        "id", "similarity AS to_beat"
    )
    queries = assigned.join(thresholds, "id", "left").fillna({"to_beat": -math.inf})
    probes = scratch.keep(_find_candidate_cells(queries, pivots))
    cross_cell = _search_cells(probes, candidates, count, tile_vectors)
    return select_top_k(same_cell.drop("place").unionByName(cross_cell))


def _choose_pivots(vectors: DataFrame, cell_vectors: int) -> np.ndarray:
    """Sample pivots from the distinct vectors by hash, so that dense regions get more cells."""
    num_cells = min(
        max(math.ceil(vectors.count() / cell_vectors), MIN_CELLS), MAX_CELLS
    )
    sampled = (
        vectors.select("vector").distinct().orderBy(xxhash64("vector")).limit(num_cells)
    )
    unit_vectors = _normalize_rows(sampled.toArrow()["vector"].combine_chunks())
    _, unique_indices = np.unique(unit_vectors.round(6), axis=0, return_index=True)
    return unit_vectors[unique_indices]


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    if not len(vectors):
        return np.empty((0, 1))
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_pivot_similarities(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of the batches, each with its row-by-pivot similarity matrix."""
    for batch in batches:
        chunk_size = SIMILARITY_BATCH_SIZE // len(pivots)
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, _normalize_rows(chunk["vector"]) @ pivots.T


def _assign_cells(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, similarity in _iter_pivot_similarities(batches, pivots.value):
            yield chunk.append_column("cell", pa.array(similarity.argmax(axis=1)))

    return vectors.mapInArrow(assign_batches, f"{vectors.schema.toDDL()}, cell BIGINT")


def _find_candidate_cells(queries: DataFrame, pivots: Broadcast) -> DataFrame:
    """Pair each query with every other cell whose boundary is within its search radius."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, similarity in _iter_pivot_similarities(batches, pivots.value):
            rows = np.arange(chunk.num_rows)
            own_cell = chunk["cell"].to_numpy()
            pivot_distance = _chord_distance(pivots.value[own_cell] @ pivots.value.T)
            boundary_distance = (
                similarity[rows, own_cell, None] - similarity
            ) / pivot_distance
            in_radius = (
                boundary_distance
                <= _chord_distance(chunk["to_beat"].to_numpy())[:, None]
            )
            in_radius[rows, own_cell] = False
            row, cell = np.nonzero(in_radius)
            yield chunk.select(["id", "vector"]).take(row).append_column(
                "cell", pa.array(cell)
            )

    return queries.mapInArrow(
        generate_probes, queries.select("id", "vector", "cell").schema
    )


def _chord_distance(similarity: np.ndarray) -> np.ndarray:
    """Return the distance between unit vectors, slightly overestimated to allow for rounding."""
    return np.sqrt(2 - 2 * similarity + 10.0 ** (1 - SIMILARITY_DECIMALS))


def _search_cells(
    queries: DataFrame, candidates: DataFrame, count: int, tile_vectors: int
) -> DataFrame:
    """Split large cells into tiles and return each query's top ``count`` candidates per tile."""
    tagged = queries.selectExpr("cell", "true AS seeks").union(
        candidates.selectExpr("cell", "false AS seeks")
    )
    grid = tagged.groupBy("cell").agg(
        ceil(count_if(col("seeks")) / tile_vectors).alias("rows"),
        ceil(count_if(~col("seeks")) / tile_vectors).alias("columns"),
    )
    grid = broadcast(grid.filter("rows > 0 AND columns > 0"))

    def group_by_tile(df: DataFrame, split_col: str, copy_col: str) -> GroupedData:
        bucket = pmod(xxhash64("id"), col(split_col))
        all_buckets = explode(sequence(lit(0), col(copy_col) - 1))
        tiles = (
            df.join(grid, "cell")
            .withColumn(split_col, bucket)
            .withColumn(copy_col, all_buckets)
        )
        return tiles.groupBy("cell", "rows", "columns")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_candidates.sort_by("id"), count)

    schema = queries.selectExpr(
        "id", "id AS neighbour", "double(NULL) AS similarity"
    ).schema
    tiles = group_by_tile(queries, "rows", "columns").cogroup(
        group_by_tile(candidates, "columns", "rows")
    )
    return tiles.applyInArrow(search_tile, schema)


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    ids = queries["id"].to_numpy()
    other_ids = candidates["id"].to_numpy()
    top_k = np.zeros((len(ids), count), dtype=np.int64)
    scores = np.full(top_k.shape, -np.inf)
    if len(ids) and len(other_ids):
        left, right = (
            _normalize_rows(table["vector"].combine_chunks())
            for table in (queries, candidates)
        )
        similarity = (left @ right.T).round(SIMILARITY_DECIMALS)
        similarity[ids[:, None] == other_ids] = -np.inf
        rows = np.arange(len(ids))
        for rank in range(count):
            top_k[:, rank] = nearest = similarity.argmax(axis=1)
            scores[:, rank] = similarity[rows, nearest]
            similarity[rows, nearest] = -np.inf
    row, rank = np.nonzero(np.isfinite(scores))
    return pa.table(
        {
            "id": ids[row],
            "neighbour": other_ids[top_k[row, rank]],
            "similarity": scores[row, rank],
        }
    )


register_pickle_by_value(__name__)
