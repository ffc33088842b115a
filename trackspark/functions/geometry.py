"""NumPy kernels over Arrow batches of point lists, for geometry that cannot be expressed in SQL.

Each kernel is vectorized across all lists in a batch. The ``*_points`` kernels prune a list to the
points that affect the metric, so that a large group can be reduced shard by shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trackspark.functions.arrow import (
    flatten_fields,
    take_list_elements,
    list_offsets,
    register_pickle_by_value,
)

# Cell centres of the pitch control grid.
CELL_XS = np.arange(-50.0, 51.0, 5.0)
CELL_YS = np.arange(-32.0, 33.0, 4.0)
NUM_CELLS = len(CELL_XS) * len(CELL_YS)
# Distances are computed for this many lists at a time, which keeps them in the CPU cache.
LISTS_PER_BATCH = 96


def hull_area(lists: pa.Array) -> pa.Array:
    """Compute the area of each list's convex hull. Points must be sorted by (x, y)."""
    parent_indices, x, y = flatten_fields(lists, "x", "y")
    area = np.zeros(len(lists))
    for side in (1, -1):
        chain = _hull_chain(parent_indices, x, y, side)
        left, right = chain[:-1], chain[1:]
        trapezoid_areas = (x[right] - x[left]) * (y[right] + y[left]) / 2
        in_same_list = parent_indices[left] == parent_indices[right]
        area += side * np.bincount(
            parent_indices[left][in_same_list],
            trapezoid_areas[in_same_list],
            len(lists),
        )
    return pa.array(np.abs(area))


def hull_points(lists: pa.Array) -> pa.Array:
    """Return the vertices of each list's convex hull. Points must be sorted by (x, y)."""
    parent_indices, x, y = flatten_fields(lists, "x", "y")
    vertices = np.union1d(
        _hull_chain(parent_indices, x, y, 1), _hull_chain(parent_indices, x, y, -1)
    )
    return take_list_elements(lists, parent_indices, vertices)


def _hull_chain(
    parent_indices: np.ndarray, x: np.ndarray, y: np.ndarray, side: int
) -> np.ndarray:
    """Find the upper (1) or lower (-1) hull indices by repeatedly removing non-convex vertices."""
    chain = _run_starts(parent_indices, x, y)
    while True:
        dx, dy = np.diff(x[chain]), np.diff(y[chain])
        is_non_convex = side * (dx[:-1] * dy[1:] - dy[:-1] * dx[1:]) >= 0
        to_remove = np.flatnonzero(
            is_non_convex & (parent_indices[chain[:-2]] == parent_indices[chain[2:]])
        )
        if not len(to_remove):
            return chain
        chain = np.delete(chain, to_remove + 1)


def team_cells(lists: pa.Array) -> pa.Array:
    """Count the cells controlled by each team in each list. Points must be sorted by team."""
    parent_indices, team_ids, x, y = flatten_fields(lists, "team_id", "x", "y")
    team_starts = _run_starts(parent_indices, team_ids)
    cell_counts = np.add.reduceat(
        _count_nearest_cells(parent_indices, x, y), team_starts
    )
    team_totals = pa.StructArray.from_arrays(
        [team_ids[team_starts], cell_counts], ["team_id", "cells"]
    )
    return pa.ListArray.from_arrays(
        list_offsets(parent_indices[team_starts], len(lists)), team_totals
    )


def controlling_points(lists: pa.Array) -> pa.Array:
    """Keep the points that control a cell, plus one per team so that no team is dropped."""
    parent_indices, team_ids, x, y = flatten_fields(lists, "team_id", "x", "y")
    controlling_indices = np.flatnonzero(_count_nearest_cells(parent_indices, x, y))
    return take_list_elements(
        lists,
        parent_indices,
        np.union1d(controlling_indices, _run_starts(parent_indices, team_ids)),
    )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _count_nearest_cells(
    parent_indices: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Count the cells for which each point is the nearest in its list; ties go to the first point."""
    cell_counts = np.zeros(len(parent_indices), dtype=np.int64)
    _, starts, sizes = np.unique(parent_indices, return_index=True, return_counts=True)
    for size in np.unique(sizes):
        point_indices = starts[sizes == size] + np.arange(size)[:, None]
        for batch_start in range(0, point_indices.shape[1], LISTS_PER_BATCH):
            batch_indices = point_indices[
                :, batch_start : batch_start + LISTS_PER_BATCH
            ]
            num_lists = batch_indices.shape[1]
            nearest_indices = _nearest_rows(
                x[batch_indices], y[batch_indices]
            ) * num_lists + np.arange(num_lists)
            cell_counts[batch_indices.ravel()] = np.bincount(
                nearest_indices.ravel(), minlength=batch_indices.size
            )
    return cell_counts


def _nearest_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the row index of the nearest point per cell and list. Each input column is one list."""
    min_sq_dist = np.full((len(CELL_XS), len(CELL_YS), x.shape[1]), np.inf)
    sq_dist = np.empty_like(min_sq_dist)
    nearest = np.zeros(min_sq_dist.shape, dtype=np.int32)
    for row in np.arange(len(x), dtype=np.int32):
        np.add(
            (x[row] - CELL_XS[:, None, None]) ** 2,
            (y[row] - CELL_YS[:, None]) ** 2,
            out=sq_dist,
        )
        np.maximum(nearest, (sq_dist < min_sq_dist) * row, out=nearest)
        np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
    return nearest


register_pickle_by_value(__name__)
