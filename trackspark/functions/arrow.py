"""Helpers for the NumPy kernels that run inside Spark tasks."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def flatten_fields(lists: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of parent list indices, then one array per field."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    elements = lists.flatten()
    values = (elements.field(name).to_numpy(zero_copy_only=False) for name in fields)
    return (np.repeat(np.arange(len(lists)), lengths), *values)


def list_offsets(parent_indices: np.ndarray, num_lists: int) -> np.ndarray:
    """Compute list array offsets from ``parent_indices``, which must be sorted ascending."""
    return np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)


def take_list_elements(
    lists: pa.ListArray, parent_indices: np.ndarray, indices: np.ndarray
) -> pa.ListArray:
    """Filter the lists to the elements at the flattened ``indices``, which must be ascending."""
    offsets = list_offsets(parent_indices[indices], len(lists))
    return pa.ListArray.from_arrays(offsets, lists.flatten().take(indices))


register_pickle_by_value(__name__)
