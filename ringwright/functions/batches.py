"""Vectorized array helpers for Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list column, returning its items and the row index of each item."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists), np.repeat(np.arange(len(lists)), sizes)


def nest(items: pa.Array, row_idx: np.ndarray, template: pa.Array) -> pa.Array:
    """Invert ``unnest``, building a list column with the length and null mask of ``template``."""
    offsets = np.searchsorted(row_idx, np.arange(len(template) + 1))
    return pa.ListArray.from_arrays(offsets, items, mask=template.is_null())


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sum_by(group: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum values by group. Unsigned sums wrap on overflow, which is intended for hashing."""
    totals = np.zeros(num_groups, values.dtype)
    np.add.at(totals, group, values)
    return totals


def is_group_min(group: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Return a mask of the values that equal their group's minimum. Values must be non-negative."""
    group_min = np.full(num_groups, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(group_min, group, values.astype(np.uint64))
    return values == group_min[group]
