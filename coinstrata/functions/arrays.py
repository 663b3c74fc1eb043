"""Arrow and NumPy helpers for the few steps that run in Python workers."""

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import coinstrata

# Pickle this package by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(coinstrata)


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a table or record batch column as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return to_contiguous_array(lists).flatten().to_numpy().reshape(len(lists), -1)


def to_padded(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert variable-length lists to a zero-padded matrix and a mask of its non-padding cells."""
    lists = to_contiguous_array(lists)
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    padded = np.zeros(mask.shape, values.dtype)
    padded[mask] = values
    return padded, mask


def from_padded(padded: np.ndarray, mask: np.ndarray) -> pa.Array:
    """Convert each row to a list of the cells selected by ``mask``; NaN becomes null."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(offsets, pa.array(padded[mask], from_pandas=True))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return from_padded(matrix, np.ones(matrix.shape, bool))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of ``left[i]`` and ``right[i]``; ``roots`` maps items to union-find roots."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
