"""Per-task operations on a bounded tile of sets: pairwise intersection sizes and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from celltally.llm.arrays import from_lists, ragged_indices

COLUMN_BATCH_SIZE = 4096


def compute_intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each `left` set with each `right` set by multiplying incidence matrices."""
    values, offsets = from_lists(sets)
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[columns]
    rows = ragged_indices(np.diff(offsets))[0][is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    intersection_sizes = np.zeros((len(left), len(right)))
    num_columns = np.count_nonzero(counts > 1)
    for start in range(0, num_columns, COLUMN_BATCH_SIZE):
        in_batch = columns // COLUMN_BATCH_SIZE == start // COLUMN_BATCH_SIZE
        incidence = np.zeros(
            (len(sets), min(COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes


def label_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of `size` nodes with the smallest node in its component, given undirected edges (`src`, `dst`)."""
    roots = np.arange(size)
    while (is_unmerged := roots[src] != roots[dst]).any():
        edge_roots = roots[src[is_unmerged]], roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
