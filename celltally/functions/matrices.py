"""Convert Arrow string columns to NumPy byte matrices for vectorized per-base operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MATRIX_CELLS = 1 << 19

# Maps a base to its complement; all other bytes, including padding, are unchanged.
COMPLEMENT = np.frombuffer(bytes.maketrans(b"ACGT", b"TGCA"), np.uint8)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: str
) -> Column:
    """Wrap `func` as an Arrow UDF and apply it to `columns`."""
    # Marked nondeterministic only to stop the optimizer from duplicating the call in a downstream filter.
    return F.arrow_udf(func, return_type).asNondeterministic()(*columns)


def byte_lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes, or 0 for null."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def concat_bytes(strings: pa.Array) -> pa.Buffer:
    """Concatenate all strings into one buffer, treating null as empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)
    return data[int(offsets[filled.offset]) : int(offsets[filled.offset + len(filled)])]


def to_byte_matrix(strings: pa.Array, rows: np.ndarray, width: int) -> np.ndarray:
    """Return the strings at `rows` as a matrix, one per row, right-padded with zeros to `width`."""
    selected = strings.take(rows)
    matrix = np.zeros((len(rows), width), np.uint8)
    matrix[np.arange(width) < byte_lengths(selected)[:, None]] = np.frombuffer(
        concat_bytes(selected), np.uint8
    )
    return matrix


def group_by_length(
    lengths: np.ndarray, copies: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, int]]:
    """Bucket the non-empty rows by length, yielding each group's row indices and maximum length.

    This minimizes padding and keeps each group's matrix within the CPU cache, regardless of the
    longest read in the batch. `copies` is the number of matrix rows each input row will occupy.
    """
    non_empty = np.flatnonzero(lengths)
    buckets = np.ceil(2 * np.log2(np.maximum(lengths[non_empty], 32)))
    for bucket in np.unique(buckets):
        rows = non_empty[buckets == bucket]
        width = int(lengths[rows].max())
        cumulative_rows = (
            np.arange(len(rows)) if copies is None else np.cumsum(copies[rows])
        )
        for group in np.split(
            rows,
            np.flatnonzero(np.diff(cumulative_rows * width // MAX_MATRIX_CELLS)) + 1,
        ):
            yield group, width


def reverse_rows(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reverse the first `lengths` cells of each row, leaving the padding on the right."""
    mask = np.arange(matrix.shape[1]) < lengths[:, None]
    result = np.zeros_like(matrix)
    result[mask] = matrix[:, ::-1][mask[:, ::-1]]
    return result


def to_oriented_matrix(
    seqs: pa.Array, is_reverse: np.ndarray, rows: np.ndarray, width: int
) -> np.ndarray:
    """Like `to_byte_matrix`, but reverse-complement the rows flagged in `is_reverse`."""
    matrix = to_byte_matrix(seqs, rows, width)
    reverse_reads = matrix[is_reverse[rows]]
    matrix[is_reverse[rows]] = COMPLEMENT[
        reverse_rows(reverse_reads, np.count_nonzero(reverse_reads, axis=1))
    ]
    return matrix


def first_true_index(mask: np.ndarray, default: np.ndarray | int) -> np.ndarray:
    """Return the index of the first true value in each row, or `default` if there is none."""
    return np.where(mask.any(axis=1), mask.argmax(axis=1), default)
