"""Banded bit-parallel edit distance (Myers 1999, with the diagonal band of Hyyrö 2003)."""

from __future__ import annotations

import numpy as np


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    (mismatches,) = (left[: len(right)] != right[: len(left)]).nonzero()
    return int(mismatches[0]) if len(mismatches) else min(len(left), len(right))


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_distance`.

    Only the 2 * `max_distance` + 1 diagonals that such an edit path can visit are tracked, as bit vectors
    of the deltas between adjacent DP cells. The band moves down one row per column, and the search
    exits early once the distance on the final cell's diagonal exceeds `max_distance`.
    """
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:][::-1]
    right = right[prefix_length:][::-1]
    suffix_length = _common_prefix_length(left, right)
    columns, rows = sorted(
        (left[suffix_length:].tolist(), right[suffix_length:].tolist()), key=len
    )
    distance = len(rows) - len(columns)
    band_mask = (2 << 2 * max_distance) - 1
    bottom_bit = 1 << 2 * max_distance
    target_bit = 1 << (max_distance + distance)

    # Maps each symbol to a bitmask of its rows in the band and the column at which that mask was last updated.
    match_masks: dict[int, tuple[int, int]] = {}
    vert_pos = band_mask >> max_distance << max_distance
    vert_neg = (1 << max_distance) - 1
    for column in range(-max_distance, len(columns)):
        if distance > max_distance:
            return False
        if column + max_distance < len(rows):
            mask, last_column = match_masks.get(
                rows[column + max_distance], (0, column)
            )
            match_masks[rows[column + max_distance]] = (
                mask >> (column - last_column) | bottom_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = match_masks.get(columns[column], (0, column))
        matches = mask >> (column - last_column)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance += not diag_zero & target_bit
    return distance <= max_distance
