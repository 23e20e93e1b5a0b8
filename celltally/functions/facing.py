"""Count inward-facing alignment pairs within a maximum span, without enumerating the pairs."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np


def _count_dominating_pairs(points: np.ndarray, queries: np.ndarray) -> int:
    """Count the (point, query) pairs where the point is >= the query in both coordinates.

    With points sorted by descending x, those that satisfy a query's x bound form a prefix. Each prefix
    decomposes into a few power-of-two blocks, which are sorted by y and binary searched for the y bound.
    """
    x, y = points[np.argsort(-points[:, 0])].T
    prefix_len = np.searchsorted(-x, -queries[:, 0], side="right")
    unique_y = np.unique(y)
    rank = np.searchsorted(unique_y, y)
    min_rank = np.searchsorted(unique_y, queries[:, 1])
    stride = len(unique_y) + 1
    total = 0
    for level in range(len(points).bit_length()):
        sorted_keys = np.sort((np.arange(len(points)) >> level) * stride + rank)
        has_block = (prefix_len >> level) % 2 == 1
        block = (prefix_len[has_block] >> level) - 1
        total += int(
            (
                ((block + 1) << level)
                - np.searchsorted(sorted_keys, block * stride + min_rank[has_block])
            ).sum()
        )
    return total


def count_inward_pairs(forward: np.ndarray, reverse: np.ndarray, max_span: int) -> int:
    """Count pairs of (start, end) rows within `max_span` where the forward start is <= the reverse end."""
    forward, reverse = (
        rows[rows[:, 1] - rows[:, 0] < max_span] for rows in (forward, reverse)
    )
    num_candidates = _count_dominating_pairs(
        reverse, np.column_stack([forward[:, 1] - max_span + 1, forward[:, 0]])
    )
    num_beyond_span = len(reverse) - np.searchsorted(
        np.sort(reverse[:, 1]), forward[:, 0] + max_span
    )
    return num_candidates - int(num_beyond_span.sum())


def min_inward_pair_span(
    forward: np.ndarray, reverse: np.ndarray, max_span: int
) -> int | None:
    """Return the minimum span of any inward-facing pair, or None if there is none within `max_span`."""
    span = bisect_left(
        range(max_span + 1),
        1,
        key=lambda limit: count_inward_pairs(forward, reverse, limit),
    )
    return span if span <= max_span else None
