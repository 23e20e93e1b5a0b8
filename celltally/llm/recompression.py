"""Recompression (Jeż 2015) of word sequences, used to select an anchor symbol for each window.

Rounds alternate between replacing runs of one symbol and replacing pairs of a "left" and a "right" symbol
with new symbols. A symbol's name is a hash of what it replaces and its side is one bit of that hash, so
all tasks assign the same names without shuffling a dictionary.

Whether a symbol is formed depends only on a few surrounding words, called its support. Identical text
spans therefore have the same symbols in their interior, regardless of context.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from celltally.llm.arrays import GOLDEN_GAMMA, SpanHasher, mix64, find_run_boundaries

# Sentinel support bound for symbols at either end of a batch; it lies outside every window.
OUT_OF_BOUNDS = 1 << 30

# Symbol size and support length, in words, at which a symbol is unlikely to be shared by chance.
TELLING_SIZE, TELLING_SUPPORT = 4, 12


class ParseLevel(NamedTuple):
    """One level of the parse: each symbol's name (hash), size in words, and support start and stop."""

    names: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def take(self, indices: np.ndarray) -> ParseLevel:
        """Return the symbols at `indices`."""
        return ParseLevel(*(column.take(indices) for column in self))

    def with_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each symbol, the previous symbol's support start and the next symbol's support stop."""
        return np.append(np.int32(-OUT_OF_BOUNDS), self.starts[:-1]), np.append(
            self.stops[1:], np.int32(OUT_OF_BOUNDS - 1)
        )


def _compress_runs(level: ParseLevel) -> tuple[ParseLevel, np.ndarray]:
    """Merge runs and return the next level and its new symbols' indices. A run's support includes the neighbors that delimit it."""
    boundaries, (prev_starts, next_stops) = (
        find_run_boundaries(level.names),
        level.with_neighbours(),
    )
    run_starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    merged = ParseLevel(
        level.names.take(run_starts),
        level.sizes.take(run_starts),
        prev_starts.take(run_starts),
        next_stops.take(boundaries[1:] - 1),
    )
    new_indices = np.flatnonzero(lengths > 1)
    merged.names[new_indices] = mix64(
        merged.names[new_indices] + mix64(lengths[new_indices])
    )
    merged.sizes[new_indices] *= lengths[new_indices]
    return merged, new_indices


def _compress_pairs(level: ParseLevel, bit: int) -> tuple[ParseLevel, np.ndarray]:
    """Merge pairs and return the next level and its new symbols' indices. A support extends only to the neighbor the symbol could pair with."""
    is_left, (prev_starts, next_stops) = (
        level.names & (1 << bit) > 0,
        level.with_neighbours(),
    )
    is_second = np.append(False, is_left[:-1] & ~is_left[1:])
    extended = level._replace(
        starts=np.where(is_left, level.starts, prev_starts),
        stops=np.where(is_left, next_stops, level.stops),
    )
    merged = extended.take(np.flatnonzero(~is_second))
    second_indices = np.flatnonzero(is_second)
    new_indices = second_indices - np.arange(1, len(second_indices) + 1)
    merged.names[new_indices] = mix64(
        merged.names[new_indices] * GOLDEN_GAMMA + level.names[second_indices]
    )
    merged.sizes[new_indices] += level.sizes[second_indices]
    return merged, new_indices


def _build_composite_symbols(word_hashes: np.ndarray, window: int) -> ParseLevel:
    """Collect the run and pair symbols of all levels whose support fits in a window. Stop once no support is shorter than one."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    level = ParseLevel(word_hashes, np.ones_like(positions), positions, positions + 1)
    composites = [level.take(positions[:0])]
    while (level.stops - level.starts < window).any():
        for compress in (
            _compress_runs,
            lambda run_level: _compress_pairs(run_level, len(composites) // 2 % 64),
        ):
            level, new_indices = compress(level)
            composites.append(
                level.take(
                    new_indices[
                        level.stops[new_indices] - level.starts[new_indices] <= window
                    ]
                )
            )
    return ParseLevel(*map(np.concatenate, zip(*composites)))


def _compute_range_maxima(
    starts: np.ndarray, stops: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each of `size` positions, the maximum value of the ranges covering it, or -1 if there are none.

    Uses a reverse sparse table: each range is two overlapping power-of-two intervals, pushed down one level at a time.
    """
    maxima = np.full(size, -1)
    log_lengths = np.frexp(stops - starts)[1] - 1
    for log_length in range(log_lengths.max(initial=0), -1, -1):
        length = 1 << log_length
        indices = np.flatnonzero(log_lengths == log_length)
        maxima[length:] = np.maximum(maxima[length:], maxima[:-length])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(maxima, stops[indices] - length, values[indices])
    return maxima


def compute_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign an anchor to each window at `starts`, such that identical windows always get the same anchor hash.

    Among the symbols whose support it contains, a window picks the most selective, breaking ties by the
    narrowest support, which covers the most windows. The anchor hash combines that symbol and its support.
    A window with no such symbol is its own anchor. Adjacent windows usually share an anchor, so this returns
    the boundaries of the runs of `starts` that share one, and the anchor hash of each run.
    """
    symbols = _build_composite_symbols(word_hashes, window)
    support_sizes = (symbols.stops - symbols.starts).astype(np.int64)
    selectivity = np.minimum(support_sizes, TELLING_SUPPORT) << 3 | np.minimum(
        symbols.sizes, TELLING_SIZE
    )
    ranks = (
        selectivity << 56
        | np.maximum(255 - support_sizes, 0) << 48
        | (symbols.names >> 48).view(np.int64) << 32
    )
    ranks |= np.arange(len(ranks))
    best_ranks = _compute_range_maxima(
        np.maximum(symbols.stops - window, 0),
        symbols.starts + 1,
        ranks,
        len(word_hashes),
    )[starts]
    boundaries = find_run_boundaries(np.where(best_ranks < 0, -1 - starts, best_ranks))
    best_ranks = best_ranks[boundaries[:-1]]
    span_starts = starts[boundaries[:-1]]
    span_stops = span_starts + window
    symbol_hashes = np.zeros(len(best_ranks), np.uint64)
    has_symbol = best_ranks >= 0
    symbol_hashes[has_symbol], _, span_starts[has_symbol], span_stops[has_symbol] = (
        symbols.take(best_ranks[has_symbol] & 0xFFFFFFFF)
    )
    return boundaries, SpanHasher(word_hashes)(
        span_starts, span_stops
    ) ^ symbol_hashes.view(np.int64)
