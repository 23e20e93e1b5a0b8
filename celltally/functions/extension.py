"""Find diagonals for read segments that are too short, or have too many errors, to contain a seed.

Known introns are followed from the existing diagonals first. Bases that remain uncovered are then looked up
nearby using k-mers much shorter than a seed, which would be too unspecific for a genome-wide search.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from celltally.functions.chaining import (
    INDEL_OPEN_PENALTY,
    LOCUS_BITS,
    NOVEL_INTRON_PENALTY,
    Diagonals,
    any_by_locus,
)
from celltally.functions.stretches import (
    isin_sorted,
    distinct,
    setdiff_sorted,
    encode_kmers,
)

# K-mer sizes for searching across an intron and across an indel, respectively.
FAR_KMER_SIZE = 9
NEAR_KMER_SIZE = 5

# Bases in a run of at least this many consecutive matches count as covered and need no further search.
MIN_MATCH_RUN = 12

# A read segment is a simple repeat if it has such a run on more than this many of a locus's diagonals.
SIMPLE_REPEAT_DIAGONALS = 6

# A locus is not just a simple repeat if at least this many runs on one diagonal have none of these periods.
APERIODIC_RUNS = 5
SIMPLE_REPEAT_PERIODS = (3, 4)

# Minimum score up to a splice site to follow its known intron, and the maximum number of unseeded exons to traverse.
MIN_SPLICE_SITE_SCORE = 3
MAX_UNSEEDED_EXONS = 6


def _filter_keys_in_range(keys: np.ndarray, key_bounds: np.ndarray) -> np.ndarray:
    """Return the keys within any locus's allowed range. `key_bounds` holds flattened [start, stop) pairs."""
    return keys[np.searchsorted(key_bounds, keys, side="right") % 2 == 1]


def _follow_known_introns(
    diagonals: Diagonals, new_keys: np.ndarray, key_bounds: np.ndarray
) -> Diagonals:
    """Add `new_keys` and the diagonals reachable from them through known introns."""
    keys = distinct(diagonals.keys, new_keys)
    for _ in range(MAX_UNSEEDED_EXONS):
        if not len(new_keys):
            break
        sources = replace(diagonals, keys=new_keys)
        reached = []
        for forwards in (True, False):
            rows, offsets, targets = sources.known_moves(forwards)
            is_new = ~isin_sorted(targets, keys)
            sums = replace(diagonals, keys=new_keys[rows[is_new]]).sums
            offsets = offsets[is_new]
            targets = targets[is_new]
            gains = np.take_along_axis(sums, offsets[:, None], axis=1) - sums
            is_before = np.arange(gains.shape[1]) < offsets[:, None]
            scores = (gains * is_before if forwards else -gains * ~is_before).max(
                axis=1
            )
            reached.append(targets[scores >= MIN_SPLICE_SITE_SCORE])
        new_keys = setdiff_sorted(
            _filter_keys_in_range(np.concatenate(reached), key_bounds), keys
        )
        keys = distinct(keys, new_keys)
    return replace(diagonals, keys=keys)


def _any_in_window(mask: np.ndarray, size: int) -> np.ndarray:
    """Return whether any value is set in each sliding window of `size` columns."""
    covered = 1
    while step := min(covered, size - covered):
        mask = mask[:, step:] | mask[:, :-step]
        covered = covered + step
    return mask


def _find_match_run_starts(diagonals: Diagonals) -> np.ndarray:
    """Return a mask of the offsets where `MIN_MATCH_RUN` consecutive matches start."""
    return ~_any_in_window(~diagonals.matching, MIN_MATCH_RUN)


def _simple_repeat_loci_mask(seeded: Diagonals) -> np.ndarray:
    """Return a mask of the loci that match their read only in a simple repeat, where gap placement is arbitrary."""
    reads = seeded.reads
    locus_starts = np.searchsorted(seeded.loci, np.arange(len(seeded.reads)))
    aperiodic = [
        _any_in_window(reads[:, period:] != reads[:, :-period], MIN_MATCH_RUN - period)
        for period in SIMPLE_REPEAT_PERIODS
    ]
    aperiodic_counts = np.count_nonzero(
        _find_match_run_starts(seeded) & np.logical_and(*aperiodic)[seeded.loci], axis=1
    )
    has_many_diagonals = np.bincount(seeded.loci) > SIMPLE_REPEAT_DIAGONALS
    return has_many_diagonals & (
        np.maximum.reduceat(aperiodic_counts, locus_starts) < APERIODIC_RUNS
    )


def _drop_repeat_diagonals(diagonals: Diagonals) -> Diagonals:
    """Drop diagonals whose long match runs are all simple repeats contained in a longer run on another diagonal.

    A short-period repeat matches on hundreds of diagonals, but only a few extend into its flanks.
    """
    has_many_diagonals = (np.bincount(diagonals.loci) > SIMPLE_REPEAT_DIAGONALS)[
        diagonals.loci
    ]
    candidates = replace(diagonals, keys=diagonals.keys[has_many_diagonals])
    width = diagonals.reads.shape[1]
    rows, offsets = np.nonzero(
        np.diff(_find_match_run_starts(candidates), axis=1, prepend=False, append=False)
    )
    if not len(rows):
        return diagonals
    rows, (starts, stops) = (
        rows[::2],
        (candidates.loci[rows] * width + offsets).reshape(-1, 2).T,
    )

    # A run is contained in a longer one that starts earlier and ends no earlier, or starts no later and ends later.
    max_stop = np.zeros(len(diagonals.reads) * width + 1, np.int64)
    np.maximum.at(max_stop, starts + 1, stops)
    max_stop = np.maximum.accumulate(max_stop)
    depth = np.cumsum(
        np.bincount(starts, minlength=len(max_stop))
        - np.bincount(stops, minlength=len(max_stop))
    )
    non_repeat_counts = np.append(0, np.cumsum(depth <= SIMPLE_REPEAT_DIAGONALS))
    is_redundant = ((max_stop[starts] >= stops) | (max_stop[starts + 1] > stops)) & (
        non_repeat_counts[starts] == non_repeat_counts[stops]
    )

    scores = candidates.gapless_scores
    locus_best = np.zeros(len(diagonals.reads), np.int32)
    np.maximum.at(locus_best, candidates.loci, scores)
    redundant_rows = setdiff_sorted(
        rows[scores[rows] < locus_best[candidates.loci[rows]]], rows[~is_redundant]
    )
    return replace(
        diagonals, keys=setdiff_sorted(diagonals.keys, candidates.keys[redundant_rows])
    )


def _uncovered_base_mask(diagonals: Diagonals) -> np.ndarray:
    """Return a mask of each locus's read bases that are not covered by a long match run on any of its diagonals."""
    min_run = MIN_MATCH_RUN
    locus_starts = np.searchsorted(diagonals.loci, np.arange(len(diagonals.reads)))
    run_starts = any_by_locus(_find_match_run_starts(diagonals), locus_starts)
    return ~_any_in_window(
        np.pad(run_starts, ((0, 0), (min_run - 1, min_run - 1))), min_run
    ) & (diagonals.reads != 0)


def _find_nearby_diagonals(
    diagonals: Diagonals, size: int, radius: int, key_bounds: np.ndarray
) -> np.ndarray:
    """Return the keys of new diagonals within `radius` that match an uncovered k-mer and outscore the gap penalty."""
    uncovered = _uncovered_base_mask(diagonals)
    active_loci = np.flatnonzero(
        (np.count_nonzero(uncovered, axis=1) > 1) & ~diagonals.gapless
    )
    kmers = encode_kmers(diagonals.reads[active_loci], size)
    is_query = _any_in_window(uncovered[active_loci], size) & (kmers >= 0)

    # Merge overlapping search ranges so that each position in a repeat is reported only once.
    keys = diagonals.keys[isin_sorted(diagonals.loci, active_loci)]
    if not len(keys):
        return keys
    cluster_ends = np.flatnonzero(np.diff(keys) > 2 * radius)
    lows = keys[np.append(0, cluster_ends + 1)]
    highs = keys[np.append(cluster_ends, -1)]
    loci = lows >> LOCUS_BITS
    bounds = np.maximum(lows - radius, key_bounds[2 * loci]), np.minimum(
        highs + radius + 1, key_bounds[2 * loci + 1]
    )
    rows = np.searchsorted(active_loci, loci)
    ranges, offsets = np.nonzero(is_query[rows])
    shifts = offsets - (loci << LOCUS_BITS)[ranges]
    query_ids, positions = diagonals.stretch.find(
        kmers[rows[ranges], offsets],
        size,
        *(bound[ranges] + shifts for bound in bounds),
    )

    candidates = replace(
        diagonals, keys=setdiff_sorted(positions - shifts[query_ids], diagonals.keys)
    )
    next_idx = np.searchsorted(keys, candidates.keys)
    distance = np.minimum(
        *(
            np.abs(keys.take(idx, mode="clip") - candidates.keys)
            for idx in (next_idx - 1, next_idx)
        )
    )
    return candidates.keys[
        candidates.gapless_scores
        > np.minimum(INDEL_OPEN_PENALTY + distance, NOVEL_INTRON_PENALTY)
    ]


def extend(seeded: Diagonals, intron_lengths: range) -> Diagonals:
    """Extend the `seeded` diagonals with candidates up to the maximum intron length beyond each locus's seeds."""
    locus_bounds = np.searchsorted(seeded.loci, np.arange(len(seeded.reads) + 1))
    max_intron = intron_lengths[-1]
    key_bounds = np.stack(
        [
            seeded.keys[locus_bounds[:-1]] - max_intron,
            seeded.keys[locus_bounds[1:] - 1] + max_intron + 1,
        ],
        axis=1,
    ).ravel()
    gapless = _simple_repeat_loci_mask(seeded)
    skip_extension = gapless[seeded.loci]
    skip_extension[locus_bounds[:-1]] = False
    diagonals = _drop_repeat_diagonals(
        replace(seeded, keys=seeded.keys[~skip_extension], gapless=gapless)
    )
    diagonals = _follow_known_introns(diagonals, diagonals.keys, key_bounds)
    for size, radius in (
        (FAR_KMER_SIZE, max_intron),
        (NEAR_KMER_SIZE, intron_lengths[0]),
    ):
        candidate_keys = distinct(
            diagonals.keys, _find_nearby_diagonals(diagonals, size, radius, key_bounds)
        )
        new_keys = setdiff_sorted(
            _drop_repeat_diagonals(replace(diagonals, keys=candidate_keys)).keys,
            diagonals.keys,
        )
        diagonals = _follow_known_introns(diagonals, new_keys, key_bounds)
    return replace(
        diagonals, keys=distinct(diagonals.keys, seeded.keys[skip_extension])
    )
