"""Chain each read's candidate diagonals into gapped alignments, vectorized over all loci in a batch.

A diagonal is the reference position where the read would start if aligned without gaps. Moving to a later
diagonal skips reference bases (a deletion or an intron); moving to an earlier one skips read bases (an insertion).
Matrices have one row per diagonal and one column per base boundary in the read. Each iteration of the
search allows one more gap and needs only running maxima along rows and columns. Paths only move right,
so a long read is processed one window of columns at a time, with one iteration per gap in that window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from celltally.functions.stretches import ReferenceRegion, isin_sorted

# A matching base scores 1. Soft clips and known introns have no penalty.
MISMATCH_PENALTY = 2
INDEL_OPEN_PENALTY = 3
NOVEL_INTRON_PENALTY = 10

# Maximum distance between adjacent diagonals for an indel to be considered.
MAX_INDEL_LENGTH = 48

# An insertion may span several diagonals, in up to this many hops of at most `MAX_INDEL_LENGTH` bases each.
INSERTION_HOPS = MAX_INDEL_LENGTH.bit_length()

# Number of columns processed together. The value does not affect the resulting paths.
WINDOW = 256

# A diagonal's key packs its start into this many low bits and its locus into the high bits.
LOCUS_BITS = 40


def _cumulative_scores(
    matching: np.ndarray, mismatch: int = MISMATCH_PENALTY
) -> np.ndarray:
    sums = np.zeros((len(matching), matching.shape[1] + 1), np.int32)
    np.cumsum(
        matching.view(np.int8) * np.int8(1 + mismatch) - np.int8(mismatch),
        1,
        np.int32,
        sums[:, 1:],
    )
    return sums


def gapless_scores(sums: np.ndarray) -> np.ndarray:
    """Return the best ungapped segment score of each diagonal, given its prefix sums (`Diagonals.sums`)."""
    return (sums - np.minimum.accumulate(sums, axis=1)).max(axis=1)


def any_by_locus(mask: np.ndarray, locus_starts: np.ndarray) -> np.ndarray:
    """Return the column-wise OR of `mask` for each group of rows, where groups begin at `locus_starts`."""
    merged = np.bitwise_or.reduceat(np.packbits(mask, axis=1), locus_starts)
    return np.unpackbits(merged, axis=1, count=mask.shape[1]).view(bool)


@dataclass(frozen=True)
class Diagonals:
    """Sorted, distinct diagonals for a batch of loci. `reads` holds one row of padded read bases per locus.

    `read_lengths` excludes the padding. Loci flagged as `gapless` are not searched for gaps.
    """

    stretch: ReferenceRegion
    reads: np.ndarray
    read_lengths: np.ndarray
    keys: np.ndarray
    gapless: np.ndarray | np.bool = np.False_

    @cached_property
    def loci(self) -> np.ndarray:
        """Each diagonal's row index in `reads`."""
        return self.keys >> LOCUS_BITS

    @cached_property
    def starts(self) -> np.ndarray:
        """Each diagonal's start offset in the reference region."""
        return self.keys & ((1 << LOCUS_BITS) - 1)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each diagonal's read."""
        return self.read_lengths[self.loci]

    @cached_property
    def matching(self) -> np.ndarray:
        """Mask of the read bases that match the reference. N never matches."""
        reads = self.reads[self.loci]
        return (reads == self.stretch.windows(self.starts, reads.shape[1])) & (
            reads != ord("N")
        )

    @cached_property
    def sums(self) -> np.ndarray:
        """Prefix sums of the per-base scores along each diagonal."""
        return _cumulative_scores(self.matching)

    @cached_property
    def gapless_scores(self) -> np.ndarray:
        """The best ungapped segment score of each diagonal."""
        return gapless_scores(self.sums)

    def only(self, kept: np.ndarray) -> Diagonals:
        """Return the diagonals selected by the `kept` mask, reusing their cached `sums`."""
        subset = replace(self, keys=self.keys[kept])
        vars(subset)["sums"] = self.sums[kept]
        return subset

    def known_moves(
        self, forwards: bool = True
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (diagonal index, read offset, key across the intron) for each known splice site a read overlaps."""
        rows, sites, gaps = self.stretch.splice_sites(
            self.starts + 1, self.starts + self.lengths, forwards
        )
        return (
            rows,
            sites - self.starts[rows],
            self.keys[rows] + (gaps if forwards else -gaps),
        )


def _grouped_running_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the running maximum down each column, resetting at each boundary of the sorted `groups`."""
    values, step = values.copy(), 1
    while len(rows := np.flatnonzero(groups[step:] == groups[:-step])):
        values[rows + step] = np.maximum(values[rows + step], values[rows])
        step *= 2
    return values


def _compute_exit_scores(sums: np.ndarray, entry_scores: np.ndarray) -> np.ndarray:
    """Return the best score of a path ending in an aligned base at each offset, given each diagonal's entry scores."""
    scores = np.zeros_like(entry_scores)
    scores[:, 1:] = (
        sums[:, 1:] + np.maximum.accumulate(entry_scores - sums, axis=1)[:, :-1]
    )
    return scores


def _relax_indels(
    best: np.ndarray, offers: np.ndarray, keys: np.ndarray, point: int
) -> None:
    """Update `best` in place with the exit scores (`offers`) of nearby diagonals, minus the indel penalty.

    `point` is one score unit in the packed representation, which is also the penalty per indel base.
    """
    clusters = np.cumsum(np.diff(keys, prepend=keys[0]) > MAX_INDEL_LENGTH)
    distance = (keys - keys[np.searchsorted(clusters, clusters)])[:, None].astype(
        best.dtype
    ) * point
    targets = np.flatnonzero(np.diff(clusters) == 0) + 1
    deletion_scores = (
        _grouped_running_max(offers + distance, clusters)[targets - 1]
        - distance[targets]
    )
    best[targets] = np.maximum(
        best[targets], deletion_scores - INDEL_OPEN_PENALTY * point
    )

    # Each step doubles the number of later diagonals whose scores propagate to a given diagonal.
    insertion_scores = np.zeros_like(offers)
    padded = np.hstack(
        [np.zeros((len(offers), MAX_INDEL_LENGTH), offers.dtype), offers]
    )
    propagated = padded[:, MAX_INDEL_LENGTH:]
    shifted = sliding_window_view(padded, offers.shape[1], axis=1)
    for step in 1 << np.arange(INSERTION_HOPS):
        rows = np.flatnonzero(keys[step:] - keys[:-step] <= MAX_INDEL_LENGTH)
        if not len(rows):
            break
        gap_lengths = keys[rows + step] - keys[rows]
        scores = (
            shifted[rows + step, MAX_INDEL_LENGTH - gap_lengths]
            - gap_lengths[:, None].astype(best.dtype) * point
        )
        insertion_scores[rows], propagated[rows] = np.maximum(
            insertion_scores[rows], scores
        ), np.maximum(propagated[rows], scores)
    np.maximum(best, insertion_scores - INDEL_OPEN_PENALTY * point, out=best)


def _offer_introns(
    best: np.ndarray, offers: np.ndarray, keys: np.ndarray, lengths: range
) -> None:
    """Update `best` in place with the exit scores (`offers`) of earlier diagonals whose distance is in `lengths`.

    Keys are bucketed into blocks of size `len(lengths)`, so each range-maximum query covers a suffix
    of one block and a prefix of the next.
    """
    blocks = keys // len(lengths)
    nearest = keys - lengths[0]
    farthest = keys - lengths[-1]
    first = np.searchsorted(keys, farthest)
    last = np.searchsorted(keys, nearest, side="right") - 1
    rows = np.flatnonzero((first <= last) & (blocks[last] == nearest // len(lengths)))
    best[rows] = np.maximum(
        best[rows], _grouped_running_max(offers, blocks)[last[rows]]
    )
    rows = np.flatnonzero((first <= last) & (blocks[first] == farthest // len(lengths)))
    if len(rows):
        sources = np.flatnonzero(np.isin(blocks, blocks[first[rows]]))
        suffix_max = _grouped_running_max(offers[sources[::-1]], blocks[sources[::-1]])[
            ::-1
        ]
        best[rows] = np.maximum(
            best[rows], suffix_max[np.searchsorted(sources, first[rows])]
        )


def _may_benefit_from_gap(found: Diagonals) -> np.ndarray:
    """Return a mask of the loci where the cheapest indel could improve the score, counting matches on any diagonal."""
    may_gain = (np.bincount(found.loci) > 1) & ~found.gapless
    if len(rows := np.flatnonzero(may_gain[found.loci])):
        locus_starts = np.searchsorted(found.loci[rows], np.flatnonzero(may_gain))
        upper_bounds = gapless_scores(
            _cumulative_scores(any_by_locus(found.matching[rows], locus_starts))
        )
        may_gain[may_gain] = upper_bounds - INDEL_OPEN_PENALTY > np.maximum.reduceat(
            found.gapless_scores[rows], locus_starts
        )
    return may_gain


def _find_known_intron_transitions(found: Diagonals) -> np.ndarray:
    """Return (source, target, read offset) for each known intron that connects two of the diagonals."""
    sources, offsets, target_keys = found.known_moves()
    return np.stack([sources, np.searchsorted(found.keys, target_keys), offsets])[
        :, isin_sorted(target_keys, found.keys)
    ]


def _relax_gaps(
    best: np.ndarray,
    offers: np.ndarray,
    keys: np.ndarray,
    point: int,
    intron_lengths: range,
) -> None:
    """Update `best` in place with the exit scores (`offers`) extended across one novel intron or indel."""
    _offer_introns(best, offers - NOVEL_INTRON_PENALTY * point, keys, intron_lengths)
    is_close = np.diff(keys) <= MAX_INDEL_LENGTH
    if len(
        close_rows := np.flatnonzero(
            np.append(is_close, False) | np.append(False, is_close)
        )
    ):
        relaxed = best[close_rows]
        _relax_indels(relaxed, offers[close_rows], keys[close_rows], point)
        best[close_rows] = relaxed


def _compute_gain_bounds(found: Diagonals, known: np.ndarray) -> np.ndarray:
    """Return an upper bound on the gain from leaving a diagonal at each offset, counting matches on any diagonal.

    A base that matches no diagonal costs at least 1, as an inserted base does. Only the `known` intron
    transitions have no penalty.
    """
    is_first = np.diff(found.loci, prepend=-1) > 0
    sums = _cumulative_scores(
        any_by_locus(found.matching, np.flatnonzero(is_first))[:, ::-1], mismatch=1
    )
    gains = (sums - np.minimum.accumulate(sums, axis=1) - INDEL_OPEN_PENALTY)[
        np.cumsum(is_first) - 1, ::-1
    ]
    gains[known[0], known[2]] += INDEL_OPEN_PENALTY
    return gains


def _compute_entry_scores(
    found: Diagonals, gapped: np.ndarray, intron_lengths: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best score for entering each diagonal at each offset, and the predecessor diagonal (-1 if none).

    Scores are packed into the bits above the predecessor's index, so a single maximum selects both. Starting
    a new path uses the largest index and therefore wins ties. Only the `gapped` loci are searched. Within a window,
    a locus is pruned once no improved exit score could reach its best score, as are the columns before the first
    one that could.
    """
    bits = len(found.keys).bit_length()
    width = found.sums.shape[1]
    known = _find_known_intron_transitions(found)
    cluster_ends = np.flatnonzero(np.diff(found.keys) > MAX_INDEL_LENGTH)
    longest_indel = int(
        (
            found.keys[np.append(cluster_ends, -1)]
            - found.keys[np.append(0, cluster_ends + 1)]
        ).max()
    )
    packed_dtype = (
        np.int32
        if (width + longest_indel + 2 * NOVEL_INTRON_PENALTY) << bits < 1 << 31
        else np.int64
    )
    score_unit = 1 << bits
    entries = np.full(found.sums.shape, (1 << bits) - 1, packed_dtype)
    max_exits = np.zeros_like(entries)
    locus_best = np.zeros(len(gapped), packed_dtype)
    gain_bounds = _compute_gain_bounds(found, known)

    # Each window starts early enough to cover any insertion into it. Earlier columns are reduced to `prefix_max`.
    prefix_max = np.zeros((len(found.keys), 1), packed_dtype)
    prefix_end = 0
    for stop in range(WINDOW, width + WINDOW, WINDOW):
        start = max(
            stop - WINDOW - 1 - min(longest_indel, INSERTION_HOPS * MAX_INDEL_LENGTH), 0
        )
        finalized = (entries[:, prefix_end:start] >> bits) - found.sums[
            :, prefix_end:start
        ]
        prefix_max = np.hstack([prefix_max, finalized]).max(axis=1, keepdims=True)
        prefix_end = start
        rows, max_exits[:, start:stop] = (
            np.flatnonzero(gapped[found.loci] & (found.lengths > start)),
            0,
        )
        while len(rows):
            best = entries[rows, start:stop]
            sums = found.sums[rows, start:stop]
            loci = found.loci[rows]
            exits = _compute_exit_scores(sums, best >> bits)
            prev_exits = max_exits[rows, start:stop]
            if prefix_end:
                np.maximum(
                    exits[:, 1:], sums[:, 1:] + prefix_max[rows], out=exits[:, 1:]
                )
            np.maximum.at(locus_best, loci, exits.max(axis=1))
            is_candidate = (exits > prev_exits) & (
                exits + gain_bounds[rows, start:stop] >= locus_best[loci, None]
            )
            max_exits[rows, start:stop] = np.maximum(exits, prev_exits)
            is_active = np.bincount(loci, is_candidate.any(axis=1), len(gapped)) > 0
            if not is_active.any():
                break
            row_mask = is_active[loci]
            first_col = is_candidate.any(axis=0).argmax()
            rows = rows[row_mask]
            best = best[row_mask, first_col:]
            start = start + first_col
            exits = (exits[row_mask, first_col:] << bits) + rows[:, None].astype(
                packed_dtype
            )
            _relax_gaps(best, exits, found.keys[rows], score_unit, intron_lengths)
            *endpoints, offsets = known[
                :,
                is_active[found.loci[known[0]]]
                & (known[2] >= start)
                & (known[2] < stop),
            ]
            sources, targets = np.searchsorted(rows, endpoints)
            np.maximum.at(
                best, (targets, offsets - start), exits[sources, offsets - start]
            )
            entries[rows, start:stop] = best
    return entries >> bits, ((entries + 1) & (score_unit - 1)) - 1


def _prune_diagonals(found: Diagonals, min_score: int) -> tuple[Diagonals, np.ndarray]:
    """Return the diagonals an optimal path may use, and a mask of the loci that may need a gap.

    All other loci keep only their top-scoring diagonals.
    """
    gapped = _may_benefit_from_gap(found)
    gapped[found.loci[_find_known_intron_transitions(found)[0]]] = True
    gapped &= ~found.gapless
    locus_best = np.full(len(found.reads), min_score, np.int32)
    np.maximum.at(locus_best, found.loci, found.gapless_scores)
    return (
        found.only(
            gapped[found.loci] | (found.gapless_scores == locus_best[found.loci])
        ),
        gapped,
    )


def _trace_back(
    found: Diagonals,
    entry_scores: np.ndarray,
    predecessors: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Trace paths back from `ends` (diagonal, stop) and return their ungapped segments in order.

    Each segment is (path, diagonal, start, stop). Ties between entry points prefer no gap, then a
    GT..AG intron, then the leftmost.
    """
    (rows, stops), segments = ends, [np.empty((4, 0), np.int64)]
    paths, columns = np.arange(len(rows)), np.arange(entry_scores.shape[1])
    while len(paths):
        prev_rows = predecessors[rows]
        scores = np.where(
            columns < stops[:, None], entry_scores[rows] - found.sums[rows], -1
        )
        is_best = scores == scores.max(axis=1, keepdims=True)
        ranks = is_best.view(np.int8) + 2 * (is_best & (prev_rows < 0)).view(np.int8)
        gap_rows, offsets = np.divmod(np.flatnonzero(ranks == 1), len(columns))
        gaps = (
            np.stack(
                [
                    found.starts[prev_rows[gap_rows, offsets]],
                    found.starts[rows[gap_rows]],
                ]
            )
            + offsets
        )
        is_spliced = gaps[0] < gaps[1]
        ranks[gap_rows[is_spliced], offsets[is_spliced]] += found.stretch.is_canonical(
            *gaps[:, is_spliced]
        )
        starts = ranks.argmax(axis=1)
        segments.append(np.stack([paths, rows, starts, stops]))
        prev_rows = prev_rows[np.arange(len(rows)), starts]
        stops = starts - np.maximum(found.starts[prev_rows] - found.starts[rows], 0)
        paths, rows, stops = (
            values[prev_rows >= 0] for values in (paths, prev_rows, stops)
        )
    all_segments = np.hstack(segments)
    return all_segments[:, np.lexsort((all_segments[2], all_segments[0]))]


def _distinct_path_mask(segments: np.ndarray, width: int) -> np.ndarray:
    """Return a mask that deduplicates paths aligning a base to the same position, keeping the one with fewest gaps."""
    paths, rows, starts, stops = segments[:, np.lexsort((segments[2], segments[1]))]
    ranks = np.argsort(np.argsort(np.bincount(paths), kind="stable"))[paths]
    is_group_start = np.append(
        True,
        (rows * width + starts)[1:] >= np.maximum.accumulate(rows * width + stops)[:-1],
    )
    best_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return np.bincount(paths, best_ranks != ranks) == 0


def find_best_alignments(
    found: Diagonals, intron_lengths: range, min_score: int
) -> pa.Table | None:
    """Return the best local alignments per locus, or None if none reaches `min_score`.

    The result has the columns locus, pos, end_pos, cigar, mismatches and score.
    """
    found, gapped = _prune_diagonals(found, min_score)
    if not len(found.keys):
        return None
    entry_scores, predecessors = _compute_entry_scores(found, gapped, intron_lengths)
    scores = _compute_exit_scores(found.sums, entry_scores)
    width = entry_scores.shape[1]
    diagonal_best = scores.max(axis=1)
    locus_best = np.full(len(found.reads), min_score, scores.dtype)
    np.maximum.at(locus_best, found.loci, diagonal_best)
    if not len(ends := np.flatnonzero(diagonal_best == locus_best[found.loci])):
        return None
    segments = _trace_back(
        found,
        entry_scores,
        predecessors,
        np.stack([ends, width - 1 - scores[ends, ::-1].argmax(axis=1)]),
    )

    paths, rows, read_starts, read_stops = segments
    path_bounds = np.searchsorted(paths, np.arange(len(ends) + 1))
    ref_starts = found.starts[rows]
    first_segments = path_bounds[:-1]
    last_segments = path_bounds[1:] - 1
    shifts = np.diff(ref_starts, prepend=0)
    is_known_intron = entry_scores[rows, read_starts] == np.roll(
        scores[rows, read_stops], 1
    )
    is_intron = is_known_intron | (
        (shifts >= intron_lengths[0]) & (shifts <= intron_lengths[-1])
    )
    # Each segment yields up to three CIGAR operations: the preceding gap or clip, its bases, and a trailing clip.
    sizes = np.stack(
        [np.abs(shifts), read_stops - read_starts, np.zeros_like(shifts)], axis=1
    )
    sizes[first_segments, 0] = read_starts[first_segments]
    sizes[last_segments, 2] = found.lengths[ends] - read_stops[last_segments]
    codes = np.tile(np.array(list("SMS")), (len(rows), 1))
    codes[:, 0] = np.select(
        [np.diff(paths, prepend=-1) > 0, shifts < 0, is_intron], ["S", "I", "N"], "D"
    )
    operations = pc.binary_join_element_wise(
        pa.array(sizes[sizes > 0]).cast(pa.string()), codes[sizes > 0], ""
    )
    offsets = np.append(0, np.cumsum(sizes > 0))[3 * path_bounds].astype(np.int32)
    score_loss = (
        read_stops
        - read_starts
        - (found.sums[rows, read_stops] - found.sums[rows, read_starts])
    )
    columns = {
        "locus": found.loci[ends],
        "pos": (ref_starts + read_starts)[first_segments] + found.stretch.origin,
        "end_pos": (ref_starts + read_stops - 1)[last_segments] + found.stretch.origin,
        "cigar": pc.binary_join(pa.ListArray.from_arrays(offsets, operations), ""),
        "mismatches": (
            np.add.reduceat(score_loss, first_segments) // (1 + MISMATCH_PENALTY)
        ).astype(np.int32),
        "score": diagonal_best[ends].astype(np.int32),
    }
    return pa.table(columns).filter(_distinct_path_mask(segments, width))
