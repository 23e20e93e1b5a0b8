"""Arrow UDFs that compare a read with the reference bases joined to its row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from celltally.functions.matrices import (
    apply_arrow_udf,
    byte_lengths,
    to_byte_matrix,
    group_by_length,
    to_oriented_matrix,
)


def mismatch_mask(read: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return a mask of mismatches between two base matrices. N always mismatches; shared padding never does."""
    return (read != target) | (read == ord("N"))


def is_reverse(strands: pa.Array) -> np.ndarray:
    """Return a mask of the strands that are `-`."""
    return pc.equal(strands, "-").to_numpy(zero_copy_only=False)


def dinucleotide_start_mask(bases: np.ndarray, motif: bytes) -> np.ndarray:
    """Return a mask of the base boundaries, including both ends, where `motif` starts."""
    return np.pad(
        (bases[:, :-1] == motif[0]) & (bases[:, 1:] == motif[1]), ((0, 0), (0, 2))
    )


def dinucleotide_end_mask(bases: np.ndarray, motif: bytes) -> np.ndarray:
    """Return a mask of the base boundaries, including both ends, where `motif` ends."""
    return np.roll(dinucleotide_start_mask(bases, motif), 2, axis=1)


def compare_read(
    seq: str, strand: str, bases: str, from_head: str, max_mismatches: int
) -> Column:
    """Compare a read, oriented to `strand`, with equal-length `bases`. Return a struct of `mismatches` and `reach`.

    `reach[k]` is the length of the oriented read's longest prefix with at most k mismatches, or of its
    longest such suffix if `from_head` is false. `reach` is null if `from_head` is null.
    """
    limits = np.arange(max_mismatches + 1)

    def compare_batch(
        seqs: pa.Array, strands: pa.Array, targets: pa.Array, head_flags: pa.Array
    ) -> pa.Array:
        lengths = byte_lengths(seqs)
        reverse = is_reverse(strands)
        is_prefix = head_flags.fill_null(True).to_numpy(zero_copy_only=False)[:, None]
        counts = np.zeros(len(seqs), np.int32)
        reach = np.zeros((len(seqs), len(limits)), np.int32)
        for rows, width in group_by_length(lengths):
            is_mismatch = mismatch_mask(
                to_oriented_matrix(seqs, reverse, rows, width),
                to_byte_matrix(targets, rows, width),
            )
            counts[rows] = np.count_nonzero(is_mismatch, axis=1)
            # Flatten the mismatch positions of all rows into one array; each row's slice ends at its `stop`.
            count = counts[rows, None]
            stop = np.cumsum(counts[rows])[:, None]
            length = lengths[rows, None]
            positions = np.append(np.flatnonzero(is_mismatch) % width, 0)
            cutoffs = positions.take(
                np.where(is_prefix[rows], stop - count + limits, stop - 1 - limits),
                mode="clip",
            )
            match_lengths = np.where(is_prefix[rows], cutoffs, length - 1 - cutoffs)
            reach[rows] = np.where(limits < count, match_lengths, length)
        offsets = np.arange(0, reach.size + 1, len(limits), dtype=np.int32)
        reach_lists = pa.ListArray.from_arrays(
            offsets, reach.ravel(), mask=head_flags.is_null()
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts), reach_lists], ["mismatches", "reach"]
        )

    return apply_arrow_udf(
        compare_batch,
        "struct<mismatches: int, reach: array<int>>",
        seq,
        strand,
        bases,
        from_head,
    )


def gapless_score(seq: str, strand: str, bases: str, mismatch_penalty: int) -> Column:
    """Return the best ungapped local alignment score of a read, oriented to `strand`, against equal-length `bases`.

    Each match scores 1.
    """

    def score_batch(seqs: pa.Array, strands: pa.Array, targets: pa.Array) -> pa.Array:
        reverse = is_reverse(strands)
        best_scores = np.zeros(len(seqs), np.int32)
        for rows, width in group_by_length(byte_lengths(seqs)):
            read = to_oriented_matrix(seqs, reverse, rows, width)
            is_mismatch = mismatch_mask(read, to_byte_matrix(targets, rows, width)) | (
                read == 0
            )
            prefix_sums = np.cumsum(
                np.pad(np.where(is_mismatch, -mismatch_penalty, 1), ((0, 0), (1, 0))),
                axis=1,
            )
            best_scores[rows] = (
                prefix_sums - np.minimum.accumulate(prefix_sums, axis=1)
            ).max(axis=1)
        return pa.array(best_scores)

    return apply_arrow_udf(score_batch, "int", seq, strand, bases)


def find_best_split(
    seq: str, strand: str, left: str, right: str, split: str, anchor_length: int
) -> Column:
    """Find the best read offset at which to splice from the `left` reference bases to the `right` ones.

    A non-null `split` is only scored. Otherwise the first and last `anchor_length` bases must match
    exactly, and offsets between them are ranked by fewest mismatches, then a GT..AG intron on either
    strand, then leftmost. Return a struct of mismatches (null if no split is valid), split and canonical.
    """
    invalid_cost = np.iinfo(np.int32).max

    def search_batch(
        seqs: pa.Array,
        strands: pa.Array,
        lefts: pa.Array,
        rights: pa.Array,
        splits: pa.Array,
    ) -> pa.Array:
        lengths = byte_lengths(seqs)
        reverse = is_reverse(strands)
        fixed_splits = splits.fill_null(-1).to_numpy()
        best_cost, best_split = np.full((2, len(seqs)), invalid_cost, np.int32)
        for rows, width in group_by_length(lengths):
            read = to_oriented_matrix(seqs, reverse, rows, width)
            left_bases = to_byte_matrix(lefts, rows, width)
            right_bases = to_byte_matrix(rights, rows, width)
            left_mismatch = mismatch_mask(read, left_bases)
            right_mismatch = mismatch_mask(read, right_bases)
            # A split costs 2 per mismatch plus 1 for a non-canonical intron, so a single minimum ranks by both.
            cost = np.empty((len(rows), width + 1), np.int32)
            cost[:, 0] = 2 * np.count_nonzero(right_mismatch, axis=1)
            cost[:, 1:] = 2 * (
                left_mismatch.view(np.int8) - right_mismatch.view(np.int8)
            )
            np.cumsum(cost, axis=1, out=cost)
            cost += ~(
                dinucleotide_start_mask(left_bases, b"GT")
                & dinucleotide_end_mask(right_bases, b"AG")
                | dinucleotide_start_mask(left_bases, b"CT")
                & dinucleotide_end_mask(right_bases, b"AC")
            )

            offsets = np.arange(width + 1)
            max_split = lengths[rows, None] - anchor_length
            fixed = fixed_splits[rows, None]
            anchored = ~(
                left_mismatch[:, :anchor_length].any(axis=1)
                | (right_mismatch & (offsets[:-1] >= max_split)).any(axis=1)
            )
            is_candidate = (
                (fixed < 0)
                & anchored[:, None]
                & (offsets >= anchor_length)
                & (offsets <= max_split)
            )
            cost[~(is_candidate | (offsets == fixed))] = invalid_cost
            best_cost[rows], best_split[rows] = cost.min(axis=1), cost.argmin(axis=1)
        fields = [
            pa.array(best_cost // 2, mask=best_cost == invalid_cost),
            pa.array(best_split),
            pa.array(best_cost % 2 == 0),
        ]
        return pa.StructArray.from_arrays(fields, ["mismatches", "split", "canonical"])

    return apply_arrow_udf(
        search_batch,
        "struct<mismatches: int, split: int, canonical: boolean>",
        seq,
        strand,
        left,
        right,
        split,
    )
