"""Arrow UDFs that scan every base of a read and return a trim position or a score.

Spark's higher-order functions could express these scans, but they are interpreted base by base.
Only numeric results are returned from Python; the reads are trimmed with built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from celltally.functions.matrices import (
    COMPLEMENT,
    apply_arrow_udf,
    byte_lengths,
    to_byte_matrix,
    first_true_index,
    concat_bytes,
    group_by_length,
    reverse_rows,
)
from celltally.functions.reads import PHRED_OFFSET

# Adapter scores are in tenths of a log-odds unit: a match adds 6, a mismatch subtracts its base quality.
MATCH_SCORE = 6
ADAPTER_SEED_LENGTH = 16

ENTROPY_WINDOW = 64
ENTROPY_STEP = 32
ALPHABET_SIZE = 5
BASE_CODE_TABLE = np.frombuffer(
    bytes.maketrans(b"ACGTN", bytes(range(ALPHABET_SIZE))), np.uint8
)


def _encode_pattern(bases: str) -> np.ndarray:
    """Encode a search pattern as bytes, replacing N so that it never matches a read base."""
    return np.frombuffer(bases.replace("N", "?").encode(), np.uint8)


def _quality_matrix(quals: pa.Array, rows: np.ndarray, width: int) -> np.ndarray:
    """Decode quality strings into a zero-padded matrix of Phred scores."""
    return np.maximum(to_byte_matrix(quals, rows, width), PHRED_OFFSET) - PHRED_OFFSET


def sliding_window_trim_length(qual: str, window: int, min_quality: int) -> Column:
    """Return the read length after trimming at the first window with mean quality below `min_quality`."""

    def compute_trim_lengths(quals: pa.Array) -> pa.Array:
        lengths = byte_lengths(quals)
        trimmed_lengths = np.zeros(len(quals), np.int32)
        for rows, width in group_by_length(np.where(lengths >= window, lengths, 0)):
            scores = _quality_matrix(quals, rows, width)
            length = lengths[rows]
            num_windows = width - window + 1
            window_sums = np.zeros((len(rows), num_windows), np.int32)
            for shift in range(window):
                window_sums += scores[:, shift : shift + num_windows]
            is_low = (window_sums < window * min_quality) & (
                np.arange(num_windows) <= (length - window)[:, None]
            )
            first_low = first_true_index(is_low, length - window + 1)
            limit = np.where(first_low == 0, 0, first_low + window - 1)
            is_passing = (scores >= min_quality) & (np.arange(width) < limit[:, None])
            trimmed_lengths[rows] = width - first_true_index(is_passing[:, ::-1], width)
        return pa.array(trimmed_lengths)

    return apply_arrow_udf(compute_trim_lengths, "int", qual)


def quality_tail_trim_length(qual: str, min_quality: int) -> Column:
    """Return the read length after trimming the tail with the largest cumulative deficit below `min_quality`."""

    def compute_trim_lengths(quals: pa.Array) -> pa.Array:
        trimmed_lengths = byte_lengths(quals)
        for rows, width in group_by_length(trimmed_lengths.copy()):
            reversed_scores = reverse_rows(
                _quality_matrix(quals, rows, width), trimmed_lengths[rows]
            )
            deficit = np.cumsum(
                min_quality - reversed_scores.astype(np.int32), axis=1, dtype=np.int32
            )
            stop = np.minimum(
                first_true_index(deficit < 0, width), trimmed_lengths[rows]
            )
            deficit[np.arange(width) >= stop[:, None]] = 0
            trimmed_lengths[rows] -= np.where(
                deficit.max(axis=1) > 0, deficit.argmax(axis=1) + 1, 0
            )
        return pa.array(trimmed_lengths, pa.int32())

    return apply_arrow_udf(compute_trim_lengths, "int", qual)


def adapter_trim_length(
    seq: str, qual: str, adapters: Sequence[str], seed_mismatches: int, min_score: int
) -> Column:
    """Return the read length before the leftmost adapter whose seed matches and whose overlap reaches `min_score`."""
    patterns = [_encode_pattern(adapter) for adapter in adapters]
    max_len = max(map(len, patterns), default=0)

    def compute_trim_lengths(seqs: pa.Array, quals: pa.Array) -> pa.Array:
        lengths = byte_lengths(seqs)
        trimmed_lengths = lengths.copy()
        for rows, width in group_by_length(lengths):
            bases = to_byte_matrix(seqs, rows, width + max_len)
            scores = _quality_matrix(quals, rows, width + max_len)
            bases_by_cycle = np.ascontiguousarray(bases.T)
            remaining = lengths[rows] - np.arange(width)[:, None]
            can_reach_min_score = (remaining > 0) & (
                remaining * MATCH_SCORE >= min_score
            )
            seed_overlap = np.clip(remaining, 0, ADAPTER_SEED_LENGTH).astype(np.int8)
            # Test the seed at every position, then score the full overlap only at the few that pass.
            for pattern in patterns:
                seed = pattern[:ADAPTER_SEED_LENGTH]
                mismatches = np.minimum(seed_overlap, len(seed))
                for shift, base in enumerate(seed):
                    mismatches -= (bases_by_cycle[shift : shift + width] == base).view(
                        np.int8
                    )
                start, row = np.nonzero(
                    (mismatches <= seed_mismatches) & can_reach_min_score
                )
                overlap = row[:, None], start[:, None] + np.arange(len(pattern))
                score = np.where(
                    bases[overlap] == pattern,
                    MATCH_SCORE,
                    -scores[overlap].astype(np.int16),
                )
                is_hit = score.sum(axis=1) >= min_score
                np.minimum.at(trimmed_lengths, rows[row[is_hit]], start[is_hit])
        return pa.array(trimmed_lengths, pa.int32())

    return apply_arrow_udf(compute_trim_lengths, "int", seq, qual)


def partial_adapter_trim_length(
    seq: str, adapter: str, error_rate: float, min_overlap: int
) -> Column:
    """Return the read length before the leftmost match of the row's adapter, which may overhang the 3' end."""

    def compute_trim_lengths(seqs: pa.Array, adapters: pa.Array) -> pa.Array:
        lengths = byte_lengths(seqs)
        trimmed_lengths = lengths.copy()
        encoded_adapters = adapters.dictionary_encode()
        adapter_ids = encoded_adapters.indices.fill_null(-1).to_numpy()
        for adapter_id, adapter_seq in enumerate(
            encoded_adapters.dictionary.to_pylist()
        ):
            pattern = _encode_pattern(adapter_seq)
            overlaps = np.arange(len(pattern) + 1)
            min_matches = (overlaps - np.floor(overlaps * error_rate + 1e-9)).astype(
                np.int32
            )
            min_matches[: max(min_overlap, 1)] = len(pattern) + 1
            for rows, width in group_by_length(
                np.where(adapter_ids == adapter_id, lengths, 0)
            ):
                bases = to_byte_matrix(seqs, rows, width + len(pattern))
                match_counts = np.zeros(
                    (len(rows), width), np.min_scalar_type(len(pattern))
                )
                for shift, base in enumerate(pattern):
                    match_counts += (bases[:, shift : shift + width] == base).view(
                        np.uint8
                    )
                overlap = np.clip(
                    lengths[rows, None] - np.arange(width), 0, len(pattern)
                )
                trimmed_lengths[rows] = first_true_index(
                    match_counts >= min_matches[overlap], lengths[rows]
                )
        return pa.array(trimmed_lengths, pa.int32())

    return apply_arrow_udf(compute_trim_lengths, "int", seq, adapter)


def find_best_insert(
    seq1: str, qual1: str, seq2: str, qual2: str, prefix1: str, prefix2: str
) -> Column:
    """Find the insert length with the best reverse-complement alignment of two adapter-prefixed mates.

    Returns a struct of `length` and `score`; both are null if either mate is empty or null.
    """
    prefix_len = len(prefix1) + len(prefix2)

    def build_cycle_matrices(
        prefix: str, seqs: pa.Array, quals: pa.Array, rows: np.ndarray, width: int
    ):
        """Return bases and mismatch penalties, one row per cycle. Prefix bases get the maximum penalty."""
        bases = np.empty((len(prefix) + width, len(rows)), np.uint8)
        penalty = np.full_like(bases, 255)
        bases[: len(prefix)] = np.frombuffer(prefix.encode(), np.uint8)[:, None]
        bases[len(prefix) :] = to_byte_matrix(seqs, rows, width).T
        penalty[len(prefix) :] = _quality_matrix(quals, rows, width).T + MATCH_SCORE
        return bases, penalty * (bases != 0)

    def score_inserts(
        seqs1: pa.Array, quals1: pa.Array, seqs2: pa.Array, quals2: pa.Array
    ) -> pa.Array:
        lengths1 = byte_lengths(seqs1)
        lengths2 = byte_lengths(seqs2)
        min_lengths = np.minimum(lengths1, lengths2)
        best = np.zeros((2, len(seqs1)), np.int32)
        for rows, width in group_by_length(
            np.where(min_lengths > 0, np.maximum(lengths1, lengths2), 0)
        ):
            bases1, penalty1 = build_cycle_matrices(prefix1, seqs1, quals1, rows, width)
            bases2, penalty2 = build_cycle_matrices(prefix2, seqs2, quals2, rows, width)
            bases2 = np.where(
                bases2 == ord("N"), np.uint8(ord("?")), COMPLEMENT[bases2]
            )
            # Start from the score of a perfect overlap, then subtract the penalty for each mismatch.
            inserts = np.arange(min_lengths[rows].max())[:, None]
            end1 = np.minimum(inserts + prefix_len, lengths1[rows] + len(prefix1))
            end2 = np.minimum(inserts + prefix_len, lengths2[rows] + len(prefix2))
            score = MATCH_SCORE * (end1 + end2 - inserts - prefix_len)
            for insert in range(len(inserts)):
                total_len = insert + prefix_len
                start = max(0, total_len - len(bases2))
                stop = min(total_len, len(bases1))
                mate_slice = slice(total_len - stop, total_len - start)
                penalty = np.minimum(penalty1[start:stop], penalty2[mate_slice][::-1])
                penalty *= (bases1[start:stop] != bases2[mate_slice][::-1]).view(
                    np.uint8
                )
                score[insert] -= penalty.sum(
                    axis=0, dtype=np.min_scalar_type(255 * len(bases1))
                )
            score[inserts >= min_lengths[rows]] = np.iinfo(np.int32).min
            best[:, rows] = score.argmax(axis=0), score.max(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(col, mask=min_lengths == 0) for col in best], ["length", "score"]
        )

    return apply_arrow_udf(
        score_inserts, "struct<length: int, score: int>", seq1, qual1, seq2, qual2
    )


def trinucleotide_entropy(seq: str) -> Column:
    """Return a read's trinucleotide entropy, scaled from 0 to 100 and averaged over sliding windows."""
    num_kmers = ALPHABET_SIZE**3
    counts = np.arange(ENTROPY_WINDOW)
    count_log_count = counts * np.log(np.maximum(counts, 1))

    def compute_entropy(seqs: pa.Array) -> pa.Array:
        lengths = byte_lengths(seqs)
        num_windows = 1 + np.ceil(
            np.maximum(lengths - ENTROPY_WINDOW, 0) / ENTROPY_STEP
        ).astype(np.int64)
        entropy_sum = np.zeros(len(seqs))
        for rows, width in group_by_length(np.where(lengths >= 4, lengths, 0)):
            codes = BASE_CODE_TABLE[to_byte_matrix(seqs, rows, width)]
            kmers = (
                codes[:, :-2] * ALPHABET_SIZE + codes[:, 1:-1]
            ) * ALPHABET_SIZE + codes[:, 2:]
            # K-mers that overlap the padding go into a sentinel bin, which is not scored.
            kmers[np.arange(width - 2) >= lengths[rows, None] - 2] = num_kmers
            for window in range(num_windows[rows].max()):
                start = window * ENTROPY_STEP
                active = np.flatnonzero(num_windows[rows] > window)
                kmers_in_window = (
                    np.minimum(lengths[rows[active]] - start, ENTROPY_WINDOW) - 2
                )
                bins = np.arange(len(active))[:, None] * (num_kmers + 1)
                bins = bins + kmers[active, start : start + ENTROPY_WINDOW - 2]
                hist = np.bincount(
                    bins.ravel(), minlength=len(active) * (num_kmers + 1)
                ).reshape(-1, num_kmers + 1)
                redundancy = (
                    count_log_count[hist[:, :num_kmers]].sum(axis=1)
                    / count_log_count[kmers_in_window]
                )
                entropy_sum[rows[active]] += 100 * (1 - redundancy)
        return pa.array(
            entropy_sum / num_windows,
            mask=seqs.is_null().to_numpy(zero_copy_only=False),
        )

    return apply_arrow_udf(compute_entropy, "double", seq)


def quality_sum(qual: str) -> Column:
    """Return the sum of a string's Phred scores, or 0 for null. Characters are not validated."""

    def sum_qualities(quals: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            concat_bytes(quals).to_pybytes().decode().encode("utf-32-le"), "<i4"
        )
        ends = np.cumsum(pc.utf8_length(quals).fill_null(0).to_numpy())
        return pa.array(
            np.diff(
                np.append(0, np.cumsum(code_points - PHRED_OFFSET))[ends], prepend=0
            )
        )

    return apply_arrow_udf(sum_qualities, "long", qual)
