"""Raw read statistics used to guide read cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.scratch import checkpoint_and_aggregate
from celltally.functions.matrices import byte_lengths, concat_bytes
from celltally.functions.reads import MATES, PHRED_OFFSET
from celltally.operators.recipes import BASES, Q30_BASES

BASES_PER_BUFFER = 1 << 23
BASE_CODES = np.frombuffer(bytes.maketrans(b"ACGTN", bytes([0, 1, 2, 3, 0])), np.uint8)
WEAK, STRONG, UNKNOWN = range(3)
BASE_CLASSES = np.frombuffer(
    bytes.maketrans(b"ATGCN", bytes([WEAK, WEAK, STRONG, STRONG, UNKNOWN])), np.uint8
)
MICROSECONDS_PER_HOUR = 3_600_000_000


def _count_bases(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count each mate's bases by sample, cycle, quality and base class, bit-packed into a single sort key."""
    samples = batch["sample_name"].dictionary_encode()
    for mate in MATES:
        lengths = byte_lengths(batch[f"seq{mate}"])
        bases, qualities = (
            np.frombuffer(concat_bytes(batch[f"{name}{mate}"]), np.uint8)
            for name in ("seq", "qual")
        )
        num_cycles = lengths.max(initial=1)
        read_offsets = samples.indices.to_numpy() * num_cycles - (
            np.cumsum(lengths) - lengths
        )
        sample_cycle_ids = np.arange(len(bases)) + np.repeat(read_offsets, lengths)
        keys, counts = np.unique(
            (sample_cycle_ids << 8 | qualities) << 2 | BASE_CLASSES[bases],
            return_counts=True,
        )
        yield pa.record_batch(
            {
                "sample_name": samples.dictionary.take((keys >> 10) // num_cycles),
                "mate": np.full(len(keys), mate, np.int32),
                "cycle_no": ((keys >> 10) % num_cycles + 1).astype(np.int32),
                "quality": ((keys >> 2 & 255) - PHRED_OFFSET).astype(np.int32),
                "base_class": keys & 3,
                "seen": counts,
            }
        )


def cycle_quality_profile(reads: DataFrame) -> DataFrame:
    """Compute base content and mean and median quality per sample, mate and cycle.

    Each batch is pre-aggregated to counts per quality score to avoid exploding to one row per base.
    The exact median is computed from the merged histogram, which has at most 94 bins.
    """
    counts = reads.select("sample_name", "seq1", "qual1", "seq2", "qual2").mapInArrow(
        lambda batches: chain.from_iterable(map(_count_bases, batches)),
        "sample_name string, mate int, cycle_no int, quality int, base_class bigint, seen bigint",
    )
    keys = ["sample_name", "mate", "cycle_no"]
    histogram = aggregate_by(
        counts,
        [*keys, "quality"],
        seen="sum(seen)",
        gc=f"sum(if(base_class = {STRONG}, seen, 0))",
        unknown=f"sum(if(base_class = {UNKNOWN}, seen, 0))",
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY quality"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return aggregate_by(
        with_columns(
            histogram,
            past_half=f"2 * sum(seen) OVER ({window}) >= sum(seen) OVER ({window} {unbounded_frame})",
        ),
        keys,
        bases="sum(seen)",
        gc_bases="sum(gc)",
        n_bases="sum(unknown)",
        mean_quality="sum(quality * seen) / sum(seen)",
        median_quality="min(if(past_half, quality, NULL))",
    )


def hourly_yield(reads: DataFrame) -> DataFrame:
    """Count chunks, fragments, bases and Q30 bases per sample and UTC hour of `written_at`."""
    epoch_micros = "unix_micros(written_at)"
    hourly = with_columns(
        reads.filter("written_at IS NOT NULL"),
        hour_start=f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {MICROSECONDS_PER_HOUR}))",
    )
    return aggregate_by(
        hourly,
        ["sample_name", "hour_start"],
        chunks="count(DISTINCT file_name)",
        fragments="count(*)",
        bases=f"sum({BASES})",
        q30_bases=f"sum({Q30_BASES})",
    )


def _buffer_bases(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Concatenate a partition's bases into buffers large enough to distinguish rare k-mers from frequent ones."""
    pending = []
    for batch in batches:
        pending.append(np.frombuffer(concat_bytes(batch["bases"]), np.uint8))
        if sum(map(len, pending)) >= BASES_PER_BUFFER:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def _count_frequent_kmers(
    bases: np.ndarray, k: int, error_bound: float
) -> pa.RecordBatch:
    """Count the k-mers whose relative frequency exceeds `error_bound`. A row with a null k-mer holds the total count."""
    num_windows = max(len(bases) - k + 1, 0)
    base_codes = BASE_CODES[bases]
    is_n = bases == ord("N")
    kmer_codes = np.zeros(num_windows, np.min_scalar_type(4**k - 1))
    contains_n = np.zeros(num_windows, bool)
    for offset in range(k):
        kmer_codes <<= 2
        kmer_codes |= base_codes[offset : offset + num_windows]
        contains_n |= is_n[offset : offset + num_windows]
    kmer_codes, counts = np.unique(kmer_codes[~contains_n], return_counts=True)
    is_frequent = counts > counts.sum() * error_bound
    decoded = np.frombuffer(b"ACGT", np.uint8)[
        kmer_codes[is_frequent, None] >> np.arange(2 * k - 2, -1, -2).astype(np.uint8)
        & 3
    ]
    kmers = pa.array([*decoded.view(f"S{k}").ravel(), None], pa.string())
    return pa.record_batch(
        {"kmer": kmers, "seen": np.append(counts[is_frequent], counts.sum())}
    )


def find_frequent_kmers(
    reads: DataFrame, k: int = 12, min_share: float = 1 / 5000
) -> DataFrame:
    """Find overrepresented k-mers by lossy counting and return (kmer, occurrences, total_kmers) rows.

    Every k-mer with a relative frequency of at least `min_share` is reported, and none below half of that.
    Each task counts one buffer at a time and emits only the k-mers above `min_share / 2` in that buffer,
    so frequencies are underestimated by at most that much and very little data is shuffled.
    """
    if not 1 <= k <= 32:
        raise ValueError("words must have 1 to 32 bases")
    error_bound = min_share / 2
    counts = reads.selectExpr("concat_ws('N', seq1, seq2, '') AS bases").mapInArrow(
        lambda batches: (
            _count_frequent_kmers(bases, k, error_bound)
            for bases in _buffer_bases(batches)
        ),
        "kmer string, seen bigint",
    )
    counts, stats = checkpoint_and_aggregate(
        aggregate_by(counts, ["kmer"], occurrences="sum(seen)"),
        total="sum(if(kmer IS NULL, occurrences, 0))",
    )
    total = stats["total"] or 0
    return with_columns(
        counts.filter(f"kmer IS NOT NULL AND occurrences >= {total * error_bound}"),
        total_kmers=f"{total}L",
    )
