"""In-memory reference region of one contig and its known introns, used by the task that aligns reads to it."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# K-mers are encoded with two bits per base. Any non-ACGT byte makes the code negative.
_BASE_CODES = np.full(256, -(1 << 32))
_BASE_CODES[list(b"ACGT")] = range(4)


def encode_kmers(bases: np.ndarray, size: int) -> np.ndarray:
    """Encode the k-mer of length `size` (at most 15) that starts at each position of the last axis."""
    base_codes = _BASE_CODES[bases]
    num_kmers = bases.shape[-1] - size + 1
    codes = base_codes[..., :num_kmers].copy()
    for offset in range(1, size):
        codes <<= 2
        codes += base_codes[..., offset : offset + num_kmers]
    return codes


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values of `arrays`. For integers, sorting is several times faster than `np.unique`."""
    values = np.sort(np.concatenate(arrays))
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the `values` that are in `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def setdiff_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct `values` that are not in `sorted_values`."""
    values = distinct(values)
    return values[~isin_sorted(values, sorted_values)]


def between(
    sorted_values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join `sorted_values` to the ranges [`starts`, `stops`), returning range and value indices per match."""
    first_idx = np.searchsorted(sorted_values, starts)
    counts = np.maximum(np.searchsorted(sorted_values, stops) - first_idx, 0)
    range_idx = np.repeat(np.arange(len(starts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first_idx + counts - np.cumsum(counts))[range_idx],
    )


@dataclass(frozen=True)
class ReferenceRegion:
    """Reference `bases` starting at position `origin`. All other positions are relative to `origin`.

    `introns` has two rows: the start (inclusive) and stop (exclusive) of each known intron.
    """

    origin: int
    bases: np.ndarray
    introns: np.ndarray
    _words: dict[int, np.ndarray] = field(default_factory=dict)

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return one row of `width` bases for each position in `starts`."""
        return sliding_window_view(self.bases, width)[starts]

    def splice_sites(
        self, starts: np.ndarray, stops: np.ndarray, forward: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the range index, site and length of each intron that starts in a range (ends, if not `forward`)."""
        sites, intron_lengths = self._sites[not forward]
        range_idx, site_idx = between(sites, starts, stops)
        return range_idx, sites[site_idx], intron_lengths[site_idx]

    def is_canonical(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the gaps with the canonical GT..AG splice motif on either strand."""
        motifs = np.stack(
            [self.bases[pos] for pos in (starts, starts + 1, stops - 2, stops - 1)],
            axis=1,
        )
        return np.isin(motifs.view("S4").ravel(), (b"GTAG", b"CTAC"))

    def find(
        self, codes: np.ndarray, size: int, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each k-mer within its own range, returning the query index and position of every hit."""
        length = len(self.bases)
        if size not in self._words:
            ref_codes = encode_kmers(self.bases, size)
            self._words[size] = np.sort(
                ref_codes[ref_codes >= 0] * length + np.flatnonzero(ref_codes >= 0)
            )
        # Search in ascending order for CPU cache locality.
        order = np.argsort(codes * length + starts)
        query_idx, hit_idx = between(
            self._words[size],
            *((codes * length + bound)[order] for bound in (starts, stops)),
        )
        return order[query_idx], self._words[size][hit_idx] % length

    @cached_property
    def _sites(self) -> list[np.ndarray]:
        return [
            np.stack([sites, self.introns[1] - self.introns[0]])[:, np.argsort(sites)]
            for sites in self.introns
        ]
