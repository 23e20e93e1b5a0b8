"""NumPy utilities for batches of text: bytes, code points, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Added to each row's text size, so that a slice of `SLICE_BYTES` has at most 4,096 rows.
ROW_OVERHEAD_BYTES = 128

# An odd multiplier: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# Half-open code point ranges, as flattened (start, stop) pairs: general, CJK and full-width punctuation.
WIDE_PUNCTUATION_RANGES = (
    0x2000,
    0x2080,
    0x3000,
    0x3040,
    0xFF01,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
)

# Same format, for scripts written without spaces: Thai to Myanmar, Khmer, kana, and the Han ideographs.
UNSPACED_SCRIPT_RANGES = (
    0xE00,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
    0x20000,
    0x40000,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's list index and position within that list."""
    list_idx = np.repeat(np.arange(len(counts)), counts)
    return list_idx, np.arange(len(list_idx)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by integer `keys` so no group spans batches; yield each batch with its group slices."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *group_starts, _ = find_run_boundaries(
            *(batch[key].to_numpy() for key in keys)
        ).tolist()
        pending = [batch[group_starts[-1] :]]
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], [
                slice(*bounds) for bounds in pairwise(group_starts)
            ]
    for batch in pending:
        yield batch, [slice(0, len(batch))]


def slice_by_text_size(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of about `size` bytes of text. A slice may exceed `size` by one text."""
    starts = counts_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(starts // size).tolist())
    ]


def flatten_text_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the concatenated bytes and per-text offsets."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.binary()).fill_null(b""), after, b""
    )
    offsets = counts_to_offsets(pc.binary_length(wrapped).to_numpy())
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Split UTF-8 bytes into the strings between consecutive `offsets`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a line feed to each text, and return the concatenated code points and per-text offsets."""
    data, _ = flatten_text_bytes(texts, after=b"\n")
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, counts_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy() + 1
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | (data - 9 < 5)


def _find_plain_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the indices of the byte before each word and of its last byte. Expects lowercase text ending in a space."""
    is_separator = (data < 128) & (data - ord("a") >= 26) & (data - ord("0") >= 10)
    latin_punct = np.flatnonzero(data == 0xC2)
    lead_idx = np.flatnonzero(data >= 0xE0)
    byte1, byte2, byte3, byte4 = (
        data[lead_idx + offset].astype(np.int32) for offset in range(4)
    )
    code_points = (byte1 & 0x0F) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
    code_points = np.where(byte1 >= 0xF0, code_points << 6 | byte4 & 0x3F, code_points)
    punct, unspaced = (
        lead_idx[np.digitize(code_points, ranges) % 2 == 1]
        for ranges in (WIDE_PUNCTUATION_RANGES, UNSPACED_SCRIPT_RANGES)
    )
    unspaced_ends = unspaced + 2 + (data[unspaced] >= 0xF0)
    for idx in (
        latin_punct,
        latin_punct + 1,
        punct,
        punct + 1,
        punct + 2,
        unspaced,
        unspaced + 1,
        unspaced + 2,
        unspaced_ends,
    ):
        is_separator[idx] = True
    return np.sort(
        np.concatenate(
            [np.flatnonzero(np.diff(is_separator)), unspaced - 1, unspaced_ends]
        ),
        kind="stable",
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. Text `i` contains words `offsets[i]` up to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, plain: bool = False) -> WordSpans:
        """Tokenize texts on whitespace.

        With `plain`, also lowercase, split on punctuation, and treat each character of an unspaced script as a word.
        """
        data, offsets = flatten_text_bytes(
            pc.utf8_lower(texts) if plain else texts, b" ", b" "
        )
        boundaries = (
            _find_plain_word_boundaries(data)
            if plain
            else np.flatnonzero(np.diff(is_whitespace(data)))
        )
        starts = boundaries[::2] + 1
        return cls(data, starts, boundaries[1::2] + 1, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        blocks = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = blocks[starts] << (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
            return mix64(block + remaining.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.stops - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, block_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offsets = 8 * block_idx + 8
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of `size` words within a single text."""
        text_idx, positions = ragged_indices(
            np.maximum(np.diff(self.offsets) - size + 1, 0)
        )
        return text_idx, self.offsets[text_idx] + positions


class SpanHasher:
    """Polynomial hash of any span of a sequence in constant time. Equal spans hash equally at any position."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(values), GOLDEN_GAMMA, np.uint64)) * values,
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(
            np.full(len(values) + 1, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return signed 64-bit hashes of the spans [`starts`, `stops`)."""
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)
