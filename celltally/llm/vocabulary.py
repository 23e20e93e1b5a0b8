"""Helpers shared by the two tokenising operators: vocabulary file lookup and a per-word encoding cache."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

from celltally.core import storage
from celltally.llm.arrays import (
    to_list_array,
    split_at_offsets,
    is_whitespace,
    flatten_text_bytes,
)

MAX_CACHE_BYTES = 32 << 20
ENCODING_SLICE_BYTES = 4 << 20


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the location of a vocabulary file in `folder`, which defaults to the local `TOKENIZER_DIR`."""
    return storage.join(
        folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}", name
    )


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets no token spans: where whitespace starts, and between an ASCII letter and a period or comma.

    Non-ASCII whitespace has the lead byte C2, E1, E2 or E3, so no boundary is added after such a character.
    """
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - 0xE1 > 2
    is_boundary[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        (data[:-1] | 32) - ord("a") < 26
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts word by word, caching the token ids of roughly `capacity` words.

    `encode_words` must return each word's ids as packed little-endian 32-bit integers. Words include
    their leading whitespace.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], capacity: int
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def encode(
        self, texts: pa.Array, key: Callable[[pa.Array], pa.Array] | None = None
    ) -> pa.ListArray:
        """Return each text's token ids, empty for nulls. `key` normalises words and must not change their ids."""
        if len(self._known) > self._capacity or self._bytes > MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        data, offsets = flatten_text_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        words = split_at_offsets(data, boundaries).dictionary_encode()
        if key:
            words = key(words.dictionary).dictionary_encode().take(words.indices)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        cache_misses = np.flatnonzero(pd.isna(encodings))
        new_words = distinct_words[cache_misses].tolist()
        encodings[cache_misses] = new_encodings = np.fromiter(
            self._encode_words(new_words), object, len(new_words)
        )
        self._known.update(zip(new_words, new_encodings))
        self._bytes += sum(map(len, new_words)) + sum(map(len, new_encodings))
        packed_ids, byte_offsets = flatten_text_bytes(
            pa.array(encodings, pa.binary()).take(words.indices)
        )
        return to_list_array(
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
            packed_ids.view("<i4"),
        )
