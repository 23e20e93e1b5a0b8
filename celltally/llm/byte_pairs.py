"""Byte-level BPE as a tree reduction.

Encodings form a monoid: `join(encode(x), encode(y)) == encode(x + y)`. Text can therefore be encoded
by recursively encoding its halves and joining them, with repeated halves memoized.

The join relies on this invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. (The first merge to cross a boundary in the full sequence
would also cross it with those two tokens alone, as all earlier merges happen in the same order.) So once
a re-encoded window around the split point is compatible with both neighbors, nothing outside it can change.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from contextlib import closing
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core import storage
from celltally.llm.arrays import (
    to_list_array,
    from_lists,
    counts_to_offsets,
    ragged_indices,
    slice_by_text_size,
)
from celltally.llm.corpus import limit_arrow_batches, with_struct_fields
from celltally.llm.vocabulary import ENCODING_SLICE_BYTES, WordCache

# The GPT-2 pre-tokenization pattern, which splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 << 20
WORD_CACHE_SIZE = 250_000
PART_CACHE_SIZE = 100_000
MAX_CACHED_PART_BYTES = 64
DECODING_FAN_IN = 64

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a `.tiktoken` file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = map(str.split, storage.read_text(path).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    if sum(len(token) + 8 for token in ranks) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return ranks


class TreeEncoder:
    """BPE encoder that merges the lowest-ranked adjacent pair first, choosing the leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._encode_short = lru_cache(PART_CACHE_SIZE)(self.encode)
        self._merge_few = lru_cache(PART_CACHE_SIZE)(self._merge)

    def close(self) -> None:
        """Clear the caches, which form a reference cycle with this encoder and would otherwise wait for GC."""
        self._encode_short.cache_clear()
        self._merge_few.cache_clear()

    def encode_word(self, word: str) -> bytes:
        """Pre-tokenize `word` and return its packed token ids. Pieces already in the vocabulary skip merging."""
        ids = array("i")
        for piece in map(str.encode, self._pieces(word)):
            ids.extend(
                (self._ranks[piece],) if piece in self._ranks else self.encode(piece)
            )
        return ids.tobytes()

    def encode(self, data: bytes) -> Tokens:
        """Encode `data` by recursively encoding and joining its halves."""
        if len(data) < 2:
            return (self._ranks[data],) if data else ()
        # Splitting at a power of two keeps long runs of a repeated byte aligned with their token boundaries.
        mid = 1 << ((2 * len(data) // 3).bit_length() - 1)
        encode = self._encode_short if mid <= MAX_CACHED_PART_BYTES else self.encode
        return self.join(encode(data[:mid]), encode(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two adjacent encodings. The re-encoded window doubles on each side until it is compatible."""
        left_size = right_size = 1
        while True:
            merge = self._merge_few if left_size + right_size <= 8 else self._merge
            merged = merge(left[-left_size:] + right[:right_size])
            prefix = left[:-left_size]
            suffix = right[right_size:]
            if (
                prefix
                and merged[0] != left[-left_size]
                and not self._fit(prefix[-1], merged[0])
            ):
                left_size *= 2
            elif (
                suffix
                and merged[-1] != right[right_size - 1]
                and not self._fit(merged[-1], suffix[0])
            ):
                right_size *= 2
            else:
                return prefix + merged + suffix

    def _fit(self, *tokens: int) -> bool:
        return self._merge_few(tokens) == tokens

    def _merge(self, window: Tokens) -> Tokens:
        """Re-encode a window's bytes. Parts are indexed by start offset; an end of 0 marks a part removed by a merge."""
        data = b"".join([self._spellings[token] for token in window])
        get_rank = self._ranks.get
        size = len(data)
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            next_start = ends[start]
            if not next_start or ends[next_start] != stop:
                continue
            ends[start], ends[next_start], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(data[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], stop))
            if stop < size and (rank := get_rank(data[start : ends[stop]])) is not None:
                heapq.heappush(heap, (rank, start, ends[stop]))
        return tuple(
            [get_rank(data[start:stop]) for start, stop in enumerate(ends) if stop]
        )


class TreeDecoder:
    """BPE decoder that maps ids to bytes and concatenates them level by level until each row has one node."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, offsets = from_lists(id_lists)
        nodes = self._spellings.take(ids)
        if nodes.null_count:
            raise ValueError("an id is not in the vocabulary")
        while np.diff(offsets).max(initial=0) > DECODING_FAN_IN:
            counts = -(-np.diff(offsets) // DECODING_FAN_IN)
            row_idx, group_idx = ragged_indices(counts)
            group_offsets = np.append(
                offsets[row_idx] + group_idx * DECODING_FAN_IN, len(nodes)
            )
            nodes = pc.binary_join(to_list_array(group_offsets, nodes), b"")
            offsets = counts_to_offsets(counts)
        return pc.binary_join(to_list_array(offsets, nodes), b"")


def _encode_batches(
    batches: Iterator[pa.Array], ranks: Mapping[bytes, int]
) -> Iterator[pa.ListArray]:
    with closing(TreeEncoder(ranks)) as encoder:
        cache = WordCache(
            lambda words: map(encoder.encode_word, words), WORD_CACHE_SIZE
        )
        for texts in batches:
            yield pa.concat_arrays(
                [
                    cache.encode(texts[rows])
                    for rows in slice_by_text_size(texts, ENCODING_SLICE_BYTES)
                ]
            )


def _broadcast_ranks(df: DataFrame, ranks: Mapping[bytes, int]) -> Broadcast:
    limit_arrow_batches(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(ranks)


def encode_byte_pairs(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add an `ids` column with the token ids of each full text, matching tiktoken without special tokens.

    Null or empty text produces an empty list. Requires no shuffle.
    """
    broadcast_ranks = _broadcast_ranks(docs_df, ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, broadcast_ranks.value)

    return with_struct_fields(docs_df, F.struct(encode("text").alias("ids")))


def decode_byte_pairs(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a `decoded` column with the bytes of each row's `ids`, empty for a null list. Unknown ids raise an error."""
    broadcast_ranks = _broadcast_ranks(encoded_df, ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(TreeDecoder(broadcast_ranks.value).decode, batches)

    return encoded_df.withColumn("decoded", decode("ids"))


def round_trip_byte_pairs(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Equivalent to `encode_byte_pairs` then `decode_byte_pairs`, with one Python worker per task instead of two."""
    broadcast_ranks = _broadcast_ranks(docs_df, ranks)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = TreeDecoder(broadcast_ranks.value)
        for ids in _encode_batches(batches, broadcast_ranks.value):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    return with_struct_fields(docs_df, round_trip("text"))
