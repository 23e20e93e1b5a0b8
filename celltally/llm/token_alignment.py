"""Align the tokens of two tokenizers, A and B, and learn which of their ids represent the same text.

Documents are first tokenized in full. An anchor is a byte offset where a token of A starts with a space and
B is verified to have a token boundary. No token crosses an anchor, so anchors split a document into windows
of about one word. A window's alignment depends only on its two id sequences, which serve as its cache key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.scratch import collect_aggregates, materialize
from celltally.llm.arrays import (
    to_list_array,
    split_at_offsets,
    from_lists,
    counts_to_offsets,
    find_run_boundaries,
    flatten_text_bytes,
    slice_by_text_size,
)
from celltally.llm.corpus import Batches, limit_arrow_batches, with_struct_fields
from celltally.llm.memo import BatchCache
from celltally.llm.token_bytes import ByteTokenizer, TokenizerFile
from celltally.llm.vocabulary import find_word_boundaries

SLICE_BYTES = 2 << 20
WORD_CACHE_BYTES = 24 << 20
WINDOW_CACHE_BYTES = 12 << 20

# Maximum number of pairs whose counts are broadcast. The remaining pairs use a sort-merge join.
MAX_HOT_PAIRS = 1 << 21

ALIGNED_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"
)

# Separates A's ids from B's in a window key.
_SEPARATOR_ID = np.int32(-1)


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers and the byte width of each id in a packed link: 2, or 4 for larger vocabularies."""

    a: TokenizerFile
    b: TokenizerFile
    id_bytes: int

    @classmethod
    def read(cls, location_a: str, location_b: str) -> TokenizerPair:
        """Read both tokenizer files."""
        files = TokenizerFile.read(location_a), TokenizerFile.read(location_b)
        return cls(
            *files,
            2 if max(len(file.load().entries) for file in files) <= 1 << 16 else 4,
        )


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the `values` between consecutive `offsets` into one binary value each."""
    return split_at_offsets(values.view(np.uint8), offsets * values.itemsize).view(
        pa.binary()
    )


def _unpack_links(links: pa.Array, id_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each link as one integer, with B's id in the high half, along with the row offsets."""
    data, offsets = flatten_text_bytes(links)
    return data.view(f"<u{2 * id_bytes}").astype(np.int64), offsets // (2 * id_bytes)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


class _Aligner:
    """Aligns the texts of one task, one slice at a time."""

    def __init__(self, pair: TokenizerPair) -> None:
        self.sides: tuple[ByteTokenizer, ByteTokenizer] = pair.a.load(), pair.b.load()
        self.id_bytes = pair.id_bytes

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode texts or words with both tokenizers."""
        return pa.StructArray.from_arrays(
            [tokenizer.encode(texts) for tokenizer in self.sides], ["a", "b"]
        )

    def tokenise(
        self, texts: pa.Array, cached_encode: BatchCache
    ) -> list[pa.ListArray]:
        """Return both tokenizers' ids for each text; null unless the text is non-empty and round-trips through both."""
        data, offsets = flatten_text_bytes(texts, before=b" ")
        split_offsets = offsets
        if all(tokenizer.works_by_word for tokenizer in self.sides):
            can_split = np.append(data == ord(" "), True)
            can_split[offsets[1:] - 1] = False
            can_split[offsets] = True
            split_offsets = find_word_boundaries(data, offsets)
            split_offsets = split_offsets[can_split[split_offsets]]
        first_word_indices = np.searchsorted(split_offsets, offsets)
        prefixed_texts = split_at_offsets(data, offsets)
        ids_by_word = map(
            from_lists, cached_encode(split_at_offsets(data, split_offsets)).flatten()
        )
        ids_by_text = [
            to_list_array(id_offsets[first_word_indices], ids)
            for ids, id_offsets in ids_by_word
        ]
        round_trips = pc.and_(
            *(
                tokenizer.spells(ids, prefixed_texts)
                for tokenizer, ids in zip(self.sides, ids_by_text)
            )
        )
        is_valid = round_trips.to_numpy(zero_copy_only=False) & (np.diff(offsets) > 1)
        return [
            ids.take(pa.array(np.arange(len(ids)), mask=~is_valid))
            for ids in ids_by_text
        ]

    def windows(
        self, lists_a: pa.ListArray, lists_b: pa.ListArray
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the key of each window between anchors, and each text's offset into those keys."""
        (a, b), (ids_a, text_offsets_a), (ids_b, _) = (
            self.sides,
            from_lists(lists_a),
            from_lists(lists_b),
        )
        starts_a = counts_to_offsets(a.sizes[ids_a])
        starts_b = counts_to_offsets(b.sizes[ids_b])
        byte_to_token_b = np.full(starts_b[-1] + 1, -1, np.int32)
        byte_to_token_b[starts_b] = np.arange(len(starts_b))
        is_candidate = np.append(a.is_space_marked[ids_a], True)
        anchors_a = np.flatnonzero(is_candidate & (byte_to_token_b[starts_a] >= 0))
        key_parts = _pack_values(ids_a, anchors_a), _pack_values(
            ids_b, byte_to_token_b[starts_a[anchors_a]]
        )
        return pc.binary_join_element_wise(
            *key_parts, _SEPARATOR_ID.tobytes()
        ), np.searchsorted(anchors_a, text_offsets_a)

    def align_windows(self, keys: pa.BinaryArray) -> pa.StructArray:
        """Concatenate the windows, align them in one pass, and return each one's `n_groups`, `groups` and `links`."""
        ids = flatten_text_bytes(keys, after=_SEPARATOR_ID.tobytes())[0].view(np.int32)
        is_id = ids != _SEPARATOR_ID
        part_indices = np.cumsum(~is_id)
        ids_a, ids_b = (ids[is_id & (part_indices % 2 == side)] for side in (0, 1))
        starts_a, starts_b = (
            counts_to_offsets(tokenizer.sizes[token_ids])
            for tokenizer, token_ids in zip(self.sides, (ids_a, ids_b))
        )
        window_offsets = starts_a[
            counts_to_offsets(
                np.bincount(part_indices[is_id], minlength=2 * len(keys))[::2]
            )
        ]

        # A link starts wherever either tokenizer starts a token; a group starts wherever both do.
        start_counts = np.bincount(np.concatenate([starts_a, starts_b]))
        link_starts = np.flatnonzero(start_counts)
        group_starts = np.flatnonzero(start_counts == 2)
        link_ids, group_strings = [], []
        for token_ids, starts in ((ids_a, starts_a), (ids_b, starts_b)):
            link_ids.append(np.repeat(token_ids, np.diff(starts))[link_starts[:-1]])
            ids_by_group = to_list_array(
                np.searchsorted(starts, group_starts),
                pa.array(token_ids).cast(pa.string()),
            )
            group_strings.append(pc.binary_join(ids_by_group, ","))
        group_offsets = np.searchsorted(group_starts, window_offsets)
        links = np.stack(link_ids, axis=1).astype(f"<u{self.id_bytes}")
        columns = {
            "n_groups": np.diff(group_offsets).astype(np.int32),
            "groups": pc.binary_join(
                to_list_array(
                    group_offsets, pc.binary_join_element_wise(*group_strings, "|")
                ),
                ";",
            ),
            "links": _pack_values(
                links.ravel(), 2 * np.searchsorted(link_starts, window_offsets)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def align(
        self,
        texts: pa.Array,
        cached_encode: BatchCache,
        cached_align_windows: BatchCache,
    ) -> pa.StructArray:
        """Align each text and return structs matching `ALIGNED_SCHEMA`."""
        lists_a, lists_b = self.tokenise(texts, cached_encode)
        keys, offsets = self.windows(lists_a, lists_b)
        n_groups, groups, links = cached_align_windows(keys).flatten()
        link_bytes, byte_offsets = flatten_text_bytes(links)
        columns = {
            "n_a": np.diff(from_lists(lists_a)[1]),
            "n_b": np.diff(from_lists(lists_b)[1]),
            "n_groups": _sums(n_groups.to_numpy(), offsets),
            "n_links": np.diff(byte_offsets[offsets]) // (2 * self.id_bytes),
            "groups": pc.binary_join(to_list_array(offsets, groups), ";"),
            "links": _pack_values(link_bytes, byte_offsets[offsets]),
        }
        return pa.record_batch(columns).to_struct_array()


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add columns describing how the `n_a` and `n_b` tokens of each text align, after prefixing it with a space.

    Token boundaries common to both tokenizers split the tokens into `n_groups` groups, serialized in `groups`
    as `a1,a2|b1;a3|b2,b3`. Each pair of tokens with overlapping bytes is one of `n_links` links; `links` stores
    their ids in text order, A's before B's, as little-endian integers of width `pair.id_bytes`.

    A text gets zero counts and empty lists if it is null or empty, or if either tokenizer does not
    reproduce its bytes. Special token strings are treated as plain text. Each row is aligned independently
    and in full, so document ids and duplicate rows have no effect.
    """

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _Aligner(pair)
        caches = BatchCache(aligner.encode, WORD_CACHE_BYTES), BatchCache(
            aligner.align_windows, WINDOW_CACHE_BYTES
        )
        for texts in batches:
            yield from (
                aligner.align(texts[rows], *caches)
                for rows in slice_by_text_size(texts, SLICE_BYTES)
            )

    limit_arrow_batches(docs.sparkSession)
    return with_struct_fields(docs, F.arrow_udf(align_batches, ALIGNED_SCHEMA)("text"))


def count_links(aligned_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Build the vocabulary mapping table: the number of `documents` that link each `id_a` and `id_b`.

    `is_best` marks the pair with the highest count for its `id_a`, including ties. Every row counts as a
    document, including duplicates. The table is empty if there are no links.
    """
    id_bytes = pair.id_bytes

    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            links, offsets = _unpack_links(batch["links"], id_bytes)
            codes, distinct_links = pd.factorize(links)
            doc_link_keys = np.sort(
                np.repeat(np.arange(len(batch)) << 32, np.diff(offsets)) | codes
            )
            yield pa.record_batch(
                {
                    "link": distinct_links,
                    "documents": np.bincount(
                        doc_link_keys[find_run_boundaries(doc_link_keys)[:-1]]
                        & 0xFFFFFFFF
                    ),
                }
            )

    limit_arrow_batches(aligned_df.sparkSession)
    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_batches, "link long, documents long"
    )
    counts_df = aggregate_by(
        partial_counts_df, ["link"], documents="sum(documents)"
    ).selectExpr(
        f"int(link % {1 << 8 * id_bytes}) AS id_a",
        f"int(shiftright(link, {8 * id_bytes})) AS id_b",
        "documents",
    )
    return with_columns(
        counts_df, is_best="documents = max(documents) OVER (PARTITION BY id_a)"
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    pair: TokenizerPair,
    hot_pairs: int = MAX_HOT_PAIRS,
) -> DataFrame:
    """Replace each row's `links` with `n_best`, the number marked best in `counts_df`, and `count_sum`, their total count.

    Links missing from `counts_df` contribute nothing, and rows without links get zeros. A pair is hot if its
    count exceeds 1 / `hot_pairs` of the total, so fewer than `hot_pairs` pairs are broadcast and the join on
    the rest has no skewed keys. `hot_pairs` does not affect the result.
    """
    id_bytes = pair.id_bytes
    spark = aligned_df.sparkSession
    counts_df = materialize(
        counts_df.selectExpr(
            f"shiftleft(bigint(id_b), {8 * id_bytes}) + id_a AS link",
            "documents",
            "is_best",
        )
    )
    is_hot = (
        F.col("documents")
        > collect_aggregates(counts_df, total="coalesce(sum(documents), 0)")["total"]
        // hot_pairs
    )
    hot_broadcast = spark.sparkContext.broadcast(
        [column.to_numpy() for column in counts_df.where(is_hot).toArrow().columns]
    )

    def score_hot_links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hot_index, (doc_counts, is_best) = pd.Index(hot_broadcast.value[0]), (
            np.append(column, 0) for column in hot_broadcast.value[1:]
        )
        for batch in batches:
            links, offsets = _unpack_links(batch, id_bytes)
            positions = hot_index.get_indexer(links)
            cold_indices = np.flatnonzero(positions < 0)
            cold_links = to_list_array(
                np.searchsorted(cold_indices, offsets), links[cold_indices]
            )
            sums = {
                "n_best": _sums(is_best[positions], offsets),
                "count_sum": _sums(doc_counts[positions], offsets),
            }
            yield pa.record_batch(sums | {"rest": cold_links}).to_struct_array()

    limit_arrow_batches(spark)
    hot_scores = F.arrow_udf(
        score_hot_links, "n_best long, count_sum long, rest array<long>"
    )("links").alias("hot")
    input_row = F.struct("*").withField("links", F.lit(0)).alias("row")
    hot_scores_df = materialize(
        aligned_df.select(input_row, hot_scores).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    cold_links_df = hot_scores_df.selectExpr(
        "row_id", "explode(hot.rest) AS link"
    ).join(counts_df.where(~is_hot).hint("merge"), "link")
    cold_scores_df = aggregate_by(
        cold_links_df,
        ["row_id"],
        n_best="count_if(is_best)",
        count_sum="sum(documents)",
    )
    output_row = F.col("row").dropFields("n_best", "count_sum")
    for name in ("n_best", "count_sum"):
        output_row = output_row.withField(
            name, F.col("hot")[name] + F.coalesce(name, F.lit(0))
        )
    return (
        hot_scores_df.join(cold_scores_df.hint("merge"), "row_id", "left")
        .select(output_row.alias("row"))
        .select("row.*")
        .drop("links")
    )
