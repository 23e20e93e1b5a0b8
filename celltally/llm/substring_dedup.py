"""Substring deduplication: remove every long passage that occurs more than once, using recompression.

Identical word windows contain the same high-level symbol, their anchor, so a window whose anchor occurs
only once in the corpus is unique. This rules out most text while using one row for many windows. Windows
with a shared anchor are then verified individually using 128-bit fingerprints.

Both steps look for keys that occur exactly *once*, which needs only an aggregation and no join. This avoids
skew: even a passage shared by a third of the corpus is reduced to a single row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import aggregate_by
from celltally.core.scratch import checkpoint, materialize
from celltally.llm.arrays import (
    SpanHasher,
    WordSpans,
    to_list_array,
    split_at_offsets,
    from_lists,
    slice_by_text_size,
)
from celltally.llm.corpus import (
    DOC_KEY,
    Batches,
    join_on_doc_key,
    select_with_doc_key,
    map_slices,
    with_struct_fields,
    working_space,
)
from celltally.llm.recompression import compute_window_anchors

WINDOW_WORDS = 35

SPANS_TYPE = "array<struct<start_word: long, stop_word: long>>"
DEDUP_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def _build_window_run_columns(
    batch: pa.RecordBatch,
    words: WordSpans,
    doc_indices: np.ndarray,
    run_starts: np.ndarray,
    run_lengths: np.ndarray | int,
) -> dict:
    """Build the columns for window runs: the document key, and a `stretch` packing run start (high 32 bits) and length."""
    packed_runs = (run_starts - words.offsets[doc_indices]) << 32 | run_lengths
    return {name: batch[name].take(doc_indices) for name in DOC_KEY} | {
        "stretch": packed_runs
    }


def _build_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _get_candidate_windows(
    words: WordSpans, unique_runs: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and start word of each window not in `unique_runs`."""
    packed_runs, offsets = from_lists(unique_runs)
    run_starts = np.repeat(words.offsets[:-1], np.diff(offsets)) + (packed_runs >> 32)
    doc_indices, starts = words.windows(window)
    is_candidate = ~_build_coverage_mask(
        run_starts, run_starts + (packed_runs & 0xFFFFFFFF), len(words.starts)
    )[starts]
    return doc_indices[is_candidate], starts[is_candidate]


def _compute_anchors(batches: Batches, window: int) -> Batches:
    for batch in batches:
        words = WordSpans.of(batch["text"])
        doc_indices, starts = words.windows(window)
        boundaries, anchor_hashes = compute_window_anchors(
            words.hashes(), starts, window
        )
        run_columns = _build_window_run_columns(
            batch,
            words,
            doc_indices[boundaries[:-1]],
            starts[boundaries[:-1]],
            np.diff(boundaries),
        )
        yield pa.record_batch(run_columns | {"anchor": anchor_hashes})


def _compute_fingerprints(batches: Batches, window: int) -> Batches:
    for batch in batches:
        words = WordSpans.of(batch["text"])
        doc_indices, starts = _get_candidate_windows(words, batch["stretches"], window)
        hash_spans = SpanHasher(words.hashes())
        midpoints = starts + window // 2
        fingerprint_columns = {
            "front": hash_spans(starts, midpoints),
            "back": hash_spans(midpoints, starts + window),
        }
        yield pa.record_batch(
            _build_window_run_columns(batch, words, doc_indices, starts, 1)
            | fingerprint_columns
        )


def _find_unique_window_runs(runs_df: DataFrame, *key_columns: str) -> DataFrame:
    """Collect into `stretches`, per document, the window runs whose `key_columns` values occur exactly once."""
    min_aggs = {column: f"min({column})" for column in (*DOC_KEY, "stretch")}
    unique_df = (
        aggregate_by(runs_df, key_columns, n="count(*)", **min_aggs)
        .filter("n = 1")
        .select(*min_aggs)
    )
    return aggregate_by(
        unique_df.repartition(*DOC_KEY), DOC_KEY, stretches="collect_list(stretch)"
    )


def _remove_duplicate_spans(
    texts: pa.Array, unique_runs: pa.ListArray, window: int, keep_layout: bool
) -> pa.StructArray:
    """Remove the words of all windows that are not known to be unique."""
    words = WordSpans.of(texts)
    doc_indices, starts = _get_candidate_windows(words, unique_runs, window)
    kept_indices = np.flatnonzero(
        ~_build_coverage_mask(starts, starts + window, len(words.starts))
    )
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    split_offsets = np.append(
        np.column_stack([words.starts, words.stops]), len(words.data)
    )
    kept_words = split_at_offsets(
        words.data, split_offsets[::2] if keep_layout else split_offsets
    ).take(kept_indices if keep_layout else 2 * kept_indices)
    kept_texts = pc.ascii_rtrim_whitespace(
        pc.binary_join(
            to_list_array(kept_offsets, kept_words), "" if keep_layout else " "
        )
    )

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(doc_indices) > 0)
    doc_indices, relative_starts = (
        doc_indices[is_boundary[:-1]],
        starts - words.offsets[doc_indices],
    )
    bounds = (
        relative_starts[is_boundary[:-1]],
        relative_starts[is_boundary[1:]] + window,
    )
    spans = pa.StructArray.from_arrays(bounds, ["start_word", "stop_word"])
    spans = to_list_array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), spans
    )
    columns = [
        np.diff(words.offsets),
        np.diff(words.offsets - kept_offsets),
        spans,
        kept_texts,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_words", "n_removed", "removed_spans", "kept_text"]
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_layout: bool = False
) -> DataFrame:
    """Add `kept_text`: the text with every repeated sequence of `window` words removed.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the
    first, whether the repeat is in the same document, another document or a duplicate row. The remaining
    words are joined with a single space or, with `keep_layout`, their original trailing whitespace.

    Also adds `n_words`, `n_removed` and `removed_spans`, each a zero-based range [`start_word`, `stop_word`).
    No words are removed from a text shorter than a window, and a null text yields an empty string.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    texts_df = select_with_doc_key(docs, "text")
    schema = "doc long, version long, stretch long"
    with working_space(docs.sparkSession):
        anchors_df = map_slices(
            texts_df, partial(_compute_anchors, window=window), f"{schema}, anchor long"
        )
        unique_by_anchor_df = materialize(
            _find_unique_window_runs(anchors_df, "anchor")
        )
        candidates_df = texts_df.join(
            unique_by_anchor_df.hint("shuffle_hash"), DOC_KEY, "left"
        )
        fingerprints_df = map_slices(
            candidates_df,
            partial(_compute_fingerprints, window=window),
            f"{schema}, front long, back long",
        )
        unique_by_fingerprint_df = materialize(
            _find_unique_window_runs(fingerprints_df, "front", "back")
        )
        # Store the unique runs in `removed_spans` temporarily; the UDF overwrites it with their complement.
        unique_runs_df = checkpoint(
            aggregate_by(
                unique_by_anchor_df.union(unique_by_fingerprint_df),
                DOC_KEY,
                removed_spans="flatten(collect_list(stretches))",
            )
        )

    @F.arrow_udf(DEDUP_RESULT_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, unique_runs in batches:
            slices = slice_by_text_size(texts)
            yield pa.concat_arrays(
                [
                    _remove_duplicate_spans(
                        texts[rows], unique_runs[rows], window, keep_layout
                    )
                    for rows in slices
                ]
            )

    return with_struct_fields(
        join_on_doc_key(docs, unique_runs_df), remove_spans_udf("text", "removed_spans")
    )
