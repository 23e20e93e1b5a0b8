"""Benchmark decontamination: seed on rare n-grams, then score with word-level Smith-Waterman alignment.

A seed is rare if it occurs in few benchmark items, regardless of its frequency in the documents. Rare seeds
are used directly as the join key between passages and items. Joining on a common phrase, which occurs in
many items, would pair all of those items with every document containing it. A common phrase therefore only
matches an item if the passage also contains one of the item's *keywords*: its rarest words, chosen so that
every alignment reaching the minimum score includes at least one. This pruning does not reduce recall.

A fixed-size bit filter drops rows that cannot match before the join, and an upper bound on the score
skips the alignment for pairs that cannot reach the minimum score.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import Lookup, join_lookup
from celltally.core.scratch import checkpoint, collect_aggregates, materialize
from celltally.llm.arrays import (
    SpanHasher,
    WordSpans,
    to_list_array,
    from_lists,
    counts_to_offsets,
    ragged_indices,
)
from celltally.llm.bit_filter import build_bit_filter, passing
from celltally.llm.corpus import (
    DOC_KEY,
    Batches,
    join_on_doc_key,
    select_with_doc_key,
    map_slices,
    with_struct_fields,
    working_space,
)

SEED_WORDS = 3
MIN_SIMILARITY = 0.5

# A seed that occurs in more items than this is treated as a common phrase.
RARE_ITEMS = 8

# A matching word scores `MATCH`; a substitution, deletion or insertion costs `PENALTY`.
MATCH, PENALTY = 2, 1

# High enough to rule out chance matches. Items too short to reach it must match in full.
MIN_SCORE = 8 * MATCH

# A passage with this score counts as copied, regardless of how little of the item it covers.
PASSAGE_SCORE = 13 * MATCH

MAX_CELLS_PER_BATCH = 1 << 16

PASSAGES_SCHEMA = "doc long, version long, doc_id long, words array<int>, seeds array<long>, places array<long>"


def _hash_words(texts: pa.Array) -> tuple[WordSpans, pa.ListArray, SpanHasher]:
    """Return a batch's word spans, each text's 32-bit word hashes, and a hasher that maps n-grams to seeds."""
    words = WordSpans.of(texts, plain=True)
    hashes = words.hashes()
    return (
        words,
        to_list_array(words.offsets, hashes.astype(np.int32)),
        SpanHasher(hashes),
    )


def _parse_items(batches: Batches) -> Batches:
    """Compute each item's word hashes and seeds. An item shorter than `SEED_WORDS` becomes a single seed."""
    for batch in batches:
        words, hashes, hash_span = _hash_words(batch["text"])
        lengths = np.diff(words.offsets)
        seed_counts = np.maximum(lengths - SEED_WORDS + 1, lengths > 0)
        row_ids, positions = ragged_indices(seed_counts)
        starts = words.offsets[row_ids] + positions
        seeds = to_list_array(
            counts_to_offsets(seed_counts),
            hash_span(starts, starts + np.minimum(lengths, SEED_WORDS)[row_ids]),
        )
        yield pa.record_batch(
            {"item": batch["item"], "item_words": hashes, "seeds": seeds}
        )


def _find_seed_hits(
    batches: Batches, bits: Broadcast, seed_sizes: Sequence[int]
) -> Batches:
    for batch in batches:
        (words, hashes, hash_span), hits = _hash_words(batch["text"]), []
        for size in seed_sizes:
            row_ids, starts = words.windows(size)
            seeds = hash_span(starts, starts + size)
            passed = passing(seeds, bits)
            hits.append([row_ids[passed], starts[passed], seeds[passed]])
        all_hits = np.hstack(hits)
        row_ids, starts, seeds = all_hits[:, np.argsort(all_hits[1])]
        hit_rows, first_indices = np.unique(row_ids, return_index=True)
        offsets = np.append(first_indices, len(row_ids))
        hit_columns = {
            "seeds": to_list_array(offsets, seeds),
            "places": to_list_array(offsets, starts - words.offsets[row_ids]),
        }
        columns = {name: batch[name] for name in (*DOC_KEY, "doc_id")} | {
            "words": hashes
        }
        yield pa.record_batch(
            {name: column.take(hit_rows) for name, column in columns.items()}
            | hit_columns
        )


def _select_keywords(
    words: np.ndarray, words_by_rarity: np.ndarray, needed: int
) -> np.ndarray:
    """Return the shortest prefix of `words_by_rarity` without which no span of `words` can score `needed`."""

    def is_sufficient(count: int) -> bool:
        prefix_sums = counts_to_offsets(
            np.where(np.isin(words, words_by_rarity[:count]), -PENALTY, MATCH)
        )
        return (prefix_sums - np.minimum.accumulate(prefix_sums)).max() < needed

    return words_by_rarity[
        : bisect_left(range(len(words_by_rarity)), True, key=is_sufficient)
    ]


def _select_keywords_batch(
    items: pa.Array, rankings: pa.Array, needed: pa.Array
) -> pa.Array:
    rows = zip(
        *(column.to_numpy(zero_copy_only=False) for column in (items, rankings, needed))
    )
    return pa.array([_select_keywords(*row) for row in rows], items.type)


def _build_keyword_index(items: DataFrame, memberships: DataFrame) -> DataFrame:
    """Build an inverted index from (`group`, keyword) to `item`. A group is the items sharing a common phrase."""
    item_words = items.selectExpr("item", "explode(array_distinct(item_words)) AS word")
    word_frequencies = join_lookup(
        item_words, aggregate_by(item_words, ["word"], holders="count(*)"), ["word"]
    )
    rankings = aggregate_by(
        word_frequencies,
        ["item"],
        ranking="sort_array(collect_list(struct(holders, word))).word",
    )
    grouped = (
        aggregate_by(memberships, ["item"], groups="collect_set(group)")
        .join(rankings, "item")
        .join(items, "item")
    )
    keywords = F.arrow_udf(_select_keywords_batch, items.schema["item_words"].dataType)(
        "item_words", "ranking", "needed"
    )
    item_keywords = grouped.select(
        "item", "reach", "groups", F.explode(keywords).alias("word")
    )
    return item_keywords.selectExpr("item", "reach", "word", "explode(groups) AS group")


def _find_words_near_common_phrases(
    common_hits: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each `word` within alignment range of a common phrase and its position, once per phrase `group`."""
    nearby_blocks_expr = "explode(sequence(greatest(place div widest - 1, 0), place div widest + 1)) AS block"
    blocks = (
        common_hits.selectExpr(*DOC_KEY, "group", "widest", nearby_blocks_expr)
        .distinct()
        .join(texts, DOC_KEY)
    )
    exploded = blocks.selectExpr(
        "*", "posexplode(slice(words, int(block * widest) + 1, widest)) AS (step, word)"
    )
    return exploded.selectExpr(
        *DOC_KEY, "group", "word", "block * widest + step AS place"
    )


def _to_padded_matrix(lists: pa.ListArray, fill_value: int) -> np.ndarray:
    values, offsets = from_lists(lists)
    matrix = np.full((len(lists), np.diff(offsets).max()), fill_value)
    matrix[ragged_indices(np.diff(offsets))] = values
    return matrix


def _smith_waterman(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return each pair's best local alignment as three rows: scores, passage start and passage stop positions.

    Each DP cell packs its score into the high 32 bits and its alignment's start position into the low 32 bits.
    The gap penalty is linear, so each DP row can be computed from the previous one with a running maximum.
    """
    pair_ids = np.arange(len(items))
    columns = np.arange(passages.shape[1] + 1)
    match, penalty = MATCH << 32, PENALTY << 32
    gap_costs = columns * penalty
    cells = np.tile(columns, (len(items), 1))
    best, stops = np.zeros((2, len(items)), np.int64)
    for words in items.T:
        diagonal = cells[:, :-1] + (passages == words[:, None]) * (match + penalty)
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:]) - penalty, columns[1:]
        )
        cells = np.maximum.accumulate(cells + gap_costs, axis=1) - gap_costs
        ends = (cells >> 32).argmax(axis=1)
        improved = cells[pair_ids, ends] >> 32 > best >> 32
        best[improved], stops[improved] = (
            cells[pair_ids, ends][improved],
            ends[improved],
        )
    return np.stack([best >> 32, best & 0xFFFFFFFF, stops])


def _score_upper_bounds(items: pa.ListArray, passages: pa.ListArray) -> np.ndarray:
    """Bound each pair's alignment score by the score of the item's best span, ignoring the passage's word order."""
    (item_words, item_offsets), (passage_words, passage_offsets) = from_lists(
        items
    ), from_lists(passages)
    item_rows, passage_rows = (
        np.repeat(np.arange(len(items)), np.diff(offsets))
        for offsets in (item_offsets, passage_offsets)
    )

    # Hash collisions in this table can only raise a bound, so they are safe.
    in_passage = np.zeros(16 << len(passage_words).bit_length(), bool)
    in_passage[(passage_words + passage_rows) & (len(in_passage) - 1)] = True
    word_scores = np.where(
        in_passage[(item_words + item_rows) & (len(in_passage) - 1)], MATCH, -PENALTY
    )

    # Shift each item's prefix sums below all earlier ones so that the running minimum resets at item boundaries.
    prefix_sums = np.cumsum(word_scores) - item_offsets[item_rows] * MATCH
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
        item_offsets[:-1],
    )


def _align_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Align pairs in vectorized chunks, bucketed by item length. Pairs pruned by the upper bound score 0."""
    for items, passages, min_scores in batches:
        passage_lengths = passages.value_lengths().to_numpy()
        alignments = np.zeros((3, len(items)), np.int64)
        candidates = np.flatnonzero(
            _score_upper_bounds(items, passages) >= min_scores.to_numpy()
        )
        length_buckets = np.frexp(items.value_lengths().to_numpy()[candidates])[1]
        for bucket_rows in (
            candidates[length_buckets == bucket] for bucket in np.unique(length_buckets)
        ):
            chunk_size = max(
                MAX_CELLS_PER_BATCH // passage_lengths[bucket_rows].max(), 1
            )
            for rows in np.split(
                bucket_rows, range(chunk_size, len(bucket_rows), chunk_size)
            ):
                alignments[:, rows] = _smith_waterman(
                    _to_padded_matrix(items.take(rows), 0),
                    _to_padded_matrix(passages.take(rows), 1),
                )
        yield pa.StructArray.from_arrays(list(alignments), ["score", "first", "stop"])


def _min_score_expr(size: str, min_similarity: float) -> str:
    """Build the SQL expression for the minimum score needed to match an item of `size` words."""
    perfect_score = f"({MATCH} * {size})"
    scores = f"sequence(least({perfect_score}, {MIN_SCORE}), {PASSAGE_SCORE})"
    return f"filter({scores}, score -> score = {PASSAGE_SCORE} OR try_divide(score, {perfect_score}) >= {min_similarity}D)[0]"


def _pairs(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Generate candidate (passage, `item`) pairs, with each passage's `words` and its word offset, `skipped`."""
    item_seeds = items.selectExpr(
        "item", "reach", "explode(array_distinct(seeds)) AS seed"
    )
    seed_stats = aggregate_by(
        item_seeds,
        ["seed"],
        holders="count(*)",
        group="bit_xor(item)",
        widest="max(reach)",
    )
    common_seeds = Lookup.of(seed_stats.filter(f"holders > {RARE_ITEMS}"))
    item_seed_sizes = collect_aggregates(
        items, sizes=f"collect_set(least(size(item_words), {SEED_WORDS}))"
    )["sizes"]
    find_hits = partial(
        _find_seed_hits,
        bits=build_bit_filter(item_seeds, "seed"),
        seed_sizes=[*{SEED_WORDS, *item_seed_sizes} - {0}],
    )
    seeded = materialize(
        map_slices(
            select_with_doc_key(docs, F.col("doc_id").cast("long"), "text"),
            find_hits,
            PASSAGES_SCHEMA,
        )
    )

    doc_seeds = seeded.selectExpr(
        *DOC_KEY, "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )
    texts = seeded.select(*DOC_KEY, "doc_id", "words").distinct()
    hits = join_lookup(
        doc_seeds, common_seeds.join(item_seeds, ["seed"], "left_anti"), ["seed"]
    )
    if not common_seeds.is_empty:
        keyword_index = _build_keyword_index(
            items, common_seeds.join(item_seeds, ["seed"])
        )
        nearby_words = _find_words_near_common_phrases(
            common_seeds.join(doc_seeds, ["seed"]), texts
        )
        hits = union_all(
            [hits, join_lookup(nearby_words, keyword_index, ["group", "word"])]
        )

    # A qualifying alignment spans at most `reach` words, so it fits in the hit's block and the two adjacent blocks.
    blocks = hits.selectExpr(
        *DOC_KEY,
        "item",
        "reach",
        "int(greatest(place div reach - 1, 0) * reach) AS skipped",
    )
    passages = with_columns(
        blocks.distinct().join(texts, DOC_KEY),
        words="slice(words, skipped + 1, 3 * reach)",
    )
    return join_lookup(passages, items.select("item", "item_words", "needed"), ["item"])


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best alignment for each document, keyed by `DOC_KEY`, and each distinct `item` it matches."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with working_space(docs.sparkSession):
        distinct_items = benchmark.selectExpr(
            "xxhash64(text) AS item", "text"
        ).distinct()
        items = materialize(
            map_slices(
                distinct_items,
                _parse_items,
                "item long, item_words array<int>, seeds array<long>",
            )
        )
        items = with_columns(
            items, needed=_min_score_expr("size(item_words)", min_similarity)
        )
        items = with_columns(
            items,
            reach=f"size(item_words) + int(({MATCH} * size(item_words) - needed) div {PENALTY})",
        )
        align_udf = F.arrow_udf(_align_batches, "score long, first long, stop long")
        matches = with_struct_fields(
            _pairs(docs, items), align_udf("item_words", "words", "needed")
        ).filter("score >= needed")
        similarity_expr = f"score / ({MATCH} * size(item_words))"
        spans = with_columns(
            matches,
            similarity=similarity_expr,
            start_word="skipped + first",
            stop_word="skipped + stop",
        )
        best_match_expr = "min_by(struct(score, similarity, start_word, stop_word), (-score, start_word, stop_word))"
        best_matches = aggregate_by(
            spans, [*DOC_KEY, "doc_id", "item"], best=best_match_expr
        )
        return checkpoint(best_matches.select(*DOC_KEY, "doc_id", "item", "best.*"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains verbatim or edited.

    Matching ignores case and punctuation. In scripts without spaces, each character counts as a word.
    Each row has `doc_id`, `item_id`, the best alignment's `score`, its `similarity` (the fraction of a perfect
    score) and its span in the document, from `start_word` (zero-based) to `stop_word` (exclusive).
    A `min_similarity` of 0.5 allows a third of the words to be substituted.
    A passage that reaches `PASSAGE_SCORE`, such as 13 consecutive matching words, counts at any similarity.

    A match must share at least one seed with the item, and items of eight words or fewer must match in full.
    Texts and items that are null or contain no words never match.
    Duplicate rows produce a single result, and null ids are passed through.
    """
    item_ids = benchmark.selectExpr("xxhash64(text) AS item", "item_id").distinct()
    matches = join_lookup(
        _find_matches(docs, benchmark, min_similarity), item_ids, ["item"]
    )
    return matches.select(
        "doc_id", "item_id", "score", "similarity", "start_word", "stop_word"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add a `contaminated` column that is true if `find_contamination` finds any item in the document."""
    contaminated_docs = aggregate_by(
        _find_matches(docs, benchmark, min_similarity), DOC_KEY, contaminated="true"
    )
    return with_columns(
        join_on_doc_key(docs, contaminated_docs),
        contaminated="contaminated IS NOT NULL",
    )
