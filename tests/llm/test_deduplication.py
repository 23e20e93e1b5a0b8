"""Test line dedup, the Jaccard join and substring dedup against brute-force reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltally.llm.arrays import WordSpans, mix64
from celltally.llm.edit_distance import is_within_edit_distance
from celltally.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    join_near_duplicates,
)
from celltally.llm.line_dedup import deduplicate_lines
from celltally.llm.recompression import compute_window_anchors
from celltally.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
)


@given(st.lists(st.text("ab\x00 ", max_size=40), min_size=1, max_size=8))
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = plain.words_of(" ".join(texts))
    hashes = WordSpans.of(pa.array(texts)).hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_banded_edit_distance_matches_reference():
    generator = TextGenerator(1)
    for _ in range(4000):
        source = generator.choices([1, 2, 3], k=generator.randrange(25))
        target = generator.edited(source, generator.randrange(8), [1, 2, 3])
        max_edits = generator.randrange(6)
        assert is_within_edit_distance(
            np.array(source), np.array(target), max_edits
        ) == (plain.edit_distance(source, target) <= max_edits)


@pytest.mark.parametrize(("max_edits", "tile_lines"), [(3, 1024), (3, 4), (2, 4)])
def test_line_dedup_matches_reference(spark, max_edits, tile_lines):
    generator = TextGenerator(2)
    originals = [
        generator.line(30, lang)[:size]
        for size in (5, 29, 31, 32, 40, 63, 64, 81, 130)
        for lang in ("aa", "cc")
    ]
    originals += originals[8:9] * 8
    variants = [
        "".join(
            generator.edited(
                generator.choice(originals), generator.randrange(6), "aé字 "
            )
        )
        for _ in range(360)
    ]
    texts = [
        "\n".join([*variants[i : i + 6], " "]) for i in range(0, 360, 6)
    ] + EDGE_CASE_TEXTS * 2
    result_df = deduplicate_lines(
        documents(spark, texts), max_edits, tile_lines=tile_lines
    )
    assert collect_by_doc_id(result_df, "kept_text") == plain.remove_repeated_lines(
        texts, max_edits, 30
    )


def test_line_dedup_also_compares_against_removed_lines(spark):
    original = "abcdefghijklmnopqrstuvwxyz0123456789"
    texts = [
        original,
        f"___{original[3:]}\nnew\nnew",
        f"______{original[6:]}\n\n{original[:-4]}",
    ]
    actual = collect_by_doc_id(
        deduplicate_lines(documents(spark, texts)), "n_lines", "n_removed", "kept_text"
    )
    assert actual == [(1, 0, original), (3, 2, "new"), (2, 1, f"\n{original[:-4]}")]


@pytest.mark.parametrize(
    "join",
    [
        JoinSettings(recall=0.99999),
        JoinSettings(recall=0.99999, bucket_sets=5, tile_sets=12),
    ],
)
def test_jaccard_join_matches_reference(spark, join):
    generator = TextGenerator(3)
    originals = [
        generator.words(generator.choice([3, 40, 150, 1500])) for _ in range(30)
    ] + [generator.words(160)] * 15
    variants = [
        generator.edited(
            generator.choice(originals), generator.randrange(4), generator.words(9)
        )
        for _ in range(200)
    ]
    texts = [" ".join(words) for words in variants]
    chain = generator.words(300)
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 200, 8)] + [
        texts[0].upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = collect_by_doc_id(
        join_near_duplicates(documents(spark, texts), join),
        "class_id",
        "n_links",
        "kept",
    )
    assert actual == [
        (class_id, n_links, class_id == doc_id)
        for doc_id, (class_id, n_links) in enumerate(
            plain.compute_classes_and_link_counts(texts)
        )
    ]


def test_jaccard_join_meets_recall_at_threshold_without_false_positives(spark):
    generator, texts = TextGenerator(4), []
    for shift in [10] * 500 + [11] * 50:
        words = generator.words(110)
        texts += [" ".join(words[:94]), " ".join(words[shift : shift + 94])]
    link_counts = collect_by_doc_id(
        join_near_duplicates(documents(spark, texts)), "n_links"
    )
    assert sum(link_counts[:1000]) >= 996 and not any(link_counts[1000:])


def test_keeps_one_row_per_cluster_with_duplicate_input_rows(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", "g h"])
    assert collect_by_doc_id(drop_near_duplicates(docs.union(docs)), "text") == [
        "a b c d e f",
        "g h",
    ]


@pytest.mark.parametrize(
    ("alphabet", "window"),
    [(1, 35), (2, 35), (2, 9), (3, 2), (5, 35), (5000, 35), (5000, 100)],
)
def test_equal_windows_have_equal_anchors_in_any_context(alphabet, window):
    generator = TextGenerator(alphabet)
    anchor_by_window = {}
    run_lengths = [1] * 30 + [2, 5, 50]
    source = [
        word
        for word in generator.choices(range(alphabet), k=600)
        for _ in range(generator.choice(run_lengths))
    ]
    for _ in range(20):
        starts = generator.choices(range(len(source)), k=10)
        words = [
            word
            for start in starts
            for word in source[start : start + generator.randrange(200)]
        ]
        boundaries, anchors = compute_window_anchors(
            mix64(np.array(words) + 1), np.arange(len(words) - window + 1), window
        )
        for window_words, anchor in zip(
            plain.sliding_windows(words, window),
            np.repeat(anchors, np.diff(boundaries)),
            strict=True,
        ):
            assert anchor_by_window.setdefault(window_words, anchor) == anchor


def test_anchors_are_sparse_in_ordinary_text():
    _, anchors = compute_window_anchors(
        mix64(np.arange(50_000)), np.arange(50_000 - 34), 35
    )
    assert len(anchors) < 50_000 / 7


@pytest.mark.parametrize("window", [35, 6])
def test_substring_dedup_matches_reference(spark, window):
    generator = TextGenerator(5)
    source, texts = generator.words(900), []
    for _ in range(40):
        starts = generator.choices(range(900), k=generator.randrange(3))
        copied_passages = [
            source[start : start + generator.choice([20, 34, 35, 36, 70])]
            for start in starts
        ]
        parts = [
            passage + generator.words(generator.randrange(60))
            for passage in copied_passages
        ]
        texts.append(
            generator.choice([" ", "\n", " \t"]).join(
                sum(parts, generator.words(generator.randrange(50)))
            )
        )
    texts += [
        "la " * 35,
        "lo " * 36,
        "tick tock " * 40,
        " ".join(generator.words(40) * 2),
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window),
        "n_removed",
        "removed_spans",
        "kept_text",
    )
    for text, repeated_positions, (n_removed, spans, kept_text) in zip(
        texts, plain.find_repeated_positions(texts, window), actual, strict=True
    ):
        assert kept_text == " ".join(
            word
            for i, word in enumerate(plain.words_of(text))
            if i not in repeated_positions
        )
        assert n_removed == len(repeated_positions) and [
            i for span in spans for i in range(*span)
        ] == sorted(repeated_positions)


def test_substring_dedup_can_preserve_layout(spark):
    docs = documents(spark, ["one\n\ntwo a b c\tthree\nfour ", "a b c"])
    assert collect_by_doc_id(
        remove_repeated_passages(docs, 3, keep_layout=True), "kept_text"
    ) == ["one\n\ntwo three\nfour", ""]
