"""Tests for the LSH forest against a reference trie, and its connected components against an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from celltally.llm import lsh_forest, minhash_dedup
from celltally.llm.lsh_forest import TREE_DEPTH, ForestSettings, find_candidate_pairs
from celltally.llm.minhash_dedup import mark_near_duplicates
from celltally.llm.queries import near_duplicate_components
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
)


def assert_components(result_df, texts):
    expected = [
        (size, root, root == doc_id)
        for doc_id, (size, root) in enumerate(plain.find_shingle_components(texts))
    ]
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == expected
    )


def test_regions_are_shallowest_nodes_within_size_limit_regardless_of_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(lsh_forest, "BLOCK_LABELS", 7)
    settings = ForestSettings(recall=0.5, min_depth=2, region_sets=4)
    rng = random.Random(0)
    signatures = [
        bytes(rng.choices([0, 1, 2, 200], [20, 3, 1, 1], k=settings.trees * TREE_DEPTH))
        for _ in range(300)
    ]
    regions = defaultdict(list)
    for tree in range(settings.trees):
        labels = [
            signature[tree * TREE_DEPTH :][:TREE_DEPTH] for signature in signatures
        ]
        prefix_counts = Counter(
            label[:depth] for label in labels for depth in range(2, TREE_DEPTH + 1)
        )
        for set_id, label in enumerate(labels):
            eligible_prefixes = (
                label[:depth]
                for depth in range(2, TREE_DEPTH)
                if prefix_counts[label[:depth]] <= 4
            )
            regions[tree, next(eligible_prefixes, label)].append(set_id)

    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "set_id long, signature binary"
    )
    candidates = find_candidate_pairs(signatures_df, settings).collect()
    leaves = defaultdict(list)
    for row in sorted(row for row in candidates if row.is_leaf):
        leaves[row.b].append(row.a)
    expected_pairs = [
        pair
        for members in regions.values()
        if len(members) <= 4
        for pair in combinations(members, 2)
    ]
    assert {len(prefix) for _, prefix in regions} == set(range(2, TREE_DEPTH + 1))
    assert sorted((row.a, row.b) for row in candidates if not row.is_leaf) == sorted(
        expected_pairs
    )
    assert sorted(leaves.values()) == sorted(
        members for members in regions.values() if len(members) > 4
    )


@pytest.mark.parametrize(
    "settings", [ForestSettings(), ForestSettings(region_sets=3, tile_shingles=20_000)]
)
def test_components_match_brute_force(spark, settings):
    generator = TextGenerator(31)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "É b",
        "é b",
        "a b c d e",
        "a b c d",
    ]
    for size, n_copies, max_edits in (
        (300, 4, 6),
        (150, 12, 3),
        (200, 150, 5),
        (60, 40, 1),
    ):
        words = generator.words(size)
        edit_counts = (generator.randint(0, max_edits) for _ in range(n_copies))
        texts += [
            " ".join(generator.edited(words, count, generator.words(9)))
            for count in edit_counts
        ]
    # A transitive chain whose endpoints share no shingles, and pairs with Jaccard similarity 85/100 and 84/99.
    unique_words = [f"w{i}" for i in range(1000)]
    texts += [" ".join(unique_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        " ".join(unique_words[start:stop])
        for start, stop in ((400, 504), (400, 489), (600, 703), (600, 688))
    ]
    generator.shuffle(texts)
    assert_components(mark_near_duplicates(documents(spark, texts), settings), texts)


def test_large_near_duplicate_and_template_clusters_avoid_pairwise_comparison(
    spark, monkeypatch
):
    generator = TextGenerator(32)
    comparison_counts = []
    original_meetings = minhash_dedup._meetings

    def meetings_spy(*dfs):
        comparisons_df = original_meetings(*dfs)
        comparison_counts.append(
            comparisons_df.selectExpr("sum(size(other_parts))").first()[0]
        )
        return comparisons_df

    monkeypatch.setattr(minhash_dedup, "_meetings", meetings_spy)
    base_text = generator.line(120)
    template = generator.line(90)
    texts = [f"{base_text} name{n}" for n in range(3000)]
    texts += [
        f"{template} {' '.join(f'own{n}x{i}' for i in range(25))}" for n in range(3000)
    ]
    result_df = mark_near_duplicates(
        documents(spark, texts), ForestSettings(tile_shingles=20_000)
    )
    assert collect_by_doc_id(result_df, "component_id") == [0] * 3000 + list(
        range(3000, 6000)
    )
    assert comparison_counts[0] < len(texts)


def test_components_match_brute_force_on_sample_corpus(spark, data_root):
    texts = (
        pq.read_table(data_root / "sf0.01/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_components(
        near_duplicate_components(spark, str(data_root / "sf0.01")), texts
    )


@pytest.mark.parametrize(
    "wrong", [{"percent": 0}, {"percent": 30}, {"recall": 1}, {"min_depth": 9}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)
