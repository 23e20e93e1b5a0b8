"""Tests that deduplication stays exact and avoids quadratic work on large clusters of similar documents and lines."""

from itertools import product
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pytest

from celltally.core.frames import aggregate_by
from celltally.core.joins import BROADCAST_BYTES_CONF
from celltally.llm import jaccard_join, line_dedup
from celltally.llm.jaccard_join import JoinSettings, join_near_duplicates
from celltally.llm.line_dedup import deduplicate_lines
from tests.helpers import session_settings
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
)


def fill_template(template, replacements):
    """Join the template's words, substituting `replacements` by word index."""
    return " ".join(replacements.get(i, word) for i, word in enumerate(template))


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_template_variants_and_cliques_match_brute_force(spark, broadcast_bytes):
    generator, texts = TextGenerator(20), []
    # Template variants just below and exactly at the similarity threshold, including some exact duplicates,
    # plus one text that is similar to only one variant.
    for size in (48, 49):
        template = generator.words(size)
        texts += [fill_template(template, {20: f"name{i % 50}"}) for i in range(60)]
        texts.append(fill_template([*template, "postscript"], {20: "name7"}))
    # Variants that all match the base template but not each other.
    template = generator.words(44)
    texts += [" ".join(template + generator.words(7)) for _ in range(50)] + [
        " ".join(template)
    ]
    # A clique of near-duplicates with loosely connected documents around it.
    base_words = generator.words(260)
    texts += [
        " ".join(
            generator.edited(base_words, generator.randint(1, 5), generator.words(9))
        )
        for _ in range(150)
    ]
    texts += EDGE_CASE_TEXTS
    generator.shuffle(texts)

    settings = JoinSettings(recall=0.99999, bucket_sets=5, tile_sets=12)
    with session_settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        actual = collect_by_doc_id(
            join_near_duplicates(documents(spark, texts), settings),
            "class_id",
            "n_links",
        )
    assert actual == plain.compute_classes_and_link_counts(texts)


def test_counts_links_in_large_clusters_without_pairwise_comparison(spark, monkeypatch):
    generator = TextGenerator(21)
    size = 2000
    tiled_row_counts = []
    base_words = generator.words(300)
    template = generator.words(40)
    texts = [
        fill_template(
            base_words, dict.fromkeys(generator.sample(range(300), 2), f"typo{i}")
        )
        for i in range(size)
    ]
    texts += [fill_template(template, {20: f"name{i}"}) for i in range(size)]
    original_by_tile = jaccard_join._by_tile

    def by_tile_spy(df):
        tiled_row_counts.append(df.count())
        return original_by_tile(df)

    monkeypatch.setattr(jaccard_join, "_by_tile", by_tile_spy)
    actual = collect_by_doc_id(
        join_near_duplicates(documents(spark, texts)), "class_id", "n_links"
    )
    assert actual == [(0, size - 1)] * size + [
        (doc_id, 0) for doc_id in range(size, 2 * size)
    ]
    assert tiled_row_counts == [0, 0]


@pytest.mark.parametrize(
    ("max_edits", "broadcast_bytes"), [(1, "100000000"), (3, "100000000"), (3, "0")]
)
def test_templated_line_dedup_matches_brute_force(spark, max_edits, broadcast_bytes):
    generator, lines = TextGenerator(22), []
    for template in (
        "Posted in the forum by {}",
        "{} ответил на это сообщение",
        "Order no. {} has been shipped",
    ):
        values = [
            "".join(generator.choices("abcdé字0123", k=generator.randint(5, 22)))
            for _ in range(45)
        ]
        lines += map(template.format, values)
    lines += [
        "".join(generator.edited(line, generator.randint(1, 4), "aé字 "))
        for line in lines
    ]
    generator.shuffle(lines)
    with session_settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        actual = collect_by_doc_id(
            deduplicate_lines(documents(spark, lines), max_edits, tile_lines=8),
            "kept_text",
        )
    assert actual == plain.remove_repeated_lines(lines, max_edits, 30)


@pytest.fixture
def pairs(monkeypatch):
    """Record the number of candidate line pairs in each comparison step of line deduplication."""
    counts, original_compare = [], line_dedup._compare

    def compare_spy(probes, indexed, max_edits):
        bucket_sizes_df = aggregate_by(indexed, ["bucket"], held="count(*)")
        counts.append(
            probes.join(bucket_sizes_df, "bucket")
            .selectExpr("coalesce(sum(held), 0)")
            .first()[0]
        )
        return original_compare(probes, indexed, max_edits)

    monkeypatch.setattr(line_dedup, "_compare", compare_spy)
    return counts


def test_templated_lines_are_compared_only_when_variable_segments_match(spark, pairs):
    generator, size = TextGenerator(23), 6000
    template = "The request of this visitor was logged under {:032x} and will be answered within a few days."
    lines = [template.format(generator.getrandbits(128)) for _ in range(size)]
    near_duplicates = [
        "".join(generator.edited(line, 3, "xyz")) for line in lines[:300]
    ]
    near_duplicates += [
        f"{line[:47]}x{line[47:57]}y{line[57:66]}z{line[66:]}"
        for line in lines[300:400]
    ]
    assert collect_by_doc_id(
        deduplicate_lines(documents(spark, lines + near_duplicates)), "n_removed"
    ) == [0] * size + [1] * len(near_duplicates)
    assert sum(pairs) < 10 * size


def test_candidate_pairs_scale_with_matches_for_short_variable_field(spark, pairs):
    generator = TextGenerator(31)
    names = ["".join(generator.choices(ascii_lowercase, k=7)) for _ in range(8000)]
    lines = [
        f"This comment was written by {name} and approved by a moderator."
        for name in names
    ]
    with duckdb.connect() as conn:
        conn.register("names", pa.table({"id": range(len(names)), "name": names}))
        duplicates_sql = "SELECT b.id FROM names a, names b WHERE a.id < b.id AND levenshtein(a.name, b.name) <= 3"
        duplicate_ids = [doc_id for (doc_id,) in conn.sql(duplicates_sql).fetchall()]
    removed_counts = collect_by_doc_id(
        deduplicate_lines(documents(spark, lines)), "n_removed"
    )
    assert {doc_id for doc_id, count in enumerate(removed_counts) if count} == set(
        duplicate_ids
    )
    assert sum(pairs) < 12 * (len(lines) + len(duplicate_ids))


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 6])
def test_probes_find_every_edited_line_for_any_segmentation(max_edits):
    generator = TextGenerator(32)
    for n_segments, _ in product(line_dedup._get_segment_counts(max_edits), range(300)):
        line, boundaries = list(ascii_lowercase[: generator.randint(5, 14)]), [
            0,
            *sorted(generator.sample(range(1, 13), n_segments)),
        ]
        edited_line = generator.edited(line, max_edits, "XYZ")
        assert any(
            all(
                line[boundaries[i] : boundaries[i + 1]]
                == edited_line[boundaries[i] + shift : boundaries[i + 1] + shift]
                for i, shift in probe
            )
            for probe in line_dedup._generate_probes(n_segments, max_edits)
        )


def test_lines_differing_in_one_position_are_not_resegmented():
    assert (
        line_dedup._find_selective_boundaries(
            pa.array([f"Page {digit} of the archive" for digit in range(10)]), 3
        )
        is None
    )
    assert line_dedup._find_selective_boundaries(pa.array(["A line alone"]), 3) is None
