"""Test the fill-in-the-middle (FIM) transformation against a reference implementation and check that it round-trips."""

import hashlib

import pytest

from celltally.llm.fill_in_middle import InfillSettings, fill_in_middle, restore_texts
from celltally.llm.queries import infill_round_trip
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
)

OUTPUT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "infill_text")
INFILL_EDGE_CASES = [
    "\n",
    "\n\n\n",
    "a\r\nb\rc d\x85e\n",
    "$1 \\2 ${x} %d\n$0",
    "a<\nS>\n<M",
    "has\n<P>\n",
    "<S>",
    "x<M>",
]
TEXTS = [*EDGE_CASE_TEXTS, *INFILL_EDGE_CASES] * 6 + [
    TextGenerator(seed).prose(seed) for seed in range(1, 30)
]


@pytest.mark.parametrize(
    ("unit", "pattern"),
    [("line", r"[^\n]*\n|[^\n]+"), ("word", r"(?a)\S+\s*|\s+"), ("character", "(?s).")],
)
def test_infill_matches_reference_and_round_trips(spark, unit, pattern):
    settings = InfillSettings(unit, seed=3, percent=80)
    infill_df = fill_in_middle(documents(spark, TEXTS), settings)
    assert collect_by_doc_id(infill_df, *OUTPUT_COLUMNS) == [
        plain.apply_fill_in_middle(doc_id, text, pattern, 3, 80)
        for doc_id, text in enumerate(TEXTS)
    ]
    assert set(collect_by_doc_id(infill_df, "form")) == {"plain", "psm", "spm"}
    assert collect_by_doc_id(
        restore_texts(infill_df.drop("text"), settings), "restored_text"
    ) == [text or "" for text in TEXTS]


def test_large_texts_do_not_overflow_the_stack(spark):
    texts = ["a🙂\n" * 1_000_000, "b" * 3_000_000]
    actual = collect_by_doc_id(fill_in_middle(documents(spark, texts)), *OUTPUT_COLUMNS)
    assert actual == [
        plain.apply_fill_in_middle(doc_id, text) for doc_id, text in enumerate(texts)
    ]


def test_sentinels_may_contain_regex_metacharacters(spark):
    settings = InfillSettings(sentinels=("<|$1 a|>", "[\\b]", "(é.*)"))
    texts = ["one\ntwo\nthree"] * 8 + ["a [\\b]"]
    restored_df = restore_texts(
        fill_in_middle(documents(spark, texts), settings), settings
    )
    *outputs, unchanged_text = collect_by_doc_id(restored_df, "infill_text")
    assert all(
        output.count(sentinel) == 1
        for output in outputs
        for sentinel in settings.sentinels
    )
    assert (
        unchanged_text == texts[-1]
        and collect_by_doc_id(restored_df, "restored_text") == texts
    )


@pytest.mark.parametrize(
    "sentinels", [("<a>", "<a>", "<b>"), ("", "<a>", "<b>"), ("|a|", "<b>", "<c>")]
)
def test_rejects_sentinels_that_could_overlap(sentinels):
    with pytest.raises(ValueError):
        InfillSettings(sentinels=sentinels)


def test_malformed_output_restores_to_null(spark):
    malformed_df = spark.createDataFrame(
        [("psm", "<P>a<S>b"), (None, "a"), ("spm", None)],
        "form string, infill_text string",
    )
    assert [row.restored_text for row in restore_texts(malformed_df).collect()] == [
        None
    ] * 3


def test_digests_with_null_negative_and_duplicate_ids(spark, tmp_path):
    rows = [
        (doc_id, text)
        for doc_id in (None, -4, 5, 5, 1 << 62)
        for text in (None, "a\nb\nc\né\n")
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in rows:
        *metadata, output = plain.apply_fill_in_middle(doc_id, text)
        expected.append(
            (
                doc_id,
                *metadata,
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in (output, text or "")
                ),
            )
        )
    assert sorted(
        map(tuple, infill_round_trip(spark, str(tmp_path)).collect()), key=repr
    ) == sorted(expected, key=repr)
