"""Tests for every operator and pipeline stage on nulls, duplicates, very long texts, column name conflicts and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from celltally.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs, read_ranks
from celltally.llm.decontamination import flag_contamination
from celltally.llm.fill_in_middle import fill_in_middle, restore_texts
from celltally.llm.jaccard_join import join_near_duplicates
from celltally.llm.language_id import identify_languages, train_language_model
from celltally.llm.licenses import scan_licenses
from celltally.llm.line_dedup import deduplicate_lines
from celltally.llm.minhash_dedup import mark_near_duplicates
from celltally.llm.perplexity import classify_by_perplexity, train_kneser_ney
from celltally.llm.quality_rules import apply_quality_rules
from celltally.llm.queries import (
    ALIGNED_TOKENIZER_FILES,
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
)
from celltally.llm.substring_dedup import remove_repeated_passages
from celltally.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from celltally.llm.token_files import read_token_files, write_token_files
from celltally.llm.vocabulary import vocabulary_file
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, requires_vocabularies

pytestmark = requires_vocabularies

LEAKED_TEXT = TextGenerator(16).line(30)
REPEATED, SAME_ID, NO_ID = (TextGenerator(seed).prose(6) for seed in (17, 18, 19))
LONG_TEXT = f"{TextGenerator(20).prose(6000)}\n{LEAKED_TEXT}\nAll rights reserved."

CONFLICTING_COLUMNS = "doc version row _row Kept kept_text score ids threshold language license class_id size others n".split()
CONFLICTING_COLUMNS += "form links hot row_id N_best set_id component_id".split()


def round_trip(docs):
    ranks = read_ranks(vocabulary_file(BYTE_RANKS_FILE))
    return decode_byte_pairs(encode_byte_pairs(docs, ranks), ranks)


def judge_by_own_model(docs):
    return classify_by_perplexity(docs, train_kneser_ney(docs, 2))


def identify_by_own_model(docs):
    return identify_languages(docs, train_language_model(docs))


def flag_leaked(docs):
    return flag_contamination(
        docs,
        docs.sparkSession.createDataFrame(
            [(1, LEAKED_TEXT)], "item_id long, text string"
        ),
    )


def align_and_score(docs):
    tokenizer_pair = TokenizerPair.read(*map(vocabulary_file, ALIGNED_TOKENIZER_FILES))
    aligned_df = align_tokens(docs, tokenizer_pair)
    return score_links(
        aligned_df, count_links(aligned_df, tokenizer_pair), tokenizer_pair
    )


def cut_and_restore(docs):
    return restore_texts(fill_in_middle(docs))


# Operator name -> (function, output column to check, expected value for selected input texts).
OPERATORS = {
    "perplexity": (judge_by_own_model, "kept", {None: False, LONG_TEXT: True}),
    "decontamination": (
        flag_leaked,
        "contaminated",
        {None: False, REPEATED: False, LONG_TEXT: True},
    ),
    "byte pairs": (round_trip, "decoded", {None: b"", LONG_TEXT: LONG_TEXT.encode()}),
    "licenses": (
        scan_licenses,
        "license",
        {None: None, LONG_TEXT: "All-Rights-Reserved"},
    ),
    "lines": (
        deduplicate_lines,
        "kept_text",
        {None: "", REPEATED: REPEATED, SAME_ID: SAME_ID, NO_ID: NO_ID},
    ),
    "jaccard": (
        join_near_duplicates,
        "n_links",
        {None: 0, "": 0, REPEATED: 1, SAME_ID: 0, NO_ID: 0},
    ),
    "rules": (
        apply_quality_rules,
        "kept",
        {None: False, "": False, REPEATED: True, LONG_TEXT: True},
    ),
    "repeats": (
        remove_repeated_passages,
        "n_removed",
        {REPEATED: len(REPEATED.split()), SAME_ID: 0, LONG_TEXT: 0, None: 0},
    ),
    "language": (identify_by_own_model, "lang_pred", {None: "und", NO_ID: "aa"}),
    "minhash": (
        mark_near_duplicates,
        "component_id",
        {"": 11, REPEATED: 1, SAME_ID: 1, NO_ID: None, LONG_TEXT: -5},
    ),
    "alignment": (align_and_score, "n_best", {None: 0, "": 0, "x": 1}),
    "infill": (
        cut_and_restore,
        "restored_text",
        {None: "", NO_ID: NO_ID, LONG_TEXT: LONG_TEXT},
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (1, REPEATED, "aa"),
        (1, REPEATED, "aa"),
        (1, SAME_ID, "aa"),
        (None, NO_ID, None),
        (None, None, None),
    ]
    rows += [
        (-5, LONG_TEXT, "aa"),
        *((10 + i, text, "aa") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    extra_columns = [
        f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"]
    ]
    docs = docs.selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars", *extra_columns
    )
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, LEAKED_TEXT), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_every_row(docs, name):
    operator, column, expected = OPERATORS[name]
    result_df = operator(docs)
    empty_df = operator(docs.filter("doc_id = 999"))
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        (row.doc_id, row.text) for row in docs.collect()
    )
    assert all(
        row[column] == expected[row.text] for row in rows if row.text in expected
    )
    assert all(
        row[input_column] == "mine"
        for row in rows
        for input_column in ("doc", "version", "row", "language", "odd.name")
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_token_files_contain_every_row(spark, docs, tmp_path):
    for name, df in {"all": docs, "none": docs.filter("doc_id = 999")}.items():
        write_token_files(
            df, str(tmp_path / name), vocabulary_file(WORD_TOKENIZER_FILE), 2
        )
    rows = sorted(
        read_token_files(spark, str(tmp_path / "all")).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == [-5, 1, 1, 1, *range(10, 17), None, None]
    assert rows[4].ids == rows[5].ids == [2] and rows[-1].start == sum(
        row.n_tokens for row in rows[:-1]
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


# Stage name -> expected number of rows that pass through unchanged, for selected input texts.
KEPT_BY_STAGE = {
    "language_id": {
        None: 0,
        "": 0,
        "12 34 ... 56": 0,
        REPEATED: 2,
        NO_ID: 1,
        LONG_TEXT: 1,
    },
    "line_dedup": {None: 0, "": 0, REPEATED: 2, SAME_ID: 1, NO_ID: 1},
    "jaccard_join": {None: 2, "": 1, REPEATED: 1, SAME_ID: 1, NO_ID: 1, LONG_TEXT: 1},
    "decontamination": {None: 2, "": 1, REPEATED: 2, NO_ID: 1, LONG_TEXT: 0},
}


@pytest.mark.parametrize("name", KEPT_BY_STAGE)
def test_stage_preserves_input_columns(spark, docs, folder, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and all(
        row[input_column] == "mine"
        for row in rows
        for input_column in CONFLICTING_COLUMNS
    )
    assert {
        text: sum(row.text == text for row in rows) for text in KEPT_BY_STAGE[name]
    } == KEPT_BY_STAGE[name]


def test_tokenization_stage_encodes_every_row(spark, docs, folder):
    assert [
        row.round_trips
        for row in corpus_pipeline.tokenise(spark, docs, folder).collect()
    ] == [True] * docs.count()


def test_pipeline_handles_empty_tables(spark, docs, folder, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
