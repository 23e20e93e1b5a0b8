"""Tests for the built-in corpus queries and the pipeline on a sample corpus."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from celltally.llm import queries, queries_sql
from celltally.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from celltally.llm.vocabulary import vocabulary_file
from tests.llm import plain
from tests.llm.made_up import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    requires_vocabularies,
)

pytestmark = requires_vocabularies


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def items(folder):
    return pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()


@pytest.fixture(scope="module")
def byte_pairs():
    ranks = read_ranks(vocabulary_file(queries.BYTE_RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def contains_any_item(text, items):
    normalized_text = " ".join(text.split())
    return any(" ".join(item.split()) in normalized_text for item in items)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_passages, queries_sql.SUBSTRING_DEDUP_SQL),
        (queries.quality_rule_verdicts, queries_sql.TEXT_STATISTICS_SQL),
    ],
    ids=["passages", "statistics"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(statement).order("doc_id").df()
    actual = (
        query(spark, folder)
        .select(*expected.columns)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert actual.equals(expected)


def test_bpe_digests_match_tiktoken(spark, folder, texts, byte_pairs):
    actual = collect_by_doc_id(
        queries.byte_pair_round_trip(spark, folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    encoded = map(byte_pairs.encode_ordinary, texts)
    assert actual == [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in zip(encoded, texts)
    ]


def test_token_file_checksums_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        vocabulary_file(queries.WORD_TOKENIZER_FILE).removeprefix("file:")
    )
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    checksums = [
        zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))
        for ids in encoded
    ]
    actual = collect_by_doc_id(
        queries.token_file_round_trip(spark, folder), "start", "n_tokens", "ids_crc32"
    )
    assert actual == list(
        zip(accumulate(map(len, encoded), initial=0), map(len, encoded), checksums)
    )


def test_near_duplicate_classes_match_brute_force(spark, folder, texts):
    assert collect_by_doc_id(
        queries.near_duplicate_classes(spark, folder), "class_id", "n_links"
    ) == plain.compute_classes_and_link_counts(texts)


def test_held_out_language_accuracy(spark, folder):
    predictions_df = queries.predicted_languages(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    rows = predictions_df.select("doc_id", "held_out", "lang_pred", "lang").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize(
    "query", [queries.perplexity_verdicts, queries.quality_rule_verdicts]
)
def test_quality_filters_agree_with_labels(spark, folder, query):
    labeled_df = query(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.95 and keep_rate_by_label[0] < 0.35


def test_detects_every_verbatim_benchmark_item(spark, folder, texts, items):
    flagged_ids = {
        row.doc_id for row in queries.benchmark_leaks(spark, folder).collect()
    }
    verbatim_ids = {
        doc_id for doc_id, text in enumerate(texts) if contains_any_item(text, items)
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )


def test_detects_every_mit_notice(spark, folder, texts):
    actual = collect_by_doc_id(queries.stated_licenses(spark, folder), "licenses")
    mit_doc_licenses = [
        names
        for names, text in zip(actual, texts)
        if "Released under the MIT License." in text.split("\n")
    ]
    assert mit_doc_licenses and all("MIT" in names for names in mit_doc_licenses)


def test_line_dedup_leaves_no_duplicate_lines(spark, folder):
    kept_text = "\n".join(
        collect_by_doc_id(queries.deduplicated_lines(spark, folder), "kept_text")
    )
    lines = list(filter(str.strip, kept_text.split("\n")))
    assert len(lines) == len(set(lines)) > 0


def test_pipeline_retains_most_documents_and_removes_duplicates_and_contamination(
    spark, folder, texts, items, byte_pairs
):
    rows = corpus_pipeline.run(spark, folder).collect()
    output_texts = [byte_pairs.decode(row.ids) for row in rows]
    lines = list(filter(str.strip, "\n".join(output_texts).split("\n")))
    assert 0.7 * len(texts) < len(output_texts) < len(set(texts)) and all(
        row.round_trips for row in rows
    )
    assert len(lines) == len(set(lines)) and not any(
        contains_any_item(text, items) for text in output_texts
    )
    assert not any(
        n_links for _, n_links in plain.compute_classes_and_link_counts(output_texts)
    )


def test_pipeline_removes_long_item_excerpt_when_its_other_lines_are_duplicates(
    spark, tmp_path, byte_pairs
):
    # Synthetic benchmark item and documents. The first four documents each contain one short line of the item.
    generator = TextGenerator(23)
    lines = [generator.line(size) for size in (10, 10, 10, 10, 24)]
    item = "\n".join(lines)
    texts = [f"{generator.prose(6)}\n{leak}" for leak in [*lines[:4], item]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    output_texts = [
        byte_pairs.decode(ids)
        for ids in collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)), "ids")
    ]
    item_ngrams = set(plain.sliding_windows(item.split(), 13))
    assert all(
        item_ngrams.isdisjoint(plain.sliding_windows(text.split(), 13))
        for text in output_texts
    )
    assert output_texts == texts[:4]
