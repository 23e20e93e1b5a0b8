"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) for a subset of
the documents, and `benchmark` (item_id, text), each stored as `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import ensure_min_partitions, aggregate_by
from celltally.core.joins import join_lookup
from celltally.core.scratch import new_scratch_path, materialize
from celltally.llm.byte_pairs import read_ranks, round_trip_byte_pairs
from celltally.llm.decontamination import find_contamination
from celltally.llm.fill_in_middle import fill_in_middle, restore_texts
from celltally.llm.jaccard_join import join_near_duplicates
from celltally.llm.language_id import identify_languages, train_language_model
from celltally.llm.licenses import scan_licenses
from celltally.llm.line_dedup import deduplicate_lines
from celltally.llm.minhash_dedup import mark_near_duplicates
from celltally.llm.perplexity import classify_by_perplexity, train_kneser_ney
from celltally.llm.quality_rules import apply_quality_rules
from celltally.llm.substring_dedup import remove_repeated_passages
from celltally.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from celltally.llm.token_files import read_token_files, write_token_files
from celltally.llm.vocabulary import vocabulary_file

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_OF_DOCUMENT_ID = 2

# Selects the 25% of documents held out to evaluate language identification.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(storage.join(folder, f"{name}.parquet"))


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, folder, "documents").select("doc_id", "text", *extra_columns)
    )


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, training on those labelled high-quality and non-toxic."""
    docs = _read_documents(spark, sf_dir, "lang")
    labels = aggregate_by(
        read_table(spark, sf_dir, "labels"),
        ["doc_id"],
        trusted="every(quality <=> 1 AND toxic <=> 0)",
    )
    model = train_kneser_ney(
        join_lookup(
            docs, labels.filter("trusted").select("doc_id"), ["doc_id"], "left_semi"
        )
    )
    return classify_by_perplexity(docs, model).drop("text")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the matched item and the alignment."""
    return find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks = read_ranks(vocabulary_file(BYTE_RANKS_FILE))
    return round_trip_byte_pairs(_read_documents(spark, sf_dir), ranks).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stated_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(_read_documents(spark, sf_dir)).drop("text")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(_read_documents(spark, sf_dir)).drop("text")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, output_dir, vocabulary_file(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches."""
    return join_near_duplicates(_read_documents(spark, sf_dir)).drop("text")


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, `kept` flag, number of lines removed per rule, and cleaned text."""
    results = apply_quality_rules(_read_documents(spark, sf_dir))
    metric_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    removal_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    ]
    return results.select(*metric_columns, *removal_columns, "kept_text")


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words removed from each document as duplicate passages, and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, sf_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on the documents outside the holdout set."""
    docs = _read_documents(spark, sf_dir, "lang")
    predictions = identify_languages(
        docs.drop("lang"), train_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "kept"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at an 85% similarity threshold, and its `kept` flag."""
    return mark_near_duplicates(_read_documents(spark, sf_dir)).drop("text")


def tokenizer_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizers = TokenizerPair.read(*map(vocabulary_file, ALIGNED_TOKENIZER_FILES))
    digest_sql = "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    aligned = materialize(
        align_tokens(_read_documents(spark, sf_dir), tokenizers).selectExpr(
            "* EXCEPT (text, groups)", digest_sql
        )
    )
    scored = score_links(aligned, count_links(aligned, tokenizers), tokenizers)
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def infill_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the transformed and restored text."""
    return restore_texts(
        fill_in_middle(_read_documents(spark, sf_dir)).drop("text")
    ).selectExpr(
        "doc_id",
        "n_units AS n",
        *("form", "prefix_chars", "middle_chars"),
        "sha2(infill_text, 256) AS output_sha256",
        "sha2(restored_text, 256) AS restored_sha256",
    )
