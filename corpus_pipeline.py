"""Corpus pipeline from raw documents to token IDs: language ID, line dedup, near-dedup, decontamination and BPE.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last preserve the document schema. No stage truncates long texts, empty input produces empty output,
and extra columns never collide with an operator's columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core.scratch import materialize
from celltally.llm.byte_pairs import read_ranks, round_trip_byte_pairs
from celltally.llm.decontamination import flag_contamination
from celltally.llm.jaccard_join import drop_near_duplicates
from celltally.llm.language_id import identify_languages, train_language_model
from celltally.llm.line_dedup import deduplicate_lines
from celltally.llm.queries import BYTE_RANKS_FILE, read_table
from celltally.llm.vocabulary import vocabulary_file


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, packing all non-text columns into a struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")


def _unpack_extra_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: str
) -> DataFrame:
    """Restore the columns of `docs`, replacing any that are named in `overrides` with the given SQL expressions."""
    column_exprs = {"text": "text"} | overrides
    return packed_df.selectExpr(
        *(
            f"{column_exprs.get(name, f'others.`{name}`')} AS `{name}`"
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, drop those matching no language, and relabel the rest.

    Null texts and texts without letters are dropped. A null `lang` only excludes its row from training, ties go to
    the first language by name, and duplicate rows are kept. Other columns pass through; empty input gives empty output.
    """
    predictions_df = identify_languages(
        _pack_extra_columns(docs), train_language_model(docs)
    )
    return _unpack_extra_columns(predictions_df.filter("kept"), docs, lang="lang_pred")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents with no remaining lines.

    This also drops null and empty texts. Documents are ordered by ascending `doc_id`, nulls last; duplicate rows get
    identical results. `n_chars` is recomputed and other columns pass through; empty input gives empty output.
    """
    deduplicated_df = deduplicate_lines(_pack_extra_columns(docs)).filter(
        "n_removed < n_lines"
    )
    return _unpack_extra_columns(
        deduplicated_df, docs, text="kept_text", n_chars="bigint(length(kept_text))"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate cluster.

    Null and empty texts match no other document and are kept. Duplicate rows collapse to one, and a null `doc_id`
    sorts last. Other columns pass through; empty input gives empty output.
    """
    return _unpack_extra_columns(drop_near_duplicates(_pack_extra_columns(docs)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item, or a long passage from one.

    Null and empty texts are kept, and null or empty items match nothing. Duplicate rows are kept or dropped together.
    Other columns pass through; empty input gives empty output, and an empty benchmark drops nothing.
    """
    flagged_df = flag_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged_df.filter("NOT contaminated"), docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, `n_tokens`, and whether the IDs decode back to its text (`round_trips`).

    Null text is treated as empty. Each input row, including duplicates, produces one output row.
    Only `doc_id` and `text` are read.
    """
    ranks = read_ranks(vocabulary_file(BYTE_RANKS_FILE))
    decoded_df = round_trip_byte_pairs(docs.select("doc_id", "text"), ranks)
    round_trips_expr = "decoded = binary(coalesce(text, '')) AS round_trips"
    return decoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", round_trips_expr
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
