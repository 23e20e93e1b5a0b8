"""Build, merge, pivot and normalize the long-format measures table of gene counts and QC metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import join_lookup
from celltally.core.scratch import checkpoint
from celltally.functions.text import literal

MEASURE_KEY = ["sample_name", "kind", "feature"]
MEASURES_SCHEMA = "sample_name string, kind string, feature string, tally bigint"
CHUNK_KEY = ["sample_name", "chunk_no"]
CHUNK_COUNTS_SCHEMA = "sample_name string, chunk_no bigint, attempt_id bigint, feature string, tally bigint, finished_at timestamp"
INPUT_READS = "QC_STAR_Number_of_input_reads"
UNIQUE_READS = "QC_STAR_Uniquely_mapped_reads_number"
ASSIGNED_READS = "QC_featureCount_assigned"


def aggregate_sample_metrics(
    df: DataFrame, metric_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one (sample_name, feature, tally) row per sample and named SQL aggregate, including zeros."""
    map_args = ", ".join(
        f"{literal(feature)}, coalesce(bigint({expr}), 0)"
        for feature, expr in metric_exprs.items()
    )
    aggregated = aggregate_by(df, ["sample_name"], tallies=f"map({map_args})")
    return aggregated.selectExpr("sample_name", "explode(tallies) AS (feature, tally)")


def union_measures(*dfs: DataFrame) -> DataFrame:
    """Union measures, (sample_name, gene, tally) counts and `aggregate_sample_metrics` output into one measures table."""

    def to_measures_schema(df: DataFrame) -> DataFrame:
        if "gene" in df.columns:
            return df.selectExpr(
                "sample_name", "'gene' AS kind", "gene AS feature", "tally"
            )
        return df.selectExpr(
            "sample_name",
            "kind" if "kind" in df.columns else "'qc' AS kind",
            "feature",
            "tally",
        )

    return union_all(map(to_measures_schema, dfs))


def split_measures(measures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split measures into (sample_name, gene, tally) counts and (sample_name, feature, tally) QC metrics."""
    return (
        measures.filter("kind = 'gene'").selectExpr(
            "sample_name", "feature AS gene", "tally"
        ),
        measures.filter("kind = 'qc'").select("sample_name", "feature", "tally"),
    )


def latest_attempts(chunk_counts: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each chunk's highest `attempt_id`. A rerun fully replaces earlier attempts."""
    latest_ids = aggregate_by(chunk_counts, CHUNK_KEY, attempt_id="max(attempt_id)")
    latest_counts = join_lookup(
        chunk_counts, latest_ids, [*CHUNK_KEY, "attempt_id"], "left_semi"
    )
    return latest_counts.select(*CHUNK_KEY, "feature", "attempt_id", "tally").distinct()


def merge_measures(chunk_counts: DataFrame) -> DataFrame:
    """Sum the latest attempt of each chunk into per-sample measures, ignoring null and negative counts.

    `chunks` is the number of chunks that contributed a value. Features that no chunk reported are omitted.
    """
    valid_counts = latest_attempts(chunk_counts).filter("tally >= 0")
    return aggregate_by(
        valid_counts, ["sample_name", "feature"], tally="sum(tally)", chunks="count(*)"
    ).selectExpr(
        "sample_name",
        "feature",
        "if(startswith(feature, 'QC_'), 'qc', 'gene') AS kind",
        "tally",
        "chunks",
    )


def pivot_matrix(gene_counts: DataFrame) -> DataFrame:
    """Pivot counts into a gene-by-sample matrix, sorted lexicographically on both axes; missing counts are null.

    Intended for inspecting a plate or two: Spark fails on more than `spark.sql.pivotMaxValues`
    samples. `sinks.matrix` writes the same layout for any number of samples.
    """
    return (
        gene_counts.groupBy("gene")
        .pivot("sample_name")
        .agg(F.sum("tally"))
        .orderBy("gene")
    )


def add_sample_fractions(df: DataFrame, value_expr: str = "tally") -> DataFrame:
    """Add `share`, each row's fraction of its sample's total of the SQL `value_expr`; null if the total is 0.

    Totals are aggregated map-side and joined back, so no task has to hold a whole sample.
    """
    df = checkpoint(df)
    totals = aggregate_by(df, ["sample_name"], sample_total=f"sum({value_expr})")
    fractions = with_columns(
        join_lookup(df, totals, ["sample_name"]),
        share=f"try_divide({value_expr}, sample_total)",
    )
    return fractions.drop("sample_total")


def normalize_cpm(gene_counts: DataFrame) -> DataFrame:
    """Add `cpm` (counts per million) and `log_level`, ln(1 + cpm / 100). Both are null for an empty sample."""
    with_cpm = with_columns(add_sample_fractions(gene_counts), cpm="share * 1e6").drop(
        "share"
    )
    return with_columns(with_cpm, log_level="ln(1 + cpm / 100)")


def normalize_tpm(gene_counts: DataFrame, gene_lengths: DataFrame) -> DataFrame:
    """Add `gene_length` and `tpm` (transcripts per million). Genes of unknown length are dropped."""
    with_lengths = join_lookup(gene_counts, gene_lengths, ["gene"])
    return with_columns(
        add_sample_fractions(with_lengths, "tally / gene_length"), tpm="share * 1e6"
    ).drop("share")
