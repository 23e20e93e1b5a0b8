"""Jobs that produce an expression matrix and a QC report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from celltally.core.scratch import checkpoint
from celltally.operators import assignment
from celltally.operators.measures import pivot_matrix
from celltally.operators.quantification import Analysis
from celltally.plans.full_run import fastq_to_matrix
from celltally.plans.index import build_index
from celltally.plans.quantify import count_alignments, quantify_chunks
from celltally.plans.study import analyse_study
from celltally.queries.study import CHUNK_TABLES, Study
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.matrix import write_reports


def expression_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count aligned fragments per gene and sample, pivoted to a wide table for inspection."""
    study = Study(spark, folder)
    exons = checkpoint(study.exons())
    return pivot_matrix(
        checkpoint(
            assignment.count_genes(assignment.assign(study.fragments(), exons), exons)
        )
    )


def _quantify(study: Study, analysis: Analysis) -> DataFrame:
    return quantify_chunks(
        study.spark,
        study.location("chunk_lines"),
        study.new_output("results"),
        study.organism(),
        analysis,
    )


def quantify_genome_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the chunks to the genome, count by overlap and collect RNA metrics."""
    return _quantify(
        Study(spark, folder), Analysis("genome", "overlap", rna_metrics=True)
    )


def quantify_transcriptome_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the chunks to annotated transcripts and count by set union."""
    return _quantify(Study(spark, folder), Analysis("transcriptome", "set"))


def analyse_from_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stranded libraries with strict thresholds, then quantify them against a persisted index."""
    study = Study(spark, folder)
    index = build_index(spark, study.organism(), study.new_output("index"))
    recipe = replace(
        study.adapter_recipe(), end_quality=10, window_quality=20, min_length=40
    )
    analysis = Analysis(
        rna_metrics=True,
        min_overlap=10,
        ribosomal_type="rRNA",
        strand_specificity="FIRST_READ_TRANSCRIPTION_STRAND",
        ignored_contigs=["chrM"],
    )
    paths = study.location("chunk_lines"), study.new_output("results")
    return quantify_chunks(spark, *paths, index, analysis, recipe=recipe)


def analyse_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Update a study incrementally, one batch per chunk table, using the local aligner and one persisted index."""
    study = Study(spark, folder)
    index = build_index(spark, study.organism(), study.new_output("index"))
    output_paths = study.new_output("study"), study.new_output("results")
    for table in CHUNK_TABLES:
        measures = analyse_study(spark, study.location(table), index, *output_paths)
    return measures


def count_alignments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gene counts from externally produced SAM alignments."""
    study = Study(spark, folder)
    return count_alignments(
        spark,
        study.location("sam_lines"),
        study.new_output("results"),
        study.organism().annotation,
    )


def fastq_to_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split, clean and analyse the manifest's samples."""
    study = Study(spark, folder)
    paths = (
        study.location("manifest_lines"),
        study.location("fastq_lines"),
        study.new_output("run"),
    )
    return fastq_to_matrix(
        spark,
        *paths,
        study.adapter_recipe(),
        study.organism(),
        Analysis(rna_metrics=True),
    )


def merge_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Sum gene counts and QC metrics across each sample's chunks."""
    return Study(spark, folder).measures()


def write_matrix_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged measures as expression matrix and QC report CSV files, and return one row per record."""
    study = Study(spark, folder)
    (output,) = open_outputs([study.new_output("results")], Mode.ERROR, job="matrix")
    records = write_reports(checkpoint(study.measures()), output)
    output.mark_complete()
    return records
