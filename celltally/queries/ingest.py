"""Queries for ingesting accessions and FASTQ files into chunks, and exporting chunks back to FASTQ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import aggregate_by
from celltally.core.joins import join_lookup
from celltally.core.scratch import checkpoint
from celltally.operators import chunking, pairing
from celltally.plans import clean
from celltally.plans.download import download_runs
from celltally.plans.split import split_fastq
from celltally.queries.study import Study
from celltally.sinks.reads import fastq_lines
from celltally.sources import fastq
from celltally.sources.manifest import list_mate_files

READ_COLUMNS = (
    "file_name",
    "line_no",
    "sample_name",
    "read_id",
    "seq1",
    "qual1",
    "seq2",
    "qual2",
)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sample manifest entries with their sample names and validation status."""
    return Study(spark, folder).manifest()


def read_fastq(spark: SparkSession, folder: str) -> DataFrame:
    """Read every FASTQ record with its validation status."""
    return fastq.read_fastq(Study(spark, folder).lines("fastq_lines"))


def audit_mate_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Count unpaired records and read ID mismatches for each paired-end sample."""
    study = Study(spark, folder)
    manifest = checkpoint(study.manifest().filter("file2 IS NOT NULL"))
    pairs = pairing.pair_by_position(
        pairing.join_lines_to_samples(study.lines("fastq_lines"), manifest)
    )
    return pairing.audit_pairing(pairs, manifest)


def repair_mates_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Pair the valid records of each paired-end sample by read ID instead of by position."""
    study = Study(spark, folder)
    records = fastq.read_fastq(study.lines("fastq_lines")).filter("status = 'ok'")
    mates = join_lookup(
        records, list_mate_files(study.manifest()).filter("paired"), ["file_name"]
    )
    return pairing.pair_by_id(mates, "sample_name").select(
        "sample_name",
        "pair_no",
        "read_id",
        "record1",
        "record2",
        "seq1",
        "qual1",
        "seq2",
        "qual2",
    )


def assign_chunks(spark: SparkSession, folder: str, max_bytes: int = 8192) -> DataFrame:
    """Return the sorted chunk manifest for the given size limit without writing any chunks."""
    study = Study(spark, folder)
    lines = pairing.join_lines_to_samples(study.lines("fastq_lines"), study.manifest())
    return chunking.build_chunk_manifest(chunking.plan_chunks(lines, max_bytes))


def split_fastq_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the manifest's samples into gzip chunks and return one row per line written."""
    study = Study(spark, folder)
    input_paths = study.location("manifest_lines"), study.location("fastq_lines")
    return split_fastq(
        spark, *input_paths, study.new_output("chunks"), study.new_output("report")
    )


def _run_download(study: Study, download_only: bool) -> DataFrame:
    output_paths = study.new_output("runs"), study.new_output("report")
    return download_runs(
        study.spark,
        study.location("accession_lines"),
        study.archive(),
        *output_paths,
        download_only,
    )


def download_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Download each accession's files, write their manifest and return one row per accession."""
    study = Study(spark, folder)
    runs = _run_download(study, download_only=True)
    line_counts = aggregate_by(
        study.lines("fastq_lines"), ["file_name"], lines="count(*)"
    )
    files = runs.selectExpr("*", "explode(array(file1, file2)) AS file_name").join(
        line_counts, "file_name", "left"
    )
    return aggregate_by(
        files,
        runs.columns,
        lines_copied="if(status = 'ok', coalesce(sum(lines), 0), NULL)",
    )


def download_and_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Download each accession's files directly into gzip chunks and return one row per chunk."""
    return _run_download(Study(spark, folder), download_only=False)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid fragments from all chunks."""
    return Study(spark, folder).reads().select(*READ_COLUMNS)


def validate_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's validation status and line counts, quarantining invalid lines."""
    study = Study(spark, folder)
    return clean.check_chunks(
        spark, study.location("chunk_lines"), study.new_output("report")
    )


def export_fastq(spark: SparkSession, folder: str) -> DataFrame:
    """Export the chunks as standard FASTQ files and return one row per line written."""
    study = Study(spark, folder)
    return fastq_lines(
        clean.export_fastq(
            spark, study.location("chunk_lines"), study.new_output("fastq")
        )
    )
