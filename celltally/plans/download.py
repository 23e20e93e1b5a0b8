"""Download sequencing runs by accession from a mirror of the run archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core.joins import join_lookup
from celltally.core.scratch import checkpoint
from celltally.operators.chunking import DEFAULT_CHUNK_BYTES, build_chunk_manifest
from celltally.plans.split import FastqSplit
from celltally.sinks.files import Mode, validate_outputs, write_tsv_files
from celltally.sources.archive import Archive, find_runs, plan_downloads, list_run_files
from celltally.sources.lines import read_lines
from celltally.sources.manifest import validate_samples

SAMPLE_MANIFEST_FILE = "manifest.txt"
FAILED_ACCESSIONS_FILE = "failed_accessions.tsv"


def download_runs(
    spark: SparkSession,
    accessions: str,
    archive: Archive,
    output: str,
    report: str,
    download_only: bool = False,
    max_bytes: int = DEFAULT_CHUNK_BYTES,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Download each accession's FASTQ files, split them as `split_fastq` does, and return one row per chunk.

    With `download_only`, copy the files unchanged, write a manifest.txt for `split_fastq` to `report`,
    and return one row per accession. In both cases, a run that cannot be downloaded does not block
    the others and is listed with its status in failed_accessions.tsv.
    """
    runs_df = checkpoint(
        find_runs(plan_downloads(read_lines(spark, accessions)), archive)
    )
    settings = {
        "accessions": accessions,
        "archive": archive,
        "download_only": download_only,
        "max_bytes": max_bytes,
    }
    start_runs = validate_outputs([output, report], mode, job="download", **settings)
    failure_report = {
        FAILED_ACCESSIONS_FILE: runs_df.filter("status != 'ok'").select(
            "accession", "status"
        )
    }
    available_df = runs_df.filter("status = 'ok'").select("accession", "file1", "file2")

    if download_only:
        output_run, report_run = start_runs()
        archive.copy(list_run_files(runs_df), output_run)
        write_tsv_files(
            report_run,
            {SAMPLE_MANIFEST_FILE: available_df.drop("accession"), **failure_report},
        )
        report_run.mark_complete()
        output_run.mark_complete()
        return runs_df.drop("folder")

    lines_df = archive.lines(list_run_files(runs_df))
    samples_df = checkpoint(
        validate_samples(
            available_df, lines_df.select("file_name").distinct(), "accession"
        )
    )
    split = FastqSplit.of(lines_df, samples_df, max_bytes)
    split.check_replaces_all(output)
    split.write(*start_runs(), failure_report)
    sample_metadata_df = samples_df.filter("status = 'ok'").selectExpr(
        "sample_name", "accession", "file2 IS NOT NULL AS paired"
    )
    return join_lookup(
        build_chunk_manifest(split.plan), sample_metadata_df, ["sample_name"]
    ).select(
        "chunk_file",
        "accession",
        "sample_name",
        "paired",
        "fragments",
        "size_bytes",
        "report_line",
    )
