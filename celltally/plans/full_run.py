"""Run the end-to-end pipeline (split, clean, quantify) from a sample manifest to the expression matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import with_columns, union_all
from celltally.core.listing import has_visible_entries
from celltally.core.receipts import Run, get_completed_files, is_complete
from celltally.operators.chunking import DEFAULT_CHUNK_BYTES
from celltally.operators.measures import MEASURE_KEY, MEASURES_SCHEMA
from celltally.operators.quantification import Analysis
from celltally.operators.recipes import Recipe
from celltally.plans.clean import clean_chunks
from celltally.plans.organism import Organism, StoredIndex
from celltally.plans.quantify import publish_measures, quantify_chunks
from celltally.plans.split import CHUNK_MANIFEST_FILE, FastqSplit, split_fastq
from celltally.plans.waves import estimate_samples_per_wave
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.matrix import EXPRESSION_FILE, QC_FILE
from celltally.sources.lines import read_lines
from celltally.sources.matrix import read_matrices

STAGE_FOLDERS = ("chunks", "split_report", "cleaned", "clean_report", "results")


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the measures from a completed run's expression and QC CSV files."""
    report_dfs = (
        with_columns(
            read_matrices(read_lines(spark, storage.join(folder, file_name))),
            kind=f"'{kind}'",
        )
        for kind, file_name in (("gene", EXPRESSION_FILE), ("qc", QC_FILE))
    )
    return union_all(report_dfs).select(*MEASURE_KEY, "tally")


def _is_stage_complete(spark: SparkSession, folder: str) -> bool:
    return is_complete(spark, Run.current(folder))


def _has_output_files(spark: SparkSession, folder: str) -> bool:
    run = Run.current(folder)
    return run is not None and not get_completed_files(spark, run).isEmpty()


def fastq_to_matrix(
    spark: SparkSession,
    manifest: str,
    source: str,
    output: str,
    recipe: Recipe,
    organism: Organism | StoredIndex,
    analysis: Analysis = Analysis(),
    max_bytes: int = DEFAULT_CHUNK_BYTES,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Run `split_fastq`, `clean_chunks` and `quantify_chunks`, writing to `STAGE_FOLDERS` under `output`.

    A resumed run skips completed stages and continues the first incomplete one from where it stopped.
    Returns the measures.
    """
    stage_dirs = [storage.join(output, name) for name in STAGE_FOLDERS]
    chunks_dir, split_report_dir, cleaned_dir, clean_report_dir, results_dir = (
        stage_dirs
    )
    organism.check(spark)
    if Mode(mode) is Mode.OVERWRITE:
        if has_visible_entries(spark, chunks_dir):
            FastqSplit.of_manifest(
                spark, manifest, source, max_bytes
            ).check_replaces_all(chunks_dir)
        # Reset the stages in reverse order so that an interruption never leaves a stale result looking current.
        open_outputs(stage_dirs[::-1], mode)
    settings = {
        "manifest": manifest,
        "source": source,
        "recipe": recipe,
        "organism": organism,
        "analysis": analysis,
    }
    (run,) = open_outputs(
        [output], mode, job="full run", max_bytes=max_bytes, **settings
    )

    if _is_stage_complete(spark, results_dir):
        return read_results(spark, results_dir)
    if not _is_stage_complete(spark, chunks_dir):
        split_fastq(
            spark,
            manifest,
            source,
            chunks_dir,
            split_report_dir,
            max_bytes,
            Mode.RESUME,
        )
    if _has_output_files(spark, chunks_dir) and not _is_stage_complete(
        spark, cleaned_dir
    ):
        clean_chunks(
            spark,
            chunks_dir,
            cleaned_dir,
            clean_report_dir,
            recipe,
            storage.join(split_report_dir, CHUNK_MANIFEST_FILE),
            Mode.RESUME,
        )
    if not _has_output_files(spark, cleaned_dir):
        # No sample had a valid chunk. Publish empty results, since the quantify stage rejects an empty folder.
        (empty_run,) = open_outputs([results_dir], Mode.RESUME, job="quantify")
        return publish_measures(spark.createDataFrame([], MEASURES_SCHEMA), empty_run)
    samples_per_wave = estimate_samples_per_wave(spark, cleaned_dir)
    measures_df = quantify_chunks(
        spark,
        cleaned_dir,
        results_dir,
        organism,
        analysis,
        Mode.RESUME,
        None,
        samples_per_wave,
    )
    run.mark_complete()
    return measures_df
