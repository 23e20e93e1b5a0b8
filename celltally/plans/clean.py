"""Validate, clean and export chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import run_concurrently, with_columns
from celltally.core.receipts import Run, filter_pending
from celltally.core.scratch import checkpoint
from celltally.functions.text import extract_sample_name
from celltally.operators.recipes import Recipe
from celltally.plans.split import CHUNK_MANIFEST_FILE
from celltally.sinks.files import (
    Mode,
    validate_outputs,
    open_outputs,
    check_no_stale_files,
    write_tsv_files,
)
from celltally.sinks.reads import (
    FASTQ_NAME_PATTERN,
    fastq_name_sql,
    write_chunks,
    write_fastq,
)
from celltally.sinks.table import REJECTED_TABLE, StoredTable, write_table
from celltally.sources.chunks import (
    CHUNK_NAME_PATTERN,
    ValidatedChunks,
    read_chunk_manifest,
    read_chunk_lines,
    read_chunks,
)
from celltally.sources.lines import list_files


def _get_pending_chunks(
    files_df: DataFrame, run: Run, whole_samples: bool
) -> DataFrame:
    """Return the chunks a resumed run must read: the pending ones or, with `whole_samples`, all chunks of their samples."""
    pending_df = filter_pending(files_df, run)
    if not whole_samples:
        return pending_df
    sample_name_expr = extract_sample_name("file_name")
    return with_columns(files_df, sample_name=sample_name_expr).join(
        pending_df.selectExpr(f"{sample_name_expr} AS sample_name"),
        "sample_name",
        "left_semi",
    )


def clean_chunks(
    spark: SparkSession,
    source: str,
    output: str,
    report: str,
    recipe: Recipe,
    manifest: str | None = None,
    mode: Mode | str = Mode.ERROR,
    keep_result: bool = False,
) -> DataFrame:
    """Clean the chunks at `source`, or those listed in `manifest`, and write them under their input file names.

    An accepted chunk whose reads are all filtered out is written as an empty file. `report` receives chunks.txt,
    which lists the accepted chunks, and the `rejected` table of invalid files and lines with their reasons.
    A resumed run leaves completed chunks untouched and reads only the input needed for pending ones.

    Returns the fragments cleaned by this call. Set `keep_result` if you will use them, to checkpoint
    the result and avoid recomputing it.
    """
    manifest_df = read_chunk_manifest(spark, source, manifest)
    files_df = list_files(spark, source) if manifest_df is None else manifest_df
    start_runs = validate_outputs(
        [output, report],
        mode,
        job="clean",
        source=source,
        manifest=manifest,
        recipe=recipe,
    )
    previous_runs = [
        Run.current(folder) for folder in (output, report) if Mode(mode) is Mode.RESUME
    ]
    rejected_table = StoredTable(spark, storage.join(report, REJECTED_TABLE))
    if (
        previous_runs
        and all(previous_runs)
        and rejected_table.has_applied(previous_runs[1].run_id)
    ):
        # The rejected table is already committed, so completed chunks do not need to be validated again.
        files_df = files_df.join(
            rejected_table.read().filter("line_no IS NULL"), "file_name", "left_anti"
        )
        pending_df = _get_pending_chunks(
            files_df, previous_runs[0], recipe.needs_whole_samples
        )
        validated_chunks = ValidatedChunks.of(
            read_chunk_lines(spark, source, pending_df)
        )
    else:
        validated_chunks = ValidatedChunks.of(
            read_chunk_lines(spark, source, manifest_df)
        ).stored()
        files_df = validated_chunks.accepted()
    check_no_stale_files(output, files_df, CHUNK_NAME_PATTERN)
    output_run, report_run = start_runs()

    def clean_and_write() -> DataFrame:
        reads_df = recipe.clean(validated_chunks.reads())
        if keep_result:
            reads_df = checkpoint(reads_df)
        write_chunks(reads_df, output_run, even_if_empty=files_df)
        return reads_df

    cleaned_df, *_ = run_concurrently(
        spark,
        clean_and_write,
        lambda: write_table(validated_chunks.rejected(), report_run, REJECTED_TABLE),
        lambda: write_tsv_files(report_run, {CHUNK_MANIFEST_FILE: files_df}),
    )
    report_run.mark_complete()
    output_run.mark_complete()
    return cleaned_df


def check_chunks(
    spark: SparkSession,
    source: str,
    report: str,
    manifest: str | None = None,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Validate chunks before a long run. Write the `rejected` and `files` tables to `report`, and return `files`."""
    lines_df = read_chunk_lines(
        spark, source, read_chunk_manifest(spark, source, manifest)
    )
    (run,) = open_outputs([report], mode, job="check", source=source, manifest=manifest)
    validated_chunks = ValidatedChunks.of(lines_df)
    summary_df = write_table(
        validated_chunks.summary(
            write_table(validated_chunks.rejected(), run, REJECTED_TABLE)
        ),
        run,
        "files",
    )
    run.mark_complete()
    return summary_df


def export_fastq(
    spark: SparkSession,
    source: str,
    output: str,
    manifest: str | None = None,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Write the chunks' valid fragments as standard FASTQ files for external tools, and return the fragments."""
    start_runs = validate_outputs(
        [output], mode, job="export", source=source, manifest=manifest
    )
    reads_df = read_chunks(
        read_chunk_lines(spark, source, read_chunk_manifest(spark, source, manifest))
    )
    file_names_df = reads_df.selectExpr(
        f"explode(array({fastq_name_sql(1)}, {fastq_name_sql(2)}))"
    ).distinct()
    check_no_stale_files(output, file_names_df, FASTQ_NAME_PATTERN)
    (run,) = start_runs()
    write_fastq(reads_df, run)
    run.mark_complete()
    return reads_df
