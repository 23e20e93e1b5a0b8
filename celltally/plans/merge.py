"""Merge existing results: tool reports, per-chunk counts and expression matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import (
    run_concurrently,
    with_columns,
    aggregate_by,
    union_all,
)
from celltally.core.receipts import Run
from celltally.operators.measures import CHUNK_KEY, latest_attempts
from celltally.operators.report_audit import aggregate_reports
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.matrix import write_reports
from celltally.sinks.table import StoredTable, write_table
from celltally.sources.lines import read_lines
from celltally.sources.matrix import read_matrices
from celltally.sources.reports import (
    get_latest_reports,
    read_reports,
    parse_report_entries,
)


def publish_reports(reports: DataFrame, run: Run) -> DataFrame:
    """Aggregate (file_name, report_text) rows, write the results, mark the run complete and return the measures."""
    measures_df, unparseable_df = aggregate_reports(parse_report_entries(reports))
    run_concurrently(
        reports.sparkSession,
        lambda: write_reports(measures_df, run),
        lambda: write_table(unparseable_df, run, "unreadable"),
    )
    run.mark_complete()
    return measures_df


def merge_reports(
    spark: SparkSession, source: str, output: str, mode: Mode | str = Mode.ERROR
) -> DataFrame:
    """Aggregate each chunk's latest tool reports by sample, and return the measures.

    Writes the expression and QC CSV files to `output`, plus the `unreadable` table of non-numeric values.
    """
    uploads_df = read_reports(spark, source)
    (run,) = open_outputs([output], mode, job="merge reports", source=source)
    return publish_reports(get_latest_reports(uploads_df), run)


def merge_matrices(
    spark: SparkSession,
    matrices: Sequence[str],
    output: str,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Sum the expression matrices of separate runs, matching samples and genes by name.

    Writes the `counts` table of (sample_name, gene, tally, runs) to `output` and returns it.
    """
    matrix_dfs = run_concurrently(
        spark,
        *(
            lambda location=location: read_lines(spark, location)
            for location in matrices
        ),
    )
    (run,) = open_outputs([output], mode, job="merge matrices", matrices=list(matrices))
    lines_df = union_all(
        with_columns(df, file_name=f"concat('{index}:', file_name)")
        for index, df in enumerate(matrix_dfs, start=1)
    )
    counts_df = read_matrices(lines_df).withColumnRenamed("feature", "gene")
    merged_df = write_table(
        aggregate_by(
            counts_df, ["sample_name", "gene"], tally="sum(tally)", runs="int(count(*))"
        ),
        run,
        "counts",
    )
    run.mark_complete()
    return merged_df


def upsert_chunk_counts(table: StoredTable, chunk_counts: DataFrame) -> None:
    """Upsert a batch of per-chunk results into `table`, inserting new chunks and fully replacing rerun ones.

    Only each chunk's highest `attempt_id` is kept, so the merge is idempotent and batches may arrive out of order.
    """
    table.merge(
        chunk_counts.select(*CHUNK_KEY, "feature", "attempt_id", "tally"),
        CHUNK_KEY,
        latest_attempts,
    )
