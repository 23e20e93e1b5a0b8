"""Aggregate tool reports per sample and flag chunks with missing or inconsistent reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.scratch import checkpoint
from celltally.operators.measures import ASSIGNED_READS, INPUT_READS, MEASURE_KEY
from celltally.sources.reports import (
    ALIGNER_LOG,
    ALIGNER_SUMMARY,
    COUNT_SUMMARY,
    COUNT_TABLE,
    SET_COUNTS,
    ReportFormat,
)


def aggregate_reports(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sum the output of `parse_report_entries` and collect unparseable entries in a single pass.

    Returns a measures table, where `reports` is the number of contributing reports, and a
    (file_name, feature, value) table of entries whose value is missing or non-numeric.
    """
    flagged_entries = with_columns(
        entries.filter("feature IS NOT NULL"),
        unreadable="if(tally IS NULL, struct(file_name, value), NULL)",
    )
    by_report = aggregate_by(
        flagged_entries, ["file_name", *MEASURE_KEY, "unreadable"], tally="sum(tally)"
    )
    totals = checkpoint(
        aggregate_by(
            by_report,
            [*MEASURE_KEY, "unreadable"],
            tally="sum(tally)",
            reports="count(*)",
        )
    )
    return (
        totals.filter("unreadable IS NULL").drop("unreadable"),
        totals.filter("unreadable IS NOT NULL").select(
            "unreadable.file_name", "feature", "unreadable.value"
        ),
    )


def audit_chunk_reports(entries: DataFrame) -> DataFrame:
    """Reconcile the aligner's input_reads with the counter's counted_reads for each chunk and add a `status`.

    Chunks with status no_aligner, no_counter or mismatch should be rerun.
    """

    def sum_sql(report_format: ReportFormat, condition: str = "true") -> str:
        return (
            f"sum(if(ending = '{report_format.ending}' AND {condition}, tally, NULL))"
        )

    log_reads = sum_sql(ALIGNER_LOG, f"lower(feature) = '{INPUT_READS.lower()}'")
    summary_reads = sum_sql(ALIGNER_SUMMARY, "feature = 'QC_HISAT_reads;_of_these:'")
    double_counted_reads = sum_sql(COUNT_SUMMARY, f"feature = '{ASSIGNED_READS}'")
    overlap_counter_reads = f"{sum_sql(COUNT_TABLE)} + {sum_sql(COUNT_SUMMARY)} - coalesce({double_counted_reads}, 0)"
    chunk_totals = aggregate_by(
        with_columns(
            entries, chunk_name="left(file_name, length(file_name) - length(ending))"
        ),
        ["chunk_name"],
        input_reads=f"coalesce({log_reads}, {summary_reads})",
        counted_reads=f"coalesce({overlap_counter_reads}, {sum_sql(SET_COUNTS)})",
    )
    status = """CASE WHEN input_reads IS NULL THEN 'no_aligner' WHEN counted_reads IS NULL THEN 'no_counter'
        WHEN input_reads != counted_reads THEN 'mismatch' ELSE 'ok' END"""
    return with_columns(chunk_totals, status=status)
