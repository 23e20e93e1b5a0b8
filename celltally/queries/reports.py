"""Queries that parse, audit and merge the per-chunk reports written by external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.operators import report_audit
from celltally.plans.merge import merge_reports
from celltally.queries.study import Study
from celltally.sources import reports


def _parse_report_metrics(
    study: Study, fmt: reports.ReportFormat, *key: str
) -> DataFrame:
    return reports.parse_reports(study.uploads(), [fmt]).select(
        "file_name", *key, "feature", "sample_name", "tally"
    )


def parse_aligner_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ten additive metrics from each STAR log."""
    return _parse_report_metrics(Study(spark, folder), reports.ALIGNER_LOG)


def parse_aligner_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the read and pair counts from each HISAT summary."""
    return _parse_report_metrics(Study(spark, folder), reports.ALIGNER_SUMMARY)


def parse_count_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the gene counts from each featureCounts table."""
    return _parse_report_metrics(Study(spark, folder), reports.COUNT_TABLE)


def parse_count_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fragment counts per assignment status from each featureCounts summary."""
    return _parse_report_metrics(Study(spark, folder), reports.COUNT_SUMMARY)


def parse_set_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the gene counts and special counters from each HTSeq output file."""
    return _parse_report_metrics(Study(spark, folder), reports.SET_COUNTS, "kind")


def parse_rna_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ten additive metrics from each Picard RNA metrics report."""
    return _parse_report_metrics(Study(spark, folder), reports.RNA_METRICS)


def audit_chunk_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Check each chunk for missing reports and inconsistent read counts."""
    return report_audit.audit_chunk_reports(
        reports.parse_report_entries(
            reports.get_latest_reports(Study(spark, folder).uploads())
        )
    )


def merge_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest reports, write the expression matrix and QC report, and return one row per sample and feature."""
    study = Study(spark, folder)
    return merge_reports(
        spark, study.location("tool_reports"), study.new_output("results")
    )
