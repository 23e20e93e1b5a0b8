"""Tests that compare each analysis with its equivalent DuckDB SQL query."""

import pytest

from celltally.queries import (
    alignments,
    alignments_sql,
    cells,
    cells_sql,
    cleaning,
    cleaning_sql,
    genome,
    genome_sql,
    ingest,
    ingest_sql,
    matrix,
    matrix_sql,
    reports,
    reports_sql,
)
from tests.helpers import assert_same_rows, collect_rows, run_duckdb_query

SQL_BY_ANALYSIS = {
    ingest.read_manifest: ingest_sql.VALIDATED_MANIFEST,
    ingest.read_fastq: ingest_sql.FASTQ_RECORDS,
    ingest.audit_mate_pairing: ingest_sql.PAIRING_AUDIT,
    ingest.repair_mates_by_id: ingest_sql.PAIRS_BY_ID,
    ingest.split_fastq_job: ingest_sql.SPLIT_LINES,
    ingest.assign_chunks: ingest_sql.SMALL_CHUNK_MANIFEST,
    ingest.read_chunks: ingest_sql.CHUNK_FRAGMENTS,
    cleaning.trim_ends: cleaning_sql.TRIMMED_ENDS,
    cleaning.cycle_quality_profile: cleaning_sql.CYCLE_PROFILE,
    genome.read_fasta: genome_sql.SEQUENCE_TILES,
    genome.read_gtf: genome_sql.GENE_EXONS,
    genome.flatten_annotation: genome_sql.GENE_SEGMENTS,
    alignments.read_sam: alignments_sql.SAM_RECORDS,
    alignments.mapping_metrics: alignments_sql.MAPPING_METRICS,
    alignments.pair_alignments: alignments_sql.PAIR_CLASSES,
    alignments.assign_by_overlap: alignments_sql.OVERLAP_ASSIGNMENTS,
    alignments.assign_by_set_mode: alignments_sql.SET_ASSIGNMENTS,
    alignments.compare_counters: alignments_sql.COUNTER_COMPARISON,
    alignments.count_genes: alignments_sql.GENE_COUNTS,
    alignments.count_exons: alignments_sql.EXON_COUNTS,
    alignments.coverage_depth: alignments_sql.DEPTH_RUNS,
    alignments.mark_duplicates_job: alignments_sql.DUPLICATE_MARKS,
    alignments.count_splice_states: alignments_sql.SPLICE_STATES,
    reports.parse_aligner_logs: reports_sql.ALIGNER_LOG_METRICS,
    reports.parse_aligner_summaries: reports_sql.ALIGNER_SUMMARY_METRICS,
    reports.parse_count_tables: reports_sql.COUNT_TABLE_METRICS,
    reports.parse_count_summaries: reports_sql.COUNT_SUMMARY_METRICS,
    reports.parse_set_counts: reports_sql.SET_COUNT_METRICS,
    reports.parse_rna_metrics: reports_sql.RNA_REPORT_METRICS,
    reports.merge_reports_job: reports_sql.REPORT_TOTALS,
    matrix.merge_measures: matrix_sql.MERGED_MEASURES,
    matrix.write_matrix_reports: matrix_sql.REPORT_RECORDS,
    cells.cell_qc_summary: cells_sql.CELL_QC_SUMMARY,
}


@pytest.mark.parametrize("analysis", SQL_BY_ANALYSIS)
def test_analysis_matches_sql(spark, data_root, analysis):
    folder = str(data_root / "sf0.01")
    assert_same_rows(
        collect_rows(analysis(spark, folder)),
        run_duckdb_query(SQL_BY_ANALYSIS[analysis], folder),
    )


@pytest.mark.parametrize("analysis", SQL_BY_ANALYSIS)
def test_sql_matches_reference_on_edge_cases(odd, analysis):
    assert_same_rows(
        run_duckdb_query(SQL_BY_ANALYSIS[analysis], odd.folder),
        getattr(odd, analysis.__name__)(),
    )
