"""Check each built-in analysis against its reference implementation or its invariants."""

import pytest

from celltally.cli import get_named_analyses
from celltally.core.joins import BROADCAST_BYTES_CONF
from tests.helpers import assert_matches_reference, session_settings
from tests.odd_study import write_study
from tests.plain import guarantees
from tests.plain.study import ExpectedResults

ANALYSES = get_named_analyses()
expression_matrix = ANALYSES.pop("expression_matrix")

CLUSTER_LIKE_CONF = {
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@pytest.mark.parametrize("name", ANALYSES)
def test_matches_reference_on_edge_cases(spark, odd, name):
    assert_matches_reference(name, ANALYSES[name](spark, odd.folder), odd)


@pytest.mark.parametrize(
    "name", [name for name in ANALYSES if hasattr(guarantees, name)]
)
def test_invariants_hold_on_sample_study(spark, sample, name):
    assert_matches_reference(name, ANALYSES[name](spark, sample.folder), sample)


@pytest.mark.parametrize(
    "name",
    [
        "split_fastq_job",
        "clean_complexity_job",
        "quantify_genome_job",
        "align_transcriptome",
        "call_variants_job",
        "assign_by_set_mode",
        "write_matrix_reports",
        "cycle_quality_profile",
        "marker_genes",
        "approx_nearest_cells",
    ],
)
def test_matches_reference_with_shuffle_joins_and_small_arrow_batches(spark, odd, name):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert_matches_reference(name, ANALYSES[name](spark, odd.folder), odd)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "fastq_to_matrix_job",
            "align_genome",
            "write_matrix_reports",
            "marker_genes",
            "cluster_cells",
        ),
        *(
            "call_variants_job",
            "mark_duplicates_job",
            "discover_adapters",
            "count_splice_states",
        ),
    ],
)
def test_matches_reference_on_empty_study(spark, tmp_path, name):
    study = ExpectedResults(write_study(tmp_path))
    assert_matches_reference(name, ANALYSES[name](spark, study.folder), study)


def test_expression_matrix_has_sorted_genes_and_samples(spark, odd):
    counts = {
        (row.feature, row.sample_name): row.tally
        for row in odd.count_alignments_job()
        if row.kind == "gene"
    }
    genes, samples = (sorted(set(names)) for names in zip(*counts))
    matrix_df = expression_matrix(spark, odd.folder)
    assert matrix_df.columns == ["gene", *samples]
    assert matrix_df.collect() == [
        (gene, *(counts[gene, sample] for sample in samples)) for gene in genes
    ]
