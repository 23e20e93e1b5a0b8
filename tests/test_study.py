"""Test that wave-based quantification is unaffected by interruptions, wave size and ingestion order."""

from pathlib import Path

import pytest

from celltally.cli import main
from celltally.core.scratch import get_shared_folder
from celltally.operators.quantification import Analysis
from celltally.plans import waves
from celltally.plans.index import build_index
from celltally.plans.study import analyse_study
from celltally.queries.study import Study
from celltally.sinks.table import REJECTED_TABLE, StoredTable
from tests.helpers import (
    assert_same_rows,
    chunk_files,
    read_folder,
    read_rejected_files,
    render_csv_reports,
    collect_rows,
    get_expected_rejected_files,
    write_file,
)

EXACT_ANALYSIS = Analysis("genome", rna_metrics=True)


@pytest.fixture(scope="module")
def index(spark, odd, tmp_path_factory):
    return build_index(
        spark,
        Study(spark, odd.folder).organism(),
        str(tmp_path_factory.mktemp("index")),
    )


@pytest.fixture
def aligned(monkeypatch):
    """Record the sorted sample names of each wave that is aligned."""
    samples_by_wave = []
    original_quantify = waves.quantify

    def quantify_spy(mates, *args):
        samples_by_wave.append(
            sorted({row.sample_name for row in mates.rows.collect()})
        )
        return original_quantify(mates, *args)

    monkeypatch.setattr(waves, "quantify", quantify_spy)
    return samples_by_wave


def test_resume_does_not_realign_completed_samples(
    spark, odd, index, aligned, tmp_path, monkeypatch
):
    original_commit = StoredTable._commit
    output_dir = tmp_path / "out"

    def interrupt_final_commit_of_second_wave(table, version):
        if table.location.endswith("chunks") and version.number == 2:
            raise KeyboardInterrupt
        original_commit(table, version)

    path_args = (
        f"--input={chunk_files(odd, tmp_path / 'in')}",
        f"--index={index.folder}",
        f"--output={output_dir}",
    )
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.glob("table-*"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "_commit", interrupt_final_commit_of_second_wave)
        main(["quantify", "--rna-metrics", "--samples-per-wave=2", *path_args])
    assert aligned == [["0_part7.a"], ["p_1"]] and read_folder(output_dir) == {}

    main(["quantify", "--rna-metrics", "--resume", *path_args])
    assert aligned[2:] == [["p_1", "q", "short"]]
    assert read_folder(output_dir) == render_csv_reports(odd.quantify_genome_job())
    assert read_rejected_files(spark, output_dir) == get_expected_rejected_files(odd)
    assert set(scratch_dir.glob("table-*")) == tables_before


def test_incremental_ingestion_is_order_independent_and_idempotent(
    spark, odd, index, aligned, tmp_path
):
    def ingest(table_name, path_suffix=""):
        source = f"{odd.folder}/{table_name}.parquet{path_suffix}"
        return analyse_study(
            spark,
            source,
            index,
            str(tmp_path / "study"),
            str(tmp_path / "out"),
            analysis=EXACT_ANALYSIS,
        )

    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.glob("table-*"))
    ingest("donor_chunk_lines")
    ingest("chunk_lines")
    measures_df = ingest("donor_chunk_lines", "/")
    assert (
        len(aligned) == 2
        and set(aligned[0]) & set(aligned[1])
        and set(scratch_dir.glob("table-*")) == tables_before
    )

    combined_reads = [
        read.but(file_name=(read.source_table, read.file_name))
        for read in odd.all_reads
    ]
    expected = list(
        odd.genome_measures(odd.hits_on_genome(combined_reads, odd.introns))
    )
    assert_same_rows(collect_rows(measures_df), expected)
    assert read_folder(tmp_path / "out") == render_csv_reports(expected)
    rejected_rows = (
        waves.Ledger(spark, str(tmp_path / "study")).read(REJECTED_TABLE).collect()
    )
    assert len({row.origin for row in rejected_rows}) == 2 and len(
        rejected_rows
    ) == len(set(rejected_rows))


def test_study_rejects_incompatible_config_and_unrelated_existing_output(
    spark, odd, index, tmp_path
):
    def run_analysis(output_name, analysis=EXACT_ANALYSIS):
        return analyse_study(
            spark,
            source,
            index,
            str(tmp_path / "study"),
            str(tmp_path / output_name),
            analysis=analysis,
        )

    source = f"{odd.folder}/chunk_lines.parquet#absent"
    assert run_analysis("out").collect() == []
    with pytest.raises(ValueError, match="cannot resume"):
        run_analysis("out", Analysis("local"))
    with pytest.raises(ValueError, match="two-pass"):
        run_analysis("out", Analysis("two-pass"))
    write_file(tmp_path / "taken" / "samples_expression.csv", "mine")
    with pytest.raises(FileExistsError):
        run_analysis("taken")
