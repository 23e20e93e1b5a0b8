"""End-to-end tests that run the jobs on files through the CLI."""

import json

import pytest

from celltally.cli import build_parser, main, build_recipe
from celltally.operators.cells.labels import classify_cell_types
from celltally.operators.quantification import Analysis
from celltally.plans import full_run
from celltally.plans.predict import publish_prediction
from celltally.queries.study import Study
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.table import StoredTable
from celltally.sources.chunks import read_chunks
from celltally.sources.lines import read_lines
from celltally.streaming.batches import LandingFolder
from celltally.streaming.reads import YIELD_TABLE, track_hourly_yield
from tests.helpers import (
    write_table_as_files,
    assert_same_rows,
    chunk_files,
    join_lines_by_file,
    read_folder,
    read_rejected_files,
    render_csv_reports,
    collect_rows,
    get_expected_rejected_files,
    write_file,
)
from tests.plain import counting, ingest, measures
from tests.plain.text import Row, group_by, strip


def run(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def render_chunk_files(fragments):
    fields = (
        [
            part
            for mate in fragment.mates
            for part in (mate.header, mate.seq, mate.plus, mate.qual)
        ]
        for fragment in fragments
    )
    return join_lines_by_file(
        [
            fragment.but(line_text="\t".join(parts))
            for fragment, parts in zip(fragments, fields)
        ],
        "file_name",
    )


def get_file_stats(folder):
    return {
        path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in folder.iterdir()
        if path.is_file()
    }


@pytest.fixture(scope="module")
def files(spark, odd, tmp_path_factory):
    """Write the edge-case study as text files and return their paths."""
    tables = ("accession", "manifest", "fastq", "sam", "fasta", "gtf", "refflat")
    paths = Row(
        **{
            name: write_table_as_files(
                odd, f"{name}_lines", tmp_path_factory.mktemp(name)
            )
            for name in tables
        }
    )
    organism = {
        "genome": f"{paths.fasta}/genome.fa",
        "annotation": paths.gtf,
        "transcripts": paths.refflat,
    }
    return paths.but(
        organism=organism, chunks=chunk_files(odd, tmp_path_factory.mktemp("chunks"))
    )


@pytest.fixture(scope="module")
def index(odd, spark, tmp_path_factory):
    """Build a stored index, then truncate its source files."""
    source_dir = tmp_path_factory.mktemp("sources")
    index_dir = tmp_path_factory.mktemp("index")
    fasta, gtf, refflat = (
        write_table_as_files(odd, f"{name}_lines", source_dir)
        for name in ("fasta", "gtf", "refflat")
    )
    run(
        "index",
        genome=f"{fasta}/genome.fa",
        annotation=gtf,
        transcripts=refflat,
        output=index_dir,
    )
    for path in source_dir.iterdir():
        path.write_text("")
    return index_dir


@pytest.fixture
def places(tmp_path):
    return {"output": tmp_path / "output", "report": tmp_path / "report"}


def test_split_writes_chunks_and_reports(odd, files, places):
    run("split", manifest=files.manifest, input=files.fastq, chunk_bytes=1500, **places)
    expected = join_lines_by_file(
        ingest.split(odd.read_manifest(), odd.records, 1500), "chunk_file"
    )
    assert read_folder(places["output"]) == expected

    report = {
        name: text.splitlines() for name, text in read_folder(places["report"]).items()
    }
    assert report["chunks.txt"] == sorted(expected)
    rejected = sorted(
        [str(row.line_no), row.status]
        for row in odd.read_manifest()
        if row.status != "ok"
    )
    assert [line.split("\t")[:2] for line in report["rejected_samples.tsv"]] == rejected
    unmatched = [
        row for row in odd.audit_mate_pairing() if row.only_mate1 or row.only_mate2
    ]
    assert report["unmatched_mates.tsv"] == sorted(
        f"{row.sample_name}\t{row.only_mate1}\t{row.only_mate2}" for row in unmatched
    )
    with pytest.raises(SystemExit, match="already holds output"):
        run("split", manifest=files.manifest, input=files.fastq, **places)


def test_overwrite_does_not_duplicate_reads(spark, places, tmp_path):
    def count_fragments(stream_name):
        folder = places["output"]
        source = LandingFolder(str(places["output"]), text=True)
        track_hourly_yield(
            spark, source, str(tmp_path / stream_name), 1
        ).awaitTermination()
        streamed_count = sum(
            row.fragments
            for row in StoredTable(spark, str(tmp_path / stream_name / YIELD_TABLE))
            .read()
            .collect()
        )
        line_count = "".join(read_folder(folder).values()).count("\n")
        return (
            line_count,
            read_chunks(read_lines(spark, str(folder))).count(),
            streamed_count,
        )

    write_file(tmp_path / "in" / "s.fq", f"@r\n{'A' * 50}\n+\n{'I' * 50}\n" * 100)
    options = {
        "manifest": write_file(tmp_path / "manifest", "s.fq"),
        "input": tmp_path / "in",
        **places,
    }
    run("split", chunk_bytes=2000, **options)
    stats_before = get_file_stats(places["output"]), get_file_stats(
        places["output"] / "_runs"
    )
    with pytest.raises(SystemExit, match="would not replace"):
        run("split", "--overwrite", **options)
    assert (
        get_file_stats(places["output"]),
        get_file_stats(places["output"] / "_runs"),
    ) == stats_before

    run("split", "--overwrite", chunk_bytes=1000, **options)
    assert count_fragments("complete") == (100, 100, 100)

    (interrupted_run,) = open_outputs(
        [str(places["output"])], Mode.OVERWRITE, job="split"
    )
    interrupted_run.publish(
        "s_part0.fq.gz", [path.read_bytes() for path in places["output"].glob("*.gz")]
    )
    assert count_fragments("stopped")[1:] == (100, 100)


def test_download_then_split_matches_combined_job(odd, files, places, tmp_path):
    fastq_contents = read_folder(files.fastq)
    for row in odd.table("archive_files"):
        write_file(
            tmp_path / "mirror" / row.folder / row.file_name,
            fastq_contents.get(row.file_name, ""),
        )
    download_options = {"accessions": files.accession, "archive": tmp_path / "mirror"}

    run("download", "--download-only", **download_options, **places)
    names = {
        name
        for row in odd.download_only_job()
        for name in (row.file1, row.file2)
        if name
    }
    assert read_folder(places["output"]) == {
        name: fastq_contents.get(name, "") for name in names
    }
    failed = sorted(
        f"{row.accession}\t{row.status}"
        for row in odd.download_only_job()
        if row.status != "ok"
    )
    assert read_folder(places["report"])["failed_accessions.tsv"].splitlines() == failed

    run(
        "split",
        manifest=places["report"] / "manifest.txt",
        input=places["output"],
        output=tmp_path / "a",
        report=tmp_path / "b",
    )
    run("download", **download_options, output=tmp_path / "c", report=tmp_path / "d")
    assert read_folder(tmp_path / "a") == read_folder(tmp_path / "c")
    assert set(read_folder(tmp_path / "c")) == {
        row.chunk_file for row in odd.download_and_split_job()
    }


@pytest.mark.parametrize(
    ("recipe", "adapters"),
    [("adapters", "adapters.fa"), ("complexity", "candidates.fa")],
)
def test_clean_resume_rewrites_only_incomplete_chunks(
    spark, odd, files, places, recipe, adapters
):
    options = {
        "input": files.chunks,
        "recipe": recipe,
        "adapters": f"{files.fasta}/{adapters}",
    }
    output = places["output"]
    names = [
        row.file_name
        for row in odd.validate_chunks()
        if row.status in ("single", "paired")
    ]
    expected = dict.fromkeys(names, "") | render_chunk_files(odd.survivors[recipe])
    run("clean", **options, **places)
    assert read_folder(output) == expected

    for name, size in (("p_1_part0.fastq.gz", 100), ("q_part0.fq.gz", 0)):
        (output / name).write_bytes((output / name).read_bytes()[:size])
    stats_before = get_file_stats(output)
    run("clean", "--resume", **options, **places)
    stats_after = get_file_stats(output)
    assert read_folder(output) == expected
    assert {
        name for name in stats_before if stats_before[name] != stats_after[name]
    } == {"p_1_part0.fastq.gz", "q_part0.fq.gz"}
    run("clean", "--resume", **options, **places)
    assert get_file_stats(output) == stats_after
    assert read_folder(places["report"])["chunks.txt"].splitlines() == sorted(names)
    assert read_rejected_files(spark, places["report"]) == get_expected_rejected_files(
        odd
    )

    lines = [
        row
        for row in odd.table("chunk_lines")
        if strip(row.line_text) and not row.file_name.startswith("_")
    ]
    rejected_df = (
        StoredTable(spark, str(places["report"] / "rejected"))
        .read()
        .select("file_name", "line_no")
    )
    assert sorted(rejected_df.dropna().collect()) == sorted(
        group_by(lines, "file_name", "line_no").keys()
        - group_by(odd.reads, "file_name", "line_no")
    )


def test_chunk_manifest_selects_chunks_and_fails_on_missing_chunk(odd, files, tmp_path):
    run(
        "export",
        input=files.chunks,
        manifest=write_file(tmp_path / "list", "q_part0.fq.gz\t\n\n"),
        output=tmp_path / "fastq",
    )
    expected = join_lines_by_file(odd.export_fastq(), "fastq_file")
    assert read_folder(tmp_path / "fastq") == {
        name: expected[name] for name in ("q_part0_1.fq", "q_part0_2.fq")
    }
    with pytest.raises(SystemExit, match="q_part9"):
        run(
            "check",
            input=files.chunks,
            manifest=write_file(tmp_path / "list", "q_part9.fq.gz"),
            output=tmp_path / "checked",
        )


def test_counts_alignments_in_sam_files(spark, odd, files, tmp_path):
    run("count", input=files.sam, annotation=files.gtf, output=tmp_path)
    assert read_folder(tmp_path) == render_csv_reports(odd.count_alignments_job())
    records = [
        row
        for row in odd.table("sam_lines")
        if strip(row.line_text)[:1] not in ("", "@")
    ]
    assert StoredTable(spark, str(tmp_path / "rejected")).read().count() == len(
        records
    ) - len(list(odd.read_sam()))


def test_marking_duplicates_changes_only_flags_and_is_idempotent(spark, tmp_path):
    def format_sam_record(read_name, flag, pos, cigar, qual):
        return f"{read_name}\t{flag}\tc\t{pos}\t60\t{cigar}\t*\t0\t0\tACG\t{qual}\tXX:Z:$1\n"

    # Fields: file name, input flag, expected flag, read name, position, CIGAR, quality.
    # The first four records share an unclipped start, and the next two share an unclipped end.
    records = [
        ("s_part0.sam", 0, 1024, "a", 100, "20M", "555"),
        ("s_part0.sam", 1024, 0, "b", 105, "2H3S15M", "III"),
        ("s_part1.sam.gz", 0, 1024, "c", 100, "9M", "III"),
        ("s_part1.sam.gz", 0, 1024, "d", 100, "20M", "*"),
        ("s_part0.sam", 16, 1040, "e", 100, "20M", "~~"),
        ("s_part0.sam", 16, 16, "f", 50, "5M50N5M10S", "é"),
        ("s_part1.sam.gz", 256, 1280, "a", 900, "20M", "*"),
        ("t.sam", 1024, 0, "a", 100, "20M", "555"),
    ]
    inputs, expected = (
        {name: "@HD\tVN:1.6\n" for name, *_ in records} for _ in range(2)
    )
    for name, input_flag, expected_flag, read_name, *fields in records:
        inputs[name] += format_sam_record(read_name, input_flag, *fields)
        expected[name] += format_sam_record(read_name, expected_flag, *fields)
    for name, text in inputs.items():
        write_file(tmp_path / "in" / name, text + "cut\t0\n")
    run("duplicates", input=tmp_path / "in", output=tmp_path / "once")
    run("duplicates", input=tmp_path / "once", output=tmp_path / "twice")
    assert read_folder(tmp_path / "once") == read_folder(tmp_path / "twice") == expected
    assert sorted(
        StoredTable(spark, f"{tmp_path}/once/duplication").read().collect()
    ) == [("s", 6, 2), ("t", 1, 1)]
    assert StoredTable(spark, f"{tmp_path}/once/rejected").read().count() == 3


def test_merges_folder_of_reports(spark, odd, tmp_path):
    for row in sorted(
        odd.table("tool_reports"), key=lambda row: (row.written_at, row.report_id)
    ):
        write_file(tmp_path / "reports" / row.file_name, row.report_text or "")
    write_file(tmp_path / "reports" / "cut_part0.htseq.txt", "gene\tNA")
    run("merge-reports", input=tmp_path / "reports", output=tmp_path / "output")
    assert read_folder(tmp_path / "output") == render_csv_reports(
        odd.merge_reports_job()
    )
    assert ("cut_part0.htseq.txt", "gene", "NA") in StoredTable(
        spark, str(tmp_path / "output" / "unreadable")
    ).read().collect()


def test_quantify_with_custom_aligner_counter_and_stored_index(
    odd, files, index, tmp_path
):
    run(
        "quantify",
        input=files.chunks,
        output=tmp_path,
        aligner="HISAT2",
        counter="featureCounts",
        index=index,
    )
    fragments = list(
        counting.build_fragments(counting.hits_to_records(odd.transcript_hits))
    )
    expected = render_csv_reports(odd.gene_rows(fragments, counting.by_overlap))
    assert (
        read_folder(tmp_path)["samples_expression.csv"]
        == expected["samples_expression.csv"]
    )


def test_quantify_with_custom_settings_leaves_stored_index_unchanged(
    spark, odd, files, index, tmp_path
):
    rrna_exons = [row for row in odd.exons if row.gene_type == "rRNA"]
    rrna_intervals = "".join(
        f"{row.contig}\t{row.start_pos}\t{row.end_pos}\t+\n" for row in rrna_exons
    )
    settings = {
        "adapters": f"{files.fasta}/adapters.fa",
        "end_quality": 10,
        "window_quality": 20,
        "min_length": 40,
        "min_overlap": 10,
        "ribosomal_intervals": write_file(
            tmp_path / "ribosomal", f"@HD\n{rrna_intervals}chr1\tx\n"
        ),
        "ignored_contigs": "chrM",
        "strand_specificity": "FIRST_READ_TRANSCRIPTION_STRAND",
    }
    index_mtimes = {path: path.stat().st_mtime_ns for path in index.rglob("*")}
    run(
        "quantify",
        "--rna-metrics",
        input=files.chunks,
        index=index,
        output=tmp_path / "out",
        **settings,
    )
    assert read_folder(tmp_path / "out") == render_csv_reports(
        odd.analyse_from_index_job()
    )
    assert read_rejected_files(spark, tmp_path / "out") == get_expected_rejected_files(
        odd
    )
    assert {path: path.stat().st_mtime_ns for path in index.rglob("*")} == index_mtimes


@pytest.mark.parametrize(
    "setting",
    [
        {"min_overlap": 45},
        {"ribosomal": [Row(contig="chr1", start_pos=1, end_pos=500)]},
        {"ignored": "chrM"},
    ],
)
def test_edge_case_study_is_sensitive_to_each_analysis_setting(odd, setting):
    assert render_csv_reports(
        odd.genome_measures(odd.genome_hits, **setting)
    ) != render_csv_reports(odd.quantify_genome_job())


@pytest.mark.parametrize(
    ("recipe", "adapters", "changes"),
    [
        (
            "adapters",
            "adapters.fa",
            "--end-quality=35 --window=1 --window-quality=35 --min-length=70",
        ),
        (
            "complexity",
            "candidates.fa",
            "--crop=3 --end-quality=2 --min-cropped-length=60 --min-complexity=90 --tail-quality=45 --min-length=60",
        ),
    ],
)
def test_each_recipe_threshold_changes_result(
    spark, odd, files, recipe, adapters, changes
):
    reads_df = Study(spark, odd.folder).reads()
    command = f"clean --input=in --output=out --report=report --recipe={recipe} --adapters={files.fasta}/{adapters}"

    def clean_reads(*options):
        configured_recipe = build_recipe(
            spark, build_parser().parse_args([*command.split(), *options])
        )
        return set(configured_recipe.clean(reads_df).collect())

    baseline = clean_reads()
    assert [
        option for option in changes.split() if clean_reads(option) == baseline
    ] == []


def test_rejects_missing_or_incomplete_index(files, tmp_path):
    open_outputs([str(tmp_path / "unfinished")], Mode.ERROR, job="index")
    for name in ("missing", "unfinished"):
        with pytest.raises(SystemExit, match="no finished index"):
            run(
                "quantify",
                input=files.chunks,
                index=tmp_path / name,
                output=tmp_path / "out",
            )
    assert not (tmp_path / "out").exists()


def test_align_writes_sorted_sam_files_whose_counts_match_quantify(
    odd, files, index, tmp_path
):
    run("align", input=files.chunks, index=index, output=tmp_path / "sam")
    contigs = [
        f"@SQ\tSN:{name}\tLN:{len(bases)}" for name, bases in sorted(odd.genome.items())
    ]
    header = ["@HD\tVN:1.6\tSO:coordinate", *contigs]
    expected = {}
    for row in odd.align_to_sam_job():
        _, _, *fields, seq, qual, nh, hit_index = vars(row).values()
        line = "\t".join(
            map(str, [*fields, 0, seq, qual, f"NH:i:{nh}", f"HI:i:{hit_index}"])
        )
        expected.setdefault(f"{row.sample_name}_part0.sam", list(header)).append(line)
    assert {
        name: text.splitlines() for name, text in read_folder(tmp_path / "sam").items()
    } == expected

    run(
        "count",
        input=tmp_path / "sam",
        annotation=files.gtf,
        output=tmp_path / "counts",
    )
    matrix_file = "samples_expression.csv"
    assert (
        read_folder(tmp_path / "counts")[matrix_file]
        == render_csv_reports(odd.quantify_genome_job())[matrix_file]
    )


@pytest.mark.parametrize(
    "choice",
    [{"aligner": "other"}, {"counter": "stringtie"}, {"strand_specificity": "BOTH"}],
)
def test_analysis_config_rejects_unknown_methods(choice):
    with pytest.raises(ValueError):
        Analysis(**choice)


def test_full_run_resumes_from_first_incomplete_stage(
    odd, files, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    options = {
        "manifest": files.manifest,
        "input": files.fastq,
        "adapters": f"{files.fasta}/adapters.fa",
        **files.organism,
    }
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(full_run, "quantify_chunks", raise_interrupt)
        run("run", "--rna-metrics", output=tmp_path, **options)
    monkeypatch.setattr(full_run, "split_fastq", raise_interrupt)
    monkeypatch.setattr(full_run, "clean_chunks", raise_interrupt)
    run("run", "--rna-metrics", "--resume", output=tmp_path, **options)
    assert read_folder(tmp_path / "results") == render_csv_reports(
        odd.fastq_to_matrix_job()
    )

    with pytest.raises(SystemExit, match="already holds output"):
        run("run", "--rna-metrics", output=tmp_path, **options)
    for flag in ("--overwrite", "--resume"):
        with pytest.raises(KeyboardInterrupt):
            run("run", "--rna-metrics", flag, output=tmp_path, **options)


def test_named_analysis_is_written_to_stored_table(spark, odd, tmp_path):
    run("analyse", "mapping_metrics", study=odd.folder, output=tmp_path)
    assert_same_rows(
        collect_rows(StoredTable(spark, str(tmp_path / "mapping_metrics")).read()),
        odd.mapping_metrics(),
    )


def test_held_out_accuracy_is_reported(spark, odd, tmp_path):
    study = Study(spark, odd.folder)
    labels = measures.get_consistent_labels(odd.table("cell_labels"), "cell_type")
    rows = publish_prediction(
        classify_cell_types(study.gene_counts(), study.labels()), str(tmp_path)
    ).collect()
    is_correct = [
        row.predicted_type == labels[row.sample_name][0]
        for row in rows
        if row.subset == "test"
    ]
    assert json.loads(read_folder(tmp_path)["evaluation.json"]) == {
        "accuracy": sum(is_correct) / len(is_correct),
        "test_cells": len(is_correct),
    }
