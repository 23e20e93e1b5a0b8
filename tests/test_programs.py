"""Tests for running user-supplied programs on chunks, with stub scripts in place of the real tools."""

import pytest

from celltally.cli import main
from celltally.operators.programs import ScriptRecipe
from celltally.plans.clean import clean_chunks
from tests.helpers import read_folder, write_file


def script(folder, name, body):
    return write_file(folder / "programs" / name, f"#!/bin/sh\nset -e\n{body}\n")


def format_read_pair(read1_id, read2_id, bases):
    return f'@{read1_id}/1\t{bases}\t+\tII\t@{read2_id}/2\t{bases}\t+\t"@\n'


@pytest.fixture
def chunks(spark, tmp_path):
    write_file(
        tmp_path / "chunks" / "p_part0.fq.gz",
        format_read_pair("a", "c", "AA")
        + format_read_pair("b", "b", "CC")
        + format_read_pair("a", "a", "GG"),
    )
    write_file(tmp_path / "chunks" / "p_part1.fq.gz", format_read_pair("c", "d", "TT"))
    write_file(
        tmp_path / "chunks" / "s_part0.fastq.gz",
        "@x\tcc\t+\tII\nbroken\n@x\tTT\t+\tII\n",
    )
    return str(tmp_path / "chunks")


def test_script_receives_support_files_and_output_is_paired_by_read_id(
    spark, chunks, tmp_path
):
    rules = write_file(tmp_path / "programs" / "rules.sed", "s/^CC$/CN/\n")
    program = script(
        tmp_path,
        "edit.sh",
        'for name; do sed -f rules.sed "$name" > edited; cat edited > "$name"; done',
    )
    clean_chunks(
        spark,
        chunks,
        str(tmp_path / "out"),
        str(tmp_path / "report"),
        ScriptRecipe(program, [rules]),
    )
    assert read_folder(tmp_path / "out") == {
        "p_part0.fq.gz": format_read_pair("b", "b", "CN")
        + format_read_pair("a", "a", "GG"),
        "p_part1.fq.gz": "",
        "s_part0.fastq.gz": "@x\tCN\t+\tII\n@x\tTT\t+\tII\n",
    }


def test_task_retry_does_not_drop_or_duplicate_records(spark, chunks, tmp_path):
    failure_marker = tmp_path / "failed"
    program = script(
        tmp_path,
        "flaky.sh",
        f'test -f "{failure_marker}-$1" || {{ touch "{failure_marker}-$1"; echo junk > "$1"; exit 1; }}',
    )
    manifest = write_file(tmp_path / "list", "s_part0.fastq.gz")
    clean_chunks(
        spark,
        chunks,
        str(tmp_path / "out"),
        str(tmp_path / "report"),
        ScriptRecipe(program),
        manifest,
    )
    assert (tmp_path / "failed-s_part0.fastq").exists()
    assert read_folder(tmp_path / "out") == {
        "s_part0.fastq.gz": "@x\tCC\t+\tII\n@x\tTT\t+\tII\n"
    }


@pytest.mark.parametrize(
    ("body", "message"),
    [
        ("echo out of luck >&2; exit 3", "(?s)status 3.*out of luck"),
        ('echo @cut >> "$1"', "incomplete last record"),
    ],
)
def test_script_failure_fails_the_job(spark, chunks, tmp_path, body, message):
    with pytest.raises(Exception, match=message):
        clean_chunks(
            spark,
            chunks,
            str(tmp_path / "out"),
            str(tmp_path / "report"),
            ScriptRecipe(script(tmp_path, "bad.sh", body)),
        )
    assert read_folder(tmp_path / "out") == {}


def run_tools(chunks, folder, script_bodies, *extra_args):
    files = [script(folder, role, body) for role, body in script_bodies.items()]
    command_args = [f"--{role}-command=./{role}" for role in script_bodies]
    main(
        [
            "tools",
            f"--input={chunks}",
            f"--output={folder / 'out'}",
            "--index=ix",
            "--annotation=genes",
            *command_args,
            *extra_args,
            "--files",
            *files,
        ]
    )
    return {
        name: text.splitlines() for name, text in read_folder(folder / "out").items()
    }


def test_runs_star_featurecounts_and_picard(chunks, tmp_path):
    script_bodies = {
        "aligner": r"""test "$1 $2 $3 $4" = "--fast --genomeDir ix --readFilesIn"
            printf 'Number of input reads |\t%d\n' $(($(wc -l < "$5") / 4)) > Log.final.out; touch Aligned.out.sam""",
        "counter": r"""test "$1" = -p && paired=1 || paired=0
            printf '#\nGeneid\nQC_gene\t%d\n' $paired > counts.txt; printf 'Assigned\t2\n' > counts.txt.summary""",
        "metrics": r"""test "$4 $5" = "REF_FLAT=models STRAND=NONE"
            printf '## METRICS CLASS\nPF_BASES\n5\n' > "${3#O=}" """,
    }
    assert run_tools(
        chunks, tmp_path, script_bodies, "--aligner-args=--fast", "--transcripts=models"
    ) == {
        "samples_expression.csv": [",p,s", "QC_gene,2,0"],
        "samples_qc_report.csv": [
            ",p,s",
            "QC_STAR_Number_of_input_reads,4,2",
            "QC_featureCount_assigned,4,2",
            "QC_picard_pf_bases,10,5",
        ],
    }


def test_runs_hisat2_and_htseq(chunks, tmp_path):
    script_bodies = {
        "aligner": 'echo "$# reads; of these:" >&2; touch "$5"; test -f "$7"',
        "counter": r"""printf '%s\t1\n__ambiguous\t0\n' "$3" """,
    }
    assert run_tools(
        chunks,
        tmp_path,
        script_bodies,
        "--aligner=HISAT2",
        "--counter=HTSeq",
        "--counter-args=passed",
    ) == {
        "samples_expression.csv": [",p,s", "passed,2,1"],
        "samples_qc_report.csv": [
            ",p,s",
            "QC_HISAT_reads;_of_these:,18,7",
            "QC_HTSeq_ambiguous,0,0",
        ],
    }


def test_missing_tool_output_fails_the_job(chunks, tmp_path):
    with pytest.raises(Exception, match="(?s)did not write Aligned.out.sam.*no index"):
        run_tools(chunks, tmp_path, {"aligner": "echo no index", "counter": "true"})
