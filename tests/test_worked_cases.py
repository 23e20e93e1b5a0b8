"""Hand-computed test cases that catch bugs shared by the library and its reference implementation."""

import pytest

from celltally.operators import assignment, cleaning
from celltally.operators.abundance import estimate_abundance
from celltally.operators.chunking import plan_chunks
from celltally.operators.fragments import build_primary_fragments
from celltally.operators.read_stats import find_frequent_kmers
from celltally.operators.rna_metrics import base_region_metrics, build_region_index
from celltally.sources.gtf import read_gtf
from celltally.sources.refflat import read_refflat
from celltally.sources.sam import read_sam
from tests.helpers import assert_same_rows, create_lines_df, collect_rows
from tests.odd_study import format_gtf_line, format_refflat_line


def create_single_end_reads(spark, seqs=None, quals=None):
    seqs = seqs or ["A" * len(qual) for qual in quals]
    rows = [
        (i, "s", seq, quals[i] if quals else "I" * len(seq), None, None)
        for i, seq in enumerate(seqs)
    ]
    return spark.createDataFrame(
        rows,
        "place int, sample_name string, seq1 string, qual1 string, seq2 string, qual2 string",
    )


def collect_column(df, column_name, order="place"):
    return [row[column_name] for row in df.orderBy(order).collect()]


def fragments(spark, *records):
    lines = [
        f"r{i}\t{flag}\tc\t{pos}\t60\t{cigar}\t*\t0\t0\tACGT\t*"
        for i, (flag, pos, cigar) in enumerate(records)
    ]
    return build_primary_fragments(read_sam(create_lines_df(spark, lines, "s.sam")))


@pytest.fixture
def exons(spark):
    return read_gtf(
        create_lines_df(
            spark,
            [
                format_gtf_line("G", "c", "+", 21, 120),
                format_gtf_line("G", "c", "+", 201, 300),
                format_gtf_line("H", "c", "-", 281, 340),
            ],
        )
    )


@pytest.mark.parametrize(
    ("step", "cases"),
    [
        (
            lambda reads_df: cleaning.trim_ends(reads_df, 3, 3),
            {"#II#I##": "II#I", "###": "", "$": "$", "": ""},
        ),
        (
            cleaning.trim_sliding_window,
            {
                "IIIIII####": "IIIIII",
                "####IIIIII": "",
                "III": "",
                "IIII#IIII": "IIII#IIII",
            },
        ),
        (
            cleaning.trim_quality_tail,
            {"IIII#6##": "IIII", "IIIIIIII": "IIIIIIII", "555": "555", "": ""},
        ),
        (cleaning.trim_quality_tail, {"I" * 700_000 + "#": "I" * 700_000, "I#": "I"}),
    ],
)
def test_quality_trimming(spark, step, cases):
    assert collect_column(
        step(create_single_end_reads(spark, quals=list(cases))), "qual1"
    ) == list(cases.values())


def test_complexity_scores(spark):
    scored_df = cleaning.score_complexity(
        create_single_end_reads(spark, ["A" * 50, "AC" * 25, "AACAGATCCG", "ACG"])
    )
    assert collect_column(scored_df, "complexity1") == [
        0,
        pytest.approx(17.91, abs=0.005),
        100,
        0,
    ]


def test_adapter_trimming_defaults_to_single_base_overlap(spark):
    reads_df = create_single_end_reads(
        spark, ["CCCCGTTCA", "CCCCG", "CCCCC", "GTTCAGGCNTACCC"]
    )
    adapters_df = cleaning.detect_adapter(
        reads_df, {"first": "GTTCAGGCATAC", "second": "TTTTTTTT"}
    )
    assert collect_column(cleaning.trim_adapter_3p(reads_df, adapters_df), "seq1") == [
        "CCCC",
        "CCCC",
        "CCCCC",
        "",
    ]
    assert collect_column(
        cleaning.trim_adapter_3p(reads_df, adapters_df, min_overlap=3), "seq1"
    ) == ["CCCC", "CCCCG", "CCCCC", ""]


def test_adapter_trimming_is_noop_without_candidates(spark):
    reads_df = create_single_end_reads(spark, ["ACGT"])
    adapters_df = cleaning.detect_adapter(reads_df, {})
    assert adapters_df.collect() == [("s", 1, None, None, 0, 1)]
    assert collect_column(cleaning.trim_adapter_3p(reads_df, adapters_df), "seq1") == [
        "ACGT"
    ]


def test_frequent_kmers_skip_n_bases_and_never_span_reads(spark):
    kmers_df = find_frequent_kmers(
        create_single_end_reads(spark, ["AAAANAAA", "AA", "ACGT"]).coalesce(1),
        k=3,
        min_share=0.5,
    )
    assert kmers_df.collect() == [("AAA", 3, 5)]


def test_chunks_are_split_by_cumulative_size(spark):
    lines_df = spark.range(1, 6).selectExpr(
        "'s' AS sample_name",
        "id AS record_no",
        "false AS paired",
        "'.fq' AS extension",
        "1 AS mate",
        "repeat('x', 36) AS line_text",
    )
    assert sorted(
        plan_chunks(lines_df, 100)
        .select("chunk_no", "first_record", "last_record")
        .collect()
    ) == [(0, 1, 3), (1, 4, 5)]


def test_single_shared_base_counts_as_overlap(spark, exons):
    fragments_df = fragments(
        spark,
        (0, 120, "50M"),
        (0, 121, "50M"),
        (16, 251, "50M"),
        (0, 11, "10M100N5M"),
        (0, 1, "999999999999M"),
    )
    assert collect_column(
        assignment.assign(fragments_df, exons), "status", "read_id"
    ) == ["assigned", "nofeatures", "ambiguity", "nofeatures", "ambiguity"]
    strict_counter = assignment.OverlapCounter(strandedness="reverse", min_overlap=2)
    assert collect_column(
        assignment.assign(fragments_df, exons, strict_counter), "gene", "read_id"
    ) == [None, None, "G", None, "H"]


@pytest.mark.parametrize(
    ("mode", "genes"),
    [
        ("union", ["G", None]),
        ("intersection-strict", [None, "G"]),
        ("intersection-nonempty", ["G", "G"]),
    ],
)
def test_unstranded_set_modes(spark, exons, mode, genes):
    counter = assignment.SetCounter([mode], strandedness="none")
    assert (
        collect_column(
            assignment.assign(
                fragments(spark, (0, 101, "50M"), (0, 251, "50M")), exons, counter
            ),
            "gene",
            "read_id",
        )
        == genes
    )


def test_base_counts_by_region(spark):
    gene_models = read_refflat(
        create_lines_df(
            spark,
            [
                format_refflat_line(
                    "G", "c", "+", [(21, 120), (201, 300)], coding=(50, 270)
                )
            ],
        )
    )
    metrics_df = base_region_metrics(
        fragments(spark, (0, 21, "50M"), (0, 101, "50M")),
        build_region_index(gene_models),
        ribosomal=False,
    )
    base_counts = {
        row.feature.removeprefix("QC_picard_").removesuffix("_bases"): row.tally
        for row in metrics_df.collect()
    }
    assert base_counts == {
        "pf": 8,
        "pf_aligned": 100,
        "utr": 30,
        "coding": 40,
        "intronic": 30,
        "intergenic": 0,
    }


def test_single_task_and_join_based_abundance_estimates_match(spark):
    target_a, target_b = ("a", 1), ("b", 2)
    rows = (
        [("large", [target_a])] * 3
        + [("large", [target_b, target_a])] * 6
        + [("large", []), ("small", [target_b])]
    )
    candidates_df = spark.createDataFrame(
        rows,
        "sample_name string, candidates array<struct<target: string, length: bigint>>",
    )
    assert sorted(estimate_abundance(candidates_df, iterations=1).collect()) == [
        ("large", "a", 3, 6, 7),
        ("large", "b", 0, 6, 2),
        ("small", "b", 1, 0, 1),
    ]
    assert_same_rows(
        collect_rows(estimate_abundance(candidates_df, iterations=4, task_limit=2)),
        collect_rows(estimate_abundance(candidates_df, iterations=4)),
    )
