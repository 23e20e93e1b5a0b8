"""Tests that known reads, isoforms and cell types are recovered from simulated data. All data is synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from celltally.functions.facing import count_inward_pairs, min_inward_pair_span
from celltally.operators.alignment import genome, seeds
from celltally.operators.alignment.mates import Mates
from celltally.operators.cells import components, neighbours
from celltally.operators.cells.clusters import cluster_cells
from celltally.operators.cells.labels import classify_cell_types, predict_damaged_cells
from celltally.operators.cells.neighbours import find_nearest_neighbours, sweeps
from celltally.operators.cells.profiles import Profiles
from celltally.queries.alignments import assemble_transcripts, pair_alignments
from celltally.queries.cells import approx_nearest_cells, principal_components
from celltally.queries.genome import (
    align_genome,
    align_transcriptome,
    align_two_pass,
    align_with_indels,
)
from celltally.queries.study import Study
from tests.helpers import assert_matches_reference, collect_rows, session_settings
from tests.odd_study import START_TIME, number_lines, format_refflat_line, write_study
from tests.plain import guarantees, measures
from tests.plain.study import ExpectedResults
from tests.plain.text import reverse_complement


@pytest.fixture(scope="module")
def text():
    """Return a contig sequence with GT..AG introns at 201-400, 441-700 and 1001-1500."""
    bases = random.Random(5).choices("ACGT", k=3000)
    for start, end in ((201, 400), (441, 700), (1001, 1500)):
        bases[start - 2 : start + 1], bases[end - 2 : end + 1] = "CGT", "AGC"
    bases[2039:2044], bases[2239:2241] = "ACCGT", "AC"
    return "".join(bases)


def write_study_from_reads(folder, contigs, fragments):
    lines = [
        "\t".join(f"@r\t{seq}\t+\t{'I' * len(seq)}" for seq in mates)
        for mates in fragments
    ]
    return write_study(
        folder,
        fasta_lines=number_lines(
            [line for name, bases in contigs.items() for line in (f">{name}", bases)],
            "genome.fa",
        ),
        refflat_lines=number_lines(
            [format_refflat_line("G", "c", "+", [(101, 200), (401, 440)])]
        ),
        chunk_lines=number_lines(lines, "s_part0.fq.gz"),
    )


def test_local_alignment_recovers_indels_soft_clips_and_multiple_introns(
    spark, text, tmp_path
):
    expected = {
        text[2000:2040] + text[2043:2083]: (2001, "+", "40M3D40M"),
        reverse_complement(text[2200:2240] + "GT" + text[2240:2280]): (
            2201,
            "-",
            "40M2I40M",
        ),
        "N" * 9 + text[:60]: (1, "+", "9S60M"),
        text[-60:] + "ACGTACGT": (2941, "+", "60M8S"),
        text[160:200] + text[400:440] + text[700:740]: (161, "+", "40M200N40M260N40M"),
        text[140:200] + text[400:405]: (141, "+", "60M200N5M"),
        "ACGT" * 20: (None, None, None),
    }
    hits_df = align_with_indels(
        spark,
        write_study_from_reads(tmp_path, {"c": text}, [[seq] for seq in expected]),
    )
    assert hits_df.orderBy("line_no").select(
        "pos", "strand", "cigar"
    ).collect() == list(expected.values())


def bases(seed, length):
    return "".join(random.Random(seed).choices("ACGT", k=length))


def substitute_base(seq, index):
    return seq[:index] + reverse_complement(seq[index]) + seq[index + 1 :]


def join_exons_with_introns(exons, intron_length):
    """Join exons with GT..AG introns whose splice sites are unambiguous."""
    return f"GT{bases(intron_length, intron_length - 4)}AG".join(exons)


def test_aligns_repeated_exon_regardless_of_copy_number(spark, tmp_path):
    contigs, reads = {}, []
    for copies in (32, 33, 500):
        unique_exon = f"{bases(copies, 59)}C"
        repeated_exon = f"C{bases(-copies - 1000, 39)}"
        contigs[f"gene{copies}"] = join_exons_with_introns(
            [unique_exon, repeated_exon], 300
        )
        contigs[f"copies{copies}"] = ("N" * 30).join([repeated_exon] * (copies - 1))
        reads.append([unique_exon + repeated_exon])
    hits_df = align_with_indels(spark, write_study_from_reads(tmp_path, contigs, reads))
    assert (
        hits_df.select("pos", "cigar", "mapq").collect() == [(1, "60M300N40M", 60)] * 3
    )


def test_aligns_read_spanning_two_repeats_regardless_of_copy_number(spark, tmp_path):
    contigs, reads = {}, []
    for copies in (32, 33, 500):
        halves = bases(copies + 2000, 45), bases(copies + 3000, 55)
        contigs[f"true{copies}"] = read = "".join(halves)
        contigs[f"copies{copies}"] = ("N" * 30).join(
            [halves[1]] * (copies - 1) + [halves[0]] * (copies - 1)
        )
        reads.append([substitute_base(substitute_base(read, 10), 40)])
    hits_df = align_with_indels(
        spark, write_study_from_reads(tmp_path, contigs, reads)
    ).orderBy("line_no")
    assert hits_df.select("contig", "cigar", "score").collect() == [
        (f"true{n}", "100M", 94) for n in (32, 33, 500)
    ]


def test_aligns_short_exon_regardless_of_flank_length(spark, tmp_path):
    genes = {
        n: [f"{bases(n, n - 1)}C", f"C{bases(n + 1, 24)}C", f"C{bases(n + 2, n - 1)}"]
        for n in (500, 2000)
    }
    contigs = {
        f"c{size}": join_exons_with_introns(exons, 200) for size, exons in genes.items()
    }
    hits_df = align_with_indels(
        spark,
        write_study_from_reads(
            tmp_path, contigs, [["".join(exons)] for exons in genes.values()]
        ),
    )
    actual = hits_df.orderBy("line_no").select("cigar", "mismatches").collect()
    assert actual == [(f"{size}M200N26M200N{size}M", 0) for size in genes]


@pytest.fixture(scope="module")
def repeat(tmp_path_factory):
    """Build a study with a tandem and a dispersed repeat of 2,000 copies each. Some copies and reads are mutated."""
    unit, dispersed = bases(7, 90), bases(8, 90)
    tandem = (
        unit * 700
        + substitute_base(unit, 20)
        + unit * 700
        + substitute_base(unit, 50)
        + unit * 597
        + substitute_base(unit, 50)
    )
    contigs = {"c": tandem} | {
        f"copy{i}": dispersed if i else substitute_base(dispersed, 20)
        for i in range(2000)
    }
    sources = (
        unit,
        substitute_base(unit, 20),
        substitute_base(unit, 50),
        substitute_base(dispersed, 40),
        substitute_base(substitute_base(dispersed, 20), 40),
    )
    reads = [[source[start : start + 70]] for source in sources for start in (0, 1, 15)]
    return ExpectedResults(
        write_study_from_reads(tmp_path_factory.mktemp("repeat"), contigs, reads)
    )


def test_alignments_in_2000_copy_repeat_match_reference(spark, repeat):
    assert {row.nh for row in repeat.align_genome()} == {1, 2, 11}
    assert_matches_reference("align_genome", align_genome(spark, repeat.folder), repeat)


def test_verification_count_for_inexact_read_is_independent_of_copy_number(
    spark, tmp_path, monkeypatch
):
    unit = bases(9, 80)
    check_counts = []
    verify = genome.verify
    anchors = genome.RepeatClasses.anchors
    reads = [
        [substitute_base(unit, 30)[4:74]],
        [reverse_complement(substitute_base(substitute_base(unit, 30), 60)[2:72])],
    ]

    def spy_verify(diagonals_df, *args):
        check_counts[-1] += diagonals_df.count()
        return verify(diagonals_df, *args)

    def spy_anchors(classes):
        anchors_df = anchors(classes)
        check_counts[-1] += classes.checks.count() + anchors_df.count()
        return anchors_df

    monkeypatch.setattr(genome, "verify", spy_verify)
    monkeypatch.setattr(genome.RepeatClasses, "anchors", spy_anchors)
    for copies in (2000, 20_000):
        check_counts.append(0)
        contigs = {
            "c": "".join(unit + bases(copy, 6) for copy in range(copies)),
            "variant": substitute_base(unit, 60),
        }
        (folder := tmp_path / str(copies)).mkdir()
        hits_df = align_genome(
            spark, write_study_from_reads(folder, contigs, reads)
        ).select("line_no", "pos", "mismatches", "nh")
        assert sorted(hits_df.collect()) == [(1, None, None, 11), (2, 3, 1, 1)]
    assert 0 < check_counts[0] == check_counts[1] < 20


def test_chaining_long_tandem_repeat_in_segments_preserves_alignments(spark, repeat):
    actual = (
        align_with_indels(spark, repeat.folder)
        .select("line_no", "pos", "cigar", "nh")
        .collect()
    )
    assert set(actual) == {
        (row.line_no, row.pos, row.cigar, row.nh) for row in repeat.align_genome()
    }


def test_candidates_of_repetitive_read_are_spread_across_partitions(spark, repeat):
    study = Study(spark, repeat.folder)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        seeds_df = seeds.extract_seeds(
            Mates.of(study.reads().where("line_no = 1")).sequences(),
            seeds.disjoint_offsets_sql(2),
        )
        occurrences = seeds.SeedIndex.of(study.genome()).look_up(seeds_df)
        candidates_df = seeds.get_distinct_diagonals(
            occurrences.matches(occurrences.rarest_seeds(seeds_df, 2))
        )
        partition_sizes = (
            candidates_df.select(F.spark_partition_id()).toPandas().value_counts()
        )
    assert partition_sizes.sum() == 2000 and partition_sizes.max() <= 1100


def test_mate_resolves_multimapping_read_regardless_of_copy_number(
    spark, text, tmp_path
):
    contigs = {"c": text} | {f"a_copy{i}": text[:90] for i in range(60)}
    folder = write_study_from_reads(
        tmp_path, contigs, [[text[10:70], reverse_complement(text[120:180])]]
    )
    assert sorted(
        align_with_indels(spark, folder).select("mate", "contig", "pos", "nh").collect()
    ) == [(1, "c", 11, 1), (2, "c", 121, 1)]


def test_second_pass_aligns_short_overhang_across_novel_junction(spark, text, tmp_path):
    supporting_read = text[970:1000] + text[1500:1530]
    short_overhang_read = text[950:1000] + text[1500:1510]
    folder = write_study_from_reads(
        tmp_path,
        {"c": text},
        [[supporting_read], [supporting_read], [short_overhang_read]],
    )
    assert align_genome(spark, folder).where("line_no = 3").first().nh == 0
    assert (
        align_two_pass(spark, folder).where("line_no = 3").first().cigar == "50M500N10M"
    )


@pytest.mark.parametrize("aligner", [align_genome, align_with_indels])
def test_aligns_mix_of_short_and_very_long_reads(spark, tmp_path, aligner):
    contig_seq = "".join(random.Random(1).choices("ACGT", k=90_000))
    reads_by_alignment = {
        (start + 1, f"{size}M"): contig_seq[start : start + size]
        for start, size in ((999, 300), (7999, 301), (63_990, 20_000))
    }
    hits_df = aligner(
        spark,
        write_study_from_reads(
            tmp_path, {"c": contig_seq}, [[seq] for seq in reads_by_alignment.values()]
        ),
    )
    assert hits_df.orderBy("line_no").select("pos", "cigar").collect() == list(
        reads_by_alignment
    )


def write_repetitive_study(folder, seed, reads):
    """Write a study with near-identical and simple repeats around a band boundary, many introns and spliced reads."""
    rng = random.Random(seed)

    def mutate(sequence, num_mutations):
        chars = list(sequence)
        for _ in range(num_mutations):
            chars[rng.randrange(len(chars))] = rng.choice("ACGTACGTN")
        return "".join(chars)

    units = [
        "A" * 45,
        "GTAG" * 11,
        "CT" * 20,
        *("".join(rng.choices("ACGT", k=70)) for _ in range(9)),
    ]
    contig_seq = "N" * 78_500 + "".join(
        mutate(rng.choice(units), rng.randrange(4)) for _ in range(50)
    )
    introns = [
        (rng.randrange(78_600, 80_300), rng.choice([1, 3, 4, 20, 21, 70, 900]))
        for _ in range(60)
    ]
    gene_models = [
        format_refflat_line(
            "G", "c", "+", [(start - 90, start), (start + gap + 1, start + gap + 90)]
        )
        for start, gap in introns[:30]
    ]
    lines = []
    for start, gap in rng.choices(introns, k=reads):
        size = rng.choice([32, 33, 47, 48, 50, 64, 80])
        split = rng.choice(
            [
                0,
                2,
                3,
                15,
                16,
                size - 16,
                size - 3,
                rng.randrange(size),
                rng.randrange(size),
            ]
        )
        seq = mutate(
            contig_seq[start - split : start]
            + contig_seq[start + gap :][: size - split],
            rng.choice([0, 0, 1, 1, 2, 3]),
        )
        lines.append(
            f"@r\t{rng.choice([seq, reverse_complement(seq)])}\t+\t{'I' * len(seq)}"
        )
    tables = {
        "refflat_lines": number_lines(gene_models),
        "chunk_lines": number_lines(lines, "s_part0.fq.gz"),
    }
    return ExpectedResults(
        write_study(
            folder, fasta_lines=number_lines([">c", contig_seq], "genome.fa"), **tables
        )
    )


@pytest.mark.parametrize("aligner", [align_genome, align_two_pass, align_transcriptome])
def test_alignments_in_repetitive_region_match_reference(spark, tmp_path, aligner):
    study = write_repetitive_study(tmp_path, seed=0, reads=600)
    assert_matches_reference(aligner.__name__, aligner(spark, study.folder), study)


def test_verification_by_repeat_class_preserves_alignments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seeds, "FREQUENT_ABOVE", 1)
    monkeypatch.setattr(genome, "OCCURRENCES_PER_SLICE", 2)
    study = write_repetitive_study(tmp_path, seed=1, reads=600)
    assert_matches_reference(
        "align_two_pass", align_two_pass(spark, study.folder), study
    )


def test_slicing_frequent_kmers_preserves_alignments(spark, odd, monkeypatch):
    monkeypatch.setattr(seeds, "FREQUENT_ABOVE", 1)
    monkeypatch.setattr(seeds, "OCCURRENCES_PER_SLICE", 5)
    monkeypatch.setattr(seeds, "BAND_BITS", 7)
    assert_matches_reference("align_two_pass", align_two_pass(spark, odd.folder), odd)


def test_pairing_with_skewed_read_id_matches_reference(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        f"{rng.choice(['shared'] * 4 + [f'r{i % 40}'])}\t{rng.choice([65, 81, 129, 145])}\tc"
        f"\t{rng.randrange(50_000, 110_000, 50)}\t0\t25M{rng.choice([1, 50, 9951, 19950, 19951])}N25M\t*\t0\t0\t*\t*"
        for i in range(1500)
    ]
    orphan_lines = [
        f"apart\t65\tc\t{pos}\t0\t9M\t*\t0\t0\t*\t*" for pos in range(1, 200)
    ]
    study = ExpectedResults(
        write_study(tmp_path, sam_lines=number_lines(lines + orphan_lines, "s.sam"))
    )
    assert_matches_reference(
        "pair_alignments", pair_alignments(spark, study.folder), study
    )


def test_inward_pair_count_and_min_span_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(300):
        forward, reverse = (
            np.sort(rng.integers(1, 40, (rng.integers(9), 2))) for _ in range(2)
        )
        spans = [
            max(a[1], b[1]) - min(a[0], b[0]) + 1
            for a in forward
            for b in reverse
            if a[0] <= b[1]
        ]
        spans = [span for span in spans if span <= 20]
        assert count_inward_pairs(forward, reverse, 20) == len(spans)
        assert min_inward_pair_span(forward, reverse, 20) == min(spans, default=None)


def test_assembly_finds_skipped_exon_and_novel_genes(spark, tmp_path):
    known = [(101, "60M"), (171, "30M200N40M260N30M"), (741, "60M")] * 2
    exon_skipping = [(171, "30M500N30M")] * 6
    novel_spliced = [(5001, "70M300N80M")] * 3
    novel_unspliced = [(9001, "250M")] * 2
    noise = [(12001, "20M99N20M")]
    records = known + exon_skipping + novel_spliced + novel_unspliced + noise
    folder = write_study(
        tmp_path,
        refflat_lines=number_lines(
            [
                format_refflat_line(
                    "G", "c", "-", [(101, 200), (401, 440), (701, 800)], name="known"
                )
            ]
        ),
        sam_lines=number_lines(
            [
                f"r{n}\t0\tc\t{pos}\t60\t{cigar}\t*\t0\t0\t*\t*"
                for n, (pos, cigar) in enumerate(records)
            ],
            "s.sam",
        ),
    )
    transcripts_df = assemble_transcripts(spark, folder).orderBy("exon_starts")
    assert transcripts_df.select(
        "exon_starts", "exon_ends", "strand", "gene", "known_transcript"
    ).collect() == [
        ("101,401,701", "200,440,800", "-", "G", "known"),
        ("101,701", "200,800", "-", "G", None),
        ("5001,5371", "5070,5450", ".", None, None),
        ("9001", "9250", ".", None, None),
    ]
    assert [round(row.fragments) for row in transcripts_df.collect()] == [3, 9, 3, 2]


def test_assembly_does_not_split_long_exon(spark, tmp_path):
    records = [(951, "50M300N50M")] * 6 + [
        (pos, "100M") for pos in range(1301, 13_301, 100)
    ] * 3
    lines = [
        f"r{n}\t0\tc\t{pos}\t60\t{cigar}\t*\t0\t0\t*\t*"
        for n, (pos, cigar) in enumerate(records)
    ]
    (transcript,) = assemble_transcripts(
        spark, write_study(tmp_path, sam_lines=number_lines(lines, "s.sam"))
    ).collect()
    assert (
        transcript.exon_starts,
        transcript.exon_ends,
        round(transcript.fragments),
    ) == ("951,1301", "1000,13300", 366)


@pytest.fixture(scope="module")
def cells(tmp_path_factory):
    """Simulate 400 cells of four types. A third are duplicates of one cell, and a fifth of the rest are damaged."""
    rng = np.random.default_rng(0)
    genes = ["MT-1", *(f"g{i}" for i in range(119))]
    mean_expression = rng.gamma(0.5, 6, (4, 120))
    counts, labels = [], []
    for cell in range(400):
        seed = 0 if cell % 3 == 0 else cell
        cell_type, damaged = seed % 4, seed % 5 == 1
        gene_counts = np.random.default_rng(seed).poisson(
            np.append(22 if damaged else 12, mean_expression[cell_type, 1:])
        )
        counts += [
            (f"c{cell}", 0, 1, gene, int(count), START_TIME)
            for gene, count in zip(genes, gene_counts)
            if count
        ]
        labels.append((f"c{cell}", f"type{cell_type}", damaged, cell % 7 < 3))
    return ExpectedResults(
        write_study(
            tmp_path_factory.mktemp("cells"), chunk_counts=counts, cell_labels=labels
        )
    )


@pytest.fixture(scope="module")
def profiles(spark, cells):
    return Profiles.of(Study(spark, cells.folder).gene_counts())


def test_pca_ranks_slightly_dominant_gene_first_among_8000(spark, tmp_path):
    genes = [0, *range(8000), *range(8000), *range(8000), *range(8000), *range(8000)]
    counts = [
        (f"c{cell}", 0, 1, f"g{gene}", 1, START_TIME) for cell, gene in enumerate(genes)
    ]
    scores_df = principal_components(spark, write_study(tmp_path, chunk_counts=counts))
    sums_of_squares = [
        total
        for _, total in sorted(
            scores_df.groupBy("component").agg(F.sum(F.col("score") ** 2)).collect()
        )
    ]
    (log_level,) = {row.log_level for row in ExpectedResults(tmp_path).normalize_cpm()}
    assert (
        np.cumsum(sums_of_squares) >= 0.99 * np.cumsum([6] + [5] * 9) * log_level**2
    ).all()


def test_pca_raises_when_it_does_not_converge(profiles, monkeypatch):
    initial_estimate = next(components.estimates(profiles, 12))
    monkeypatch.setattr(
        components, "estimates", lambda *_: itertools.repeat(initial_estimate)
    )
    with pytest.raises(ArithmeticError):
        components.compute_principal_components(profiles)


def test_neighbour_search_meets_guarantees_with_small_list_size(cells, profiles):
    guarantees.approx_nearest_cells(
        collect_rows(find_nearest_neighbours(profiles, list_size=25)), cells
    )


def test_neighbour_search_meets_recall_target_on_30000_unclustered_cells(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    count_matrix = np.zeros((30_000, 300), int)
    cells, genes = np.nonzero(
        rng.permuted(np.tile(np.arange(300) < 30, (len(count_matrix), 1)), axis=1)
    )
    count_matrix[cells, genes] = rng.integers(1, 20, len(cells))
    counts = {
        "sample_name": cells.astype(str),
        "feature": genes.astype(str),
        "tally": count_matrix[cells, genes],
    }
    counts |= dict.fromkeys(["chunk_no", "attempt_id"], np.zeros_like(cells))
    pq.write_table(pa.table(counts), tmp_path / "chunk_counts.parquet")
    neighbours_pdf = (
        approx_nearest_cells(spark, str(tmp_path))
        .where("int(sample_name) < 3000")
        .toPandas()
    )
    unit_vectors = guarantees.normalize_rows(
        np.log1p(count_matrix / count_matrix.sum(axis=1, keepdims=True) * 1e4)
    )
    thresholds = np.concatenate(
        [
            np.partition(batch @ unit_vectors.T, -11)[:, -11]
            for batch in np.split(unit_vectors[:3000], 10)
        ]
    )
    assert (
        np.mean(
            neighbours_pdf.similarity
            >= thresholds[neighbours_pdf.sample_name.astype(int)] - 0.01
        )
        >= 0.9
    )


def test_neighbour_search_raises_when_recall_stops_improving(profiles, monkeypatch):
    stalled_sweep = next(sweeps(profiles, 10, 0.005, list_size=25))._replace(improved=0)
    monkeypatch.setattr(
        neighbours, "sweeps", lambda *_: itertools.repeat(stalled_sweep)
    )
    with pytest.raises(ArithmeticError):
        find_nearest_neighbours(profiles, recall=1)


def test_comparisons_per_sweep_are_bounded(profiles):
    first, second = itertools.islice(sweeps(profiles, 3, 0.005, list_size=10), 2)
    assert first.compared == 400 * 9 and second.compared < 400 * 40


def test_clusters_do_not_depend_on_partitioning(spark, cells, profiles):
    clusters_df = cluster_cells(profiles)
    guarantees.cluster_cells(collect_rows(clusters_df), cells)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        uncoalesced_df = cluster_cells(
            Profiles.of(Study(spark, cells.folder).gene_counts())
        )
    assert sorted(uncoalesced_df.collect()) == sorted(clusters_df.collect())


def test_classifies_held_out_cells(spark, cells):
    study = Study(spark, cells.folder)
    assert classify_cell_types(study.gene_counts(), study.labels()).score == 1

    prediction = predict_damaged_cells(study.measures(), study.labels())
    rows = collect_rows(prediction.rows)
    labels = measures.get_consistent_labels(cells.table("cell_labels"), "damaged")
    risks = (
        [row.risk for row in rows if labels[row.sample_name] == (damaged, "test")]
        for damaged in (True, False)
    )
    guarantees.predict_damaged_cells(rows, cells)
    assert 0.9 < prediction.score == pytest.approx(measures.area_under_curve(*risks))
