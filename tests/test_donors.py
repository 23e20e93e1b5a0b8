"""Tests that simulated variants and adapters are recovered. All data is synthetic."""

import random

import pytest

from celltally.cli import main
from celltally.operators.variants import left_align_indels
from celltally.queries.cleaning import discover_adapters
from celltally.queries.study import Study
from tests.helpers import read_folder, collect_rows
from tests.odd_study import number_lines, format_refflat_line, write_study
from tests.plain import guarantees
from tests.plain.study import ExpectedResults
from tests.plain.text import Row, reverse_complement


def bases(rng, length):
    return "".join(rng.choices("ACGT", k=length))


def chunk(rng, sample_name, seqs, error_rate=0.005):
    noisy_seqs = (
        "".join(
            rng.choice("ACGT") if rng.random() < error_rate else base for base in seq
        )
        for seq in seqs
    )
    return number_lines(
        [f"@r\t{seq}\t+\t{'I' * len(seq)}" for seq in noisy_seqs],
        f"{sample_name}_part0.fq.gz",
    )


@pytest.fixture(scope="module")
def donors(tmp_path_factory):
    """Simulate a gene with twelve exons, half of them annotated, and reads from two donors with 36 variants each."""
    rng = random.Random(11)
    reference = bases(rng, 9000)
    exons = [(start, start + 359) for start in range(201, 8400, 700)]
    true_variants = set()
    lines = chunk(rng, "plain", [reference[200:300]] * 3, 0)
    for sample in ("one", "two"):
        haplotype = list(reference)
        for pos in (
            start + offset + rng.randrange(20)
            for start, _ in exons
            for offset in (70, 170, 270)
        ):
            size = rng.randint(1, 15)
            ref_base = reference[pos - 1]
            # An indel whose last base differs from the base preceding the indel is already left-aligned.
            candidates = [
                (ref_base, reverse_complement(ref_base)),
                (
                    ref_base,
                    ref_base + bases(rng, size - 1) + reverse_complement(ref_base),
                ),
            ]
            ref, alt = rng.choice(
                candidates
                + [(reference[pos - 1 : pos + size], ref_base)]
                * (reference[pos + size - 1] != ref_base)
            )
            haplotype[pos - 1 : pos - 1 + len(ref)] = [alt] + [""] * (len(ref) - 1)
            true_variants.add((sample, pos, ref, alt))
        transcript = "".join(
            "".join(haplotype[start - 1 : end]) for start, end in exons
        )
        seqs = [
            transcript[start:][: rng.choice([75, 100, 150, 150, 600])]
            for start in range(0, len(transcript), 22)
        ]
        lines += chunk(
            rng, sample, [rng.choice([seq, reverse_complement(seq)]) for seq in seqs]
        )
    tables = {
        "fasta_lines": number_lines([">c", reference], "genome.fa"),
        "donor_chunk_lines": lines,
    }
    gene_models = number_lines([format_refflat_line("G", "c", "+", exons[:6])])
    return (
        ExpectedResults(
            write_study(
                tmp_path_factory.mktemp("donors"), refflat_lines=gene_models, **tables
            )
        ),
        true_variants,
    )


def test_donor_reads_align_optimally(spark, donors):
    study, _ = donors
    checked_counts = guarantees.align_with_indels(
        guarantees.local_hits(study.folder), study
    )
    assert (
        min(checked_counts[category] for category in ("indels", "new_introns", "long"))
        >= 20
    )


def test_simulated_variants_are_written_as_sorted_vcf_files(spark, donors, tmp_path):
    study, true_variants = donors
    tables = Study(spark, study.folder)
    command = [
        "variants",
        f"--input={tables.location('donor_chunk_lines')}",
        f"--output={tmp_path}",
    ]
    command += [
        f"--genome={tables.organism().genome}",
        f"--transcripts={tables.organism().transcripts}",
    ]
    main(command)
    files, rows = read_folder(tmp_path), []
    assert set(files) == {"one.vcf", "two.vcf", "plain.vcf"}
    for name, content in files.items():
        header, body = content.split(
            "##contig=<ID=c,length=9000>\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\n"
        )
        records = [line.split("\t") for line in body.splitlines()]
        assert header.startswith("##fileformat=VCFv4.2\n") and header.count("\n") == 4
        assert records == sorted(records, key=lambda fields: int(fields[1]))
        for contig, pos, _, ref, alt, _, _, info in records:
            depth, support, kind = (entry.split("=")[1] for entry in info.split(";"))
            variant = Row(
                sample_name=name[:-4],
                contig=contig,
                pos=int(pos),
                ref_bases=ref,
                alt_bases=alt,
            )
            rows.append(variant.but(kind=kind, support=int(support), depth=int(depth)))
    guarantees.call_variants_job(rows, study)
    called_variants = {
        (row.sample_name, row.pos, row.ref_bases, row.alt_bases) for row in rows
    }
    assert len(called_variants & true_variants) >= 0.95 * len(true_variants) and len(
        called_variants - true_variants
    ) <= 0.05 * len(true_variants)
    with pytest.raises(SystemExit, match="already holds output"):
        main(command)


def test_left_aligns_indels_through_repeats_of_any_length(spark, tmp_path):
    contigs = [">c", "GGT" + "CAG" * 400 + "TT", ">edge", "AAAAAC"]
    genome = Study(
        spark, write_study(tmp_path, fasta_lines=number_lines(contigs, "genome.fa"))
    ).genome()
    expected = {
        ("c", 1200, 3, ""): (3, "TCAG", "T", "deletion"),
        ("c", 1204, 6, "CAGCAG"): (3, "T", "TCAGCAG", "insertion"),
        ("c", 1204, 2, "TG"): (1202, "A", "AGT", "insertion"),
        ("edge", 5, 1, ""): (1, "AA", "A", "deletion"),
    }
    indels_df = spark.createDataFrame(
        list(expected), "contig string, site long, size int, inserted string"
    )
    assert {
        row[:4]: row[4:] for row in left_align_indels(indels_df, genome).collect()
    } == expected


def test_assembles_unknown_adapters_and_finds_none_in_clean_reads(spark, tmp_path):
    rng = random.Random(12)
    reference = bases(rng, 8000)
    adapters = {"kit_a": bases(rng, 40), "kit_b": bases(rng, 70)}
    transcript = "".join(
        reference[start : start + 150] for start in range(0, 8000, 400)
    )
    lines = chunk(
        rng,
        "clean",
        [transcript[rng.randrange(2900) :][:100] for _ in range(3000)],
        0.01,
    )
    for name, adapter in adapters.items():
        inserts = (
            reference[rng.randrange(7800) :][: rng.randint(30, 200)] for _ in range(300)
        )
        seqs = [
            (rng.choice([insert, reverse_complement(insert)]) + adapter)[:125]
            for insert in inserts
        ]
        lines += chunk(rng, name, seqs, 0.01)
    study = ExpectedResults(
        write_study(
            tmp_path,
            fasta_lines=number_lines([">c", reference], "genome.fa"),
            chunk_lines=lines,
        )
    )
    rows = collect_rows(discover_adapters(spark, study.folder))
    guarantees.discover_adapters(rows, study)
    expected = {name: adapter[:64] for name, adapter in adapters.items()}
    assert {row.sample_name: row.adapter for row in rows} == expected | {"clean": None}
