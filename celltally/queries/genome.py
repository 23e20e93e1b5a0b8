"""Queries for the reference genome, its annotation and read alignment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import run_concurrently, with_columns, union_all
from celltally.operators import annotation
from celltally.operators.alignment.mates import Mates, compare_placements
from celltally.operators.quantification import (
    Analysis,
    AlignmentTargets,
    align,
    align_sequences,
)
from celltally.operators.sequences import transcript_sequences
from celltally.plans.align import align_chunks
from celltally.plans.index import build_index, summarize_index, write_seed_table
from celltally.plans.variants import find_variants
from celltally.queries.study import CHUNK_TABLES, Study
from celltally.sources import fasta

HIT_COLUMNS = (
    "file_name",
    "line_no",
    "mate",
    "hit",
    "contig",
    "pos",
    "strand",
    "cigar",
    "mismatches",
    "nh",
    "mapq",
)


def read_fasta(spark: SparkSession, folder: str) -> DataFrame:
    """Read all FASTA sequences as overlapping tiles."""
    return fasta.read_fasta(Study(spark, folder).lines("fasta_lines"))


def read_gtf(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exons and their gene names from the GTF annotation."""
    return Study(spark, folder).exons()


def read_refflat(spark: SparkSession, folder: str) -> DataFrame:
    """Read the refFlat transcript models and explode them to one row per exon."""
    exons = (
        Study(spark, folder)
        .transcripts()
        .selectExpr("*", "posexplode(exons) AS (place, exon)")
    )
    return exons.selectExpr(
        "line_no",
        "place + 1 AS exon_no",
        *(
            "gene",
            "transcript",
            "contig",
            "strand",
            "tx_start",
            "tx_end",
            "cds_start",
            "cds_end",
        ),
        "exon.start_pos AS exon_start",
        "exon.end_pos AS exon_end",
    )


def flatten_annotation(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the annotation into disjoint segments labelled with their genes."""
    return annotation.flatten_annotation(Study(spark, folder).exons())


def build_seed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the position of every 16-mer in the genome, excluding high-frequency seeds."""
    study = Study(spark, folder)
    return write_seed_table(spark, study.organism().genome, study.new_output("seeds"))


def build_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a reusable index of the genome and its annotation, and return one summary row per contig."""
    study = Study(spark, folder)
    return summarize_index(
        spark, build_index(spark, study.organism(), study.new_output("index"))
    )


def build_transcript_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build the spliced sequence of every annotated transcript."""
    study = Study(spark, folder)
    return transcript_sequences(study.transcripts(), study.genome())


def _load_aligner_inputs(study: Study, method: str) -> list:
    return run_concurrently(
        study.spark,
        lambda: Mates.of(study.reads()),
        lambda: study.organism().targets(study.spark, method),
    )


def _align(study: Study, method: str) -> DataFrame:
    return align(*_load_aligner_inputs(study, method), Analysis(method)).select(
        *HIT_COLUMNS
    )


def align_genome(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mate's best genome alignments, spanning at most one annotated or novel intron."""
    return _align(Study(spark, folder), "genome")


def align_two_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Align as in `align_genome`, treating introns discovered across all samples in a first pass as annotated."""
    return _align(Study(spark, folder), "two-pass")


def align_transcriptome(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mate's best alignments to annotated transcripts, in genome coordinates."""
    return _align(Study(spark, folder), "transcriptome")


def align_with_indels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best local alignments for both chunk tables, breaking ties in favour of inward-facing pairs."""
    study = Study(spark, folder)

    def load_mates() -> Mates:
        read_dfs = run_concurrently(
            spark, *(partial(study.reads, table) for table in CHUNK_TABLES)
        )
        tagged_dfs = (
            with_columns(df, source_table=f"'{table}'")
            for df, table in zip(read_dfs, CHUNK_TABLES)
        )
        return Mates.of(union_all(tagged_dfs), source_table="source_table")

    inputs = run_concurrently(
        spark, load_mates, lambda: study.organism().targets(spark, "local")
    )
    return align(*inputs, Analysis("local")).select(
        "source_table", *HIT_COLUMNS, "score"
    )


def align_to_sam_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write genome alignments to one coordinate-sorted SAM file per sample and return one row per record."""
    study = Study(spark, folder)
    return align_chunks(
        spark,
        study.location("chunk_lines"),
        study.new_output("alignments"),
        study.organism(),
    )


def call_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Call variants for each donor sample, write them as VCF and return one row per variant."""
    study = Study(spark, folder)
    return find_variants(
        spark,
        study.location("donor_chunk_lines"),
        study.new_output("variants"),
        study.organism(),
    )


def compare_aligners(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-sample concordance between the genome and transcriptome aligners."""
    mates, targets = _load_aligner_inputs(Study(spark, folder), "genome")
    tx_config = Analysis("transcriptome")
    genome_hits, transcriptome_hits = run_concurrently(
        spark,
        lambda: align_sequences(mates, targets),
        lambda: align_sequences(
            mates,
            AlignmentTargets.of(targets.genome, targets.transcripts, tx_config.method),
            tx_config,
        ),
    )
    return compare_placements(
        mates, genome_hits, transcriptome_hits, Analysis().alignment.max_loci
    )
