"""End-to-end quantification: align reads, count genes and collect QC metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from celltally.core.frames import run_concurrently
from celltally.core.scratch import checkpoint
from celltally.operators import assignment, concordance, mapping, rna_metrics
from celltally.operators.alignment.genome import align_to_genome
from celltally.operators.alignment.local import find_best_local_hits
from celltally.operators.alignment.mates import (
    AlignerSettings,
    Mates,
    to_sam_records,
    explode_hits,
)
from celltally.operators.alignment.seeds import Index, SeedIndex
from celltally.operators.alignment.ties import (
    collect_single_end_placements,
    prefer_concordant,
)
from celltally.operators.alignment.transcriptome import (
    align_to_transcriptome,
    build_transcript_index,
)
from celltally.operators.fragments import build_primary_fragments
from celltally.operators.measures import union_measures
from celltally.operators.sequences import SequenceTiles
from celltally.sources.refflat import get_known_introns

# Built-in methods, with the names of the external tools they replace as aliases.
ALIGNERS = {
    "genome": "genome",
    "star": "genome",
    "two-pass": "two-pass",
    "local": "local",
    "transcriptome": "transcriptome",
    "hisat": "transcriptome",
    "hisat2": "transcriptome",
}
COUNTERS = {
    "overlap": "overlap",
    "featurecount": "overlap",
    "featurecounts": "overlap",
    "set": "set",
    "htseq": "set",
}


@dataclass(frozen=True)
class Analysis:
    """Analysis settings. Aligner and counter names are case-insensitive; unknown names raise `ValueError`.

    Attributes:
        strand_specificity: Applies only to the RNA metrics; counting uses `strandedness`.
        strandedness: none, forward or reverse. Defaults to none for the overlap counter and forward for the set counter.
        min_mapq: Defaults to 0 for the overlap counter and 10 for the set counter.
        min_overlap: Minimum number of bases by which a mate must overlap a gene, for the overlap counter.
        zeros: Whether to include rows for genes with no fragments.
        ribosomal_type: The `gene_type` whose exons the RNA metrics count as ribosomal, such as rRNA.
        ribosomal_intervals: Interval list of additional ribosomal regions. If neither is set, that class is omitted.
        ignored_contigs: Contigs whose reads are excluded from the RNA strand metrics.
    """

    aligner: str = "genome"
    counter: str = "overlap"
    rna_metrics: bool = False
    strand_specificity: str = "NONE"
    strandedness: str | None = None
    min_mapq: int | None = None
    set_mode: str = "union"
    min_overlap: int = 1
    zeros: bool = True
    ribosomal_type: str | None = None
    ribosomal_intervals: str | None = None
    ignored_contigs: Sequence[str] = ()
    alignment: AlignerSettings = AlignerSettings()

    def __post_init__(self) -> None:
        checks = (
            (self.aligner.lower(), ALIGNERS),
            (self.counter.lower(), COUNTERS),
            (self.strand_specificity, rna_metrics.SPECIFICITIES),
            (self.strandedness or "none", assignment.STRANDEDNESS_CONDITIONS),
            (self.set_mode, assignment.SET_MODES),
        )
        for value, allowed in checks:
            if value not in allowed:
                raise ValueError(f"{value!r} is not one of {', '.join(allowed)}")

    @property
    def method(self) -> str:
        """The built-in alignment method that `aligner` resolves to."""
        return ALIGNERS[self.aligner.lower()]

    @property
    def counting(self) -> assignment.Counter:
        """The built-in counter that `counter` resolves to, with the configured options."""
        overrides = {"strandedness": self.strandedness, "min_mapq": self.min_mapq}
        options = {
            name: value for name, value in overrides.items() if value is not None
        }
        if COUNTERS[self.counter.lower()] == "overlap":
            return assignment.OverlapCounter(min_overlap=self.min_overlap, **options)
        return assignment.SetCounter([self.set_mode], **options)


@dataclass(frozen=True)
class AlignmentTargets:
    """Reference data for alignment. `index` holds genome k-mers, or transcript k-mers for the transcriptome aligner."""

    genome: SequenceTiles
    transcripts: DataFrame
    introns: DataFrame
    index: Index

    @classmethod
    def of(
        cls, genome: SequenceTiles, transcripts: DataFrame, method: str
    ) -> AlignmentTargets:
        """Index a genome and its materialized `transcripts` for a single aligner run."""
        introns = get_known_introns(transcripts)
        if method == "transcriptome":
            return cls(
                genome,
                transcripts,
                introns,
                build_transcript_index(transcripts, genome),
            )
        return cls(genome, transcripts, checkpoint(introns), SeedIndex.of(genome))


def align_sequences(
    mates: Mates, targets: AlignmentTargets, analysis: Analysis = Analysis()
) -> DataFrame:
    """Align each distinct `seq` with the configured aligner and return its `placements`."""
    if analysis.method == "transcriptome":
        return align_to_transcriptome(
            mates, targets.index, targets.transcripts, analysis.alignment
        )
    if analysis.method == "local":
        best_hits = find_best_local_hits(
            mates, targets.index, targets.introns, analysis.alignment
        )
        return collect_single_end_placements(best_hits, analysis.alignment.max_loci)
    return align_to_genome(
        mates,
        targets.index,
        targets.introns,
        analysis.alignment,
        analysis.method == "two-pass",
    )


def align(
    mates: Mates, targets: AlignmentTargets, analysis: Analysis = Analysis()
) -> DataFrame:
    """Align every mate with the configured aligner and return its hits in `explode_hits` format."""
    max_loci = analysis.alignment.max_loci
    if analysis.method == "local":
        best_hits = find_best_local_hits(
            mates, targets.index, targets.introns, analysis.alignment
        )
        return explode_hits(prefer_concordant(mates, best_hits, max_loci), max_loci)
    return explode_hits(mates.join(align_sequences(mates, targets, analysis)), max_loci)


def compute_counter_measures(
    assigned: DataFrame, exons: DataFrame, analysis: Analysis = Analysis()
) -> DataFrame:
    """Compute gene counts and assignment metrics from `assigned`, which is scanned twice."""
    gene_counts = assignment.count_genes(assigned, exons if analysis.zeros else None)
    return union_measures(
        gene_counts,
        assignment.compute_assignment_metrics(assigned, status=analysis.counting),
    )


def quantify(
    mates: Mates,
    targets: AlignmentTargets,
    exons: DataFrame,
    analysis: Analysis = Analysis(),
    ribosomal: DataFrame | None = None,
) -> DataFrame:
    """Return a measures table of each sample's gene counts and its alignment, assignment and optional RNA metrics."""
    spark = exons.sparkSession
    transcripts = targets.transcripts
    is_transcriptome = analysis.method == "transcriptome"
    sam_records, exon_index, region_index = run_concurrently(
        spark,
        lambda: to_sam_records(align(mates, targets, analysis)),
        lambda: analysis.counting.index(exons),
        lambda: (
            rna_metrics.build_region_index(transcripts, ribosomal)
            if analysis.rna_metrics
            else None
        ),
    )
    if is_transcriptome:
        sam_records = checkpoint(sam_records)
    assigned = checkpoint(
        analysis.counting.assign(build_primary_fragments(sam_records), exon_index)
    )
    fragments = assigned.drop("gene")

    steps = [lambda: compute_counter_measures(assigned, exons, analysis)]
    if is_transcriptome:
        steps.append(
            lambda: concordance.compute_concordance_metrics(
                concordance.pair_alignments(sam_records)
            )
        )
    else:
        steps.append(
            lambda: mapping.mapping_metrics(fragments, analysis.alignment.max_loci)
        )
        steps.append(
            lambda: mapping.splice_metrics(fragments, targets.genome, targets.introns)
        )
    if analysis.rna_metrics:
        steps.append(
            lambda: rna_metrics.base_region_metrics(
                fragments, region_index, ribosomal is not None
            )
        )
        strand_args = [analysis.strand_specificity], analysis.ignored_contigs
        steps.append(
            lambda: rna_metrics.strand_metrics(fragments, transcripts, *strand_args)
        )
    return union_measures(*run_concurrently(spark, *steps))
