"""Counts and QC metrics computed from externally produced alignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import run_concurrently
from celltally.core.scratch import checkpoint
from celltally.operators import (
    abundance,
    assembly,
    assignment,
    concordance,
    depth,
    gene_groups,
    mapping,
    rna_metrics,
    splice_states,
)
from celltally.operators.fragments import mark_primary
from celltally.plans.duplicates import mark_duplicates
from celltally.queries.study import Study
from celltally.sinks.table import StoredTable
from celltally.sources.lines import get_rejected_lines
from celltally.sources.refflat import get_known_introns
from celltally.sources.sam import validate_sam_lines, get_valid_records


def read_sam(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid SAM records with each mate's primary record flagged; write invalid lines to `rejected`."""
    study = Study(spark, folder)
    validated = validate_sam_lines(study.lines("sam_lines"))
    records, _ = run_concurrently(
        spark,
        lambda: checkpoint(get_valid_records(validated)),
        lambda: StoredTable(spark, study.new_output("rejected")).replace(
            get_rejected_lines(validated)
        ),
    )
    return mark_primary(records)


def pair_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Count each read pair's alignments and classify the pair as concordant, discordant or unpaired."""
    pairs = concordance.pair_alignments(Study(spark, folder).records()).filter("paired")
    return pairs.select(
        "sample_name",
        "read_id",
        "hits1",
        "hits2",
        "concordant_hits",
        "min_span",
        "pair_class",
    )


def concordance_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-sample alignment metrics for read pairs and unpaired mates."""
    return concordance.compute_concordance_metrics(
        concordance.pair_alignments(Study(spark, folder).records())
    )


def approx_pair_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five approximate percentiles of each library's pair spans."""
    return concordance.compute_pair_span_percentiles(
        concordance.pair_alignments(Study(spark, folder).records())
    )


def mapping_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sample's fragments: input, uniquely mapped, multi-mapped and mapped to too many loci."""
    return mapping.mapping_metrics(Study(spark, folder).fragments())


def splice_junction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observed splice junction with its motif, annotation status and read support."""
    study = Study(spark, folder)
    junctions, genome = run_concurrently(
        spark,
        lambda: checkpoint(mapping.count_junction_support(study.fragments())),
        study.genome,
    )
    return mapping.annotate_junctions(
        junctions, genome, get_known_introns(study.transcripts())
    ).select(
        *mapping.JUNCTION_KEY,
        "motif",
        "annotated",
        "unique_fragments",
        "other_fragments",
        "samples",
    )


def splice_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sample's splices: total, annotated and per motif."""
    study = Study(spark, folder)
    fragments, genome = run_concurrently(
        spark, lambda: checkpoint(study.fragments()), study.genome
    )
    return mapping.splice_metrics(
        fragments, genome, get_known_introns(study.transcripts())
    )


def assign_by_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fragment's assignment status and gene using the default overlap counter."""
    study = Study(spark, folder)
    return assignment.assign(study.fragments(), study.exons()).select(
        "sample_name", "read_id", "status", "gene"
    )


def assign_by_set_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fragment's assignment status and gene using the stranded set counter, in all three modes."""
    study = Study(spark, folder)
    assigned = assignment.assign(
        study.fragments(),
        study.exons(),
        assignment.SetCounter(list(assignment.SET_MODES)),
    )
    return assigned.select("sample_name", "read_id", "set_mode", "status", "gene")


def assignment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sample's fragments by assignment status, using both counters' metric names."""
    study = Study(spark, folder)
    assigned = assignment.assign_with_both_counters(study.fragments(), study.exons())
    return assignment.compute_assignment_metrics(
        assigned,
        overlap_status=assignment.OverlapCounter(),
        union_status=assignment.SetCounter(),
    )


def compare_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the two counters' assignments for each sample."""
    study = Study(spark, folder)
    return assignment.compare_counters(
        assignment.assign_with_both_counters(study.fragments(), study.exons())
    )


def count_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Count fragments per sample and gene. The result is sparse (no zeros), so it scales to millions of cells."""
    study = Study(spark, folder)
    return assignment.count_genes(assignment.assign(study.fragments(), study.exons()))


def count_exons(spark: SparkSession, folder: str) -> DataFrame:
    """Count uniquely mapped fragments per sample and exon."""
    study = Study(spark, folder)
    return assignment.count_exons(study.fragments(), study.exons())


def base_region_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sample's aligned bases in ribosomal, coding, UTR, intronic and intergenic regions."""
    study = Study(spark, folder)
    fragments, regions = run_concurrently(
        spark,
        lambda: checkpoint(study.fragments()),
        lambda: rna_metrics.build_region_index(
            study.transcripts(), study.exons().filter("gene_type = 'rRNA'")
        ),
    )
    return rna_metrics.base_region_metrics(fragments, regions)


def strand_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sample's records on the correct and incorrect strand, excluding mitochondrial records."""
    study = Study(spark, folder)
    return rna_metrics.strand_metrics(
        study.fragments(), study.transcripts(), ignored_contigs=["chrM"]
    )


def gene_body_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sample's 5' to 3' transcript coverage, which reveals RNA degradation."""
    study = Study(spark, folder)
    return rna_metrics.gene_body_coverage(study.fragments(), study.transcripts())


def coverage_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute genome-wide read depth, pooled across all samples."""
    return depth.coverage_depth(Study(spark, folder).fragments())


def approx_library_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct molecules in each library."""
    return depth.library_complexity(Study(spark, folder).fragments())


def downsample_saturation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sample's saturation curve: the number of genes detected after downsampling its fragments."""
    study = Study(spark, folder)
    return depth.saturation_curve(assignment.assign(study.fragments(), study.exons()))


def rescue_multimappers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fragment counts per sample and gene after distributing multi-mapped and ambiguous fragments."""
    study = Study(spark, folder)
    return abundance.rescue_multimappers(study.records(), study.exons())


def estimate_isoforms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fragment counts per sample and annotated transcript."""
    study = Study(spark, folder)
    return abundance.estimate_isoforms(study.fragments(), study.transcripts())


def group_confusable_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Group genes that cannot be distinguished by their reads."""
    study = Study(spark, folder)
    return gene_groups.group_confusable_genes(study.records(), study.exons())


def assemble_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the known and novel transcripts supported by the alignments, with their abundance."""
    study = Study(spark, folder)
    return assembly.assemble_transcripts(study.fragments(), study.transcripts())


def mark_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write copies of the SAM files with duplicates flagged, and return one row per record."""
    study = Study(spark, folder)
    return mark_duplicates(
        spark, study.location("sam_lines"), study.new_output("marked")
    )


def count_splice_states(spark: SparkSession, folder: str) -> DataFrame:
    """Count spliced, unspliced and ambiguous fragments per sample and gene."""
    study = Study(spark, folder)
    return splice_states.count_splice_states(study.fragments(), study.transcripts())
