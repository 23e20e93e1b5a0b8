"""Assign fragments to genes using featureCounts (overlap) or htseq-count (set) semantics.

Both counters add columns to the fragments. As long as the annotation is small enough to broadcast,
they preserve the partitioning from `build_primary_fragments` and add no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import densify
from celltally.functions.alignments import first_mate_strand, cigar_length
from celltally.operators.annotation import build_exon_index, build_segment_index
from celltally.operators.fragments import (
    FRAGMENT_KEY,
    explode_aligned_blocks,
    explode_mate_records,
)
from celltally.operators.intervals import IntervalIndex
from celltally.operators.measures import ASSIGNED_READS, aggregate_sample_metrics

# Join conditions restricting which exons a record can match, keyed by the expected strand of mate 1.
STRANDEDNESS_CONDITIONS = {
    "none": "true",
    "forward": f"gene_strand IN ('.', {first_mate_strand()})",
    "reverse": f"gene_strand != {first_mate_strand()}",
}

_GENE_INTERSECTION_SQL = "filter(get(gene_sets, 0), gene -> forall(gene_sets, genes -> array_contains(genes, gene)))"
_ALIGNED_BASES_SQL = " + ".join(
    f"coalesce({cigar_length('M=X', f'mate{mate}.cigar')}, 0)" for mate in (1, 2)
)
SET_MODES = {
    "union": "array_distinct(flatten(gene_sets))",
    "intersection-strict": f"if(annotated_bases = {_ALIGNED_BASES_SQL}, {_GENE_INTERSECTION_SQL}, NULL)",
    "intersection-nonempty": _GENE_INTERSECTION_SQL,
}


def _aggregate_fragment_overlaps(
    fragments: DataFrame, index: IntervalIndex, strandedness: str, **aggregates: str
) -> DataFrame:
    """Add aggregates over the features that overlap each fragment's aligned blocks."""
    overlaps = index.join(
        explode_aligned_blocks(explode_mate_records(fragments)),
        "left",
        f"is_unique AND {STRANDEDNESS_CONDITIONS[strandedness]}",
    )
    passthrough_aggs = {
        name: f"first({name})" for name in fragments.columns if name not in FRAGMENT_KEY
    }
    return aggregate_by(overlaps, FRAGMENT_KEY, **passthrough_aggs, **aggregates)


def _assign_status(
    df: DataFrame, min_mapq: int, failure_statuses: Sequence[str]
) -> DataFrame:
    """Replace `candidates` with `status` and `gene`, using the counter's names for the five failure conditions."""
    failure_conditions = (
        "loci IS NULL",
        "loci > 1",
        f"lowest_mapq < {min_mapq}",
        "coalesce(array_size(candidates), 0) = 0",
        "array_size(candidates) > 1",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for condition, status in zip(failure_conditions, failure_statuses, strict=True)
    )
    with_status = with_columns(df, status=f"CASE {when_clauses} ELSE 'assigned' END")
    return with_columns(
        with_status, gene="if(status = 'assigned', get(candidates, 0), NULL)"
    ).drop("candidates")


@dataclass(frozen=True)
class OverlapCounter:
    """Assigns a fragment if exactly one gene's exons overlap a mate by at least `min_overlap` distinct positions.

    Genes overlapped by both mates take precedence over those overlapped by only one. The status is the
    first that applies of unmapped, multimapping, mappingquality, nofeatures, ambiguity and assigned.
    """

    strandedness: str = "none"
    min_mapq: int = 0
    min_overlap: int = 1

    failures: ClassVar[Sequence[str]] = (
        "unmapped",
        "multimapping",
        "mappingquality",
        "nofeatures",
        "ambiguity",
    )

    @property
    def metrics(self) -> dict[str, str]:
        """Mapping from each metric name to the status it counts."""
        return {ASSIGNED_READS: "assigned"} | {
            f"QC_featureCount_unassigned_{name}": name for name in self.failures
        }

    def index(self, exons: DataFrame) -> IntervalIndex:
        """Build the annotation index used by `assign`."""
        return build_exon_index(exons)

    def _genes_hit(self, mate: int) -> str:
        """Return a SQL aggregate for a mate's genes. Overlaps are scanned by gene and start to avoid double counting."""
        if self.min_overlap <= 1:
            return f"collect_set(if(mate = {mate}, gene, NULL))"
        overlap_struct = "struct(gene, greatest(start_pos, feature_start) AS low, least(end_pos, feature_end) AS high)"
        sorted_overlaps = f"sort_array(collect_set(if(mate = {mate} AND gene IS NOT NULL, {overlap_struct}, NULL)))"
        overlap_length = f"""aggregate(filter({sorted_overlaps}, piece -> piece.gene = name), struct(0L AS total, 0L AS reached),
            (seen, piece) -> struct(
                seen.total + greatest(piece.high - greatest(piece.low - 1, seen.reached), 0) AS total,
                greatest(seen.reached, piece.high) AS reached)).total"""
        return f"filter(array_distinct({sorted_overlaps}.gene), name -> {overlap_length} >= {self.min_overlap})"

    def assign(self, fragments: DataFrame, index: IntervalIndex) -> DataFrame:
        """Add the `status` and `gene` columns."""
        mate_gene_aggs = {f"genes{mate}": self._genes_hit(mate) for mate in (1, 2)}
        overlaps = _aggregate_fragment_overlaps(
            fragments, index, self.strandedness, **mate_gene_aggs
        )
        candidates = "if(arrays_overlap(genes1, genes2), array_intersect(genes1, genes2), concat(genes1, genes2))"
        return _assign_status(
            with_columns(overlaps, candidates=candidates).drop(*mate_gene_aggs),
            self.min_mapq,
            self.failures,
        )


@dataclass(frozen=True)
class SetCounter:
    """Assigns a fragment based on the set of genes with an exon at each of its aligned bases.

    Depending on the mode, the candidates are the union of these sets, their intersection (strict), or the
    intersection of the non-empty sets. The status is the first that applies of not_aligned,
    alignment_not_unique, too_low_aQual, no_feature, ambiguous and assigned.
    """

    modes: Sequence[str] = ("union",)
    strandedness: str = "forward"
    min_mapq: int = 10

    failures: ClassVar[Sequence[str]] = (
        "not_aligned",
        "alignment_not_unique",
        "too_low_aQual",
        "no_feature",
        "ambiguous",
    )

    @property
    def metrics(self) -> dict[str, str]:
        """Mapping from each metric name to the status it counts."""
        return {f"QC_HTSeq_{name}": name for name in self.failures}

    @property
    def intersects(self) -> bool:
        """Whether any mode needs the exact gene set at each base. Union mode only needs the overlapping exons."""
        return set(self.modes) != {"union"}

    def index(self, exons: DataFrame) -> IntervalIndex:
        """Build the annotation index used by `assign`."""
        return (
            build_segment_index(exons, stranded=self.strandedness != "none")
            if self.intersects
            else build_exon_index(exons)
        )

    def assign(self, fragments: DataFrame, index: IntervalIndex) -> DataFrame:
        """Add the `set_mode`, `status` and `gene` columns, returning one row per fragment and mode."""
        gene_sets_expr = (
            "collect_set(genes)" if self.intersects else "array(collect_set(gene))"
        )
        overlaps = _aggregate_fragment_overlaps(
            fragments,
            index,
            self.strandedness,
            gene_sets=gene_sets_expr,
            annotated_bases="sum(overlap)",
        )
        mode_structs = ", ".join(
            f"struct('{mode}' AS set_mode, {SET_MODES[mode]} AS candidates)"
            for mode in self.modes
        )
        overlaps = overlaps.selectExpr(
            "* EXCEPT (gene_sets, annotated_bases)", f"inline(array({mode_structs}))"
        )
        return _assign_status(overlaps, self.min_mapq, self.failures)


Counter = OverlapCounter | SetCounter


def assign(
    fragments: DataFrame, exons: DataFrame, counter: Counter = OverlapCounter()
) -> DataFrame:
    """Add each fragment's assignment `status` and, for assigned fragments, the `gene`."""
    return counter.assign(fragments, counter.index(exons))


def assign_with_both_counters(fragments: DataFrame, exons: DataFrame) -> DataFrame:
    """Run both counters with default settings, adding overlap_status, overlap_gene, union_status and union_gene."""
    index = build_exon_index(exons)
    for prefix, counter in (("overlap", OverlapCounter()), ("union", SetCounter())):
        column_mapping = {"status": f"{prefix}_status", "gene": f"{prefix}_gene"}
        fragments = counter.assign(fragments, index).withColumnsRenamed(column_mapping)
    return fragments


def compute_assignment_metrics(
    assignments: DataFrame, **counter_by_column: Counter
) -> DataFrame:
    """Count each sample's fragments by status, e.g. `compute_assignment_metrics(df, status=counter)`."""
    count_exprs = {
        metric: f"count_if({column} = '{status}')"
        for column, counter in counter_by_column.items()
        for metric, status in counter.metrics.items()
    }
    return aggregate_sample_metrics(assignments, count_exprs)


def compare_counters(assignments: DataFrame) -> DataFrame:
    """Count each sample's fragments by the pair of statuses from `assign_with_both_counters`."""
    keys = ["sample_name", "overlap_status", "union_status"]
    return aggregate_by(
        assignments,
        keys,
        fragments="count(*)",
        same_gene="count_if(overlap_gene = union_gene)",
    )


def count_genes(assignments: DataFrame, exons: DataFrame | None = None) -> DataFrame:
    """Count assigned fragments per sample and gene, returning (sample_name, gene, tally).

    If `exons` is given, every sample also gets a zero count for each remaining annotated gene. This
    produces the full dense matrix, so omit it for studies with very many cells.
    """
    counts = aggregate_by(assignments, ["sample_name", "gene"], tally="count(*)")
    if exons is None:
        return counts.filter("gene IS NOT NULL")
    return densify(
        counts, "sample_name", "gene", "tally", exons.select("gene").distinct()
    ).fillna(0)


def count_exons(fragments: DataFrame, exons: DataFrame) -> DataFrame:
    """Count each sample's uniquely mapped fragments overlapping each distinct (gene, contig, start_pos, end_pos)."""
    index = IntervalIndex.of(
        exons.select("contig", "start_pos", "end_pos", "gene").distinct()
    )
    overlaps = index.join(
        explode_aligned_blocks(explode_mate_records(fragments.filter("is_unique")))
    ).selectExpr(
        *FRAGMENT_KEY,
        "gene",
        "contig",
        "feature_start AS start_pos",
        "feature_end AS end_pos",
    )
    return aggregate_by(
        overlaps.distinct(),
        ["sample_name", "gene", "contig", "start_pos", "end_pos"],
        fragments="count(*)",
    )
