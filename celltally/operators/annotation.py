"""Tables derived from the gene annotation alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.scratch import checkpoint
from celltally.operators.intervals import IntervalIndex, merge_intervals


def build_exon_index(exons: DataFrame) -> IntervalIndex:
    """Build an interval index of the distinct exons, with `gene` and `gene_strand` columns."""
    return IntervalIndex.of(
        exons.selectExpr(
            "contig", "start_pos", "end_pos", "gene", "strand AS gene_strand"
        ).distinct()
    )


def split_gene_segments(exons: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Split exons wherever the set of genes changes, returning one (contig, start_pos, end_pos) row per gene.

    Exons with different `keys` are split independently. After merging each gene's exons, every exon
    boundary changes the gene set, so it is enough to find the boundaries within each merged exon.
    """
    merged_exons = checkpoint(merge_intervals(exons, [*keys, "gene"]))
    breakpoints = merged_exons.selectExpr(
        "contig",
        *(f"{key} AS cut_{key}" for key in keys),
        "explode(array(start_pos, end_pos + 1)) AS start_pos",
    )
    join_condition = " AND ".join(f"{key} = cut_{key}" for key in keys) or "true"
    segments = IntervalIndex.of(merged_exons).join(
        with_columns(breakpoints.distinct(), end_pos="start_pos"), where=join_condition
    )
    exon_window = f"PARTITION BY {', '.join(['contig', *keys, 'gene', 'feature_start'])} ORDER BY start_pos"
    end_expr = f"coalesce(lead(start_pos) OVER ({exon_window}) - 1, feature_end)"
    return segments.selectExpr(
        "contig", *keys, "start_pos", "gene", f"{end_expr} AS end_pos"
    )


def build_segment_index(exons: DataFrame, stranded: bool = True) -> IntervalIndex:
    """Build an interval index of disjoint segments and their `genes`, per `gene_strand` if `stranded`."""
    strands_expr = (
        "if(strand = '.', array('+', '-'), array(strand))" if stranded else "array('.')"
    )
    segments = split_gene_segments(
        exons.selectExpr("*", f"explode({strands_expr}) AS gene_strand"),
        ["gene_strand"],
    )
    keys = ["contig", "gene_strand", "start_pos", "end_pos"]
    return IntervalIndex.of(
        aggregate_by(segments, keys, genes="sort_array(collect_list(gene))")
    )


def flatten_annotation(exons: DataFrame) -> DataFrame:
    """Return the output of `split_gene_segments` with `gene_count`; reads are ambiguous where it exceeds 1."""
    return with_columns(
        split_gene_segments(exons),
        gene_count="int(count(*) OVER (PARTITION BY contig, start_pos))",
    )


def compute_gene_lengths(exons: DataFrame) -> DataFrame:
    """Compute `gene_length` for each `gene` as the number of distinct positions covered by its exons."""
    return aggregate_by(
        merge_intervals(exons, ["gene"]),
        ["gene"],
        gene_length="sum(end_pos - start_pos + 1)",
    )
