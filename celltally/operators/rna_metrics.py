"""Picard-style RNA-seq metrics: each sample's base distribution by region, strand specificity and gene body coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from celltally.core.frames import (
    with_columns,
    with_columns_once,
    aggregate_by,
    union_all,
)
from celltally.functions.alignments import (
    FAILED_QC,
    first_mate_strand,
    has_flag,
    cigar_length,
)
from celltally.functions.text import literal
from celltally.operators.fragments import (
    FRAGMENT_KEY,
    explode_aligned_blocks,
    explode_mate_records,
)
from celltally.operators.intervals import IntervalIndex, compute_depth_runs
from celltally.operators.measures import aggregate_sample_metrics

# Regions in order of precedence. A position that falls in none of them is intergenic.
REGIONS = ("ribosomal", "coding", "utr", "intronic")

# SQL expressions for the (correct, incorrect) strand record counts under each strand specificity.
SPECIFICITIES = {
    "NONE": ("0L", "0L"),
    "FIRST_READ_TRANSCRIPTION_STRAND": ("agreeing", "disagreeing"),
    "SECOND_READ_TRANSCRIPTION_STRAND": ("disagreeing", "agreeing"),
}


def _mask_qc_failed_records(fragments: DataFrame) -> DataFrame:
    """Return the primary records. QC failures are nulled out rather than dropped so that their sample still appears."""
    failed_qc = has_flag(FAILED_QC)
    mask_exprs = {
        name: f"if({failed_qc}, NULL, {name})"
        for name in ("contig", "cigar", "read_len")
    }
    return with_columns(
        explode_mate_records(fragments.select(*FRAGMENT_KEY, "mate1", "mate2")),
        **mask_exprs,
    )


def build_region_index(
    transcripts: DataFrame, ribosomal: DataFrame | None = None
) -> IntervalIndex:
    """Build an index of disjoint genomic intervals, each labelled with its highest-precedence `region`."""
    exons = transcripts.selectExpr("contig", "cds_start", "cds_end", "inline(exons)")
    coding_exons = exons.filter("start_pos <= cds_end AND end_pos >= cds_start")
    intervals_by_region = {
        "ribosomal": ribosomal,
        "coding": with_columns(
            coding_exons,
            start_pos="greatest(start_pos, cds_start)",
            end_pos="least(end_pos, cds_end)",
        ),
        "utr": exons,
        "intronic": with_columns(transcripts, start_pos="tx_start", end_pos="tx_end"),
    }
    intervals = union_all(
        df.selectExpr("contig", "start_pos", "end_pos", f"'{region}' AS region")
        for region, df in intervals_by_region.items()
        if df is not None
    )
    depth_runs = compute_depth_runs(
        intervals, **{region: f"int(region = '{region}')" for region in REGIONS}
    )
    when_clauses = " ".join(f"WHEN {region} > 0 THEN '{region}'" for region in REGIONS)
    return IntervalIndex.of(
        depth_runs.selectExpr(
            "contig", "start_pos", "end_pos", f"CASE {when_clauses} END AS region"
        )
    )


def base_region_metrics(
    fragments: DataFrame, region_index: IntervalIndex, ribosomal: bool = True
) -> DataFrame:
    """Count each sample's total bases, aligned bases and aligned bases per region. `fragments` is scanned twice.

    Set `ribosomal` to False if `build_region_index` was given no ribosomal intervals, to omit that metric rather than report 0.
    """
    records = _mask_qc_failed_records(fragments)
    lengths = records.selectExpr(
        "sample_name", "read_len", f"{cigar_length('M=X')} AS aligned"
    )
    overlaps = region_index.join(explode_aligned_blocks(records)).select(
        "sample_name", "region", "overlap"
    )
    metric_exprs = {
        "pf_bases": "sum(read_len)",
        "pf_aligned_bases": "sum(aligned)",
        **{
            f"{region}_bases": f"sum(if(region = '{region}', overlap, 0))"
            for region in REGIONS
        },
        "intergenic_bases": "sum(aligned) - coalesce(sum(overlap), 0)",
    }
    if not ribosomal:
        del metric_exprs["ribosomal_bases"]
    return aggregate_sample_metrics(
        union_all([lengths, overlaps]),
        {f"QC_picard_{name}": expr for name, expr in metric_exprs.items()},
    )


def strand_metrics(
    fragments: DataFrame,
    transcripts: DataFrame,
    specificities: Sequence[str] = tuple(SPECIFICITIES),
    ignored_contigs: Sequence[str] = (),
) -> DataFrame:
    """Count correct-strand, incorrect-strand and ignored records per sample and `specificity`.

    A record is classified only if all the exons it overlaps share the same gene and strand.
    """
    is_ignored = (
        f"contig IN ({', '.join(map(literal, ignored_contigs))})"
        if ignored_contigs
        else "false"
    )
    records = with_columns(_mask_qc_failed_records(fragments), ignored=is_ignored)
    if set(specificities) == {"NONE"}:
        classified = with_columns(records, agrees="boolean(NULL)")
    else:
        exons = (
            transcripts.selectExpr("contig", "gene", "strand", "inline(exons)")
            .drop("offset")
            .distinct()
        )
        overlaps = IntervalIndex.of(exons).join(
            explode_aligned_blocks(records), "left", "NOT ignored"
        )
        is_unambiguous = "min(gene) = max(gene) AND min(strand) = max(strand)"
        strand_matches = (
            f"if({is_unambiguous}, max(strand = {first_mate_strand()}), NULL)"
        )
        classified = aggregate_by(
            overlaps, [*FRAGMENT_KEY, "mate", "ignored"], agrees=strand_matches
        )
    counts = aggregate_by(
        classified,
        ["sample_name"],
        ignored="count_if(ignored)",
        agreeing="count_if(agrees)",
        disagreeing="count_if(NOT agrees)",
    )
    features = ("ignored_reads", "correct_strand_reads", "incorrect_strand_reads")
    stack_rows = [
        f"'{specificity}', 'QC_picard_{feature}', {count_expr}"
        for specificity in specificities
        for feature, count_expr in zip(
            features, ("ignored", *SPECIFICITIES[specificity])
        )
    ]
    return counts.selectExpr(
        "sample_name",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (specificity, feature, tally)",
    )


def gene_body_coverage(
    fragments: DataFrame, transcripts: DataFrame, num_bins: int = 100
) -> DataFrame:
    """Compute each sample's 5' to 3' coverage along each gene's longest transcript, in `num_bins` equal-width bins.

    Aligned blocks are split across bins arithmetically rather than exploded into single bases.
    `relative_coverage` is a bin's `bases` divided by the sample's mean per bin.
    """
    longest_transcripts = aggregate_by(
        transcripts,
        ["gene"],
        best="max(struct(length, -line_no AS priority, contig, strand, exons))",
    )
    exons = longest_transcripts.selectExpr(
        "best.contig", "best.strand", "best.length", "inline(best.exons)"
    )
    overlaps = IntervalIndex.of(exons).join(
        explode_aligned_blocks(_mask_qc_failed_records(fragments)), "left"
    )
    # Each overlap covers the half-open range [`low`, `high`) in 0-based transcript coordinates from the 5' end.
    forward_offset = "offset + greatest(start_pos, feature_start) - feature_start"
    binned_overlaps = with_columns_once(
        overlaps,
        low=f"if(strand = '+', {forward_offset}, length - ({forward_offset}) - overlap)",
    ).selectExpr(
        "sample_name",
        "length",
        "low",
        "low + overlap AS high",
        f"explode_outer(sequence({num_bins} * low div length, {num_bins} * (low + overlap - 1) div length)) AS bin_no",
    )
    bin_low, bin_high = (
        f"(({edge}) * length + {num_bins - 1}) div {num_bins}"
        for edge in ("bin_no", "bin_no + 1")
    )
    bin_coverage = aggregate_by(
        binned_overlaps,
        ["sample_name", "bin_no"],
        bases=f"sum(least(high, {bin_high}) - greatest(low, {bin_low}))",
    )
    profiles = aggregate_by(
        bin_coverage,
        ["sample_name"],
        by_bin="map_from_entries(collect_list(if(bin_no IS NULL, NULL, struct(int(bin_no), bases))))",
        total="sum(bases)",
    )
    bin_bases = "coalesce(try_element_at(by_bin, bin_no), 0)"
    return profiles.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin_no"
    ).selectExpr(
        "sample_name",
        "bin_no",
        f"{bin_bases} AS bases",
        f"try_divide({bin_bases}, total / {num_bins}) AS relative_coverage",
    )
