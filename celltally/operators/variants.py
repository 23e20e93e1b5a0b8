"""Call substitutions, insertions and deletions from a pileup of each sample's alignments.

Bases that match the reference are never counted individually. Differences are aggregated map-side and depth is
computed from pre-aggregated blocks, which avoids skew even when one gene accounts for a third of all reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from celltally.core.frames import (
    run_concurrently,
    with_columns,
    with_columns_once,
    aggregate_by,
    union_all,
)
from celltally.core.joins import join_lookup
from celltally.core.scratch import checkpoint, checkpoint_and_aggregate
from celltally.functions.alignments import aligned_blocks, parse_cigar
from celltally.functions.reads import PHRED_OFFSET, reverse_complement
from celltally.operators.intervals import IntervalIndex
from celltally.operators.sequences import SequenceTiles
from celltally.sources.fasta import TILE_OVERLAP

FRAGMENT_CONTIG_KEY = ["line_no", "file_name", "sample_name", "contig"]
VARIANT_KEY = ["sample_name", "contig", "pos", "ref_bases", "alt_bases", "kind"]
RAW_INDEL_KEY = ["contig", "site", "size", "inserted"]


@dataclass(frozen=True)
class CallerSettings:
    """Variant calling thresholds.

    A call needs at least `min_support` supporting fragments, making up at least `min_percent` of the
    depth at its position. Bases below `min_quality` do not count as evidence for a substitution.
    """

    min_quality: int = 20
    min_support: int = 2
    min_percent: int = 20


def _group_hits_by_fragment(hits: DataFrame) -> DataFrame:
    """Group unique hits by fragment and contig, collecting `covered` blocks and `mates` with mismatches or indels."""
    oriented_df = with_columns(
        hits.filter("nh = 1"),
        seq=f"binary(if(strand = '-', {reverse_complement('seq')}, seq))",
        qual="binary(if(strand = '-', reverse(qual), qual))",
    )
    variant_mate_expr = "if(mismatches > 0 OR cigar RLIKE '[ID]', struct(pos, cigar, mismatches, seq, qual), NULL)"
    covered_expr = f"sort_array(flatten(collect_list({aligned_blocks()})))"
    return aggregate_by(
        oriented_df.repartition(*FRAGMENT_CONTIG_KEY),
        FRAGMENT_CONTIG_KEY,
        covered=covered_expr,
        mates=f"collect_list({variant_mate_expr})",
    )


def _extract_substitutions(
    cigar_ops_df: DataFrame, genome: SequenceTiles, min_quality: int
) -> DataFrame:
    aligned_df = cigar_ops_df.filter("code = 'M' AND mismatches > 0").drop("covered")
    mismatched_df = genome.with_bases(aligned_df, "site", "size", "bases").filter(
        "bases != substr(seq, offset + 1, size)"
    )
    per_base_df = mismatched_df.selectExpr(
        "*", "explode(sequence(1, size)) AS place"
    ).selectExpr(
        *FRAGMENT_CONTIG_KEY,
        "site + place - 1 AS pos",
        "string(substr(bases, place, 1)) AS ref_bases",
        "string(substr(seq, offset + place, 1)) AS alt_bases",
        f"ascii(string(substr(qual, offset + place, 1))) - {PHRED_OFFSET} AS quality",
    )
    substitutions_df = per_base_df.filter(
        f"ref_bases != alt_bases AND 'N' NOT IN (ref_bases, alt_bases) AND quality >= {min_quality}"
    )
    return with_columns(
        substitutions_df.drop("quality"), kind="'substitution'", is_covered="true"
    )


def left_align_indels(indels: DataFrame, genome: SequenceTiles) -> DataFrame:
    """Add the `kind` and left-aligned alleles of each `RAW_INDEL_KEY` row, anchored on the preceding base at `pos`.

    An input row is an insertion of `inserted` before `site`, or a deletion of `size` bases starting at `site`
    if `inserted` is empty. Each iteration shifts an indel as far as a single tile lookup allows, and only
    indels still inside a repeat need another iteration.
    """
    with_ref_df = genome.with_bases(indels, "site", "size", "bases")
    pending_df = with_ref_df.selectExpr(
        *RAW_INDEL_KEY,
        "site - 1 AS pos",
        "if(inserted = '', string(bases), inserted) AS bases",
    )
    converged_dfs = []
    while True:
        flank_length_expr = f"least(pos, {TILE_OVERLAP})"
        with_flank_df = genome.with_bases(
            pending_df, f"pos - {flank_length_expr} + 1", flank_length_expr, "before"
        )
        mismatch_expr = "string(substr(before, -back - 1, 1)) != substr(bases, size - back % size, 1)"
        with_stop_df = with_columns_once(
            with_flank_df,
            stop=f"get(filter(sequence(0, length(before) - 1), back -> {mismatch_expr}), 0)",
        )
        shifted_df = with_columns(
            with_stop_df, shift="coalesce(stop, length(before) - 1)"
        ).selectExpr(
            *RAW_INDEL_KEY,
            "pos - shift AS pos",
            "substr(repeat(bases, 2), size - shift % size + 1, size) AS bases",
            "stop IS NULL AND pos - shift > 1 AS may_move",
        )
        shifted_df, counts = checkpoint_and_aggregate(
            shifted_df, moving="count_if(may_move)"
        )
        pending_df = shifted_df.filter("may_move")
        converged_dfs.append(shifted_df.filter("NOT may_move"))
        if not counts["moving"]:
            break
    return genome.with_bases(union_all(converged_dfs), "pos", "1", "anchor").selectExpr(
        *RAW_INDEL_KEY,
        "pos",
        "concat(string(anchor), if(inserted = '', bases, '')) AS ref_bases",
        "concat(string(anchor), if(inserted = '', '', bases)) AS alt_bases",
        "if(inserted = '', 'deletion', 'insertion') AS kind",
    )


def _extract_indels(cigar_ops_df: DataFrame, genome: SequenceTiles) -> DataFrame:
    inserted_expr = "if(code = 'I', string(substr(seq, offset + 1, size)), '')"
    indel_ops_df = with_columns(
        cigar_ops_df.filter("code IN ('I', 'D')"), inserted=inserted_expr
    )
    raw_indels_df = indel_ops_df.filter("NOT contains(inserted, 'N')").select(
        *FRAGMENT_CONTIG_KEY, *RAW_INDEL_KEY[1:], "covered"
    )
    normalized_df = join_lookup(
        raw_indels_df,
        left_align_indels(raw_indels_df.select(*RAW_INDEL_KEY).distinct(), genome),
        RAW_INDEL_KEY,
    )
    is_covered_expr = "exists(covered, block -> pos BETWEEN block.start_pos AND block.end_pos) AS is_covered"
    return normalized_df.selectExpr(
        *FRAGMENT_CONTIG_KEY, *VARIANT_KEY[2:], is_covered_expr
    )


def call_variants(
    hits: DataFrame, genome: SequenceTiles, settings: CallerSettings = CallerSettings()
) -> DataFrame:
    """Return `support` and `depth` per called `VARIANT_KEY`, from `explode_hits` rows that include `qual`.

    Only uniquely mapped mates are used, and a fragment counts once even where its mates overlap. `depth`
    is the number of fragments that support the variant or cover its `pos`. Substitutions to or from N and
    insertions containing N are ignored. `genome` must support lookups as long as the longest mate.
    """
    fragments_df = checkpoint(_group_hits_by_fragment(hits))
    cigar_ops_df = fragments_df.selectExpr(
        "* EXCEPT (mates)", "inline(mates)"
    ).selectExpr("*", f"inline({parse_cigar()})")
    observations_df = union_all(
        [
            _extract_substitutions(cigar_ops_df, genome, settings.min_quality),
            _extract_indels(cigar_ops_df, genome),
        ]
    ).distinct()
    support_df = aggregate_by(
        observations_df,
        VARIANT_KEY,
        support="count(*)",
        depth="count_if(NOT is_covered)",
    )

    # Trim each fragment's blocks so they do not overlap, and compute a separate pileup per sample and contig.
    disjoint_blocks_expr = """transform(covered, (block, at) -> struct(
        greatest(block.start_pos, array_max(slice(covered.end_pos, 1, at)) + 1) AS start_pos, block.end_pos))"""
    pileup_key_expr = "concat(sample_name, ' ', contig) AS contig"
    spans_df = fragments_df.selectExpr(
        pileup_key_expr, f"inline({disjoint_blocks_expr})"
    ).filter("start_pos <= end_pos")
    candidates_df, spans_df = run_concurrently(
        hits.sparkSession,
        lambda: checkpoint(support_df.filter(f"support >= {settings.min_support}")),
        lambda: checkpoint(aggregate_by(spans_df, spans_df.columns, depth="count(*)")),
    )
    variant_expr = f"struct({', '.join(VARIANT_KEY)}) AS variant"
    sites_df = candidates_df.selectExpr(
        pileup_key_expr, "pos AS start_pos", "pos AS end_pos", variant_expr
    )
    coverage_df = IntervalIndex.of(sites_df).join(spans_df).select("variant.*", "depth")
    variants_df = aggregate_by(
        union_all([candidates_df, coverage_df]),
        VARIANT_KEY,
        support="sum(support)",
        depth="sum(depth)",
    )
    return variants_df.filter(f"100 * support >= {settings.min_percent} * depth")
