"""Match mate alignments and classify read pairs by concordance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import Lookup
from celltally.core.scratch import checkpoint
from celltally.functions.alignments import (
    PAIRED,
    SUPPLEMENTARY,
    end_position,
    has_flag,
    record_strand,
)
from celltally.functions.facing import count_inward_pairs, min_inward_pair_span
from celltally.operators.fragments import FRAGMENT_KEY, IS_PRIMARY_CANDIDATE
from celltally.operators.measures import aggregate_sample_metrics

MAX_PAIR_SPAN = 20_000
MAX_JOINED_PLACEMENTS = 100

# Join key: alignments can be concordant only if they match on these columns.
_BIN_KEY = [*FRAGMENT_KEY, "contig", "forward_mate", "band"]


def _assign_position_bins(alignments: DataFrame, max_span: int) -> DataFrame:
    """Bin reverse alignments by end position, and replicate forward ones to every bin where a mate could end."""
    bin_width = 4 * max_span
    bins_sql = f"if(strand = '+', sequence(pos div {bin_width}, (pos + {max_span - 1}) div {bin_width}), array(end_pos div {bin_width}))"
    return alignments.filter("pos IS NOT NULL").selectExpr(
        *FRAGMENT_KEY,
        "contig",
        "if(strand = '+', mate, 3 - mate) AS forward_mate",
        f"explode({bins_sql}) AS band",
        "strand",
        "pos",
        "end_pos",
    )


def _match_by_join(binned: DataFrame, max_span: int) -> DataFrame:
    reverse = binned.filter("strand = '-'").selectExpr(
        *_BIN_KEY, "pos AS back_pos", "end_pos AS back_end"
    )
    return (
        binned.filter("strand = '+'")
        .join(reverse, _BIN_KEY)
        .filter("pos <= back_end")
        .selectExpr(
            *FRAGMENT_KEY,
            "1L AS combinations",
            "greatest(end_pos, back_end) - least(pos, back_pos) + 1 AS span",
        )
        .filter(f"span <= {max_span}")
    )


def _match_by_counting(binned: DataFrame, max_span: int) -> DataFrame:
    def count_pairs(group: pa.Table) -> pa.Table:
        bounds = np.column_stack([group["pos"], group["end_pos"]])
        is_forward = pc.equal(group["strand"], "+").to_numpy()
        pair_args = bounds[is_forward], bounds[~is_forward], max_span
        stats = {
            "combinations": count_inward_pairs(*pair_args),
            "span": min_inward_pair_span(*pair_args),
        }
        key_columns = {name: group[name][:1] for name in FRAGMENT_KEY}
        return pa.table(
            key_columns
            | {name: pa.array([value], pa.int64()) for name, value in stats.items()}
        )

    schema = "read_id string, sample_name string, combinations bigint, span bigint"
    return binned.groupBy(*_BIN_KEY).applyInArrow(count_pairs, schema)


def _count_concordant_combinations(alignments: DataFrame, max_span: int) -> DataFrame:
    """Return partial counts of each fragment's concordant `combinations`, with their minimum `span`.

    Most fragments have few alignments and use a self-join. That join would be quadratic for a
    skewed read id shared by many reads, so those combinations are counted by sorting within each bin.
    """
    binned = with_columns(
        _assign_position_bins(alignments, max_span),
        key=f"xxhash64({', '.join(FRAGMENT_KEY)})",
    )
    skewed_keys = Lookup.of(
        aggregate_by(binned, ["key"], size="count(*)").filter(
            f"size > {MAX_JOINED_PLACEMENTS}"
        )
    )
    if skewed_keys.is_empty:
        return _match_by_join(binned, max_span)
    non_skewed, skewed = (
        skewed_keys.join(binned, ["key"], how) for how in ("left_anti", "left_semi")
    )
    return _match_by_join(non_skewed, max_span).unionByName(
        _match_by_counting(skewed, max_span)
    )


def pair_alignments(records: DataFrame, max_span: int = MAX_PAIR_SPAN) -> DataFrame:
    """Return one row per fragment with paired, hits1, hits2, concordant_hits, min_span and pair_class.

    `hits1` and `hits2` count each mate's distinct alignments, including secondary ones. Two are
    concordant if they face inward on the same contig and span at most `max_span`. A pair with no
    concordant combination is discordant if both mates align exactly once, and unpaired otherwise.
    """
    with_strand = with_columns(
        records.filter(f"NOT {has_flag(SUPPLEMENTARY)}"),
        strand=f"nvl2(pos, {record_strand()}, NULL)",
    )
    deduplicated = aggregate_by(
        with_strand,
        [*FRAGMENT_KEY, "mate", "contig", "pos", "strand", "cigar"],
        earliest=f"min(if({IS_PRIMARY_CANDIDATE}, struct(file_name, line_no, {has_flag(PAIRED)} AS paired), NULL))",
    )
    alignments = checkpoint(
        with_columns(deduplicated, end_pos=end_position()).drop("cigar")
    )
    fragments = aggregate_by(
        union_all([alignments, _count_concordant_combinations(alignments, max_span)]),
        FRAGMENT_KEY,
        paired="greatest(min(if(mate = 1, earliest, NULL)).paired, min(if(mate = 2, earliest, NULL)).paired)",
        hits1="count_if(mate = 1 AND pos IS NOT NULL)",
        hits2="count_if(mate = 2 AND pos IS NOT NULL)",
        concordant_hits="coalesce(sum(combinations), 0)",
        min_span="min(span)",
    )
    pair_class_sql = """CASE WHEN NOT paired THEN NULL WHEN concordant_hits > 0 THEN 'concordant'
        WHEN hits1 = 1 AND hits2 = 1 THEN 'discordant' ELSE 'unpaired' END"""
    return with_columns(
        fragments.filter("paired IS NOT NULL"), pair_class=pair_class_sql
    )


def compute_concordance_metrics(pairs: DataFrame) -> DataFrame:
    """Aggregate `pair_alignments` output per sample, using HISAT2 summary metric names."""
    hit_conditions = {"0_times": "= 0", "exactly_1_time": "= 1", ">1_times": "> 1"}
    metrics = {
        "reads;_of_these:": "count(*)",
        "were_paired;_of_these:": "count_if(paired)",
        "were_unpaired;_of_these:": "count_if(NOT paired)",
        "aligned_discordantly_1_time": "count_if(pair_class = 'discordant')",
    }
    for name, condition in hit_conditions.items():
        metrics[f"aligned_concordantly_{name}"] = (
            f"count_if(paired AND concordant_hits {condition})"
        )
        metrics[f"aligned_{name}"] = (
            f"count_if((NOT paired OR pair_class = 'unpaired') AND hits1 {condition})"
            f" + count_if(pair_class = 'unpaired' AND hits2 {condition})"
        )
    return aggregate_sample_metrics(
        pairs, {f"QC_HISAT_{name}": sql for name, sql in metrics.items()}
    )


def compute_pair_span_percentiles(
    pairs: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate span percentiles per sample, over pairs with exactly one concordant combination.

    The columns are sample_name, pct, pairs and span. The rank error is at most 0.1%.
    """
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    span_stats = aggregate_by(
        pairs.filter("paired AND concordant_hits = 1"),
        ["sample_name"],
        pairs="count(*)",
        spans=f"percentile_approx(min_span, array({quantiles_sql}), 1000)",
    )
    explode_sql = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), spans)) AS (pct, span)"
    return span_stats.selectExpr("sample_name", "pairs", explode_sql).select(
        "sample_name", "pct", "pairs", "span"
    )
