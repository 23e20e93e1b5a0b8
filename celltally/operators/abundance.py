"""Allocate fragments to their candidate genes or transcripts by expectation maximisation (EM).

Fragments with the same candidates are first aggregated into equivalence classes, so EM iterates
over a table that barely grows with sequencing depth.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import Lookup, join_lookup
from celltally.core.scratch import checkpoint, checkpoint_and_aggregate, materialize
from celltally.functions.alignments import (
    SUPPLEMENTARY,
    aligned_blocks,
    gaps,
    has_flag,
    cigar_length,
)
from celltally.operators.annotation import build_exon_index
from celltally.operators.fragments import (
    FRAGMENT_KEY,
    IS_PRIMARY_CANDIDATE,
    explode_aligned_blocks,
    explode_mate_records,
)
from celltally.operators.intervals import IntervalIndex
from celltally.sources.refflat import INTRONS

EM_ITERATIONS = 20
MAX_MEMBERS_PER_TASK = 2_000_000


def _run_em_in_tasks(classes: DataFrame, iterations: int) -> DataFrame:
    """Run EM for each sample in memory, within a single task."""

    def run_sample_em(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        candidates = sample["candidates"].combine_chunks()
        members = candidates.flatten()
        class_idx = pc.list_parent_indices(candidates).to_numpy()
        targets = members.field("target").dictionary_encode()
        target_idx = targets.indices.to_numpy()
        lengths = members.field("length").to_numpy()
        fragment_counts = sample["fragments"].to_numpy()[class_idx]
        weights = np.ones(len(targets.dictionary))
        for _ in range(iterations):
            rates = weights[target_idx] / lengths
            weights = np.bincount(
                target_idx,
                fragment_counts * (rates / np.bincount(class_idx, rates)[class_idx]),
            )
        is_singleton = np.bincount(class_idx)[class_idx] == 1
        return pa.table(
            {
                "sample_name": pa.repeat(key[0], len(weights)),
                "target": targets.dictionary,
                "sole_fragments": np.bincount(
                    target_idx, fragment_counts * is_singleton
                ).astype(np.int64),
                "shared_fragments": np.bincount(
                    target_idx, fragment_counts * ~is_singleton
                ).astype(np.int64),
                "expected": weights,
            }
        )

    schema = "sample_name string, target string, sole_fragments bigint, shared_fragments bigint, expected double"
    return classes.groupBy("sample_name").applyInArrow(run_sample_em, schema)


def _run_em_with_joins(classes: DataFrame, iterations: int) -> DataFrame:
    """Run distributed EM for samples of any size, with one join and one materialised weights table per iteration."""
    classes_with_ids = materialize(
        classes.selectExpr("*", "monotonically_increasing_id() AS class_id")
    )
    members = classes_with_ids.selectExpr(
        "sample_name",
        "class_id",
        "fragments",
        "size(candidates) = 1 AS sole",
        "inline(candidates)",
    )
    keys = ["sample_name", "target"]
    weights = with_columns(members.select(*keys).distinct(), expected="1D")
    for _ in range(iterations):
        rates = with_columns(members.join(weights, keys), pull="expected / length")
        allocations = with_columns(
            rates,
            received="fragments * (pull / sum(pull) OVER (PARTITION BY class_id))",
        )
        weights = materialize(aggregate_by(allocations, keys, expected="sum(received)"))
    totals = aggregate_by(
        members,
        keys,
        sole_fragments="sum(if(sole, fragments, 0))",
        shared_fragments="sum(if(sole, 0, fragments))",
    )
    return totals.join(weights, keys)


def estimate_abundance(
    fragments: DataFrame,
    iterations: int = EM_ITERATIONS,
    task_limit: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Estimate the `expected` fragment count per sample and `target`, with `sole_fragments` and `shared_fragments`.

    Each row of `fragments` lists its possible origins in `candidates`, as (target, length). Weights start
    at 1. Each iteration allocates every fragment in proportion to weight / length, then sets each weight
    to the total allocated to its target. Samples whose equivalence classes have at most `task_limit` members
    run in a single task, and larger ones use distributed joins; both give the same results.
    """
    classes = aggregate_by(
        with_columns(fragments, candidates="sort_array(candidates)"),
        ["sample_name", "candidates"],
        fragments="count(*)",
    )
    classes, stats = checkpoint_and_aggregate(classes, members="sum(size(candidates))")
    classes = classes.filter("size(candidates) > 0")
    if (stats["members"] or 0) > task_limit:
        sample_sizes = aggregate_by(
            classes, ["sample_name"], members="sum(size(candidates))"
        )
        large_samples = Lookup.of(sample_sizes.filter(f"members > {task_limit}"))
        if not large_samples.is_empty:
            return _run_em_in_tasks(
                large_samples.join(classes, ["sample_name"], "left_anti"), iterations
            ).unionByName(
                _run_em_with_joins(
                    large_samples.join(classes, ["sample_name"], "left_semi"),
                    iterations,
                )
            )
    return _run_em_in_tasks(classes, iterations)


def find_overlapping_genes(records: DataFrame, exons: DataFrame) -> DataFrame:
    """Return one row per fragment with `genes1` and `genes2`, the genes overlapping any alignment of each mate."""
    hits = build_exon_index(exons).join(
        explode_aligned_blocks(records.filter(f"NOT {has_flag(SUPPLEMENTARY)}")), "left"
    )
    gene_aggs = {
        f"genes{mate}": f"collect_set(if(mate = {mate}, gene, NULL))" for mate in (1, 2)
    }
    return aggregate_by(
        hits, FRAGMENT_KEY, has_primary=f"max({IS_PRIMARY_CANDIDATE})", **gene_aggs
    ).filter("has_primary")


def rescue_multimappers(
    records: DataFrame, exons: DataFrame, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Allocate multi-mapped and ambiguous fragments to their candidate genes instead of discarding them."""
    candidates_sql = "transform(array_union(genes1, genes2), gene -> struct(gene AS target, 1L AS length))"
    abundance = estimate_abundance(
        with_columns(find_overlapping_genes(records, exons), candidates=candidates_sql),
        iterations,
    )
    return abundance.withColumnRenamed("target", "gene")


def find_compatible_transcripts(
    fragments: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Return uniquely mapped fragments that have compatible transcripts, listed by `line_no` in `candidates`.

    A transcript explains the positions of an aligned block that overlap its exons, and those of a gap
    that exactly matches one of its introns. It is compatible if it explains all of the fragment's positions.
    """
    exons_sql = "transform(exons, exon -> struct(exon.start_pos, exon.end_pos))"
    features = transcripts.selectExpr(
        "contig",
        "line_no",
        "length",
        f"posexplode(array({exons_sql}, {INTRONS})) AS (is_intron, spans)",
    ).selectExpr("* EXCEPT (spans)", "inline(spans)")
    positions_sql = " + ".join(
        f"coalesce({cigar_length('MN=X', f'mate{mate}.cigar')}, 0)" for mate in (1, 2)
    )
    spans = (
        explode_mate_records(
            with_columns(fragments.filter("is_unique"), positions=positions_sql)
        )
        .selectExpr(
            *FRAGMENT_KEY,
            "positions",
            "contig",
            f"posexplode(array({aligned_blocks()}, {gaps()})) AS (is_gap, spans)",
        )
        .selectExpr("* EXCEPT (spans)", "inline(spans)")
    )
    join_condition = "is_gap = is_intron AND (is_gap = 0 OR (start_pos = feature_start AND end_pos = feature_end))"
    hits = IntervalIndex.of(features).join(spans, where=join_condition)
    overlap_totals = aggregate_by(
        hits,
        [*FRAGMENT_KEY, "positions", "line_no", "length"],
        explained="sum(overlap)",
    )
    candidates_sql = "collect_list(struct(string(line_no) AS target, length))"
    return aggregate_by(
        overlap_totals.filter("explained = positions"),
        FRAGMENT_KEY,
        candidates=candidates_sql,
    )


def estimate_isoforms(
    fragments: DataFrame, transcripts: DataFrame, iterations: int = EM_ITERATIONS
) -> DataFrame:
    """Return `fitting_fragments` and `expected` counts per sample for each transcript with a compatible fragment."""
    transcripts = checkpoint(transcripts)
    abundance = with_columns(
        estimate_abundance(
            find_compatible_transcripts(fragments, transcripts), iterations
        ),
        line_no="bigint(target)",
    )
    return join_lookup(
        abundance, transcripts.select("line_no", "gene", "transcript"), ["line_no"]
    ).selectExpr(
        "sample_name",
        "line_no",
        "gene",
        "transcript",
        "sole_fragments + shared_fragments AS fitting_fragments",
        "expected",
    )
