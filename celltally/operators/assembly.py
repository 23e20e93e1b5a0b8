"""Reference-guided transcript assembly from pooled spliced alignments.

Reads are first reduced to junction counts and a depth track, both bounded by the genome size. Known
transcripts whose introns were all observed are kept unchanged. Each well-supported junction that
they do not explain is extended into a novel isoform, and covered regions that overlap none of these
transcripts' exons become novel single-exon transcripts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from celltally.core.frames import (
    run_concurrently,
    with_columns,
    aggregate_by,
    union_all,
)
from celltally.core.joins import join_lookup
from celltally.core.ordering import with_row_number
from celltally.core.scratch import checkpoint, checkpoint_and_aggregate
from celltally.operators.abundance import (
    find_compatible_transcripts,
    estimate_abundance,
)
from celltally.operators.depth import coverage_depth
from celltally.operators.intervals import IntervalIndex, compute_depth_runs
from celltally.operators.mapping import JUNCTION_KEY, count_junction_support
from celltally.sources.refflat import INTRONS

MIN_JUNCTION_FRAGMENTS = 2
MIN_DEPTH_FRACTION = 0.1
MAX_COVERAGE_GAP = 50
MIN_SINGLE_EXON_LENGTH = 200
MIN_SINGLE_EXON_DEPTH = 2

_MODEL_SCHEMA = "contig string, strand string, gene string, starts array<bigint>, ends array<bigint>"


def _merge_intervals(intervals: DataFrame, max_gap: int = 0) -> DataFrame:
    """Merge intervals at most `max_gap` apart. The second pass merges adjacent depth runs from the first."""
    padded = with_columns(intervals, end_pos=f"end_pos + {max_gap}")
    return with_columns(
        compute_depth_runs(checkpoint(compute_depth_runs(padded, n="1")), n="1"),
        end_pos=f"end_pos - {max_gap}",
    ).drop("n")


def _add_coverage_extent(junctions: DataFrame, depth: DataFrame) -> DataFrame:
    """Add `start_pos` and `end_pos`, the extent of sufficiently deep coverage on each side of a junction.

    Coverage islands are computed at every power-of-two depth threshold, each under its own synthetic `contig`.
    A junction extends to the outer ends of its flanking islands, regardless of their length, at the threshold
    determined by its support.
    """

    def prefix_contig_with_level(df: DataFrame) -> DataFrame:
        return with_columns(df, contig="concat(level, ':', contig)")

    depth_levels = prefix_contig_with_level(
        depth.selectExpr("*", "explode(sequence(0, length(bin(depth)) - 1)) AS level")
    )
    flanks = junctions.selectExpr(
        "*",
        "contig AS own_contig",
        f"length(bin(ceil({MIN_DEPTH_FRACTION} * support))) - 1 AS level",
        f"""stack(2, -1, greatest(first_pos - 1 - {MAX_COVERAGE_GAP}, 0), first_pos - 1,
            1, last_pos + 1, last_pos + 1 + {MAX_COVERAGE_GAP}) AS (side, start_pos, end_pos)""",
    )
    flanking_islands = IntervalIndex.of(
        _merge_intervals(depth_levels, MAX_COVERAGE_GAP)
    ).join(prefix_contig_with_level(flanks))
    extents = aggregate_by(
        with_columns(flanking_islands, contig="own_contig"),
        junctions.columns,
        start_pos="min(if(side = -1, feature_start, NULL))",
        end_pos="max(if(side = 1, feature_end, NULL))",
    )
    return extents.where("start_pos IS NOT NULL AND end_pos IS NOT NULL")


def _extend_junction_chain(
    seed: int,
    first_pos: np.ndarray,
    last_pos: np.ndarray,
    coverage_end: np.ndarray,
    support: np.ndarray,
) -> list[int]:
    """Return the junction indices that follow `seed`, greedily choosing the best-supported next candidate."""
    chain = [seed]
    while len(
        reachable := np.flatnonzero(
            (first_pos > last_pos[chain[-1]] + 1)
            & (first_pos <= coverage_end[chain[-1]] + 1)
        )
    ):
        candidates = reachable[first_pos[reachable] <= last_pos[reachable].min()]
        chain.append(candidates[support[candidates].argmax()])
    return chain[1:]


def _assemble_locus_isoforms(locus: pd.DataFrame) -> pd.DataFrame:
    """Build one isoform through each junction that is still unexplained, in descending order of support."""
    locus = locus.sort_values(
        ["support", "first_pos", "last_pos"],
        ascending=[False, True, True],
        ignore_index=True,
    )
    first_pos, last_pos, coverage_start, coverage_end, support = (
        locus[["first_pos", "last_pos", "start_pos", "end_pos", "support"]].to_numpy().T
    )
    explained = locus["explained"].to_numpy(copy=True)
    models = []
    for seed in locus.index:
        if not explained[seed]:
            # Negate the coordinates so that the same function extends the chain to the left.
            left_chain = _extend_junction_chain(
                seed, -last_pos, -first_pos, -coverage_start, support
            )
            chain = [
                *reversed(left_chain),
                seed,
                *_extend_junction_chain(
                    seed, first_pos, last_pos, coverage_end, support
                ),
            ]
            explained[chain] = True
            annotated = locus.loc[sorted(chain)].dropna(subset="gene")
            strand, gene = (
                annotated.iloc[0][["strand", "gene"]] if len(annotated) else (".", None)
            )
            starts = [coverage_start[chain[0]], *(last_pos[chain] + 1)]
            ends = [*(first_pos[chain] - 1), coverage_end[chain[-1]]]
            models.append((locus["contig"][0], strand, gene, starts, ends))
    return pd.DataFrame(models, columns=["contig", "strand", "gene", "starts", "ends"])


def _annotate_junctions(observed_junctions: DataFrame, introns: DataFrame) -> DataFrame:
    """Return known or well-supported junctions, with the `gene` and `strand` of a matching known splice site.

    A junction is marked `explained` if it does not need to seed a novel isoform.
    """
    junctions = observed_junctions.join(
        aggregate_by(introns, JUNCTION_KEY, in_guide="max(is_guide)"),
        JUNCTION_KEY,
        "left",
    )
    for site_col in ("first_pos", "last_pos"):
        site_genes = aggregate_by(
            introns,
            ["contig", site_col],
            **{f"{site_col}_owner": "min(struct(gene, strand))"},
        )
        junctions = junctions.join(site_genes, ["contig", site_col], "left")
    has_low_support = f"support < {MIN_JUNCTION_FRAGMENTS}"
    valid_junctions = with_columns(
        junctions.where(f"in_guide IS NOT NULL OR NOT {has_low_support}"),
        owner="coalesce(first_pos_owner, last_pos_owner)",
    )
    return valid_junctions.selectExpr(
        *JUNCTION_KEY,
        "support",
        "owner.*",
        f"coalesce(in_guide, false) OR {has_low_support} AS explained",
    )


def _assemble_novel_isoforms(junctions: DataFrame, depth: DataFrame) -> DataFrame:
    """Assemble novel isoforms per locus. Tasks receive only a locus's distinct junctions, never its reads."""
    junctions = checkpoint(_add_coverage_extent(junctions, depth))
    loci = IntervalIndex.of(_merge_intervals(junctions)).join(junctions)
    flagged_loci = with_columns(
        loci, all_explained="min(explained) OVER (PARTITION BY contig, feature_start)"
    )
    unexplained_loci = flagged_loci.where("NOT all_explained")
    return unexplained_loci.groupBy("contig", "feature_start").applyInPandas(
        _assemble_locus_isoforms, _MODEL_SCHEMA
    )


def _find_single_exon_transcripts(
    covered_regions: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the `covered_regions` that meet the minimum length and overlap no exon in `models`."""
    exons = IntervalIndex.of(
        models.selectExpr(
            "contig", "inline(arrays_zip(starts, ends)) AS (start_pos, end_pos)"
        )
    )
    long_regions = covered_regions.where(
        f"end_pos - start_pos + 1 >= {MIN_SINGLE_EXON_LENGTH}"
    )
    non_overlapping = aggregate_by(
        exons.join(long_regions, "left"),
        covered_regions.columns,
        shared="count(overlap)",
    ).where("shared = 0")
    return non_overlapping.selectExpr(
        "contig",
        "'.' AS strand",
        "array(start_pos) AS starts",
        "array(end_pos) AS ends",
    )


def assemble_models(fragments: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Assemble transcript models (contig, strand, gene, known_transcript, starts, ends). Scans `fragments` twice."""
    spark = fragments.sparkSession
    junction_support = count_junction_support(fragments.where("is_unique"))
    observed_junctions, depth = run_concurrently(
        spark,
        lambda: checkpoint(
            junction_support.selectExpr(*JUNCTION_KEY, "unique_fragments AS support")
        ),
        lambda: checkpoint(coverage_depth(fragments)),
    )
    introns = transcripts.selectExpr(
        "*", f"inline_outer({INTRONS}) AS (first_pos, last_pos)"
    )
    all_introns_observed = (
        "min(first_pos IS NULL OR support IS NOT NULL) OVER (PARTITION BY line_no)"
    )
    introns = checkpoint(
        with_columns(
            introns.join(observed_junctions, JUNCTION_KEY, "left"),
            is_guide=all_introns_observed,
        )
    )
    guides = introns.where("is_guide").selectExpr(
        "contig",
        "strand",
        "gene",
        "transcript AS known_transcript",
        "exons.start_pos AS starts",
        "exons.end_pos AS ends",
    )
    spliced_models, covered_regions = run_concurrently(
        spark,
        lambda: checkpoint(
            union_all(
                [
                    guides.distinct(),
                    _assemble_novel_isoforms(
                        _annotate_junctions(observed_junctions, introns), depth
                    ),
                ]
            )
        ),
        lambda: checkpoint(
            _merge_intervals(
                depth.where(f"depth >= {MIN_SINGLE_EXON_DEPTH}"), MAX_COVERAGE_GAP
            )
        ),
    )
    return union_all(
        [spliced_models, _find_single_exon_transcripts(covered_regions, spliced_models)]
    )


def assemble_transcripts(fragments: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return assembled transcripts with at least one compatible fragment, and their abundance across samples.

    `known_transcript` is null for a novel transcript, as is `gene` unless it shares a splice site with a
    known transcript. `fragments` is the sum of the per-sample estimates, and `tpm` normalizes it by length.
    """
    fragments, transcripts = run_concurrently(
        fragments.sparkSession,
        lambda: checkpoint(fragments),
        lambda: checkpoint(transcripts),
    )
    models = with_columns(
        assemble_models(fragments, transcripts),
        exons="zip_with(starts, ends, (low, high) -> named_struct('start_pos', low, 'end_pos', high))",
        length="aggregate(zip_with(starts, ends, (low, high) -> high - low + 1), 0L, (total, size) -> total + size)",
    )
    models = with_row_number(
        models,
        ["contig", "starts", "ends", "strand", "gene", "known_transcript"],
        "line_no",
    )
    sample_abundance = estimate_abundance(
        find_compatible_transcripts(fragments, models)
    )
    pooled_abundance = aggregate_by(
        with_columns(sample_abundance, line_no="bigint(target)"),
        ["line_no"],
        samples="count(*)",
        fragments="sum(expected)",
    )
    quantified, totals = checkpoint_and_aggregate(
        join_lookup(pooled_abundance, models, ["line_no"]),
        rate="sum(fragments / length)",
    )
    return quantified.selectExpr(
        "concat('TX', line_no) AS transcript_id",
        "contig",
        "strand",
        "starts[0] AS start_pos",
        "element_at(ends, -1) AS end_pos",
        "size(starts) AS exon_count",
        "array_join(starts, ',') AS exon_starts",
        "array_join(ends, ',') AS exon_ends",
        "length",
        "gene",
        "known_transcript",
        "samples",
        "fragments",
        f"fragments / length / {totals['rate'] or 1.0!r}D * 1e6 AS tpm",
    )
