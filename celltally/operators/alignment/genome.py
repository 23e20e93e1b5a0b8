"""Exhaustive alignment to the genome, with substitutions and at most one intron per mate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import (
    run_concurrently,
    with_columns,
    aggregate_by,
    union_all,
)
from celltally.core.scratch import checkpoint
from celltally.operators.alignment.introns import (
    LOCUS_COLUMNS,
    find_known_intron_candidates,
    find_novel_intron_candidates,
    build_junction_kmers,
    splice_sites,
    verify_gapped_candidates,
)
from celltally.operators.alignment.mates import (
    AlignerSettings,
    Mates,
    collect_placements,
    keep_best,
)
from celltally.operators.alignment.repeats import RepeatClasses
from celltally.operators.alignment.seeds import (
    OCCURRENCES_PER_SLICE,
    READ_LENGTH_SQL,
    Index,
    get_distinct_diagonals,
    disjoint_offsets_sql,
    mismatch_budget_sql,
    extract_seeds,
    verify,
)
from celltally.operators.intervals import IntervalIndex
from celltally.operators.mapping import JUNCTION_KEY

MIN_DISCOVERY_SUPPORT = 2


def _select_best_loci(hits: DataFrame, max_loci: int) -> DataFrame:
    """Select loci by fewest mismatches, then ungapped. Within a locus, prefer known, then canonical, then leftmost introns."""
    best_hits = keep_best(
        hits, "mismatches, gap > 0", "contig, pos, strand, gap", max_loci
    )
    return aggregate_by(
        best_hits,
        LOCUS_COLUMNS,
        mismatches="min(mismatches)",
        split="min(intron).split",
    )


def _to_ungapped_loci(diagonals: DataFrame) -> DataFrame:
    return with_columns(diagonals, pos="start", gap="0L").select(
        *LOCUS_COLUMNS, "mismatches"
    )


def _discover_introns(loci: DataFrame, mates: Mates, introns: DataFrame) -> DataFrame:
    """Return novel introns spanned by at least `MIN_DISCOVERY_SUPPORT` uniquely mapped mates across all samples."""
    unique_spliced_loci = with_columns(
        loci, loci="count(*) OVER (PARTITION BY seq)"
    ).filter("loci = 1 AND gap > 0")
    junctions = unique_spliced_loci.selectExpr(
        "seq", "contig", "pos + split AS first_pos", "pos + split + gap - 1 AS last_pos"
    )
    support = aggregate_by(
        junctions.join(mates.sequences(), "seq"), JUNCTION_KEY, support="sum(copies)"
    )
    return (
        support.filter(f"support >= {MIN_DISCOVERY_SUPPORT}")
        .join(introns, JUNCTION_KEY, "left_anti")
        .drop("support")
    )


def align_to_genome(
    mates: Mates,
    index: Index,
    introns: DataFrame,
    settings: AlignerSettings = AlignerSettings(),
    two_pass: bool = False,
) -> DataFrame:
    """Return the best `placements` of each distinct `seq`, on either strand.

    A placement is ungapped, spans one of `introns`, or spans a novel intron between exact matches
    of the read's first and last 16 bases. An exact ungapped match is already optimal, so spliced
    alignment is only attempted for reads without one. Seeds with more than `OCCURRENCES_PER_SLICE` occurrences
    are verified by `RepeatClasses`, so their cost scales with a repeat's distinct variants, not its copy number.

    With `two_pass`, novel introns from the first pass are then treated as known, which aligns
    reads with short overhangs across them. The second pass only adds candidates at those introns.
    """
    genome = index.tiles.reaching(mates.longest)
    offsets_sql = disjoint_offsets_sql(settings.max_mismatches)
    mismatch_cutoff_sql = f"{mismatch_budget_sql(settings.max_mismatches)} + 1"
    occurrences, sites, junction_kmers = run_concurrently(
        introns.sparkSession,
        lambda: index.look_up(extract_seeds(mates.rows, offsets_sql), mates.count),
        lambda: splice_sites(introns),
        lambda: build_junction_kmers(introns, genome),
    )
    seeds = occurrences.rarest_seeds(
        extract_seeds(mates.sequences(), offsets_sql), settings.max_mismatches
    )
    is_repeat_sql, repeats = f"coalesce(occurrences, 0) > {OCCURRENCES_PER_SLICE}", None
    if occurrences.frequent.measured["most"] > OCCURRENCES_PER_SLICE:
        seeds = checkpoint(seeds)
        repeats = RepeatClasses.of(
            seeds.filter(is_repeat_sql),
            occurrences,
            genome.reaching(2 * mates.longest),
            settings,
        )

    def add_repeat_matches(
        site_index: IntervalIndex, seed_matches: DataFrame
    ) -> DataFrame:
        """Union `seed_matches` with the matches in repeat copies near the given splice sites."""
        return (
            union_all([seed_matches, repeats.matches_at(seeds, site_index)])
            if repeats
            else seed_matches
        )

    matches = add_repeat_matches(
        sites, occurrences.rare_matches(seeds, OCCURRENCES_PER_SLICE, junction_kmers)
    )
    in_place = occurrences.is_small and junction_kmers.is_small and not repeats
    diagonals = verify(
        get_distinct_diagonals(matches, in_place), genome, settings.max_mismatches
    )
    diagonals = with_columns(
        diagonals,
        to_beat=f"least(min(mismatches) OVER (PARTITION BY seq, part), {mismatch_cutoff_sql})",
    )
    diagonals = checkpoint(diagonals.filter("mismatches = 0 OR to_beat > 0"))
    inexact_diagonals = anchors = diagonals.filter("to_beat > 0").drop("mismatches")
    best_ungapped = diagonals.filter(
        f"mismatches = to_beat AND to_beat < {mismatch_cutoff_sql}"
    )
    if repeats:
        anchors = union_all([anchors, repeats.anchors()])
        best_ungapped = union_all([best_ungapped, repeats.best_diagonals()])

    candidates = find_known_intron_candidates(
        inexact_diagonals, sites, settings.min_overhang
    )
    candidates = candidates.unionByName(
        find_novel_intron_candidates(anchors, occurrences, genome, settings)
    )
    hits = union_all(
        [verify_gapped_candidates(candidates, genome), _to_ungapped_loci(best_ungapped)]
    )

    if two_pass:
        hits = checkpoint(hits)
        novel_introns = checkpoint(
            _discover_introns(
                _select_best_loci(hits, settings.max_loci), mates, introns
            )
        )
        sites = splice_sites(novel_introns)
        junction_matches = build_junction_kmers(novel_introns, genome).join(
            seeds, ["word"]
        )
        junction_diagonals = with_columns(
            get_distinct_diagonals(add_repeat_matches(sites, junction_matches)),
            to_beat=mismatch_cutoff_sql,
        )
        candidates = find_known_intron_candidates(
            union_all([inexact_diagonals, junction_diagonals]),
            sites,
            settings.min_overhang,
        )
        hits = hits.unionByName(verify_gapped_candidates(candidates, genome))

    cigar_sql = f"if(gap = 0, concat({READ_LENGTH_SQL}, 'M'), concat(split, 'M', gap, 'N', {READ_LENGTH_SQL} - split, 'M'))"
    return collect_placements(
        with_columns(_select_best_loci(hits, settings.max_loci), cigar=cigar_sql)
    )
