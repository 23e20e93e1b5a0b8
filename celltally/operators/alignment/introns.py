"""Find and score spliced alignments that span one intron.

A spliced read lies on two diagonals: its first `split` bases align from `pos`, and the rest align as if the
read started at `pos + gap`. Each candidate comes from a seeded diagonal and inherits its `to_beat`
threshold: the read's ungapped mismatch count, capped at its mismatch budget plus one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, with_columns_once, aggregate_by
from celltally.core.joins import Lookup
from celltally.functions.base_matching import find_best_split
from celltally.functions.reads import reverse_complement
from celltally.operators.alignment.mates import AlignerSettings
from celltally.operators.alignment.seeds import (
    READ_LENGTH_SQL,
    SEED_LENGTH,
    SeedOccurrences,
    hash_kmers,
)
from celltally.operators.intervals import IntervalIndex
from celltally.operators.sequences import SequenceTiles

LOCUS_COLUMNS = ["seq", "contig", "pos", "strand", "gap"]


def build_junction_kmers(introns: DataFrame, genome: SequenceTiles) -> Lookup:
    """Build a lookup from junction-spanning k-mer (`word`) to (contig, pos, found_side) on the left exon's diagonal."""
    with_flanks = with_columns(
        introns, origin=f"greatest(first_pos - {SEED_LENGTH - 1}, 1)"
    )
    with_flanks = genome.with_bases(
        with_flanks, "origin", "first_pos - origin", "before"
    )
    with_flanks = genome.with_bases(
        with_flanks, "last_pos + 1", str(SEED_LENGTH - 1), "after"
    )
    junction_seqs = with_columns(
        with_flanks, bases="string(concat(before, after))"
    ).filter(f"length(bases) >= {SEED_LENGTH}")
    kmers = hash_kmers(
        junction_seqs,
        "bases",
        f"explode(sequence(0, length(bases) - {SEED_LENGTH})) AS offset",
    )
    return Lookup.of(
        kmers.selectExpr(
            "contig", "origin + offset AS pos", "word", "side AS found_side"
        )
    )


def splice_sites(introns: DataFrame) -> IntervalIndex:
    """Index both splice sites of each intron. A read anchored after the intron starts `shift` positions earlier."""
    gap_sql = "last_pos - first_pos + 1"
    sites = introns.selectExpr(
        "contig",
        f"{gap_sql} AS gap",
        f"stack(2, first_pos, 0L, last_pos + 1, {gap_sql}) AS (start_pos, shift)",
    )
    return IntervalIndex.of(with_columns(sites, end_pos="start_pos"))


def find_known_intron_candidates(
    diagonals: DataFrame, sites: IntervalIndex, min_overhang: int
) -> DataFrame:
    """Return a candidate for each known intron that starts or ends within a read's diagonal."""
    search_intervals = with_columns(
        diagonals,
        start_pos=f"start + {min_overhang}",
        end_pos=f"start + {READ_LENGTH_SQL} - {min_overhang}",
    )
    return sites.join(search_intervals).selectExpr(
        "seq",
        "contig",
        "start - shift AS pos",
        "strand",
        "gap",
        "int(feature_start - start) AS split",
        "to_beat",
    )


def _find_opposite_end_diagonals(
    diagonals: DataFrame, occurrences: SeedOccurrences, settings: AlignerSettings
) -> DataFrame:
    """Find the diagonals (`other`) where a read's opposite end matches, with the `starts` of its nearby anchors.

    The opposite end is looked up per genomic bin (`band`). Anchors are grouped by bin first, so each
    occurrence is matched once regardless of the number of anchors.
    """
    band_width = 4 * settings.max_intron
    direction_sql = "if(at_head, 1, -1)"
    seed_offset_sql = f"if(at_head, {READ_LENGTH_SQL} - {SEED_LENGTH}, 0)"
    band_bounds = (
        f"(start + {seed_offset_sql} + {direction_sql} * {gap}) div {band_width}"
        for gap in (settings.min_intron, settings.max_intron)
    )
    anchors = aggregate_by(
        diagonals.filter("at_head IS NOT NULL").selectExpr(
            "*", f"explode(sequence({', '.join(band_bounds)})) AS band"
        ),
        ["seq", "strand", "contig", "band", "at_head", "to_beat"],
        starts="collect_list(start)",
        outermost=f"min({direction_sql} * start)",
        reach=f"array({', '.join(f'max(reach[{anchor_mismatches}])' for anchor_mismatches in range(settings.max_mismatches + 1))})",
    )
    oriented_anchors = with_columns_once(
        anchors, turned=f"if(strand = '+', seq, {reverse_complement('seq')})"
    )
    end_seeds = with_columns(
        hash_kmers(oriented_anchors, "turned", f"{seed_offset_sql} AS offset"),
        turned="binary(turned)",
    )
    matches = occurrences.matches_between(
        end_seeds, f"band * {band_width}", f"band * {band_width} + {band_width - 1}"
    )
    return with_columns(matches, other=f"pos - {seed_offset_sql}").filter(
        f"{direction_sql} * other - outermost >= {settings.min_intron}"
    )


def find_novel_intron_candidates(
    diagonals: DataFrame,
    occurrences: SeedOccurrences,
    genome: SequenceTiles,
    settings: AlignerSettings,
) -> DataFrame:
    """Return a candidate wherever a read's ends match a valid intron length apart and the remainder could align.

    Bases that no anchor covers must match on the other diagonal. Their edit distance there is a lower bound
    on their mismatches, which prunes nearly all matches in simple repeats before they are paired with anchors.
    """

    def remainder_fits_sql(anchor_mismatches: int) -> str:
        """Build a SQL predicate for whether the read can stay below `to_beat`, given its anchor's mismatches."""
        substr_args = f"if(at_head, reach[{anchor_mismatches}] + 1, 1), {READ_LENGTH_SQL} - reach[{anchor_mismatches}]"
        distance_sql = f"levenshtein(string(substr(turned, {substr_args})), string(substr(bases, {substr_args})), to_beat - {anchor_mismatches + 1})"
        return f"(to_beat > {anchor_mismatches} AND {distance_sql} >= 0)"

    prefilter_sql = " OR ".join(
        map(remainder_fits_sql, range(settings.max_mismatches + 1))
    )
    end_matches = genome.with_bases(
        _find_opposite_end_diagonals(diagonals, occurrences, settings),
        "other",
        READ_LENGTH_SQL,
        "bases",
    )
    pairs = end_matches.selectExpr(
        "*", f"explode(if({prefilter_sql}, starts, NULL)) AS start"
    )
    pairs_with_gap = with_columns(
        pairs,
        pos="least(start, other)",
        gap="if(at_head, other - start, start - other)",
        split="int(NULL)",
    )
    candidates = pairs_with_gap.filter(
        f"gap BETWEEN {settings.min_intron} AND {settings.max_intron}"
    )
    return candidates.select(*LOCUS_COLUMNS, "split", "to_beat")


def verify_gapped_candidates(candidates: DataFrame, genome: SequenceTiles) -> DataFrame:
    """Return the candidates with fewer mismatches than `to_beat`, each with an `intron` struct for ranking."""
    with_reference = genome.with_bases(candidates, "pos", READ_LENGTH_SQL, "before")
    with_reference = genome.with_bases(
        with_reference, "pos + gap", READ_LENGTH_SQL, "after"
    )
    in_bounds = with_reference.filter(
        f"before IS NOT NULL AND length(after) = {READ_LENGTH_SQL}"
    )
    scored = in_bounds.withColumn(
        "best",
        find_best_split("seq", "strand", "before", "after", "split", SEED_LENGTH),
    )
    return scored.filter("best.mismatches < to_beat").selectExpr(
        *LOCUS_COLUMNS,
        "best.mismatches",
        "struct(split IS NULL AS is_new, NOT (best.canonical AND gap >= 4) AS is_unusual, best.split) AS intron",
    )
