"""Exhaustive alignment to known transcripts, reported in genome coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns_once
from celltally.core.joins import Lookup
from celltally.operators.alignment.mates import (
    PLACEMENT_COLUMNS,
    AlignerSettings,
    Mates,
    collect_placements,
    keep_best,
)
from celltally.operators.alignment.seeds import (
    READ_LENGTH_SQL,
    SeedIndex,
    get_distinct_diagonals,
    disjoint_offsets_sql,
    mismatch_budget_sql,
    extract_seeds,
    verify,
)
from celltally.operators.sequences import SequenceTiles, splice_transcripts

# Each intron's offset in the spliced transcript, and its length.
_INTRON_GAPS_SQL = """filter(
    transform(exons, (exon, i) -> struct(exon.offset, exon.start_pos - get(exons, i - 1).end_pos - 1 AS gap)),
    skip -> skip.gap > 0)"""


def build_transcript_index(transcripts: DataFrame, genome: SequenceTiles) -> SeedIndex:
    """Index the spliced transcripts in the genome's orientation, using each one's `line_no` as its contig."""
    spliced = splice_transcripts(transcripts, genome).selectExpr(
        "line_no AS contig", "seq"
    )
    return SeedIndex.of(SequenceTiles.from_sequences(spliced))


def _project_to_genome(hits: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Convert hits from transcript to genome coordinates, with a CIGAR N operation for each intron crossed."""
    transcript_models = transcripts.selectExpr(
        "line_no",
        "contig",
        "exons[0].start_pos AS origin",
        f"{_INTRON_GAPS_SQL} AS skips",
    )
    hit_intervals = hits.selectExpr(
        "seq",
        "strand",
        "mismatches",
        "contig AS line_no",
        "start - 1 AS low",
        f"start - 1 + {READ_LENGTH_SQL} AS high",
    )
    with_crossed_introns = with_columns_once(
        Lookup.of_stored(transcript_models).join(hit_intervals, ["line_no"]),
        crossed="filter(skips, skip -> skip.offset > low AND skip.offset < high)",
    )
    return with_crossed_introns.selectExpr(
        "seq",
        "contig",
        "aggregate(skips, origin + low, (pos, skip) -> pos + if(skip.offset <= low, skip.gap, 0)) AS pos",
        "strand",
        """concat_ws('',
            transform(crossed, (skip, i) ->
                concat(skip.offset - coalesce(get(crossed, i - 1).offset, low), 'M', skip.gap, 'N')),
            concat(high - coalesce(try_element_at(crossed, -1).offset, low), 'M')) AS cigar""",
        "mismatches",
    )


def align_to_transcriptome(
    mates: Mates,
    index: SeedIndex,
    transcripts: DataFrame,
    settings: AlignerSettings = AlignerSettings(),
) -> DataFrame:
    """Return the `placements` with the fewest mismatches for each distinct `seq`, deduplicated across isoforms."""
    offsets = disjoint_offsets_sql(settings.max_mismatches)
    seed_occurrences = index.look_up(extract_seeds(mates.rows, offsets))
    seeds = seed_occurrences.rarest_seeds(
        extract_seeds(mates.sequences(), offsets), settings.max_mismatches
    )
    hits = verify(
        get_distinct_diagonals(seed_occurrences.matches(seeds)),
        index.tiles.reaching(mates.longest),
        settings.max_mismatches,
    )
    projected = _project_to_genome(
        hits.filter(f"mismatches <= {mismatch_budget_sql(settings.max_mismatches)}"),
        transcripts,
    )
    return collect_placements(
        keep_best(projected, "mismatches", PLACEMENT_COLUMNS, settings.max_loci)
    )
