"""Align reads in high-copy repeats once per class of identical genome windows, instead of once per copy.

A seed at `lead` bases into a read of a given `length` defines one genome window at each occurrence of its
k-mer. Occurrences with identical windows form an equivalence class, which does not depend on the read, and
which is verified once and tracked with its number of `copies`. Individual occurrences are needed again only
to report a class that is small enough, at known splice sites, and where a novel intron could align better.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import join_lookup
from celltally.core.scratch import checkpoint
from celltally.functions.base_matching import compare_read
from celltally.operators.alignment.mates import AlignerSettings
from celltally.operators.alignment.seeds import (
    STRAND_OFFSET_SQL,
    READ_LENGTH_SQL,
    SEED_LENGTH,
    SeedOccurrences,
    mismatch_budget_sql,
    extract_seeds,
)
from celltally.operators.intervals import IntervalIndex
from celltally.operators.sequences import SequenceTiles

KMER_KEY = ["word", "side"]
SHAPE_KEY = [*KMER_KEY, "lead", "length"]


def _build_probes(seeds: DataFrame, seed_occurrences: SeedOccurrences) -> DataFrame:
    """Return the `SHAPE_KEY` of each seed on both strands. A read anchored in a repeat probes with both its ends."""
    end_seeds = seed_occurrences.counted(
        extract_seeds(
            seeds.filter("is_anchor"), f"array(0, {READ_LENGTH_SQL} - {SEED_LENGTH})"
        )
    )
    probe_seeds = union_all(
        [seeds.filter("NOT is_anchor"), with_columns(end_seeds, is_anchor="true")]
    )
    return probe_seeds.selectExpr("*", "explode(array('+', '-')) AS strand").selectExpr(
        *("seq", "strand", "word", "occurrences", "length"),
        "if(strand = '+', side, -side) AS side",
        f"{STRAND_OFFSET_SQL} AS lead",
        f"if(is_anchor, {STRAND_OFFSET_SQL} = 0, NULL) AS at_head",
    )


def _extract_flanking_contexts(
    probes: DataFrame, seed_occurrences: SeedOccurrences, genome: SequenceTiles
) -> DataFrame:
    """Return each occurrence of a probed k-mer, with the flanking `bases` any read needs and their hash as `context`."""
    spans = aggregate_by(
        probes,
        [*KMER_KEY, "occurrences"],
        before="max(lead)",
        after="max(length - lead)",
    )
    # A plain equality would become a join key, forcing a shuffle of the stored index.
    matches = seed_occurrences.matches(spans).filter("side - found_side = 0")
    intervals = with_columns(
        matches, start_pos="greatest(pos - before, 1)", end_pos="pos + after - 1"
    )
    with_reference = with_columns(
        genome.with_bases(intervals, "start_pos", "end_pos - start_pos + 1", "bases"),
        room="pos - start_pos",
    )
    context_sql = "xxhash64(word, side, room, bases) AS context"
    return with_reference.selectExpr(
        *KMER_KEY, "contig", "pos", "start_pos", "end_pos", "room", "bases", context_sql
    )


def _extract_context_windows(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Extract each probe shape's window from each distinct context. Identical windows share a `class_id`."""
    contexts = aggregate_by(
        members, ["context", *KMER_KEY, "room", "bases"], copies="count(*)"
    )
    with_shapes = join_lookup(contexts, probes.select(*SHAPE_KEY).distinct(), KMER_KEY)
    in_bounds = with_shapes.filter("room - lead BETWEEN 0 AND length(bases) - length")
    windows = in_bounds.selectExpr(
        "context",
        "copies",
        *SHAPE_KEY,
        "substr(bases, room - lead + 1, length) AS bases",
    )
    return with_columns(windows, class_id=f"xxhash64({', '.join(SHAPE_KEY)}, bases)")


def _flag_splice_candidates(checks: DataFrame, max_mismatches: int) -> DataFrame:
    """Add the read's mismatch bound `to_beat`, and `may_splice` if splicing to a class of the other end could beat it."""
    budgets = range(max_mismatches + 1)
    max_reach_exprs = [
        ", ".join(
            f"max(if(strand = '{strand}' AND at_head = {at_head}, reach[{mismatches}], 0))"
            for mismatches in budgets
        )
        for strand, at_head in product("+-", (True, False))
    ]
    best_per_read = aggregate_by(
        checks,
        ["seq"],
        to_beat=f"least(min(mismatches), {mismatch_budget_sql(max_mismatches)} + 1)",
        reaches=f"array({', '.join(f'array({expr})' for expr in max_reach_exprs)})",
    )
    other_end_reach = "get(reaches, 2 * int(strand = '-') + int(at_head))"
    ends_cover_read = " OR ".join(
        f"reach[{mismatches}] + get({other_end_reach}, int(to_beat) - {mismatches + 1}) >= length"
        for mismatches in budgets
    )
    return with_columns(
        join_lookup(checks, best_per_read, ["seq"]),
        may_splice=f"coalesce({ends_cover_read}, false)",
    ).drop("reaches")


@dataclass(frozen=True)
class RepeatClasses:
    """Read-to-class comparisons (`checks`), with `windows` mapping classes to contexts and `members` their occurrences."""

    checks: DataFrame
    windows: DataFrame
    members: DataFrame
    settings: AlignerSettings

    @classmethod
    def of(
        cls,
        seeds: DataFrame,
        seed_occurrences: SeedOccurrences,
        genome: SequenceTiles,
        settings: AlignerSettings,
    ) -> RepeatClasses:
        """Verify the reads of the given `rarest_seeds` rows. `genome` must support slices twice the longest read's length."""
        probes = checkpoint(_build_probes(seeds, seed_occurrences))
        members = checkpoint(
            _extract_flanking_contexts(probes, seed_occurrences, genome)
        )
        windows = checkpoint(_extract_context_windows(members, probes))
        candidates = join_lookup(
            aggregate_by(
                windows, ["class_id", *SHAPE_KEY, "bases"], copies="sum(copies)"
            ),
            probes,
            SHAPE_KEY,
        )
        compared = candidates.withColumn(
            "found",
            compare_read("seq", "strand", "bases", "at_head", settings.max_mismatches),
        )
        checks = checkpoint(
            compared.select(
                "seq",
                "length",
                "strand",
                "lead",
                "at_head",
                "class_id",
                "copies",
                "found.*",
            )
        )
        return cls(
            _flag_splice_candidates(checks, settings.max_mismatches),
            windows.select("class_id", "context"),
            members,
            settings,
        )

    def best_diagonals(self) -> DataFrame:
        """Return each read's best ungapped diagonals, capped at `max_loci` + 1 per class to show it is too large to report."""

        def limit_per_key(occurrences: DataFrame, key: str) -> DataFrame:
            ranked = with_columns(
                occurrences,
                rank=f"row_number() OVER (PARTITION BY {key} ORDER BY contig, pos)",
            )
            return ranked.filter(f"rank <= {self.settings.max_loci + 1}").select(
                key, "contig", "pos"
            )

        best_checks = self.checks.filter(
            f"mismatches <= least(to_beat, {mismatch_budget_sql(self.settings.max_mismatches)})"
        )
        return self._diagonals(
            best_checks,
            limit_per_key(
                self._places(best_checks, limit_per_key(self.members, "context")),
                "class_id",
            ),
        )

    def anchors(self) -> DataFrame:
        """Return the diagonals where a novel intron may give a better placement, using the read end that has fewer."""
        splice_candidates = self.checks.filter("may_splice")
        read_key = ["seq", "strand"]
        rarer_ends = aggregate_by(
            splice_candidates,
            read_key,
            at_head="sum(if(at_head, copies, -copies)) <= 0",
        )
        anchor_checks = join_lookup(
            splice_candidates, rarer_ends, [*read_key, "at_head"]
        )
        return self._diagonals(
            anchor_checks, self._places(anchor_checks, self.members)
        ).drop("mismatches")

    def matches_at(self, seeds: DataFrame, sites: IntervalIndex) -> DataFrame:
        """Join each seed to the occurrences of its k-mer where a read could overlap one of the splice `sites`."""
        nearby_occurrences = sites.join(self.members).selectExpr(
            "contig", "pos", "word", "side AS found_side"
        )
        return join_lookup(seeds, nearby_occurrences.distinct(), ["word"])

    def _places(self, checks: DataFrame, members: DataFrame) -> DataFrame:
        contexts = join_lookup(
            self.windows, checks.select("class_id").distinct(), ["class_id"]
        )
        return join_lookup(
            members.select("context", "contig", "pos"), contexts, ["context"]
        )

    @staticmethod
    def _diagonals(checks: DataFrame, occurrences: DataFrame) -> DataFrame:
        return join_lookup(occurrences, checks, ["class_id"]).selectExpr(
            "seq",
            "length",
            "strand",
            "contig",
            "pos - lead AS start",
            "at_head",
            "reach",
            "to_beat",
            "mismatches",
        )
