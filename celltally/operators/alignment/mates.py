"""Deduplicate reads into distinct sequences for alignment, and join the placements back to the reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import join_skewed
from celltally.core.scratch import checkpoint_and_aggregate
from celltally.functions.alignments import (
    FIRST_MATE,
    PAIRED,
    REVERSE,
    SECOND_MATE,
    SECONDARY,
    UNMAPPED,
)
from celltally.sources.chunks import each_mate

UNIQUE_MAPQ = 60
PLACEMENT_COLUMNS = "contig, pos, strand, cigar"

# Surrogate key that replaces a read's bases until they are needed, since a long read has thousands of seeds.
SEQ_HASH_SQL = "xxhash64(seq)"

# The SAM flag bits that can be derived from a single `explode_hits` row.
SAM_FLAG_SQL = (
    f"if(paired, {PAIRED} + if(mate = 1, {FIRST_MATE}, {SECOND_MATE}), 0) + if(pos IS NULL, {UNMAPPED}, 0)"
    f" + if(strand = '-', {REVERSE}, 0) + if(hit > 1, {SECONDARY}, 0)"
)


@dataclass(frozen=True)
class AlignerSettings:
    """Limits of the built-in aligners.

    Attributes:
        max_mismatches: Mismatches allowed per read, capped at one less than its number of disjoint 16-base seeds.
        max_loci: A read with more best placements than this is reported as unmapped.
        min_overhang: Bases required on each side of a known intron.
        min_intron: Minimum length of a novel intron.
        max_intron: Maximum length of a novel intron.
    """

    max_mismatches: int = 2
    max_loci: int = 10
    min_overhang: int = 3
    min_intron: int = 21
    max_intron: int = 20_000


@dataclass(frozen=True)
class Mates:
    """All mates as checkpointed (file_name, line_no, sample_name, paired, mate, seq) rows, with their `partner`'s hash."""

    rows: DataFrame
    count: int
    longest: int

    @classmethod
    def of(cls, reads: DataFrame, **extra_columns: str) -> Mates:
        """Checkpoint one row per mate of `reads`, with its bases and any `extra_columns` in `each_mate` format."""
        shared_columns = [
            "file_name",
            "line_no",
            "sample_name",
            "seq2 IS NOT NULL AS paired",
        ]
        rows = each_mate(
            reads,
            shared_columns,
            seq="seq{m}",
            partner="xxhash64(if({m} = 1, seq2, seq1))",
            **extra_columns,
        )
        rows, stats = checkpoint_and_aggregate(
            rows, size="count(*)", longest="max(octet_length(seq))"
        )
        return cls(rows, stats["size"], stats["longest"] or 0)

    def sequences(self) -> DataFrame:
        """Return each distinct `seq` with its number of `copies`, which is very large for highly expressed genes."""
        return aggregate_by(self.rows, ["seq"], copies="count(*)")

    def join(self, placements: DataFrame) -> DataFrame:
        """Left join the mates to `placements` on `seq`."""
        return join_skewed(self.rows, placements, ["seq"], "left", self.count)


def keep_best(hits: DataFrame, quality: str, place: str, max_loci: int) -> DataFrame:
    """Keep each sequence's rows that tie for the best `quality`, limited to `max_loci` + 1 distinct locations.

    `quality` and `place` are SQL sort orders. One extra location is enough to show that a read is
    unmappable, and Spark applies that limit in every task before the shuffle.
    """
    with_place_rank = with_columns(
        hits, _place=f"dense_rank() OVER (PARTITION BY seq ORDER BY {quality}, {place})"
    )
    ranked = with_columns(
        with_place_rank.filter(f"_place <= {max_loci + 1}"),
        _rank=f"rank() OVER (PARTITION BY seq ORDER BY {quality})",
    )
    return ranked.filter("_rank = 1").drop("_place", "_rank")


def collect_placements(best_hits: DataFrame, *extra_fields: str) -> DataFrame:
    """Aggregate the `keep_best` rows of each `seq` into a sorted array of distinct `placements`."""
    placement = f"struct({', '.join([PLACEMENT_COLUMNS, 'mismatches', *extra_fields])})"
    return aggregate_by(
        best_hits, ["seq"], placements=f"sort_array(collect_set({placement}))"
    )


def explode_hits(mates: DataFrame, max_loci: int) -> DataFrame:
    """Explode each mate's `placements` into one row each, adding hit, nh and mapq.

    A mate with no placements, or with more than `max_loci`, gets one row with null placement columns.
    """
    with_hit_count = with_columns(mates, nh="coalesce(array_size(placements), 0)")
    hits = with_hit_count.selectExpr(
        "* EXCEPT (placements)",
        f"posexplode_outer(if(nh <= {max_loci}, placements, NULL)) AS (place, placement)",
    )
    return hits.selectExpr(
        "* EXCEPT (nh, place, placement)",
        "coalesce(place, 0) + 1 AS hit",
        "placement.*",
        "nh",
        f"if(nh = 1, {UNIQUE_MAPQ}, 0) AS mapq",
    )


def to_sam_records(hits: DataFrame) -> DataFrame:
    """Convert `explode_hits` rows to the SAM record schema. Each chunk line is a separate fragment, even if ids repeat."""
    return hits.selectExpr(
        "file_name",
        "line_no",
        "sample_name",
        "concat(line_no, ':', file_name) AS read_id",
        "mate",
        f"bigint({SAM_FLAG_SQL}) AS flag",
        "contig",
        "pos",
        "bigint(mapq) AS mapq",
        "cigar",
        "bigint(nh) AS nh",
        "octet_length(seq) AS read_len",
    )


def compare_placements(
    mates: Mates,
    genome_placements: DataFrame,
    transcript_placements: DataFrame,
    max_loci: int,
) -> DataFrame:
    """Count each sample's mates by mapping status under both aligners, including how many share a placement."""

    def mapping_status_sql(column: str) -> str:
        return f"""CASE WHEN {column} IS NULL THEN 'unmapped' WHEN size({column}) = 1 THEN 'unique'
            WHEN size({column}) <= {max_loci} THEN 'multiple' ELSE 'too_many' END"""

    locations_sql = "transform(placements, one -> struct(one.contig, one.pos, one.strand, one.cigar))"
    joined = genome_placements.selectExpr("seq", f"{locations_sql} AS genome").join(
        transcript_placements.selectExpr("seq", f"{locations_sql} AS transcriptome"),
        "seq",
        "full",
    )
    statuses = joined.selectExpr(
        "seq",
        f"{mapping_status_sql('genome')} AS genome_result",
        f"{mapping_status_sql('transcriptome')} AS transcriptome_result",
        f"greatest(size(genome), size(transcriptome)) <= {max_loci} AND arrays_overlap(genome, transcriptome) AS same",
    )
    status_columns = ["genome_result", "transcriptome_result"]
    mate_statuses = mates.join(statuses).fillna("unmapped", status_columns)
    return aggregate_by(
        mate_statuses,
        ["sample_name", *status_columns],
        mates="count(*)",
        same_placement="count_if(same)",
    )
