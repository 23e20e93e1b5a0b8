"""Group alignment records into fragments, the unit of counting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.functions.alignments import (
    SECONDARY,
    SUPPLEMENTARY,
    aligned_blocks,
    gaps,
    has_flag,
)

# The read id comes first because sorts compare a prefix of the first key before anything else.
FRAGMENT_KEY = ["read_id", "sample_name"]
RECORD_FIELDS = ("mate", "flag", "contig", "pos", "mapq", "cigar", "nh", "read_len")
IS_PRIMARY_CANDIDATE = f"NOT {has_flag(SECONDARY | SUPPLEMENTARY)}"


def mark_primary(records: DataFrame) -> DataFrame:
    """Add `is_primary`, true for each mate's first record that is neither secondary nor supplementary.

    `records` is scanned twice. Primary records are joined back on (file_name, line_no), which has no skew.
    """
    primaries = aggregate_by(
        records.filter(IS_PRIMARY_CANDIDATE),
        [*FRAGMENT_KEY, "mate"],
        place="min(struct(file_name, line_no))",
    )
    primary_flags = primaries.selectExpr("place.*", "true AS is_primary")
    return records.join(primary_flags, ["file_name", "line_no"], "left").fillna(
        False, ["is_primary"]
    )


def sortable_record_sql(mate: int) -> str:
    """Return SQL for a (file_name, line_no, record) struct whose minimum is the first record; null for the other mate."""
    return f"if(mate = {mate}, struct(file_name, line_no, struct({', '.join(RECORD_FIELDS)}) AS record), NULL)"


def add_fragment_attributes(mates: DataFrame) -> DataFrame:
    """Add the mapping attributes used for counting to rows with `mate1` and `mate2`.

    `loci` is the highest nh and `lowest_mapq` the lowest mapq over the mapped mates; both are null
    if neither is mapped. `is_unique` is true if the fragment is mapped and `loci` is at most 1.
    """
    loci_sql = (
        "greatest(nvl2(mate1.pos, mate1.nh, NULL), nvl2(mate2.pos, mate2.nh, NULL))"
    )
    return with_columns(
        mates,
        loci=loci_sql,
        lowest_mapq="least(nvl2(mate1.pos, mate1.mapq, NULL), nvl2(mate2.pos, mate2.mapq, NULL))",
        is_unique=f"coalesce({loci_sql} <= 1, false)",
    )


def build_primary_fragments(records: DataFrame) -> DataFrame:
    """Return one row, with fragment attributes, per (sample_name, read_id) that has a primary record.

    `mate1` and `mate2` are structs of `RECORD_FIELDS`, null for a missing mate. Map-side aggregation
    keeps the single shuffle balanced however often a read id is repeated.
    """
    first_record_exprs = {
        f"mate{mate}": f"min({sortable_record_sql(mate)}).record" for mate in (1, 2)
    }
    return add_fragment_attributes(
        aggregate_by(
            records.filter(IS_PRIMARY_CANDIDATE), FRAGMENT_KEY, **first_record_exprs
        )
    )


def explode_mate_records(fragments: DataFrame) -> DataFrame:
    """Return two rows per fragment with each mate's `RECORD_FIELDS`, which are null for a missing mate."""
    return fragments.selectExpr("*", "inline(array(mate1, mate2))")


def explode_aligned_blocks(records: DataFrame) -> DataFrame:
    """Return one row per aligned block with start_pos and end_pos, which are null for an unmapped record."""
    return records.selectExpr("*", f"inline_outer({aligned_blocks()})")


def explode_introns(records: DataFrame) -> DataFrame:
    """Return one row per skipped intron with first_pos and last_pos, which are null for an unspliced record."""
    return records.selectExpr("*", f"inline_outer({gaps()}) AS (first_pos, last_pos)")
