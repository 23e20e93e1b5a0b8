"""Pair the two mates of each fragment by record position or by read ID."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import join_lookup, join_skewed
from celltally.core.ordering import with_running_totals
from celltally.core.scratch import checkpoint
from celltally.functions.reads import MATE_FIELDS, MATES, read_id
from celltally.sources.fastq import assign_lines_to_records
from celltally.sources.manifest import list_mate_files

IS_COMPLETE = "header1 IS NOT NULL AND (NOT paired OR header2 IS NOT NULL)"


def join_lines_to_samples(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Assign lines to records and join them to samples with status ok, adding sample_name, mate, paired and extension."""
    return join_lookup(
        assign_lines_to_records(lines), list_mate_files(manifest), ["file_name"]
    ).drop("file_name")


def pair_by_position(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Pair the nth records of each sample's files, ignoring read IDs. Expects `join_lines_to_samples` output.

    A single aggregation both assembles and pairs the records. A mate's fields are null if its file
    has no record at that position; filter on `IS_COMPLETE` to keep only complete fragments.
    `passthrough_cols` are preserved and must have the same values on all lines of a record.
    """
    field_aggs = {
        f"{field}{mate}": f"max(if(mate = {mate} AND slot = {slot}, line_text, NULL))"
        for mate in MATES
        for slot, field in enumerate(MATE_FIELDS)
    }
    # A blank line becomes an empty string if the mate has any other line; otherwise it stays null.
    fill_exprs = {
        f"{field}{mate}": f"coalesce({field}{mate}, left(coalesce(header{mate}, seq{mate}, plus{mate}, qual{mate}), 0))"
        for mate in MATES
        for field in MATE_FIELDS
    }
    return with_columns(
        aggregate_by(
            lines,
            ["sample_name", "record_no", "paired", *passthrough_cols],
            **field_aggs,
        ),
        **fill_exprs,
    )


def audit_pairing(pairs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count complete pairs, unmatched records in each file and read ID mismatches per paired-end sample."""
    id_mismatch = f"{read_id('header1')} != {read_id('header2')}"
    counts = aggregate_by(
        with_columns(
            pairs.filter("paired"), differs=f"header1 != header2 AND {id_mismatch}"
        ),
        ["sample_name"],
        pairs=f"count_if({IS_COMPLETE})",
        only_mate1="count_if(header2 IS NULL)",
        only_mate2="count_if(header1 IS NULL)",
        id_mismatches="count_if(differs)",
        first_mismatch="min(if(differs, record_no, NULL))",
    )
    paired_samples = manifest.filter("status = 'ok' AND file2 IS NOT NULL").select(
        "sample_name"
    )
    return paired_samples.join(counts, "sample_name", "left").fillna(
        0, ["pairs", "only_mate1", "only_mate2", "id_mismatches"]
    )


def pair_by_id(records: DataFrame, group_col: str) -> DataFrame:
    """Re-pair mates by read ID after their files were filtered independently.

    `records` must have `group_col`, mate, record_no and the four FASTQ fields. Within each group,
    every mate 2 is joined to the last mate 1 with the same ID; unmatched records are dropped.
    `pair_no` numbers the pairs of a group in mate 2 order.
    """
    with_ids = checkpoint(with_columns(records, read_id=read_id("header")))
    mate1_fields = ", ".join(f"{field} AS {field}1" for field in MATE_FIELDS)
    last_record = f"max(struct(record_no AS record1, {mate1_fields}))"
    mate1 = aggregate_by(
        with_ids.filter("mate = 1"), ["read_id", group_col], last=last_record
    ).select(group_col, "read_id", "last.*")
    mate2 = with_ids.filter("mate = 2").selectExpr(
        group_col,
        "read_id",
        "record_no AS record2",
        *(f"{field} AS {field}2" for field in MATE_FIELDS),
    )
    pairs = checkpoint(join_skewed(mate2, mate1, ["read_id", group_col]))
    return with_running_totals(pairs, [group_col], "record2", {"pair_no": "1"})
