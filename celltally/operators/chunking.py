"""Split each sample's fragments into chunks of roughly equal size.

Chunk boundaries are planned from line lengths alone, so the running total never shuffles read
data. Fragments are then assigned to chunks by joining against the small plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import Lookup
from celltally.core.ordering import with_running_totals, with_row_number
from celltally.core.scratch import checkpoint
from celltally.functions.reads import format_chunk_line
from celltally.operators.pairing import IS_COMPLETE, pair_by_position

DEFAULT_CHUNK_BYTES = 256 << 20

# A section is 2^17 consecutive records. The plan has one row per chunk within each section.
SECTION_SQL = "shiftright(record_no, 17)"


def plan_chunks(lines: DataFrame, max_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
    """Plan chunk boundaries for `join_lines_to_samples` output, one row per (sample_name, section, chunk_no).

    A fragment's `chunk_no` is the uncompressed size of the sample's earlier fragments divided by
    `max_bytes`, so no fragment is split. Records with a missing mate are excluded from chunks and
    counted in `only_mate1` and `only_mate2`; a row with only such records has 0 `fragments`.
    """
    if max_bytes < 1:
        raise ValueError("the chunk size must be at least one byte")
    records = aggregate_by(
        lines,
        ["sample_name", "record_no", "paired", "extension"],
        lone_mate="if(paired AND min(mate) = max(mate), min(mate), NULL)",
        text_bytes="sum(octet_length(line_text))",
    )
    record_sizes = checkpoint(
        with_columns(
            records, size="if(lone_mate IS NULL, text_bytes + if(paired, 8, 4), 0)"
        )
    )
    cumulative = with_running_totals(
        record_sizes,
        ["sample_name", "extension"],
        "record_no",
        {"bytes_so_far": "size"},
    )
    return aggregate_by(
        with_columns(
            cumulative,
            section=SECTION_SQL,
            chunk_no=f"(bytes_so_far - size) div {max_bytes}",
        ),
        ["sample_name", "section", "chunk_no", "extension"],
        chunk_file="concat(sample_name, '_part', chunk_no, extension, '.gz')",
        first_record="min(if(size > 0, record_no, NULL))",
        last_record="max(if(size > 0, record_no, NULL))",
        fragments="count_if(size > 0)",
        size_bytes="sum(size)",
        only_mate1="count_if(lone_mate = 1)",
        only_mate2="count_if(lone_mate = 2)",
    )


def assign_chunks(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Pair `join_lines_to_samples` output into complete fragments and assign each to its chunk.

    The columns are chunk_file, section, line_no, sample_name, record_no and line_text. Each section
    of a chunk ends up in one partition, so pairing, numbering and writing share a single shuffle.
    """
    pairs = pair_by_position(
        with_columns(lines, section=SECTION_SQL).repartition("sample_name", "section"),
        "section",
    )
    offset_sql = (
        "sum(fragments) OVER (PARTITION BY chunk_file ORDER BY section) - fragments"
    )
    bounds = plan.selectExpr(
        "sample_name",
        "section",
        "chunk_file",
        "first_record",
        "last_record",
        f"{offset_sql} AS before",
    )
    assigned = Lookup.of(bounds).join(
        with_columns(pairs.filter(IS_COMPLETE), line_text=format_chunk_line()),
        ["sample_name", "section"],
        where="record_no BETWEEN first_record AND last_record",
    )
    line_no_sql = "before + row_number() OVER (PARTITION BY sample_name, section, chunk_file ORDER BY record_no)"
    return assigned.selectExpr(
        "chunk_file",
        "section",
        f"{line_no_sql} AS line_no",
        "sample_name",
        "record_no",
        "line_text",
    )


def build_chunk_manifest(plan: DataFrame) -> DataFrame:
    """Return one row per chunk, with `report_line` as its row number in lexicographic order of file name."""
    chunks = aggregate_by(
        plan.filter("fragments > 0"),
        ["sample_name", "chunk_no", "chunk_file"],
        first_record="min(first_record)",
        last_record="max(last_record)",
        fragments="sum(fragments)",
        size_bytes="sum(size_bytes)",
    )
    return with_row_number(chunks, ["chunk_file"], "report_line")


def find_unmatched_mates(plan: DataFrame) -> DataFrame:
    """Return (sample_name, only_mate1, only_mate2) for samples that have records with a missing mate."""
    unmatched = plan.filter("only_mate1 + only_mate2 > 0")
    return aggregate_by(
        unmatched,
        ["sample_name"],
        only_mate1="sum(only_mate1)",
        only_mate2="sum(only_mate2)",
    )
