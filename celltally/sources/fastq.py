"""Read FASTQ files. Four-line records are delimited by line number, since a quality line may start with `@`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.functions.reads import MATE_FIELDS, has_valid_bases, has_valid_qualities
from celltally.sources.lines import filter_content_lines

RECORD_STATUS = f"""CASE
    WHEN '' IN (header, seq, plus, qual) THEN 'incomplete'
    WHEN NOT (startswith(header, '@') AND startswith(plus, '+')) THEN 'bad_marker'
    WHEN NOT {has_valid_bases("seq")} THEN 'bad_bases'
    WHEN NOT {has_valid_qualities("qual", "seq")} THEN 'bad_quality'
    ELSE 'ok' END"""


def assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Return non-blank lines as (file_name, record_no, slot, line_text); `slot` is the index (0-3) in the record."""
    return filter_content_lines(lines.filter("line_no >= 1")).selectExpr(
        "file_name",
        "(line_no - 1) div 4 + 1 AS record_no",
        "int((line_no - 1) % 4) AS slot",
        "line_text",
    )


def read_fastq(lines: DataFrame) -> DataFrame:
    """Return one (file_name, record_no, header, seq, plus, qual, status) row per record, skipping all-blank ones."""
    field_exprs = {
        name: f"coalesce(max(if(slot = {slot}, line_text, NULL)), '')"
        for slot, name in enumerate(MATE_FIELDS)
    }
    return with_columns(
        aggregate_by(
            assign_lines_to_records(lines), ["file_name", "record_no"], **field_exprs
        ),
        status=RECORD_STATUS,
    )
