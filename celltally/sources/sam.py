"""Read SAM alignments produced by external aligners."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, with_columns_once, ensure_min_partitions
from celltally.functions.alignments import (
    SECOND_MATE,
    UNMAPPED,
    has_flag,
    is_valid_cigar,
)
from celltally.functions.text import NUMBER_PATTERN, extract_sample_name, to_number
from celltally.sources.lines import filter_content_lines


def validate_sam_lines(lines: DataFrame) -> DataFrame:
    """Split non-header lines into fields and add a rejection `reason`, which is null for valid records."""
    fields_df = with_columns_once(
        filter_content_lines(ensure_min_partitions(lines), comment="@"),
        fields=r"split(line_text, '\t', 12)",
    )
    parsed_df = with_columns_once(
        fields_df,
        flag=to_number("get(fields, 1)"),
        pos=to_number("get(fields, 3)"),
        mapq=to_number("get(fields, 4)"),
    )
    reason_expr = f"""CASE
        WHEN size(fields) < 11 THEN 'too_few_fields'
        WHEN flag IS NULL OR pos IS NULL OR mapq IS NULL THEN 'bad_number'
        WHEN {has_flag(UNMAPPED)} THEN NULL
        WHEN fields[2] = '*' OR pos = 0 THEN 'bad_position'
        WHEN NOT {is_valid_cigar("fields[5]")} THEN 'bad_cigar' END"""
    return with_columns(parsed_df, reason=reason_expr)


def get_valid_records(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records. `nh` is the mate's alignment count; contig, pos and cigar are null if unmapped."""
    is_mapped = f"NOT {has_flag(UNMAPPED)}"
    nh_tag = rf"nullif(regexp_extract(get(fields, 11), r'(?:\A|\t)NH:i:({NUMBER_PATTERN})(?:\t|\z)', 1), '')"
    return validated_df.filter("reason IS NULL").selectExpr(
        "file_name",
        "line_no",
        f"{extract_sample_name('file_name')} AS sample_name",
        "fields[0] AS read_id",
        f"if({has_flag(SECOND_MATE)}, 2, 1) AS mate",
        "flag",
        f"if({is_mapped}, get(fields, 2), NULL) AS contig",
        f"if({is_mapped}, pos, NULL) AS pos",
        "mapq",
        f"if({is_mapped}, get(fields, 5), NULL) AS cigar",
        f"coalesce(bigint({nh_tag}), if({is_mapped}, 1L, 0L)) AS nh",
        "if(get(fields, 9) = '*', 0, length(get(fields, 9))) AS read_len",
        *extra_columns,
    )


def read_sam(lines: DataFrame) -> DataFrame:
    """Return one row per valid record, keyed by `file_name` and `line_no`."""
    return get_valid_records(validate_sam_lines(lines))
