"""Read the sample manifest: one FASTQ file name per line, or two for a paired-end sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.functions.text import (
    file_extension,
    is_safe_name,
    file_stem,
    split_words,
)
from celltally.sources.lines import filter_content_lines


def validate_samples(
    entries: DataFrame, files: DataFrame | None, order: str
) -> DataFrame:
    """Add `sample_name` and `status` to rows with a `file1` and an optional `file2`.

    The sample name is the stem of `file1`, so a paired-end sample keeps its `_1` suffix. The status is
    the first that applies of bad_name, repeated (a row earlier by `order` has the same sample),
    missing_file (not in `files`) and ok. Names in `files` must be distinct; pass None to skip the
    missing-file check when the files have not arrived yet.
    """
    samples_df = with_columns(
        entries,
        sample_name=f"if({file_extension('file1')} = '', NULL, {file_stem('file1')})",
    )
    has_safe_names = f"sample_name IS NOT NULL AND {is_safe_name('file1')} AND coalesce({is_safe_name('file2')}, true)"
    first_entries = aggregate_by(
        samples_df.filter(has_safe_names), ["sample_name"], first_entry=f"min({order})"
    )
    joined_df = samples_df.join(first_entries, "sample_name", "left")
    for mate in (1, 2):
        if files is None:
            joined_df = joined_df.selectExpr("*", f"true AS found{mate}")
        else:
            existing_files = files.selectExpr(
                f"file_name AS file{mate}", f"true AS found{mate}"
            )
            joined_df = joined_df.join(existing_files, f"file{mate}", "left")
    status_expr = f"""CASE
        WHEN NOT ({has_safe_names}) THEN 'bad_name'
        WHEN {order} > first_entry THEN 'repeated'
        WHEN found1 IS NULL OR (file2 IS NOT NULL AND found2 IS NULL) THEN 'missing_file'
        ELSE 'ok' END"""
    return joined_df.selectExpr(
        *entries.columns, "sample_name", f"{status_expr} AS status"
    )


def read_manifest(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    """Return one validated (line_no, sample_name, file1, file2, status) row per non-blank line.

    A line is paired-end only if it has exactly two file names. If it has more, only the first is used.
    """
    entries = (
        filter_content_lines(lines)
        .selectExpr("line_no", f"{split_words('line_text')} AS names")
        .selectExpr(
            "line_no",
            "names[0] AS file1",
            "if(size(names) = 2, names[1], NULL) AS file2",
        )
    )
    return validate_samples(entries, files, "line_no").select(
        "line_no", "sample_name", "file1", "file2", "status"
    )


def list_mate_files(manifest: DataFrame) -> DataFrame:
    """Return the files of valid samples as (file_name, sample_name, mate, paired, extension)."""
    return (
        manifest.filter("status = 'ok'")
        .selectExpr(
            "stack(2, file1, 1, file2, 2) AS (file_name, mate)",
            "sample_name",
            "file2 IS NOT NULL AS paired",
            f"{file_extension('file1')} AS extension",
        )
        .filter("file_name IS NOT NULL")
    )
