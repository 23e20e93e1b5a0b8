"""Read wide CSV matrices (one row per feature, one column per sample) and unpivot them to long format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import join_lookup
from celltally.core.ordering import with_running_totals
from celltally.core.scratch import checkpoint
from celltally.functions.text import strip_quotes

_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^,]*+'
_QUOTE_COUNT = (
    """(octet_length(line_text) - octet_length(replace(line_text, '"', '')))"""
)


def _csv_unescape_sql(cell: str) -> str:
    return f"""if(startswith({cell}, '"'), replace({strip_quotes(cell)}, '""', '"'), {cell})"""


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per CSV record, for records whose quoted fields contain newlines."""
    quote_counts = checkpoint(
        with_running_totals(lines, ["file_name"], "line_no", {"quotes": _QUOTE_COUNT})
    )
    numbered_df = with_running_totals(
        quote_counts,
        ["file_name"],
        "line_no",
        {"record_no": f"1 - (quotes - {_QUOTE_COUNT}) % 2"},
    )
    text_expr = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    return aggregate_by(
        numbered_df, ["file_name", "record_no"], line_text=text_expr
    ).withColumnRenamed("record_no", "line_no")


def read_matrices(lines: DataFrame) -> DataFrame:
    """Return one (file_name, sample_name, feature, tally) row per non-empty cell.

    Cells are joined to their file's header, so each file may have any number of samples and its own
    sample set. Integers written as `5.0` are accepted; any other non-integer value raises an error.
    """
    if not lines.filter(f"{_QUOTE_COUNT} % 2 = 1").isEmpty():
        lines = _merge_multiline_records(lines)
    records = with_columns(
        lines,
        line_text=r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)",
    )
    header = (
        records.filter("line_no = 1")
        .selectExpr(
            "file_name",
            f"posexplode(regexp_extract_all(line_text, r',({_CELL_PATTERN})', 1)) AS (column_no, cell)",
        )
        .selectExpr(
            "file_name", "column_no", f"{_csv_unescape_sql('cell')} AS sample_name"
        )
    )
    cells = (
        with_columns(
            records.filter("line_no > 1"),
            label=rf"regexp_extract(line_text, r'\A(?:{_CELL_PATTERN})', 0)",
        )
        .selectExpr(
            "file_name",
            f"{_csv_unescape_sql('label')} AS feature",
            "substr(line_text, length(label) + 2) AS rest",
        )
        .selectExpr(
            "file_name", "feature", "posexplode(split(rest, ',')) AS (column_no, cell)"
        )
        .filter("cell != ''")
    )
    return join_lookup(cells, header, ["file_name", "column_no"]).selectExpr(
        "file_name",
        "sample_name",
        "feature",
        r"""coalesce(try_cast(regexp_replace(cell, r'\.0\z', '') AS bigint),
            raise_error(concat('not a count in ', file_name, ': ', cell))) AS tally""",
    )
