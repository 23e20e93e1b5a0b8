"""Write the expression matrix and the QC report, with one row per feature and one column per sample.

A DataFrame with one column per sample does not scale past a few thousand samples. Each line is
therefore built as text from the long-format table, in segments with a bounded number of columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.joins import Lookup
from celltally.core.ordering import with_row_number
from celltally.core.receipts import Run
from celltally.core.scratch import checkpoint
from celltally.functions.text import escape_csv_cell
from celltally.sinks.files import write_text_files

EXPRESSION_FILE = "samples_expression.csv"
QC_FILE = "samples_qc_report.csv"
COLUMNS_PER_SEGMENT = 4096


def _build_name_index(measures: DataFrame) -> tuple[Lookup, int]:
    """Return a lookup that indexes samples, genes and metrics, each from 0 in name order, and the sample count."""
    names = measures.selectExpr(
        "stack(2, 'sample', sample_name, kind, feature) AS (axis, name)"
    ).distinct()
    count_exprs = {
        axis: f"count_if(axis = '{axis}')" for axis in ("gene", "qc", "sample")
    }
    ranked = Lookup.of_stored(
        with_row_number(names, ["axis", "name"], "position"), **count_exprs
    )
    num_genes, num_metrics, num_samples = (
        ranked.measured[axis] for axis in count_exprs
    )
    axis_offset_expr = f"CASE axis WHEN 'gene' THEN 0 WHEN 'qc' THEN {num_genes} ELSE {num_genes + num_metrics} END"
    indexed_df = ranked.table.selectExpr(
        "axis", "name", f"position - 1 - {axis_offset_expr} AS number"
    )
    return replace(ranked, table=indexed_df), num_samples


def build_matrix_segments(
    measures: DataFrame, segment_width: int = COLUMNS_PER_SEGMENT
) -> DataFrame:
    """Build both reports as (file_name, line_no, place, text, ends_line) rows, with `place` as the sort key.

    `measures` has one (sample_name, kind, feature, tally) row per non-empty cell and is scanned twice.
    """
    name_index, num_samples = _build_name_index(measures)
    num_segments = num_samples // segment_width + 1
    report_file_expr = (
        f"if(axis = 'gene', '{EXPRESSION_FILE}', '{QC_FILE}') AS file_name"
    )
    both_files_expr = f"explode(array('{EXPRESSION_FILE}', '{QC_FILE}')) AS file_name"

    indexed_df = name_index.join(
        measures.selectExpr("*", "'sample' AS axis", "sample_name AS name"),
        ["axis", "name"],
    )
    indexed_df = indexed_df.selectExpr(
        "kind AS axis",
        "feature AS name",
        "number + 1 AS column_no",
        "string(tally) AS cell",
    )
    value_cells = name_index.join(indexed_df, ["axis", "name"]).selectExpr(
        report_file_expr, "number + 2 AS line_no", "column_no", "cell"
    )
    header_cells = name_index.table.filter("axis = 'sample'").selectExpr(
        both_files_expr,
        "1L AS line_no",
        "number + 1 AS column_no",
        f"{escape_csv_cell('name')} AS cell",
    )
    row_labels = name_index.table.filter("axis != 'sample'").selectExpr(
        report_file_expr, "number + 2 AS line_no", f"{escape_csv_cell('name')} AS label"
    )
    header_label = measures.sparkSession.range(1, numPartitions=1).selectExpr(
        both_files_expr, "1L AS line_no", "'' AS label"
    )
    # Start every segment with a placeholder cell so that segments without values still emit their commas.
    segment_starts = (
        row_labels.unionByName(header_label)
        .selectExpr(
            "*", f"explode(sequence(0L, {num_samples}, {segment_width})) AS column_no"
        )
        .selectExpr(
            "file_name", "line_no", "column_no", "if(column_no = 0, label, '') AS cell"
        )
    )

    cells = with_columns(
        value_cells.unionByName(header_cells).unionByName(segment_starts),
        stretch=f"column_no div {segment_width}",
    )
    segments = aggregate_by(
        cells,
        ["file_name", "line_no", "stretch"],
        cells="sort_array(collect_list(struct(column_no, cell)))",
    )
    # Each cell is followed by one comma per column up to the next populated cell.
    next_column_expr = f"coalesce(get(cells, i + 1).column_no, least((stretch + 1) * {segment_width}, {num_samples}))"
    return segments.selectExpr(
        "file_name",
        "line_no",
        f"line_no * {num_segments} + stretch AS place",
        f"""array_join(transform(cells,
            (c, i) -> concat(coalesce(c.cell, ''), repeat(',', int({next_column_expr} - c.column_no)))), '') AS text""",
        f"stretch = {num_segments - 1} AS ends_line",
    )


def write_matrix_segments(segments: DataFrame, run: Run) -> None:
    """Write the output of `build_matrix_segments` as the two CSV files."""
    write_text_files(
        with_columns(segments, text=r"if(ends_line, concat(text, '\n'), text)"), run
    )


def write_reports(
    measures: DataFrame, run: Run, segment_width: int = COLUMNS_PER_SEGMENT
) -> DataFrame:
    """Write both CSV files and return their records as (report, line_no, line_text).

    Samples and features are sorted lexicographically. A cell with no input row is left empty, which is distinct from 0.
    """
    segments = checkpoint(build_matrix_segments(measures, segment_width))
    write_matrix_segments(segments, run)
    return aggregate_by(
        segments.withColumnRenamed("file_name", "report"),
        ["report", "line_no"],
        line_text="array_join(sort_array(collect_list(struct(place, text))).text, '')",
    )
