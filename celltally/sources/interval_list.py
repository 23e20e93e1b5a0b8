"""Read interval lists: `@` header lines, then a contig, start and end per line, in 1-based closed coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns_once
from celltally.functions.text import to_number
from celltally.sources.lines import filter_content_lines


def read_interval_list(lines: DataFrame) -> DataFrame:
    """Return (contig, start_pos, end_pos) for each well-formed line. Extra fields are ignored."""
    fields_df = with_columns_once(
        filter_content_lines(lines, comment="@"), fields=r"split(line_text, '\t')"
    )
    bound_exprs = (
        f"{to_number(f'get(fields, {index})')} AS {name}"
        for index, name in ((1, "start_pos"), (2, "end_pos"))
    )
    return fields_df.selectExpr("fields[0] AS contig", *bound_exprs).filter(
        "start_pos BETWEEN 1 AND end_pos"
    )
