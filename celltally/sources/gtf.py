"""Read GTF gene annotations."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns_once
from celltally.functions.text import literal, strip, to_number, strip_quotes
from celltally.sources.lines import filter_content_lines

# Matches one attribute: everything up to the next semicolon outside double quotes.
_ATTRIBUTE_PATTERN = r'(?:[^;"]++|"[^"]*+"?+)*+'


def _attribute_sql(key: str) -> str:
    """Build a SQL expression for the value of the first attribute named `key`, or null if there is none."""
    pattern = rf"\A(?:{_ATTRIBUTE_PATTERN};)*?\s*+({re.escape(key)}(?![^\s;]){_ATTRIBUTE_PATTERN})"
    match_expr = f"nullif(regexp_extract(get(fields, 8), {literal(pattern)}, 1), '')"
    return strip_quotes(strip(f"substr({match_expr}, {len(key) + 1})"))


def read_gtf(
    lines: DataFrame, feature_type: str = "exon", gene_attribute: str = "gene_name"
) -> DataFrame:
    """Return one row per well-formed `feature_type` line with a non-empty `gene_attribute`.

    The columns are line_no, contig, start_pos, end_pos, strand, gene, gene_id, gene_type and
    transcript_id. Rows with the same gene name belong to one gene, regardless of their location.
    """
    features_df = with_columns_once(
        filter_content_lines(lines, comment="#"), fields=r"split(line_text, '\t')"
    ).filter(
        f"size(fields) = 9 AND get(fields, 2) = {literal(feature_type)} AND get(fields, 6) IN ('+', '-', '.')"
    )
    parsed_df = with_columns_once(
        features_df,
        start_pos=to_number("fields[3]"),
        end_pos=to_number("fields[4]"),
        gene=_attribute_sql(gene_attribute),
    )
    return parsed_df.filter(
        "start_pos BETWEEN 1 AND end_pos AND gene != ''"
    ).selectExpr(
        "line_no",
        "fields[0] AS contig",
        "start_pos",
        "end_pos",
        "get(fields, 6) AS strand",
        "gene",
        *(
            f"{_attribute_sql(key)} AS {key}"
            for key in ("gene_id", "gene_type", "transcript_id")
        ),
    )
