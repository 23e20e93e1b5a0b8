"""Read refFlat transcript models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns_once, aggregate_by
from celltally.functions.text import NUMBER_PATTERN, matches
from celltally.sources.lines import filter_content_lines

_NUMBER_LIST_PATTERN = f"{NUMBER_PATTERN}+(?:,{NUMBER_PATTERN}+)*+,?"
_LINE_PATTERN = rf"(?:[^\t]*+\t){{3}}[+-]\t(?:{NUMBER_PATTERN}\t){{5}}{_NUMBER_LIST_PATTERN}\t{_NUMBER_LIST_PATTERN}"

# The non-empty intervals between a transcript's consecutive exons.
INTRONS = """filter(
    transform(exons, (exon, i) ->
        named_struct('start_pos', exon.end_pos + 1, 'end_pos', get(exons, i + 1).start_pos - 1)),
    intron -> intron.start_pos <= intron.end_pos)"""


def read_refflat(lines: DataFrame) -> DataFrame:
    """Return one row per distinct well-formed transcript, in 1-based closed coordinates.

    Transcripts are keyed by `line_no`, since names are not unique. `exons` holds (start_pos, end_pos,
    offset) sorted by position, where `offset` is the number of exonic bases before the exon. `length`
    is the total exonic length. `cds_start` and `cds_end` are null for a non-coding transcript.
    """
    valid_lines = filter_content_lines(lines, comment="#").filter(
        matches("line_text", _LINE_PATTERN)
    )
    fields_df = with_columns_once(
        aggregate_by(valid_lines, ["line_text"], line_no="min(line_no)"),
        fields=r"split(line_text, '\t')",
    )
    transcripts = with_columns_once(
        fields_df,
        starts="CAST(split(btrim(fields[9], ','), ',') AS array<bigint>)",
        ends="CAST(split(btrim(fields[10], ','), ',') AS array<bigint>)",
    ).filter(
        """size(starts) = bigint(fields[8]) AND size(ends) = size(starts)
        AND starts[0] >= bigint(fields[4]) AND array_max(ends) <= bigint(fields[5])
        AND array_min(transform(starts, (start, i) -> start < get(ends, i) AND (i = 0 OR get(ends, i - 1) <= start)))"""
    )
    offsets_expr = """aggregate(zip_with(starts, ends, (start, stop) -> stop - start), array(0L),
        (sums, size) -> array_append(sums, element_at(sums, -1) + size))"""
    is_coding = "bigint(fields[6]) < bigint(fields[7])"
    return with_columns_once(transcripts, offsets=offsets_expr).selectExpr(
        "line_no",
        "fields[0] AS gene",
        "fields[1] AS transcript",
        "fields[2] AS contig",
        "fields[3] AS strand",
        "bigint(fields[4]) + 1 AS tx_start",
        "bigint(fields[5]) AS tx_end",
        f"if({is_coding}, bigint(fields[6]) + 1, NULL) AS cds_start",
        f"if({is_coding}, bigint(fields[7]), NULL) AS cds_end",
        """transform(starts, (start, i) ->
            named_struct('start_pos', start + 1, 'end_pos', ends[i], 'offset', offsets[i])) AS exons""",
        "element_at(offsets, -1) AS length",
    )


def get_known_introns(transcripts: DataFrame) -> DataFrame:
    """Return the transcripts' distinct introns as (contig, first_pos, last_pos), ignoring strand."""
    return transcripts.selectExpr(
        "contig", f"inline({INTRONS}) AS (first_pos, last_pos)"
    ).distinct()
