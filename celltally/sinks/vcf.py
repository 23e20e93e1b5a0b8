"""Write variants as one position-sorted VCF file per sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, union_all
from celltally.core.joins import join_lookup
from celltally.core.ordering import with_row_number
from celltally.core.receipts import Run
from celltally.functions.text import literal
from celltally.sinks.files import MIN_LINE_NO, write_lines

VCF_FILE_EXPR = "concat(sample_name, '.vcf')"
VCF_NAME_PATTERN = r"r'\.vcf\z'"

# VCF header lines that go before and after the contig lines.
META_HEADER_LINES = """##fileformat=VCFv4.2
##INFO=<ID=DP,Number=1,Type=Integer,Description="Fragments that show the variant or cover its position">
##INFO=<ID=SUPPORT,Number=1,Type=Integer,Description="Fragments that show the variant">
##INFO=<ID=KIND,Number=1,Type=String,Description="substitution, insertion or deletion">"""
COLUMN_HEADER_LINE = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"

_RECORD_EXPR = r"""concat_ws('\t', contig, pos, '.', ref_bases, alt_bases, '.', 'PASS',
    concat('DP=', depth, ';SUPPORT=', support, ';KIND=', kind))"""


def write_vcf(
    variants: DataFrame, samples: DataFrame, contigs: DataFrame, run: Run
) -> None:
    """Write one VCF file per sample, with a header that lists all `contigs`.

    `samples` must be distinct and `variants` must be materialized. All samples are sorted together
    with range partitioning, so a large sample is spread across many tasks.
    """
    files = samples.selectExpr(f"{VCF_FILE_EXPR} AS file_name", "true AS has_header")
    contig_lines = with_row_number(contigs, ["contig"], "position").selectExpr(
        "true AS has_header",
        f"{MIN_LINE_NO} + position AS line_no",
        "concat('##contig=<ID=', contig, ',length=', seq_length, '>') AS line_text",
    )
    sorted_variants = with_row_number(
        variants, ["sample_name", "contig", "pos", "ref_bases", "alt_bases"], "line_no"
    )
    sections = [
        with_columns(
            files, line_no=str(MIN_LINE_NO), line_text=literal(META_HEADER_LINES)
        ),
        join_lookup(files, contig_lines, ["has_header"]),
        with_columns(files, line_no="0L", line_text=literal(COLUMN_HEADER_LINE)),
        with_columns(sorted_variants, file_name=VCF_FILE_EXPR, line_text=_RECORD_EXPR),
    ]
    write_lines(union_all(sections), run)
