"""Write alignments as one position-sorted SAM file per sample."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import Lookup, join_lookup
from celltally.core.ordering import with_row_number
from celltally.core.receipts import Run
from celltally.core.scratch import checkpoint
from celltally.functions.alignments import MATE_REVERSE, MATE_UNMAPPED
from celltally.functions.reads import reverse_complement
from celltally.operators.alignment.mates import SAM_FLAG_SQL
from celltally.sinks.files import MIN_LINE_NO, write_lines

SAM_FILE_EXPR = "concat(sample_name, '_part0.sam')"
SAM_NAME_PATTERN = r"r'\.sam\z'"
SAM_FIELDS = (
    "read_name",
    "flag",
    "contig",
    "pos",
    "mapq",
    "cigar",
    "mate_contig",
    "mate_pos",
    "seq",
    "qual",
    "nh",
    "hit",
)


def to_sam_records(hits: DataFrame) -> DataFrame:
    """Convert `explode_hits` rows that include `qual` to `SAM_FIELDS`, with a per-sample `record_no` in position order.

    Unmapped records sort last. Reads are named by chunk and line number, so duplicate ids remain distinct.
    All samples are sorted together with range partitioning, so a large sample is spread across many tasks.
    """
    primary_hit_exprs = [
        f"max(if(mate = {mate} AND hit = 1, struct(contig, pos, strand), NULL)) OVER (PARTITION BY line_no, file_name)"
        for mate in (2, 1)
    ]
    mate_flags_expr = f"if(paired AND other.pos IS NULL, {MATE_UNMAPPED}, 0) + if(other.strand = '-', {MATE_REVERSE}, 0)"
    records = with_columns(
        with_columns(hits, other=f"if(mate = 1, {', '.join(primary_hit_exprs)})"),
        read_name="concat(file_name, ':', line_no)",
        flag=f"{SAM_FLAG_SQL} + {mate_flags_expr}",
        unmapped="pos IS NULL",
        contig="coalesce(contig, '*')",
        pos="coalesce(pos, 0)",
        cigar="coalesce(cigar, '*')",
        mate_contig="coalesce(other.contig, '*')",
        mate_pos="coalesce(other.pos, 0)",
        seq=f"if(strand = '-', {reverse_complement('seq')}, seq)",
        qual="if(strand = '-', reverse(qual), qual)",
    ).select("sample_name", "unmapped", "mate", *SAM_FIELDS)
    sort_keys = ["sample_name", "unmapped", "contig", "pos", "read_name", "mate", "hit"]
    ranked_df = with_row_number(checkpoint(records), sort_keys, "position")
    sample_offsets = aggregate_by(
        ranked_df, ["sample_name"], before="min(position) - 1"
    )
    joined_df = join_lookup(ranked_df, sample_offsets, ["sample_name"])
    return joined_df.selectExpr(
        "sample_name", "position - before AS record_no", *SAM_FIELDS
    )


def write_sam(records: DataFrame, contigs: DataFrame, run: Run) -> None:
    """Write the output of `to_sam_records`. Each file's header lists all `contigs` and their `seq_length` in name order."""
    files = checkpoint(
        records.selectExpr(
            f"{SAM_FILE_EXPR} AS file_name", "true AS has_header"
        ).distinct()
    )
    contig_lines = with_row_number(contigs, ["contig"], "position").selectExpr(
        "true AS has_header",
        f"{MIN_LINE_NO} + position AS line_no",
        r"concat('@SQ\tSN:', contig, '\tLN:', seq_length) AS line_text",
    )
    header_lines = with_columns(
        files, line_no=str(MIN_LINE_NO), line_text=r"'@HD\tVN:1.6\tSO:coordinate'"
    )
    fields_sql = ", ".join(
        [
            *SAM_FIELDS[:8],
            "0",
            "seq",
            "qual",
            "concat('NH:i:', nh)",
            "concat('HI:i:', hit)",
        ]
    )
    record_lines = with_columns(
        records,
        file_name=SAM_FILE_EXPR,
        line_no="record_no",
        line_text=rf"concat_ws('\t', {fields_sql})",
    )
    write_lines(
        union_all(
            [
                header_lines,
                Lookup.of(contig_lines).join(files, ["has_header"]),
                record_lines,
            ]
        ),
        run,
    )
