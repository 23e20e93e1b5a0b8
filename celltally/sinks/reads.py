"""Write fragments as interleaved chunks or as standard FASTQ files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.ordering import with_running_totals
from celltally.core.receipts import Run
from celltally.functions.reads import MATES, format_chunk_line, mate_columns
from celltally.functions.text import file_extension, file_stem, strip_gz_suffix
from celltally.sinks.files import write_lines, write_text_files

FASTQ_NAME_PATTERN = r"r'_part[0-9]+(_[12])?\.(fastq|fq)\z'"


def write_chunks(
    reads: DataFrame, run: Run, even_if_empty: DataFrame | None = None
) -> None:
    """Write one gzip chunk per `file_name`, with one fragment per line in `line_no` order."""
    write_lines(
        reads.selectExpr("file_name", "line_no", f"{format_chunk_line()} AS line_text"),
        run,
        even_if_empty,
    )


def fastq_name_sql(mate: int) -> str:
    """Return SQL for the name of a mate's output FASTQ file: `X_part0.fq` or `X_part0_1.fq`."""
    paired_name_expr = (
        f"concat({file_stem('file_name')}, '_{mate}', {file_extension('file_name')})"
    )
    return f"if(seq2 IS NULL, {strip_gz_suffix('file_name')}, {paired_name_expr})"


def fastq_record_sql(mate: int) -> str:
    """Return SQL for a mate's four newline-terminated FASTQ lines; null if the fragment lacks that mate."""
    return (
        "concat(" + ", ".join(rf"{column}, '\n'" for column in mate_columns(mate)) + ")"
    )


def write_fastq(reads: DataFrame, run: Run) -> None:
    """Write each chunk as one FASTQ file, or as two with records in matching order if paired-end."""
    stack_args = ", ".join(
        f"{fastq_name_sql(mate)}, {fastq_record_sql(mate)}" for mate in MATES
    )
    text_df = reads.selectExpr(
        "line_no AS place", f"stack(2, {stack_args}) AS (fastq_file, text)"
    )
    write_text_files(
        text_df.filter("text IS NOT NULL").withColumnRenamed("fastq_file", "file_name"),
        run,
    )


def fastq_lines(reads: DataFrame) -> DataFrame:
    """Return the (fastq_file, line_no, line_text) rows of the files that `write_fastq` writes."""
    numbered_reads = with_running_totals(
        reads, ["file_name"], "line_no", {"record_no": "1"}
    )
    stack_args = ", ".join(
        f"{fastq_name_sql(mate)}, array({', '.join(mate_columns(mate))})"
        for mate in MATES
    )
    return (
        numbered_reads.selectExpr(
            "record_no", f"stack(2, {stack_args}) AS (fastq_file, record)"
        )
        .filter("record[1] IS NOT NULL")
        .selectExpr(
            "fastq_file", "record_no", "posexplode(record) AS (slot, line_text)"
        )
        .selectExpr("fastq_file", "4 * record_no - 3 + slot AS line_no", "line_text")
    )
