"""Mark PCR duplicates in SAM files so that external counters and variant callers count each molecule once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import run_concurrently, with_columns, union_all
from celltally.core.listing import IS_VISIBLE_NAME_EXPR
from celltally.core.scratch import checkpoint, materialize
from celltally.functions.read_scans import quality_sum
from celltally.operators.duplicates import (
    compute_duplication_metrics,
    find_molecules,
    flag_duplicates,
)
from celltally.operators.fragments import FRAGMENT_KEY
from celltally.sinks.files import (
    Mode,
    validate_outputs,
    check_no_stale_files,
    write_lines,
)
from celltally.sinks.table import REJECTED_TABLE, write_table
from celltally.sources.lines import (
    filter_content_lines,
    list_files,
    read_lines,
    get_rejected_lines,
)
from celltally.sources.sam import validate_sam_lines, get_valid_records

DUPLICATION_TABLE = "duplication"


def mark_duplicates(
    spark: SparkSession, source: str, output: str, mode: Mode | str = Mode.ERROR
) -> DataFrame:
    """Copy the SAM files at `source`, updating only their duplicate flags, and return one row per record.

    Also writes two tables to `output`: `duplication`, with unique fragment and molecule counts per sample,
    and `rejected`, with invalid records and any file names that readers would treat as hidden.
    """
    lines_df = read_lines(spark, source)
    start_runs = validate_outputs([output], mode, job="duplicates", source=source)
    validated_df = with_columns(
        validate_sam_lines(lines_df), qual="nullif(get(fields, 10), '*')"
    )
    valid_records_df = (
        get_valid_records(validated_df, "line_text", "qual")
        .withColumn("quality", quality_sum("qual"))
        .drop("qual")
    )
    records_df, files_df = run_concurrently(
        spark,
        lambda: materialize(valid_records_df),
        lambda: checkpoint(list_files(spark, source)),
    )
    check_no_stale_files(output, files_df, "''")
    (run,) = start_runs()

    molecules_df = checkpoint(find_molecules(records_df))
    marked_df = materialize(
        flag_duplicates(
            records_df.select(
                "file_name", "line_no", *FRAGMENT_KEY, "flag", "line_text"
            ),
            molecules_df,
        )
    )
    headers_df = filter_content_lines(lines_df).filter("startswith(line_text, '@')")
    body_df = with_columns(
        marked_df,
        line_text=r"regexp_replace(line_text, r'\A([^\t]*+)\t[0-9]++', concat('$1\t', flag))",
    )
    hidden_files_df = with_columns(
        files_df.filter(f"NOT {IS_VISIBLE_NAME_EXPR}"), reason="'bad_name'"
    )
    run_concurrently(
        spark,
        lambda: write_lines(
            union_all([headers_df, body_df]).filter(IS_VISIBLE_NAME_EXPR),
            run,
            files_df.filter(IS_VISIBLE_NAME_EXPR),
        ),
        lambda: write_table(
            union_all([get_rejected_lines(validated_df), hidden_files_df]),
            run,
            REJECTED_TABLE,
        ),
        lambda: write_table(
            compute_duplication_metrics(records_df, molecules_df),
            run,
            DUPLICATION_TABLE,
        ),
    )
    run.mark_complete()
    return marked_df.select(
        "file_name", "line_no", "sample_name", "read_id", "flag", "keeper_id", "copies"
    )
