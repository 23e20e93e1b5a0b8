"""Read and validate chunks: gzip files named `<sample>_part<N>.fastq.gz` with one tab-delimited fragment per line."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import (
    with_columns,
    with_columns_once,
    ensure_min_partitions,
    aggregate_by,
    union_all,
)
from celltally.core.joins import Lookup
from celltally.core.scratch import checkpoint, materialize
from celltally.functions.reads import read_id, has_valid_bases, has_valid_qualities
from celltally.functions.text import NUMBER_PATTERN, SAFE_NAME_PATTERN, strip_line
from celltally.sources.lines import (
    filter_content_lines,
    list_current_files,
    is_table,
    list_files,
    read_lines,
    read_listed_files,
    get_rejected_lines,
)

CHUNK_NAME_PATTERN = (
    rf"r'\A({SAFE_NAME_PATTERN})_part({NUMBER_PATTERN})\.(?:fastq|fq)\.gz\z'"
)
MAX_MISSING_CHUNKS_SHOWN = 10

_FIELDS = r"split(line_text, '\t')"


def read_chunk_lines(
    spark: SparkSession, location: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the lines of all chunks at `location`, or of those in `only`. Even a zero-byte file yields a blank line."""
    if is_table(location):
        return read_lines(spark, location, only)
    files = list_current_files(spark, location, only)
    return union_all(
        [
            read_listed_files(files),
            (files if only is None else only).select("file_name"),
        ]
    )


def read_chunk_manifest(
    spark: SparkSession, location: str, manifest: str | None
) -> DataFrame | None:
    """Return the distinct `file_name`s in the chunk manifest, if given. Raise if any is missing from `location`."""
    if manifest is None:
        return None
    listed_files = checkpoint(
        filter_content_lines(read_lines(spark, manifest))
        .selectExpr("line_text AS file_name")
        .distinct()
    )
    missing_files = listed_files.join(
        list_files(spark, location), "file_name", "left_anti"
    )
    if examples := missing_files.orderBy("file_name").take(MAX_MISSING_CHUNKS_SHOWN):
        raise FileNotFoundError(
            f"{location} lacks listed chunks, such as {[row.file_name for row in examples]}"
        )
    return listed_files


def _validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's sample, non-blank line count, first line's field count and file-level rejection reason (`fault`)."""
    file_stats = aggregate_by(
        lines.selectExpr(
            "file_name", "line_no", f"nullif({strip_line()}, '') AS line_text"
        ),
        ["file_name"],
        total_lines="count(line_text)",
        width=f"min_by(size({_FIELDS}), line_no) FILTER (WHERE line_text IS NOT NULL)",
    )
    fault_expr = f"""CASE WHEN file_name NOT RLIKE {CHUNK_NAME_PATTERN} THEN 'bad_name' WHEN total_lines = 0 THEN 'empty'
        WHEN width NOT IN (4, 8) THEN 'bad_layout' END"""
    return with_columns(
        file_stats,
        sample_name=f"nullif(regexp_extract(file_name, {CHUNK_NAME_PATTERN}, 1), '')",
        fault=fault_expr,
    )


def _is_valid_mate_sql(start_index: int) -> str:
    header, seq, plus, qual = (
        f"get(fields, {start_index + offset})" for offset in range(4)
    )
    has_markers_expr = f"startswith({header}, '@') AND startswith({plus}, '+')"
    return f"({has_markers_expr} AND {has_valid_bases(seq)} AND {has_valid_qualities(qual, seq)})"


@dataclass(frozen=True)
class ValidatedChunks:
    """Validation results for chunk `files` and their non-blank `lines`.

    A whole file is rejected as bad_name, empty or bad_layout (its first line has neither 4 nor 8
    fields). In the remaining files, individual lines are rejected as bad_width or bad_read.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> ValidatedChunks:
        """Validate `lines` without shuffling them. Valid lines keep their `fields`; rejected lines keep their text."""
        file_lookup = Lookup.of(_validate_files(lines))
        parsed_df = with_columns_once(
            file_lookup.join(
                filter_content_lines(ensure_min_partitions(lines)), ["file_name"]
            ),
            fields=_FIELDS,
        )
        reason_expr = f"""CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN size(fields) != width THEN 'bad_width'
            WHEN NOT ({_is_valid_mate_sql(0)} AND (width = 4 OR {_is_valid_mate_sql(4)})) THEN 'bad_read' END"""
        validated_df = with_columns_once(parsed_df, reason=reason_expr).drop(
            "total_lines", "width", "fault"
        )
        result_df = with_columns(
            validated_df,
            fields="nvl2(reason, NULL, fields)",
            line_text="nvl2(reason, line_text, NULL)",
        )
        return cls(file_lookup.table, result_df)

    def stored(self) -> ValidatedChunks:
        """Return a copy with `lines` materialized, so a job that needs both reads and rejects validates only once.

        Each consumer scans only the columns it needs.
        """
        return replace(self, lines=materialize(self.lines))

    def accepted(self) -> DataFrame:
        """Return the `file_name`s that passed file-level validation."""
        return self.files.filter("fault IS NULL").select("file_name")

    def rejected(self) -> DataFrame:
        """Return the `get_rejected_lines` rows, plus one row with a null `line_no` per rejected file."""
        rejected_files = self.files.filter("fault IS NOT NULL").selectExpr(
            "file_name", "fault AS reason"
        )
        return union_all([get_rejected_lines(self.lines), rejected_files])

    def reads(self, *extra_columns: str) -> DataFrame:
        """Return the valid lines as fragments with upper-case bases. Mate 2 columns are null for single-end reads."""
        return self.lines.filter("reason IS NULL").selectExpr(
            "file_name",
            "line_no",
            "sample_name",
            f"{read_id('fields[0]')} AS read_id",
            "get(fields, 0) AS header1",
            "upper(get(fields, 1)) AS seq1",
            "get(fields, 2) AS plus1",
            "get(fields, 3) AS qual1",
            "get(fields, 4) AS header2",
            "upper(get(fields, 5)) AS seq2",
            "get(fields, 6) AS plus2",
            "get(fields, 7) AS qual2",
            *extra_columns,
        )

    def summary(self, rejected_df: DataFrame) -> DataFrame:
        """Return one row per file with its status and line counts, given the materialized output of `rejected`."""
        rejection_counts = aggregate_by(
            rejected_df,
            ["file_name"],
            bad_width="count_if(reason = 'bad_width')",
            bad_reads="count_if(reason = 'bad_read')",
            rejected="count(line_no)",
        )
        return self.files.join(rejection_counts, "file_name", "left").selectExpr(
            "file_name",
            "coalesce(fault, if(width = 4, 'single', 'paired')) AS status",
            "sample_name",
            f"try_cast(regexp_extract(file_name, {CHUNK_NAME_PATTERN}, 2) AS bigint) AS chunk_no",
            "total_lines",
            "coalesce(bad_width, 0) AS bad_width",
            "coalesce(bad_reads, 0) AS bad_reads",
            "total_lines - coalesce(rejected, 0) AS fragments",
        )


def read_chunks(lines: DataFrame) -> DataFrame:
    """Return one row per valid fragment, keyed by `file_name` and `line_no`."""
    return ValidatedChunks.of(lines).reads()


def each_mate(reads: DataFrame, keep_columns: list[str], **columns: str) -> DataFrame:
    """Unpivot to one row per mate with `keep_columns`, `mate` and the SQL `columns`, where `{m}` is the mate number."""
    stack_args = ", ".join(
        f"{mate}, " + ", ".join(columns.values()).replace("{m}", str(mate))
        for mate in (1, 2)
    )
    stack_expr = f"stack(2, {stack_args}) AS (mate, {', '.join(columns)})"
    return (
        reads.selectExpr(*keep_columns, "seq2 IS NOT NULL AS _paired", stack_expr)
        .filter("mate = 1 OR _paired")
        .drop("_paired")
    )
