"""Parse the per-chunk reports written by aligners, read counters and metrics tools.

Only metrics that are additive across chunks are read; percentages and means are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import with_columns, with_columns_once, aggregate_by
from celltally.core.listing import FILE_PATH_EXPR
from celltally.functions.text import (
    literal,
    percent_decode,
    extract_sample_name,
    strip,
    strip_line,
    to_number,
)
from celltally.sources.lines import list_current_files, is_table
from celltally.sources.splits import add_file_contents

REPORTS_SCHEMA = (
    "report_id bigint, file_name string, written_at timestamp, report_text string"
)
REPORT_SCAN_COLUMNS = (
    "0L AS report_id",
    f"{percent_decode('_metadata.file_name')} AS file_name",
    "_metadata.file_modification_time AS written_at",
    "value AS report_text",
)

# The additive metrics of a STAR log, in lower case.
ALIGNER_LOG_LABELS = (
    "number of input reads",
    "uniquely mapped reads number",
    "number of splices: total",
    "number of splices: annotated (sjdb)",
    "number of splices: gt/ag",
    "number of splices: gc/ag",
    "number of splices: at/ac",
    "number of splices: non-canonical",
    "number of reads mapped to multiple loci",
    "number of reads mapped to too many loci",
)

# The additive columns of a Picard RNA-seq metrics report, in lower case.
RNA_METRIC_NAMES = (
    "pf_bases",
    "pf_aligned_bases",
    "ribosomal_bases",
    "coding_bases",
    "utr_bases",
    "intronic_bases",
    "intergenic_bases",
    "ignored_reads",
    "correct_strand_reads",
    "incorrect_strand_reads",
)


@dataclass(frozen=True)
class ReportFormat:
    """Parsing rules for one report format, as SQL expressions.

    Attributes:
        ending: The report's file name suffix.
        parts: Splits a stripped `entry` into an array.
        wanted: Predicate on `entry` and `parts` that is true if the entry contains a metric.
        feature: The metric's name.
        value: The metric's value, as a string.
        kind: Whether the value is a gene count or a QC metric.
        entries: Extracts the array of entries from the report's `lines` array.
    """

    ending: str
    parts: str
    wanted: str
    feature: str
    value: str = "get(parts, 1)"
    kind: str = "'qc'"
    entries: str = "lines"


def _is_in_sql(expr: str, values: Sequence[str]) -> str:
    return f"lower({expr}) IN ({', '.join(map(literal, values))})"


_TAB_FIELDS = r"split(entry, '\t')"
_LOG_LABEL = "btrim(get(parts, 0), '| ')"
_SUMMARY_LINE_PATTERN = r"r'(?s)\A([0-9]+)\s?(?:\([0-9.]+%\))?\s?(.*)'"

ALIGNER_LOG = ReportFormat(
    ".Log.final.out",
    parts=_TAB_FIELDS,
    wanted=_is_in_sql(_LOG_LABEL, ALIGNER_LOG_LABELS),
    feature=f"concat('QC_STAR_', replace({_LOG_LABEL}, ' ', '_'))",
    value=strip("get(parts, 1)"),
)
ALIGNER_SUMMARY = ReportFormat(
    ".hisat.txt",
    parts=f"array(regexp_extract(entry, {_SUMMARY_LINE_PATTERN}, 2), regexp_extract(entry, {_SUMMARY_LINE_PATTERN}, 1))",
    wanted=r"entry RLIKE r'\A(?![0-9.]+%)[0-9]'",
    feature="concat('QC_HISAT_', replace(get(parts, 0), ' ', '_'))",
)
COUNT_TABLE = ReportFormat(
    ".counts.txt",
    entries="slice(lines, 3, size(lines))",
    parts=r"array(regexp_extract(entry, r'\A(\S++)\s', 1), regexp_extract(entry, r'(?s)\A.*\s(\S+)', 1))",
    wanted="get(parts, 0) != ''",
    feature="get(parts, 0)",
    kind="'gene'",
)
COUNT_SUMMARY = ReportFormat(
    ".counts.txt.summary",
    parts=_TAB_FIELDS,
    wanted="size(parts) = 2 AND get(parts, 0) != 'Status'",
    feature="concat('QC_featureCount_', lower(get(parts, 0)))",
)
SET_COUNTS = ReportFormat(
    ".htseq.txt",
    parts=r"split(entry, r'\s+')",
    wanted="size(parts) = 2",
    feature="if(startswith(entry, '__'), concat('QC_HTSeq_', btrim(get(parts, 0), '_')), get(parts, 0))",
    kind="if(startswith(entry, '__'), 'qc', 'gene')",
)
RNA_METRICS = ReportFormat(
    ".RNA_Metrics",
    entries=r"""flatten(transform(lines, (line, i) -> if(
        line RLIKE r'\A\s*##\s*METRICS CLASS',
        zip_with(
            split(coalesce(get(lines, i + 1), ''), '\t'),
            split(coalesce(get(lines, i + 2), ''), '\t'),
            (name, cell) -> concat(name, '\t', cell)),
        array())))""",
    parts=_TAB_FIELDS,
    wanted=f"size(parts) = 2 AND {_is_in_sql(strip('get(parts, 0)'), RNA_METRIC_NAMES)}",
    feature=f"concat('QC_picard_', lower({strip('get(parts, 0)')}))",
    value=strip("get(parts, 1)"),
)
REPORT_FORMATS = (
    ALIGNER_LOG,
    ALIGNER_SUMMARY,
    COUNT_TABLE,
    COUNT_SUMMARY,
    SET_COUNTS,
    RNA_METRICS,
)


def _has_suffix_sql(formats: Sequence[ReportFormat]) -> str:
    return " OR ".join(f"endswith(file_name, '{fmt.ending}')" for fmt in formats)


def read_reports(spark: SparkSession, location: str) -> DataFrame:
    """Read uploaded reports as `REPORTS_SCHEMA` rows from a Parquet table or a folder of report files.

    In a folder, empty files and files that match none of the `REPORT_FORMATS` are not opened.
    """
    if is_table(location):
        return spark.read.schema(REPORTS_SCHEMA).parquet(storage.to_uri(location))
    files = (
        list_current_files(spark, location)
        .filter("size > 0")
        .filter(_has_suffix_sql(REPORT_FORMATS))
    )
    contents_df = add_file_contents(with_columns(files, path=FILE_PATH_EXPR))
    return contents_df.selectExpr(
        "0L AS report_id", "file_name", "written_at", "string(content) AS report_text"
    )


def get_latest_reports(
    uploads: DataFrame, formats: Sequence[ReportFormat] = REPORT_FORMATS
) -> DataFrame:
    """Return the latest upload of each report that matches `formats`, since reruns reuse file names."""
    recency_rank = "row_number() OVER (PARTITION BY file_name ORDER BY written_at DESC, report_id DESC)"
    supported_df = uploads.filter(_has_suffix_sql(formats))
    return (
        supported_df.selectExpr("*", f"{recency_rank} AS recency")
        .filter("recency = 1")
        .drop("recency")
    )


def parse_report_entries(
    reports: DataFrame, formats: Sequence[ReportFormat] = REPORT_FORMATS
) -> DataFrame:
    """Parse reports of all `formats` in one pass, producing at least one row per report.

    Adds `ending`, `sample_name`, `kind`, `feature`, `value` and `tally`. `feature` is null where a
    line contains no metric, and `tally` is null where `value` is not a number.
    """

    def build_format_case(get_expr: Callable[[ReportFormat], str]) -> str:
        return f"CASE ending {' '.join(f'WHEN {literal(fmt.ending)} THEN {get_expr(fmt)}' for fmt in formats)} END"

    suffix_cases = " ".join(
        f"WHEN endswith(file_name, '{fmt.ending}') THEN '{fmt.ending}'"
        for fmt in formats
    )
    report_lines = with_columns_once(
        reports,
        ending=f"CASE {suffix_cases} END",
        sample_name=extract_sample_name("file_name"),
        lines=r"split(report_text, '\n')",
    )
    entries = report_lines.selectExpr(
        "* EXCEPT (report_text, lines)",
        f"explode_outer({build_format_case(lambda fmt: fmt.entries)}) AS raw_entry",
    )
    entries = with_columns_once(entries, entry=strip_line("raw_entry"))
    entries = with_columns_once(entries, parts=build_format_case(lambda fmt: fmt.parts))
    metrics = with_columns_once(
        entries,
        kind=build_format_case(lambda fmt: fmt.kind),
        feature=build_format_case(lambda fmt: f"if({fmt.wanted}, {fmt.feature}, NULL)"),
        value=build_format_case(lambda fmt: f"if({fmt.wanted}, {fmt.value}, NULL)"),
    )
    return metrics.selectExpr(
        "* EXCEPT (raw_entry, entry, parts)", f"{to_number('value')} AS tally"
    )


def parse_reports(
    uploads: DataFrame, formats: Sequence[ReportFormat] = REPORT_FORMATS
) -> DataFrame:
    """Parse the latest reports into (file_name, sample_name, kind, feature, tally), summing duplicate features."""
    metrics = parse_report_entries(
        get_latest_reports(uploads, formats), formats
    ).filter("tally IS NOT NULL")
    return aggregate_by(
        metrics, ["file_name", "sample_name", "kind", "feature"], tally="sum(tally)"
    )
