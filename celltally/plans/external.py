"""Build the expression matrix and QC report using external tools installed on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from celltally.operators.programs import STDERR, STDOUT, Tool, run_tools
from celltally.plans.merge import publish_reports
from celltally.sinks.files import Mode, open_outputs
from celltally.sinks.table import REJECTED_TABLE, write_table
from celltally.sources import chunks, reports

# Every aligner writes its alignments to this file, which downstream tools read.
ALIGNMENTS_FILE = "Aligned.out.sam"


def star(command: Sequence[str], index: str, extra: Sequence[str] = ()) -> Tool:
    """Configure STAR, or a compatible aligner, with the genome `index`."""
    args = [*command, *extra, "--genomeDir", index, "--readFilesIn", "{reads}"]
    return Tool(
        args,
        reports={reports.ALIGNER_LOG.ending: "Log.final.out"},
        outputs=[ALIGNMENTS_FILE],
    )


def hisat2(command: Sequence[str], index: str, extra: Sequence[str] = ()) -> Tool:
    """Configure HISAT2 to report only alignments within known transcripts."""
    args = [*command, "--tmo", *extra, "-x", index, "-S", ALIGNMENTS_FILE]
    return Tool(
        [*args, "-U", "{mate1}"],
        paired_command=[*args, "-1", "{mate1}", "-2", "{mate2}"],
        reports={reports.ALIGNER_SUMMARY.ending: STDERR},
        outputs=[ALIGNMENTS_FILE],
    )


def feature_counts(
    command: Sequence[str], annotation: str, extra: Sequence[str] = ()
) -> Tool:
    """Configure featureCounts with a GTF `annotation`, counting read pairs for paired-end chunks."""
    args = [*extra, "-a", annotation, "-o", "counts.txt", ALIGNMENTS_FILE]
    report_files = {
        reports.COUNT_TABLE.ending: "counts.txt",
        reports.COUNT_SUMMARY.ending: "counts.txt.summary",
    }
    return Tool(
        [*command, *args], paired_command=[*command, "-p", *args], reports=report_files
    )


def htseq_count(
    command: Sequence[str], annotation: str, extra: Sequence[str] = ()
) -> Tool:
    """Configure htseq-count with a GTF `annotation`."""
    return Tool(
        [*command, "-f", "sam", *extra, ALIGNMENTS_FILE, annotation],
        reports={reports.SET_COUNTS.ending: STDOUT},
    )


def picard_rna_metrics(
    command: Sequence[str],
    transcripts: str,
    strand: str = "NONE",
    extra: Sequence[str] = (),
) -> Tool:
    """Configure Picard's CollectRnaSeqMetrics with the refFlat file `transcripts`."""
    options = [
        f"I={ALIGNMENTS_FILE}",
        "O=rna_metrics.txt",
        f"REF_FLAT={transcripts}",
        f"STRAND={strand}",
    ]
    return Tool(
        [*command, "CollectRnaSeqMetrics", *options, *extra],
        reports={reports.RNA_METRICS.ending: "rna_metrics.txt"},
    )


# Map each supported tool name to its factory function and default executable.
ALIGNERS = {
    "star": (star, "STAR"),
    "hisat": (hisat2, "hisat2"),
    "hisat2": (hisat2, "hisat2"),
}
COUNTERS = {
    "featurecount": (feature_counts, "featureCounts"),
    "featurecounts": (feature_counts, "featureCounts"),
    "htseq": (htseq_count, "htseq-count"),
}


def quantify_with_tools(
    spark: SparkSession,
    source: str,
    output: str,
    aligner: Tool,
    counter: Tool,
    metrics: Tool | None = None,
    files: Sequence[str] = (),
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Run the tools once per chunk, aggregate their reports by sample, and return the measures.

    `files` are copied into each chunk's working directory. Writes the expression and QC CSV files and the
    `rejected` and `unreadable` tables to `output`. If a tool fails, the job fails with the tool's messages.
    """
    tools = [tool for tool in (aligner, counter, metrics) if tool]
    if unknown_suffixes := {suffix for tool in tools for suffix in tool.reports} - {
        fmt.ending for fmt in reports.REPORT_FORMATS
    }:
        raise ValueError(
            f"no report format ends in {', '.join(sorted(unknown_suffixes))}"
        )
    lines_df = chunks.read_chunk_lines(spark, source)
    (run,) = open_outputs(
        [output], mode, job="external", source=source, tools=tools, files=files
    )
    validated_chunks = chunks.ValidatedChunks.of(lines_df).stored()
    write_table(validated_chunks.rejected(), run, REJECTED_TABLE)
    return publish_reports(run_tools(validated_chunks.reads(), tools, files), run)
