"""Split FASTQ files into gzip chunks with one fragment per line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celltally.core.frames import run_concurrently
from celltally.core.receipts import Run
from celltally.core.scratch import checkpoint
from celltally.operators.chunking import (
    DEFAULT_CHUNK_BYTES,
    assign_chunks,
    plan_chunks,
    find_unmatched_mates,
)
from celltally.operators.pairing import join_lines_to_samples
from celltally.sinks.files import (
    Mode,
    validate_outputs,
    check_no_stale_files,
    write_tsv_files,
    write_text_files,
)
from celltally.sources.chunks import CHUNK_NAME_PATTERN
from celltally.sources.lines import is_table, list_files, read_lines
from celltally.sources.manifest import list_mate_files, read_manifest

CHUNK_MANIFEST_FILE = "chunks.txt"
REJECTED_SAMPLES_FILE = "rejected_samples.tsv"
UNMATCHED_MATES_FILE = "unmatched_mates.tsv"


@dataclass(frozen=True)
class FastqSplit:
    """The validated `samples`, the FASTQ `lines` of those with status ok, and their chunk `plan`."""

    samples: DataFrame
    lines: DataFrame
    plan: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, samples: DataFrame, max_bytes: int) -> FastqSplit:
        """Plan the chunks for the checkpointed `samples` from their FASTQ `lines`."""
        lines = join_lines_to_samples(lines, samples)
        return cls(samples, lines, checkpoint(plan_chunks(lines, max_bytes)))

    @classmethod
    def of_manifest(
        cls, spark: SparkSession, manifest: str, source: str, max_bytes: int
    ) -> FastqSplit:
        """Plan the chunks for the FASTQ files at `source` that are listed in `manifest`."""
        samples = checkpoint(
            read_manifest(read_lines(spark, manifest), list_files(spark, source))
        )
        lines = read_lines(
            spark, source, only=None if is_table(source) else list_mate_files(samples)
        )
        return cls.of(lines, samples, max_bytes)

    @property
    def chunk_files(self) -> DataFrame:
        """The distinct file names of the non-empty chunks."""
        return self.plan.filter("fragments > 0").select("chunk_file").distinct()

    def check_replaces_all(self, folder: str) -> None:
        """Raise if `folder` holds chunks that these would not replace."""
        check_no_stale_files(folder, self.chunk_files, CHUNK_NAME_PATTERN)

    def write(
        self, output: Run, report: Run, extra_reports: dict[str, DataFrame]
    ) -> DataFrame:
        """Write the chunks and the report files, and return the fragments."""
        samples = self.samples
        fragments = assign_chunks(self.lines, self.plan)
        reports = {
            CHUNK_MANIFEST_FILE: self.chunk_files,
            REJECTED_SAMPLES_FILE: samples.filter("status != 'ok'").select(
                samples.columns[0], "status", "file1", "file2"
            ),
            UNMATCHED_MATES_FILE: find_unmatched_mates(self.plan),
        }
        chunk_lines = fragments.selectExpr(
            "chunk_file AS file_name",
            "section",
            "line_no AS place",
            r"concat(line_text, '\n') AS text",
        )
        run_concurrently(
            samples.sparkSession,
            lambda: write_text_files(chunk_lines, output, block="section"),
            lambda: write_tsv_files(report, reports | extra_reports),
        )
        report.mark_complete()
        output.mark_complete()
        return fragments.drop("section")


def split_fastq(
    spark: SparkSession,
    manifest: str,
    source: str,
    output: str,
    report: str,
    max_bytes: int = DEFAULT_CHUNK_BYTES,
    mode: Mode | str = Mode.ERROR,
) -> DataFrame:
    """Pair the FASTQ files at `source` that are listed in `manifest`, and write them to `output` as chunks.

    Three files are written to `report`: chunks.txt (chunk names in lexicographic order),
    rejected_samples.tsv (line number, status and files of each invalid manifest line) and
    unmatched_mates.tsv (surplus records in each sample's two files). Returns one row per fragment written.
    """
    start_runs = validate_outputs(
        [output, report],
        mode,
        job="split",
        manifest=manifest,
        source=source,
        max_bytes=max_bytes,
    )
    split = FastqSplit.of_manifest(spark, manifest, source, max_bytes)
    split.check_replaces_all(output)
    return split.write(*start_runs(), {})
