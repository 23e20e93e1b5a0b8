"""Read from a mirror of a sequencing-run archive, which has one folder of FASTQ files per accession."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from celltally.core import storage
from celltally.core.frames import with_columns, repartition_per_core, aggregate_by
from celltally.core.receipts import Run, filter_pending
from celltally.functions.text import is_safe_name, literal
from celltally.sinks.files import write_lines
from celltally.sources.lines import filter_content_lines, add_line_numbers, read_lines
from celltally.sources.splits import scan_files

MAX_ACCESSION_DIGITS = 9
LISTING_SCHEMA = "folder string, file_name string"


class Archive(Protocol):
    """A source of sequencing runs. Each row of a `files` argument has a `folder` and a unique `file_name`."""

    def listing(self, folders: DataFrame) -> DataFrame:
        """Return (folder, file_name) rows that include at least the files in `folders`."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the files' lines with their line numbers."""

    def copy(self, files: DataFrame, run: Run) -> None:
        """Copy the files, unchanged, into the run's folder."""


@dataclass(frozen=True)
class FolderArchive:
    """A mirror on a file system that is accessible to all executors."""

    root: str

    def listing(self, folders: DataFrame) -> DataFrame:
        """List only the requested folders, in parallel, since a full mirror has millions."""
        root = storage.to_uri(self.root)

        def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folder in (
                folder for batch in batches for folder in batch["folder"].to_pylist()
            ):
                if names := list(storage.list_file_sizes(storage.join(root, folder))):
                    yield pa.record_batch(
                        {"folder": [folder] * len(names), "file_name": names}
                    )

        return repartition_per_core(folders.select("folder")).mapInArrow(
            list_folders, LISTING_SCHEMA
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the files directly from the mirror."""
        root = storage.join(storage.to_uri(self.root), "")
        return add_line_numbers(
            scan_files(
                with_columns(
                    files, path=f"concat({literal(root)}, folder, '/', file_name)"
                )
            )
        )

    def copy(self, files: DataFrame, run: Run) -> None:
        """Stream the files byte for byte on the executors."""
        root = storage.to_uri(self.root)

        def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for folder, name in zip(
                    batch["folder"].to_pylist(), batch["file_name"].to_pylist()
                ):
                    run.publish(
                        name, storage.read_blocks(storage.join(root, folder, name))
                    )
                yield batch

        pending_files = repartition_per_core(
            filter_pending(files.select("folder", "file_name"), run)
        )
        pending_files.mapInArrow(copy_files, LISTING_SCHEMA).write.format("noop").mode(
            "append"
        ).save()


@dataclass(frozen=True)
class TableArchive:
    """A mirror loaded into two Parquet tables: the file listing, and the lines keyed by file name."""

    listing_table: str
    lines_table: str

    def listing(self, folders: DataFrame) -> DataFrame:
        """Read the full listing table."""
        return folders.sparkSession.read.schema(LISTING_SCHEMA).parquet(
            storage.to_uri(self.listing_table)
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the lines table, filtered to `files`."""
        return read_lines(files.sparkSession, self.lines_table, only=files)

    def copy(self, files: DataFrame, run: Run) -> None:
        """Write the files' lines in order; a file with no lines is written as an empty file."""
        write_lines(self.lines(files), run, even_if_empty=files)


def plan_downloads(lines: DataFrame) -> DataFrame:
    """Return each distinct `accession` with its archive `folder`, which is null if the accession has too many digits.

    `SRR123456` maps to `SRR123/SRR123456`. Digits after the sixth add a subfolder, zero-padded to three digits:
    `SRR12345678` maps to `SRR123/078/SRR12345678`.
    """
    accessions = (
        filter_content_lines(lines).selectExpr("line_text AS accession").distinct()
    )
    subfolder_expr = "if(length(digits) > 6, lpad(substr(digits, 7), 3, '0'), NULL)"
    folder_expr = f"concat_ws('/', left(accession, 6), {subfolder_expr}, accession)"
    return with_columns(
        accessions, digits="regexp_replace(accession, '[^0-9]', '')"
    ).selectExpr(
        "accession",
        f"if(length(digits) <= {MAX_ACCESSION_DIGITS}, {folder_expr}, NULL) AS folder",
    )


def find_runs(plan: DataFrame, archive: Archive) -> DataFrame:
    """Add each run's `status`, its number of `files` and, if ok, `file1` and `file2` in lexicographic order.

    A run is ok if it has one or two files with safe names that start with its accession. Otherwise its
    status is invalid, not_found or too_many_files.
    """
    valid_runs = plan.filter(f"folder IS NOT NULL AND {is_safe_name('accession')}")
    files = (
        archive.listing(valid_runs)
        .join(valid_runs, "folder")
        .filter(f"startswith(file_name, accession) AND {is_safe_name('file_name')}")
    )
    file_stats = aggregate_by(
        files,
        ["accession"],
        files="count(DISTINCT file_name)",
        lowest="min(file_name)",
        highest="max(file_name)",
    )
    return plan.join(file_stats, "accession", "left").selectExpr(
        "accession",
        "folder",
        """CASE WHEN folder IS NULL THEN 'invalid' WHEN files IS NULL THEN 'not_found'
            WHEN files > 2 THEN 'too_many_files' ELSE 'ok' END AS status""",
        "coalesce(files, 0) AS files",
        "if(files <= 2, lowest, NULL) AS file1",
        "if(files = 2, highest, NULL) AS file2",
    )


def list_run_files(runs: DataFrame) -> DataFrame:
    """Return the (file_name, folder) rows of the runs with status ok, deduplicated by file name."""
    files = runs.selectExpr(
        "folder", "explode(array_compact(array(file1, file2))) AS file_name"
    )
    return aggregate_by(files, ["file_name"], folder="min(folder)")
