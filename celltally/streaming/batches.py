"""Read a landing folder as a stream and process it in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltally.core import storage
from celltally.core.frames import create_file_names_df, union_all
from celltally.core.joins import join_lookup
from celltally.core.receipts import exclude_stale_files
from celltally.core.scratch import materialize, temporary_tables
from celltally.sources.lines import LINES_SCHEMA, read_listed_files
from celltally.sources.reports import REPORT_SCAN_COLUMNS, REPORTS_SCHEMA

PROGRESS_FOLDER = "_progress"
EMPTY_FILES_FOLDER = "_empty_files"
LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _read_batch_lines(listing: DataFrame) -> DataFrame:
    """Read the lines of a micro-batch's files. Large gzip files written by this library's jobs are read in parallel."""
    folder_expr = "regexp_extract(path, '(?s)(.*)/') AS folder"
    name_expr = "substring_index(path, '/', -1) AS file_name"
    files = materialize(
        exclude_stale_files(listing.selectExpr(folder_expr, name_expr, "written_at"))
    )
    file_timestamps = files.drop("folder")
    return union_all(
        [
            join_lookup(read_listed_files(files), file_timestamps, ["file_name"]),
            file_timestamps,
        ]
    )


@dataclass(frozen=True)
class LandingFolder:
    """A streaming source folder in which files must be placed atomically.

    Attributes:
        text: Whether the folder holds raw text files rather than Parquet files of their rows.
        files_per_batch: The maximum number of files per micro-batch.
        interval: The trigger interval, such as "1 minute". If None, the stream stops after
            processing the available files, and the next run resumes from the checkpoint.
    """

    folder: str
    text: bool = False
    files_per_batch: int = 1000
    interval: str | None = None

    def each_batch_of_lines(
        self,
        spark: SparkSession,
        output: str,
        process: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Call `process` with each micro-batch's (file_name, line_no, line_text, written_at) rows and its label.

        Every text file yields at least a blank line. Files superseded by a later job run are skipped.
        """
        if not self.text:
            return self._start(
                self._read(spark, "parquet", f"{LINES_SCHEMA}, written_at timestamp"),
                output,
                process,
            )

        def process_files(files: DataFrame, batch_label: str) -> None:
            empty_files = create_file_names_df(
                files.sparkSession, self._take_empty_files(output, batch_label)
            )
            process(union_all([_read_batch_lines(files), empty_files]), batch_label)

        listing = self._read(spark, "binaryFile", LISTING_SCHEMA).selectExpr(
            "path", "modificationTime AS written_at"
        )
        return self._start(listing, output, process_files)

    def each_batch_of_reports(
        self,
        spark: SparkSession,
        output: str,
        process: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Call `process` with each micro-batch's uploaded reports and its label."""
        if not self.text:
            return self._start(
                self._read(spark, "parquet", REPORTS_SCHEMA), output, process
            )
        stream_df = self._read(spark, "text", "value string", wholetext="true")
        return self._start(stream_df.selectExpr(*REPORT_SCAN_COLUMNS), output, process)

    def _take_empty_files(self, output: str, batch_label: str) -> list[str]:
        """Claim and return the zero-byte files that no other batch has claimed, since Spark skips empty files."""
        marker_folder = storage.join(output, EMPTY_FILES_FOLDER)
        claimed_by = {
            name: label
            for label, name in (
                marker.split("-", 1)
                for marker in storage.list_file_sizes(marker_folder)
            )
        }
        empty_files = [
            name
            for name, size in storage.list_file_sizes(self.folder).items()
            if not size
        ]
        for name in set(empty_files) - set(claimed_by):
            storage.write_text(storage.join(marker_folder, f"{batch_label}-{name}"), "")
        return [
            name
            for name in empty_files
            if claimed_by.get(name, batch_label) == batch_label
        ]

    def _read(
        self, spark: SparkSession, file_format: str, schema: str, **options: str
    ) -> DataFrame:
        folder = storage.to_uri(self.folder)
        return spark.readStream.load(
            folder,
            file_format,
            schema,
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            **options,
        )

    def _start(
        self,
        stream_df: DataFrame,
        output: str,
        process: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Start the query. The checkpoint is stored next to the tables because their batch labels depend on it."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                process(batch_df, f"batch {batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation",
                storage.to_uri(storage.join(output, PROGRESS_FOLDER)),
            )
            .trigger(**trigger)
            .start()
        )
