"""Folder listings as DataFrames. Listing runs on executors, so the driver never holds the file names.

A single folder listing cannot be parallelized, so each folder is listed by one task that streams the
names page by page. When the names are already known, `list_files_by_name` avoids the listing entirely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import repartition_per_core

FILES_SCHEMA = "folder string, file_name string, size long, written_at timestamp"
FILE_PATH_EXPR = "concat(folder, '/', file_name)"

# Matches names that a listing could return: not hidden and without a path separator.
IS_VISIBLE_NAME_EXPR = r"(file_name RLIKE r'\A[^._/][^/]*\z')"


def _build_file_batch(folder: str, entries: Iterable[fs.FileInfo]) -> pa.RecordBatch:
    files = [entry for entry in entries if entry.is_file]
    columns = {
        "folder": pa.repeat(folder, len(files)),
        "file_name": pa.array([file.base_name for file in files], pa.string()),
        "size": pa.array([file.size for file in files], pa.int64()),
        "written_at": pa.array(
            [file.mtime for file in files], pa.timestamp("us", "UTC")
        ),
    }
    return pa.record_batch(columns)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the visible files directly in `folder` as `FILES_SCHEMA` rows. A missing folder yields no rows."""
    folder = storage.to_uri(folder).rstrip("/")

    def list_pages(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_file_batch(folder, page) for page in storage.iter_entry_pages(folder)
        )

    return spark.range(0, 1, numPartitions=1).mapInArrow(list_pages, FILES_SCHEMA)


def list_files_by_name(names_df: DataFrame, folder: str) -> DataFrame:
    """Return the `folder_files` rows whose `file_name` is in `names_df`. Cost scales with the names, not the folder."""
    folder = storage.to_uri(folder).rstrip("/")

    def stat_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = storage.resolve(folder)
        for batch in batches:
            yield _build_file_batch(
                folder,
                filesystem.get_file_info(
                    [storage.join(path, name) for name in batch[0].to_pylist()]
                ),
            )

    visible_names_df = (
        names_df.select("file_name").filter(IS_VISIBLE_NAME_EXPR).distinct()
    )
    return repartition_per_core(visible_names_df).mapInArrow(stat_files, FILES_SCHEMA)


def has_visible_entries(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` contains a visible file or subfolder."""
    folder = storage.to_uri(folder)

    def check_folder(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"found": [any(storage.iter_entry_pages(folder))]})

    return (
        storage.exists(folder)
        and spark.range(0, 1, numPartitions=1)
        .mapInArrow(check_folder, "found boolean")
        .first()
        .found
    )
