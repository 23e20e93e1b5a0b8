"""Read any text input as numbered lines: (file_name, line_no, line_text).

A location is a text file, a folder of text files (plain or gzip), or a Parquet table with this
schema whose path ends in `.parquet`. `table.parquet#name` selects one file from such a table.
Folders are listed and read on the executors, so the file list does not have to fit on the driver.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.core import storage
from celltally.core.frames import with_columns, create_file_names_df, aggregate_by
from celltally.core.joins import join_lookup
from celltally.core.listing import FILE_PATH_EXPR, folder_files, list_files_by_name
from celltally.core.receipts import Run, exclude_stale_files
from celltally.core.scratch import checkpoint, materialize
from celltally.functions.text import percent_decode, strip_line
from celltally.sources.splits import scan_files

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
TEXT_SCAN_COLUMNS = (
    "_metadata.file_name AS file_name",
    "_metadata.file_block_start AS split_start",
    "try_validate_utf8(value) AS line_text",
)


def is_table(location: str) -> bool:
    """Return whether a location refers to a Parquet table or to one file within it."""
    return re.search(r"\.parquet/?(#|$)", location) is not None


def list_current_files(
    spark: SparkSession, location: str, only: DataFrame | None = None
) -> DataFrame:
    """List a file or folder, excluding files superseded by a later job run. Raise if the listing is empty.

    If `only` is given, just the files it names are looked up, and the result may be empty if the location exists.
    """
    not_found_error = FileNotFoundError(f"{location} is missing or holds no files")
    if not storage.exists(location):
        raise not_found_error
    if storage.is_file(location):
        folder, name = posixpath.split(storage.to_uri(location))
        file_names = (
            create_file_names_df(spark, [name])
            if only is None
            else only.filter(F.col("file_name") == name)
        )
        return list_files_by_name(file_names, folder)
    files = (
        folder_files(spark, location)
        if only is None
        else list_files_by_name(only, location)
    )
    if (run := Run.current(location)) and run.replaced_runs():
        files = exclude_stale_files(files)
    if only is None and (files := checkpoint(files)).isEmpty():
        raise not_found_error
    return files


def validate_location(spark: SparkSession, location: str) -> None:
    """Raise if a location has no files, so that a job can fail fast. Parquet tables are not checked."""
    if not is_table(location) and not storage.is_file(location):
        list_current_files(spark, location)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the `file_name` of every file at a location."""
    if is_table(location):
        return read_lines(spark, location).select("file_name").distinct()
    return list_current_files(spark, location).select("file_name")


def add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add `line_no` to a text scan that has `TEXT_SCAN_COLUMNS`.

    The scan is materialized first. This makes the row IDs stable, decompresses each file once, and lets
    downstream steps process non-splittable gzip files in parallel. A line's number is its position
    within its split plus the line count of earlier splits, so the lines are never shuffled.
    """
    rows = materialize(
        scan_df.selectExpr("*", "monotonically_increasing_id() AS row_id")
    )
    split_offsets = aggregate_by(
        rows, ["file_name", "split_start"], first_id="min(row_id)", lines="count(*)"
    ).selectExpr(
        "file_name",
        "split_start",
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - lines + 1 - first_id AS shift",
        f"{percent_decode('file_name')} AS plain_name",
    )
    return join_lookup(rows, split_offsets, ["file_name", "split_start"]).selectExpr(
        "plain_name AS file_name",
        "row_id + shift AS line_no",
        "* EXCEPT (file_name, plain_name, split_start, row_id, shift)",
    )


def read_text_paths(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read numbered lines from a few files or folders with Spark's text reader. File names must be unique.

    Glob characters such as `[` are escaped and match literally.
    """
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", storage.to_uri(path)) for path in paths
    ]
    return add_line_numbers(
        spark.read.text(escaped_paths, lineSep="\n").selectExpr(*TEXT_SCAN_COLUMNS)
    )


def read_listed_files(files: DataFrame) -> DataFrame:
    """Read numbered lines from each `file_name` under its `folder` URI. File names must be unique."""
    return add_line_numbers(scan_files(with_columns(files, path=FILE_PATH_EXPR)))


def read_lines(
    spark: SparkSession, location: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the lines at a location, optionally restricted to the files named in `only`.

    The CR of a CRLF line ending is preserved. `line_text` is null for invalid UTF-8. Large gzip files
    written by this library's jobs are read in parallel.
    """
    if is_table(location):
        path, _, file_name = location.partition("#")
        lines = spark.read.schema(LINES_SCHEMA).parquet(storage.to_uri(path))
        if file_name:
            lines = lines.filter(F.col("file_name") == file_name)
        return (
            lines
            if only is None
            else join_lookup(
                lines, only.select("file_name"), ["file_name"], "left_semi"
            )
        )
    if only is None and storage.is_file(location):
        return read_text_paths(spark, [location])
    return read_listed_files(list_current_files(spark, location, only))


def filter_content_lines(lines: DataFrame, comment: str | None = None) -> DataFrame:
    """Strip each line, dropping null lines, blank lines and lines that start with `comment`."""
    starts_with_content = "ascii(line_text) > 32" + (
        f" AND NOT startswith(line_text, '{comment}')" if comment else ""
    )
    content_lines = lines.filter(
        rf"({starts_with_content}) OR line_text RLIKE r'\A\s*+[^\s{comment or ''}]'"
    )
    return content_lines.withColumn("line_text", F.expr(strip_line()))


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed format validation as (file_name, line_no, reason, line_text)."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
