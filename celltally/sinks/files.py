"""Write text files under exact names, in parallel, atomically and resumably."""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import StrEnum
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import split_batches_by_key, create_file_names_df, union_all
from celltally.core.listing import folder_files, has_visible_entries
from celltally.core.ordering import block_id_expr
from celltally.core.receipts import Run, filter_pending
from celltally.core.scratch import checkpoint
from celltally.functions.matrices import concat_bytes
from celltally.functions.text import literal

GZIP_LEVEL = 1
MIN_LINE_NO = -(1 << 63)
MAX_STALE_FILES_SHOWN = 5


class Mode(StrEnum):
    """How a job handles existing output.

    No mode deletes anything. `OVERWRITE` replaces files with the same name, and fails if reads
    from an earlier run would remain in the folder alongside the new ones.
    """

    ERROR = "error"
    OVERWRITE = "overwrite"
    RESUME = "resume"


def validate_outputs(
    folders: Sequence[str], mode: Mode | str, **settings: object
) -> Callable[[], list[Run]]:
    """Validate the output folders and return a function that starts or resumes a run in each.

    `settings` are the values that determine the output, such as its `source`; a run can only resume
    with the same settings. A run without settings just reserves its folder for a job that will resume it.
    """
    mode = Mode(mode)
    run_settings = {name: str(value) for name, value in settings.items()}
    if "source" in run_settings and any(
        storage.is_same_location(folder, run_settings["source"]) for folder in folders
    ):
        raise ValueError(
            f"a job cannot write into the folder that it reads: {run_settings['source']}"
        )
    resumed_runs = {}
    for folder in folders:
        run = Run.current(folder) if mode is Mode.RESUME else None
        if run is None:
            if mode is not Mode.OVERWRITE and has_visible_entries(
                SparkSession.active(), folder
            ):
                raise FileExistsError(
                    f"{folder} already holds output; ask to overwrite or resume it"
                )
        elif run.settings == run_settings:
            resumed_runs[folder] = run
        elif run.settings:
            raise ValueError(
                f"cannot resume {folder}: it was started with {run.settings}, not {run_settings}"
            )

    def start_runs() -> list[Run]:
        runs = {
            folder: resumed_runs.get(folder) or Run.start(folder, run_settings)
            for folder in dict.fromkeys(folders)
        }
        return [runs[folder] for folder in folders]

    return start_runs


def open_outputs(
    folders: Sequence[str], mode: Mode | str, **settings: object
) -> list[Run]:
    """Check the folders with `validate_outputs`, then start or resume a run in each."""
    return validate_outputs(folders, mode, **settings)()


def check_no_stale_files(folder: str, planned_files: DataFrame, pattern: str) -> None:
    """Raise if `folder` has files that match the SQL regex `pattern` but are not in `planned_files`.

    Downstream consumers that list the folder would treat such files as output and double-count their reads.
    """
    if storage.exists(folder):
        matching_files = folder_files(planned_files.sparkSession, folder).filter(
            f"file_name RLIKE {pattern}"
        )
        stale_files = matching_files.join(
            planned_files.toDF("file_name"), "file_name", "left_anti"
        ).orderBy("file_name")
        if names := [row.file_name for row in stale_files.take(MAX_STALE_FILES_SHOWN)]:
            raise FileExistsError(
                f"this run would not replace files such as {names} in {folder}; use a new folder"
            )


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_key(batches, "file_name", "block"):
        name = batch["file_name"][0].as_py()
        content = concat_bytes(batch["text"]).to_pybytes()
        if content and name.endswith(".gz"):
            content = gzip.compress(content, GZIP_LEVEL, mtime=0)
        yield pa.record_batch(
            {"file_name": [name], "place": batch["place"][:1], "content": [content]}
        )


def _iter_file_content(
    file_name: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[bytes]:
    size = 0
    for block in (
        content.as_buffer() for batch in batches for content in batch["content"]
    ):
        size += len(block)
        yield block
    if not size and file_name.endswith(".gz"):
        yield gzip.compress(b"", mtime=0)


def write_text_files(text_df: DataFrame, run: Run, block: str | None = None) -> None:
    """Write one file per `file_name` by concatenating its `text` values in `place` order.

    A file's blocks are sorted and compressed in separate tasks. Since gzip members can be
    concatenated, the task that writes the file only streams encoded bytes, so even a very large
    file does not cause a straggler. Member offsets are recorded so that readers can split the file;
    each `text` value of a gzip file must end with a newline. Files the run has already completed are skipped.

    If each contiguous range of `place` values in `text_df` is already in one partition, set `block` to
    the column that identifies the range, so that only compressed bytes are shuffled.
    """

    def publish_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches_by_key(batches, "file_name")
        for name, file_batches in groupby(
            slices, key=lambda batch: batch["file_name"][0].as_py()
        ):
            run.publish(
                name,
                _iter_file_content(name, file_batches),
                splittable=name.endswith(".gz"),
            )
            yield pa.record_batch({"file_name": [name]})

    def sort_and_encode(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions("file_name", "place")
        return sorted_df.mapInArrow(
            _encode_blocks, "file_name string, place bigint, content binary"
        )

    text_df = text_df.selectExpr(
        "file_name",
        f"{block or block_id_expr('place')} AS block",
        "bigint(place) AS place",
        "text",
    )
    (
        (
            filter_pending(sort_and_encode(text_df), run)
            if block
            else sort_and_encode(
                filter_pending(text_df, run).repartition("file_name", "block")
            )
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "place")
        .mapInArrow(publish_files, "file_name string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def write_lines(
    lines: DataFrame, run: Run, even_if_empty: DataFrame | None = None
) -> None:
    """Write (file_name, line_no, line_text) rows as files; names ending in `.gz` are compressed.

    Files listed in `even_if_empty` are created even if they have no lines.
    """
    text_df = lines.selectExpr(
        "file_name",
        "line_no AS place",
        r"concat(coalesce(line_text, ''), '\n') AS text",
    )
    if even_if_empty is not None:
        text_df = text_df.unionByName(
            even_if_empty.selectExpr(
                "file_name", f"{MIN_LINE_NO} AS place", "'' AS text"
            )
        )
    write_text_files(text_df, run)


def write_tsv_files(run: Run, tables: dict[str, DataFrame]) -> None:
    """Write each table as a TSV file with lexicographically sorted rows, omitting null values."""
    lines = union_all(
        table.selectExpr(
            f"{literal(name)} AS file_name", r"concat_ws('\t', *) AS line_text"
        )
        for name, table in tables.items()
    )
    sorted_lines = lines.orderBy("file_name", "line_text").selectExpr(
        "*", "monotonically_increasing_id() AS line_no"
    )
    write_lines(
        checkpoint(sorted_lines),
        run,
        even_if_empty=create_file_names_df(lines.sparkSession, tables),
    )
