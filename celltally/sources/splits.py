"""Read the text files listed in a DataFrame, planning and reading input splits on the executors.

Spark's built-in reader needs all paths on the driver and reads each gzip file in a single task. This
module never collects paths, and splits a gzip file at the member boundaries recorded in its index.
"""

from __future__ import annotations

import codecs
import io
import math
import posixpath
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltally.core import storage
from celltally.core.frames import repartition_per_core
from celltally.core.receipts import get_gzip_member_offsets
from celltally.core.scratch import checkpoint_and_aggregate

SPLIT_BYTES = 16 << 20
BLOCK_BYTES = 4 << 20

CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
SPLITS_SCHEMA = "path string, start long, stop long"


def _infer_codec(path: str) -> str | None:
    return CODECS.get(posixpath.splitext(path)[1])


def _plan_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits, paths = [], batch["path"].to_pylist()
        for path, size in zip(paths, storage.get_file_sizes(paths)):
            if size is None:
                raise FileNotFoundError(path)
            offsets = (
                get_gzip_member_offsets(path, size)
                if _infer_codec(path)
                else range(0, size, split_bytes)
            )
            starts = [
                next(group)
                for _, group in groupby(offsets, lambda offset: offset // split_bytes)
            ]
            splits += [
                (path, start, stop)
                for start, stop in zip(starts, [*starts[1:], size])
                if start < stop
            ]
        if splits:
            yield pa.record_batch(list(zip(*splits)), ["path", "start", "stop"])


def _read_split_blocks(path: str, start: int, stop: int) -> Iterator[bytes]:
    """Yield the complete lines that start within a split, in blocks of about `BLOCK_BYTES`."""
    filesystem, fs_path = storage.resolve(path)
    with filesystem.open_input_file(fs_path) as file:
        if codec := _infer_codec(path):
            compressed_stream = file.get_stream(start, stop - start)
            reader, remaining_bytes = (
                io.BufferedReader(pa.CompressedInputStream(compressed_stream, codec)),
                math.inf,
            )
        else:
            file.seek(max(start - 1, 0))
            reader = io.BufferedReader(file)
            remaining_bytes = (
                stop - start - (len(reader.readline()) - 1 if start else 0)
            )
        while remaining_bytes > 0 and (
            block := reader.read(min(remaining_bytes, BLOCK_BYTES))
        ):
            block += b"" if block.endswith(b"\n") else reader.readline()
            remaining_bytes -= len(block)
            yield block


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        metadata = {
            "file_name": quote(storage.base_name(split["path"])),
            "split_start": split["start"],
        }
        for block_index, block in enumerate(_read_split_blocks(**split)):
            text = (
                block
                if split["start"] or block_index
                else block.removeprefix(codecs.BOM_UTF8)
            )
            lines = pc.split_pattern(
                pa.array([text.removesuffix(b"\n")]), "\n"
            ).flatten()
            yield pa.record_batch(
                {name: pa.repeat(value, len(lines)) for name, value in metadata.items()}
                | {"line": lines}
            )


def _repartition_by_size(df: DataFrame, size: str, partition_bytes: int) -> DataFrame:
    """Repartition to use all cores, at about `partition_bytes` per partition. `size` is SQL for each row's bytes."""
    df, stats = checkpoint_and_aggregate(
        df, count="count(*)", size=f"coalesce(sum({size}), 0)"
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(stats["size"] // partition_bytes + 1, min(stats["count"], num_cores))
    )


def scan_files(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the file URIs in the `path` column into (file_name, split_start, line_text) rows, like Spark's text scan.

    A missing file raises an error. Each split is about `split_bytes` on disk; its lines stay contiguous and in order.
    """
    paths = repartition_per_core(files.select("path"))
    planned_splits = paths.mapInArrow(
        partial(_plan_splits, split_bytes=split_bytes), SPLITS_SCHEMA
    )
    splits = _repartition_by_size(planned_splits, "stop - start", split_bytes)
    scan_df = splits.mapInArrow(
        _read, "file_name string, split_start long, line binary"
    )
    return scan_df.selectExpr(
        "file_name", "split_start", "try_validate_utf8(string(line)) AS line_text"
    )


def add_file_contents(files: DataFrame) -> DataFrame:
    """Add a `content` column with the raw bytes of each small file. Requires `path` (a URI) and `size` columns."""

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([b"".join(storage.read_blocks(path))])
                )

    return _repartition_by_size(files, "size", SPLIT_BYTES).mapInArrow(
        read_contents, f"{files.schema.toDDL()}, content binary"
    )
