"""Commit metadata that records which run completed each file in an output folder.

`_runs/current.json` identifies the folder's current run. Once a file is complete, an empty marker file
(a receipt) is written to `_runs/<run>/<shard>/<size>-<name>`. A listing can therefore distinguish complete
files from truncated ones, and current files from those of a replaced run, without opening any of them.
Tasks list the shards in parallel to load the receipts as a DataFrame. `_runs/_members/<run>/<size>-<name>`
stores the offsets at which a large gzip file can be split.
"""

from __future__ import annotations

import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import (
    with_columns,
    split_batches_by_key,
    create_file_names_df,
    repartition_per_core,
)
from celltally.core.joins import join_lookup

RUNS_DIR = "_runs"
CURRENT_RUN_FILE = "current.json"
COMPLETE_MARKER = "_complete"
GZIP_MEMBERS_DIR = "_members"
RECEIPT_SHARDS = 256

# Minimum distance in bytes between consecutive gzip member offsets in an index.
GZIP_MEMBER_SPACING_BYTES = 1 << 20


@dataclass(frozen=True)
class Run:
    """A single run of a job that writes to `folder`, including any restarts."""

    folder: str
    run_id: str
    settings: Mapping[str, str]

    @classmethod
    def start(cls, folder: str, settings: Mapping[str, str]) -> Run:
        """Start a new run and record it as the folder's current run."""
        metadata = {"run_id": uuid.uuid4().hex, "settings": dict(settings)}
        storage.write_text(
            storage.join(folder, RUNS_DIR, CURRENT_RUN_FILE),
            json.dumps(metadata, indent=2),
        )
        return cls(storage.to_uri(folder), **metadata)

    @classmethod
    def current(cls, folder: str) -> Run | None:
        """Return the folder's current run, or None if no job has written there."""
        metadata_path = storage.join(folder, RUNS_DIR, CURRENT_RUN_FILE)
        if not storage.is_file(metadata_path):
            return None
        return cls(
            storage.to_uri(folder), **json.loads(storage.read_text(metadata_path))
        )

    def publish(
        self, name: str, content: Iterable[bytes], splittable: bool = False
    ) -> None:
        """Write a file atomically, then write its receipt.

        Set `splittable` if each block of `content` is a gzip member containing whole lines.
        """
        if "/" in name or name.startswith((".", "_")):
            raise ValueError(f"cannot write a file named {name!r}")
        size, offsets = 0, [0]
        with storage.atomic_writer(
            storage.join(self.folder, name), drafts=RUNS_DIR
        ) as stream:
            for block in content:
                if splittable and size - offsets[-1] >= GZIP_MEMBER_SPACING_BYTES:
                    offsets.append(size)
                size += stream.write(block)
        if len(offsets) > 1:
            storage.write_text(
                storage.join(self.member_indexes, f"{size}-{name}"), json.dumps(offsets)
            )
        shard = str(zlib.crc32(name.encode()) % RECEIPT_SHARDS)
        storage.write_text(
            storage.join(self.folder, RUNS_DIR, self.run_id, shard, f"{size}-{name}"),
            "",
        )

    @property
    def member_indexes(self) -> str:
        """The folder containing the member offset indexes of this run's large gzip files."""
        return storage.join(self.folder, RUNS_DIR, GZIP_MEMBERS_DIR, self.run_id)

    def replaced_runs(self) -> list[str]:
        """Return the IDs of the folder's previous runs."""
        return [
            run_id
            for run_id in storage.list_subfolders(storage.join(self.folder, RUNS_DIR))
            if run_id != self.run_id
        ]

    def leftovers(self, shard: int) -> set[str]:
        """Return the files in `shard` written only by previous runs. A name maps to the same shard in every run."""

        def get_written_files(run_id: str) -> set[str]:
            return {
                name
                for name, _ in _read_shard(
                    storage.join(self.folder, RUNS_DIR, run_id, str(shard))
                )
            }

        previous_files = set().union(*map(get_written_files, self.replaced_runs()))
        return previous_files and previous_files - get_written_files(self.run_id)

    def mark_complete(self) -> None:
        """Record that the run has written all of its output."""
        if not self.has_ended():
            storage.write_text(self._end_marker, "")

    def has_ended(self) -> bool:
        """Check whether the run was marked complete. Its files may have been corrupted since."""
        return storage.is_file(self._end_marker)

    @property
    def _end_marker(self) -> str:
        return storage.join(self.folder, RUNS_DIR, self.run_id, COMPLETE_MARKER)


def _list_shards(folder: str, run_id: str) -> list[str]:
    receipts_dir = storage.join(folder, RUNS_DIR, run_id)
    return [
        storage.join(receipts_dir, name)
        for name in storage.list_subfolders(receipts_dir)
    ]


def _read_shard(shard_dir: str) -> list[tuple[str, int]]:
    return [
        (name, int(size))
        for size, name in (
            receipt.split("-", 1) for receipt in storage.list_file_sizes(shard_dir)
        )
    ]


def _verify_receipts(spark: SparkSession, run: Run) -> DataFrame:
    """Return each `file_name` written by `run`, with `is_intact` true if its current size matches a receipt."""

    def check_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for receipts in (
            set(_read_shard(shard_dir))
            for batch in batches
            for shard_dir in batch[0].to_pylist()
        ):
            if names := sorted({name for name, _ in receipts}):
                actual_files = zip(
                    names,
                    storage.get_file_sizes(
                        [storage.join(run.folder, name) for name in names]
                    ),
                )
                yield pa.record_batch(
                    {
                        "file_name": names,
                        "is_intact": [file in receipts for file in actual_files],
                    }
                )

    shards_df = repartition_per_core(
        create_file_names_df(spark, _list_shards(run.folder, run.run_id))
    )
    return shards_df.mapInArrow(check_shards, "file_name string, is_intact boolean")


def get_completed_files(spark: SparkSession, run: Run) -> DataFrame:
    """Return the `file_name` of each intact file that `run` completed, without collecting names on the driver."""
    return _verify_receipts(spark, run).filter("is_intact").select("file_name")


def is_complete(spark: SparkSession, run: Run | None) -> bool:
    """Check that `run` exists, was marked complete and has only intact files."""
    if run is None or not run.has_ended():
        return False
    return (
        not _list_shards(run.folder, run.run_id)
        or _verify_receipts(spark, run).filter("NOT is_intact").count() == 0
    )


def exclude_stale_files(files_df: DataFrame) -> DataFrame:
    """Drop rows whose `file_name` was written only by a previous run of their `folder` (a URI).

    Rows are partitioned and sorted by shard, so a task holds the receipts of one shard at a time.
    """

    def filter_current(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, stale_names = None, set()
        for batch in split_batches_by_key(batches, "folder", "_shard"):
            folder = batch["folder"][0].as_py()
            shard = batch["_shard"][0].as_py()
            if current_key != (folder, shard):
                current_key = (folder, shard)
                run = Run.current(folder)
                stale_names = run.leftovers(shard) if run else set()
            yield batch.filter(
                [name not in stale_names for name in batch["file_name"].to_pylist()]
            ).drop_columns("_shard")

    sharded_df = with_columns(files_df, _shard=f"crc32(file_name) % {RECEIPT_SHARDS}")
    partitioned_df = sharded_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "folder", "_shard"
    )
    return partitioned_df.sortWithinPartitions("folder", "_shard").mapInArrow(
        filter_current, files_df.schema
    )


def filter_pending(df: DataFrame, run: Run) -> DataFrame:
    """Keep the rows whose `file_name` has not yet been completed by `run`."""
    if not _list_shards(run.folder, run.run_id):
        return df
    return join_lookup(
        df, get_completed_files(df.sparkSession, run), ["file_name"], "left_anti"
    )


def get_gzip_member_offsets(path: str, size: int) -> list[int]:
    """Return a gzip file's split offsets, or `[0]` unless the folder's current run indexed it at this `size`."""
    folder, name = posixpath.split(path)
    run = Run.current(folder)
    if run and storage.is_file(
        index_path := storage.join(run.member_indexes, f"{size}-{name}")
    ):
        return json.loads(storage.read_text(index_path))
    return [0]
