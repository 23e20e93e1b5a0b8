"""Run user-supplied external programs on each chunk.

External programs need their input as local files, so each chunk is streamed into a task-local
temporary directory that is deleted once the chunk is processed. Results are returned as rows, so
losing an executor only costs a task retry.
"""

from __future__ import annotations

import os
import subprocess
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from pathlib import Path
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from celltally.core import storage
from celltally.core.frames import with_columns, split_batches_by_key, union_all
from celltally.core.scratch import checkpoint
from celltally.functions.matrices import concat_bytes
from celltally.functions.reads import MATE_FIELDS, MATES, read_id
from celltally.functions.text import extract_sample_name
from celltally.operators.pairing import pair_by_id
from celltally.sinks.reads import fastq_record_sql

STDOUT = "_stdout"
STDERR = "_stderr"
MAX_ERROR_MESSAGE_BYTES = 4000
RECORDS_PER_BATCH = 10_000


class ProgramError(RuntimeError):
    """Raised when an external program fails or does not produce the expected output files."""


@dataclass(frozen=True)
class StagedChunk:
    """A chunk staged on local disk as one or two FASTQ files, `fastq_names`, in `folder`."""

    name: str
    folder: Path
    fastq_names: Sequence[str]

    def run(self, command: Sequence[str], outputs: Iterable[str]) -> None:
        """Run a command in `folder`. Raise `ProgramError` on a non-zero exit code or if any of `outputs` is missing."""
        with open(self.folder / STDOUT, "wb") as out, open(
            self.folder / STDERR, "wb"
        ) as err:
            exit_code = subprocess.call(
                command,
                cwd=self.folder,
                stdin=subprocess.DEVNULL,
                stdout=out,
                stderr=err,
            )
        missing = [name for name in outputs if not (self.folder / name).is_file()]
        if exit_code or missing:
            reason = (
                f"exited with status {exit_code}"
                if exit_code
                else f"did not write {', '.join(missing)}"
            )
            log_tails = f"stdout: {self._last_words(STDOUT)}\nstderr: {self._last_words(STDERR)}"
            raise ProgramError(
                f"{' '.join(command)} {reason} on {self.name}\n{log_tails}"
            )

    def _last_words(self, log_name: str) -> str:
        with open(self.folder / log_name, "rb") as stream:
            stream.seek(max(stream.seek(0, os.SEEK_END) - MAX_ERROR_MESSAGE_BYTES, 0))
            return stream.read().decode(errors="replace")


def _stage_chunk(
    name: str, batches: Iterable[pa.RecordBatch], folder: Path, files: Sequence[str]
) -> StagedChunk:
    for uri in files:
        local_path = folder / storage.base_name(uri)
        with open(local_path, "wb") as stream:
            stream.writelines(storage.read_blocks(uri))
        local_path.chmod(0o700)
    stem, extension = os.path.splitext(name.removesuffix(".gz"))
    for batch in batches:
        is_paired = batch["record2"][0].is_valid
        fastq_names = (
            [f"{stem}_{mate}{extension}" for mate in MATES]
            if is_paired
            else [stem + extension]
        )
        for mate, fastq_name in enumerate(fastq_names, start=1):
            with open(folder / fastq_name, "ab") as stream:
                stream.write(concat_bytes(batch[f"record{mate}"]))
    return StagedChunk(name, folder, fastq_names)


def map_chunks(
    reads: DataFrame,
    files: Sequence[str],
    func: Callable[[StagedChunk], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stage each chunk on local disk with copies of the shared `files` and return the rows `func` yields for it."""
    files = [storage.to_uri(path) for path in files]
    if missing := [uri for uri in files if not storage.is_file(uri)]:
        raise FileNotFoundError(
            f"no such program or supporting file: {', '.join(missing)}"
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        for name, chunk_batches in groupby(
            split_batches_by_key(batches, "file_name"),
            lambda batch: batch["file_name"][0].as_py(),
        ):
            with tempfile.TemporaryDirectory(prefix="chunk-", dir=local_dir) as folder:
                yield from func(_stage_chunk(name, chunk_batches, Path(folder), files))

    records = reads.selectExpr(
        "file_name",
        "line_no",
        *(f"{fastq_record_sql(mate)} AS record{mate}" for mate in MATES),
    )
    # External programs are slow relative to their input size, so partitions must not be coalesced by size.
    spark = reads.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sorted_records = records.repartition(
        num_partitions, "file_name"
    ).sortWithinPartitions("file_name", "line_no")
    return sorted_records.mapInArrow(process_partition, schema)


def _read_staged_fastq(chunk: StagedChunk) -> Iterator[pa.RecordBatch]:
    """Read the current contents of the chunk's FASTQ files as record batches."""
    for mate, name in enumerate(chunk.fastq_names, start=1):
        with open(chunk.folder / name, "rb") as stream:
            records_read = 0
            while lines := [
                line.removesuffix(b"\n")
                for line in islice(stream, 4 * RECORDS_PER_BATCH)
            ]:
                num_records, remainder = divmod(len(lines), 4)
                if any(line.strip() for line in lines[len(lines) - remainder :]):
                    raise ProgramError(
                        f"{name} was left with an incomplete last record"
                    )
                yield pa.record_batch(
                    {
                        "file_name": pa.repeat(chunk.name, num_records),
                        "mate": np.full(num_records, mate, np.int32),
                        "record_no": np.arange(
                            records_read + 1, records_read + num_records + 1
                        ),
                        **{
                            column: pa.array(
                                lines[offset : 4 * num_records : 4], pa.string()
                            )
                            for offset, column in enumerate(MATE_FIELDS)
                        },
                        "paired": pa.repeat(len(chunk.fastq_names) == 2, num_records),
                    }
                )
                records_read += num_records


@dataclass(frozen=True)
class ScriptRecipe:
    """Clean reads with an executable that takes one or two FASTQ file names and overwrites those files.

    `program` and its supporting `files` must be readable from all executors.
    """

    program: str
    files: Sequence[str] = ()

    needs_whole_samples: ClassVar[bool] = False

    def clean(self, reads: DataFrame) -> DataFrame:
        """Run the program and re-pair its output by read ID. `line_no` is renumbered within each chunk."""
        command = f"./{storage.base_name(self.program)}"

        def clean_chunk(chunk: StagedChunk) -> Iterator[pa.RecordBatch]:
            chunk.run([command, *chunk.fastq_names], outputs=chunk.fastq_names)
            return _read_staged_fastq(chunk)

        schema = "file_name string, mate int, record_no bigint, " + ", ".join(
            f"{column} string" for column in MATE_FIELDS
        )
        records = checkpoint(
            map_chunks(
                reads,
                [self.program, *self.files],
                clean_chunk,
                f"{schema}, paired boolean",
            )
        )
        pairs = pair_by_id(records.filter("paired"), "file_name").withColumnRenamed(
            "pair_no", "line_no"
        )
        single_end = records.filter("NOT paired").selectExpr(
            "file_name",
            "record_no AS line_no",
            f"{read_id('header')} AS read_id",
            *(f"{column} AS {column}1" for column in MATE_FIELDS),
        )
        return with_columns(
            union_all([pairs.drop("record1", "record2"), single_end]),
            sample_name=extract_sample_name("file_name"),
        )


@dataclass(frozen=True)
class Tool:
    """An installed program that analyses a chunk.

    Attributes:
        command: The command-line arguments. The `{reads}` placeholder expands to the one or two FASTQ
            file names, and `{mate1}` and `{mate2}` to the individual names.
        paired_command: Overrides `command` for paired-end chunks.
        reports: Maps each report format's suffix to the file the tool writes, or to `STDOUT` or `STDERR`.
        outputs: Other files the tool must write for downstream tools.
    """

    command: Sequence[str]
    paired_command: Sequence[str] | None = None
    reports: Mapping[str, str] = field(default_factory=dict)
    outputs: Sequence[str] = ()

    def arguments(self, fastq_names: Sequence[str]) -> list[str]:
        """Build the command line, substituting the given FASTQ file names for the placeholders."""
        command = (
            self.paired_command
            if self.paired_command and len(fastq_names) == 2
            else self.command
        )
        placeholders = {
            "{reads}": fastq_names,
            "{mate1}": fastq_names[:1],
            "{mate2}": fastq_names[1:],
        }
        return [
            token
            for argument in command
            for token in placeholders.get(argument, [argument])
        ]


def run_tools(
    reads: DataFrame, tools: Sequence[Tool], files: Sequence[str] = ()
) -> DataFrame:
    """Run `tools` in order on every chunk and return their reports as (file_name, report_text) rows."""

    def process_chunk(chunk: StagedChunk) -> Iterator[pa.RecordBatch]:
        for tool in tools:
            chunk.run(
                tool.arguments(chunk.fastq_names),
                outputs=[*tool.outputs, *tool.reports.values()],
            )
            for suffix, report_name in tool.reports.items():
                text = (
                    (chunk.folder / report_name).read_bytes().decode(errors="replace")
                )
                yield pa.record_batch(
                    {"file_name": [chunk.name + suffix], "report_text": [text]}
                )

    return map_chunks(
        reads, files, process_chunk, "file_name string, report_text string"
    )
