"""Read and write token ids as compressed binary files.

A folder contains one `.tokens` file per `doc_id` range, plus a Parquet manifest, `frames`, that is
written last. Each file is a sequence of independently readable frames with this layout:

    header    `FRAME_HEADER_FORMAT`: magic number, document count, block count, CRC-32 of the index
    index     int64: document ids, their null flags, their token counts, then block sizes
    blocks    the concatenated token ids of the frame's documents, compressed by `range_coder`
"""

from __future__ import annotations

import math
import struct
import zlib
from contextlib import closing
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage
from celltally.core.frames import with_columns
from celltally.core.ordering import with_running_totals
from celltally.core.scratch import materialize
from celltally.llm.arrays import (
    to_list_array,
    from_lists,
    counts_to_offsets,
    find_run_boundaries,
)
from celltally.llm.corpus import Batches, map_slices, working_space
from celltally.llm.range_coder import (
    IDS_PER_BLOCK,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from celltally.llm.text_encoder import TextEncoder
from celltally.llm.vocabulary import ENCODING_SLICE_BYTES

MAGIC = b"TOK1"
FRAME_HEADER_FORMAT = "<4sIII"
FRAME_IDS = 2 * IDS_PER_BLOCK
FRAMES_TABLE = "frames"
FRAMES_SCHEMA = "part int, frame long, file string, offset long, size long, n_docs long, n_tokens long"

TEXT_BYTES_PER_FILE = 128 << 20
MAX_TOKENIZER_BYTES = 64 << 20
IDS_PER_BATCH = 1 << 20


def _tokenize_into_frames(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Batches:
    """Tokenise and yield (`doc_id`, `ids`) batches of at most `FRAME_IDS` tokens, or one oversized document."""
    remainder = []
    for batch in batches:
        ids, offsets = from_lists(encoder.encode(batch["text"]))
        terminated_ids = to_list_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )
        pending = pa.concat_batches(
            [
                *remainder,
                pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids}),
            ]
        )
        while len(pending["ids"].flatten()) >= FRAME_IDS:
            n_docs = max(
                np.searchsorted(from_lists(pending["ids"])[1], FRAME_IDS, "right") - 1,
                1,
            )
            yield pending[:n_docs]
            pending = pending[n_docs:]
        remainder = [pending]
    yield from filter(len, remainder)


def _pack_frame(docs: pa.RecordBatch) -> bytes:
    ids, offsets = from_lists(docs["ids"])
    blocks = encode_blocks(ids.view("<u4"))
    index_columns = [
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_null(),
        np.diff(offsets),
        list(map(len, blocks)),
    ]
    index = np.concatenate(index_columns, dtype="<i8").tobytes()
    return b"".join(
        [
            struct.pack(
                FRAME_HEADER_FORMAT, MAGIC, len(docs), len(blocks), zlib.crc32(index)
            ),
            index,
            *blocks,
        ]
    )


def _unpack_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a frame into its document ids, flat token ids and document offsets."""
    magic, n_docs, n_blocks, checksum = struct.unpack_from(FRAME_HEADER_FORMAT, frame)
    index_start = struct.calcsize(FRAME_HEADER_FORMAT)
    blocks_start = index_start + 8 * (3 * n_docs + n_blocks)
    index = frame[index_start:blocks_start]
    if magic != MAGIC or zlib.crc32(index) != checksum:
        raise CorruptBlockError("a frame's index does not match its checksum")
    doc_ids, is_null, token_counts, block_sizes = np.split(
        np.frombuffer(index, "<i8"), [n_docs, 2 * n_docs, 3 * n_docs]
    )
    ids = decode_blocks(
        [
            frame[start:stop]
            for start, stop in pairwise(blocks_start + counts_to_offsets(block_sizes))
        ]
    )
    return (
        pa.array(doc_ids, mask=is_null.astype(bool)),
        ids,
        counts_to_offsets(token_counts),
    )


def _write_partition(
    batches: Batches, folder: str, definition: Broadcast, end_id: int
) -> Batches:
    """Write one partition's token file. Idempotent: a task retry atomically replaces it with the same bytes."""
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    manifest_rows = []
    file_name = f"part-{partition_id:06d}.tokens"
    with closing(TextEncoder(definition.value)) as encoder, storage.atomic_writer(
        storage.join(folder, file_name)
    ) as stream:
        for frame_index, docs in enumerate(
            _tokenize_into_frames(chain([first_batch], batches), encoder, end_id)
        ):
            location = {
                "part": np.int32(partition_id),
                "frame": frame_index,
                "file": file_name,
                "offset": stream.tell(),
            }
            size = stream.write(_pack_frame(docs))
            manifest_rows.append(
                location
                | {
                    "size": size,
                    "n_docs": len(docs),
                    "n_tokens": len(docs["ids"].flatten()),
                }
            )
    yield pa.RecordBatch.from_pylist(manifest_rows)


def _choose_file_count(docs: DataFrame) -> int:
    """Return a file count that is a multiple of the core count, favouring large files for more word cache hits."""
    (text_bytes,) = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil((text_bytes + 1) / TEXT_BYTES_PER_FILE / cores)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenise each text in full, append `end_id` and write the ids in `doc_id` order. Returns the frame manifest.

    `tokenizer_file` is a Hugging Face tokenizers JSON file. A null or empty text encodes to `end_id`
    alone. Rows with a duplicate `doc_id` are all written, ordered by text, and null ids sort last. Empty
    input produces a folder with no token files. Raises FileExistsError if `folder` is not empty.
    """
    spark = docs.sparkSession
    folder = storage.to_uri(folder)
    if storage.list_file_sizes(folder) or storage.list_subfolders(folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = storage.read_text(tokenizer_file)
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to broadcast")
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sort_key = rows["doc_id"].asc_nulls_last()
    write_fn = partial(
        _write_partition,
        folder=folder,
        definition=spark.sparkContext.broadcast(definition),
        end_id=end_id,
    )
    with working_space(spark):
        sorted_docs = rows.repartitionByRange(
            _choose_file_count(rows), sort_key
        ).sortWithinPartitions(sort_key, "text")
        frames = with_columns(
            materialize(
                map_slices(sorted_docs, write_fn, FRAMES_SCHEMA, ENCODING_SLICE_BYTES)
            ),
            listed="part >= 0",
        )
        frames_with_totals = with_running_totals(
            frames, ["listed"], "frame", {"stop": "n_tokens"}, block="part"
        )
        manifest = frames_with_totals.selectExpr(
            "* EXCEPT (listed, stop)", "stop - n_tokens AS start"
        )
        manifest.write.parquet(storage.join(folder, FRAMES_TABLE))
    return read_frames(spark, folder)


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each frame's location, document and token counts, and global token offset (`start`)."""
    manifest_path = storage.join(storage.to_uri(folder), FRAMES_TABLE)
    return spark.read.schema(f"{FRAMES_SCHEMA}, start long").parquet(manifest_path)


def _read_documents(batches: Batches, folder: str, packed: bool) -> Batches:
    for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = storage.resolve(storage.join(folder, frame["file"]))
        with filesystem.open_input_file(path) as file:
            doc_ids, ids, offsets = _unpack_frame(
                file.read_at(frame["size"], frame["offset"])
            )
        if packed:
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            ids_column = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
        else:
            ids_column = to_list_array(offsets, ids.view(np.int32))
        starts = frame["start"] + offsets[:-1]
        docs = pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": np.diff(offsets),
                "ids": ids_column,
            }
        )
        yield from (
            docs[start:stop]
            for start, stop in pairwise(
                find_run_boundaries(offsets[:-1] // IDS_PER_BATCH)
            )
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    With `packed`, `ids` is a binary column of little-endian unsigned 32-bit integers, the format data
    loaders expect; otherwise it is an array. A checksum mismatch fails the read.
    """
    frames = read_frames(spark, folder)
    n_partitions = min(
        max(frames.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return frames.repartitionByRange(n_partitions, "start").mapInArrow(
        partial(_read_documents, folder=storage.to_uri(folder), packed=packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )
