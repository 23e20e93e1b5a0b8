"""URI-based file access that works the same on the driver and on executors.

Spark's writers choose their own file names. Sequencing tools expect exact names, so those files
are written through Arrow's file systems (local, HDFS, S3, GCS and Azure).
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 8 << 20
PAGE_ENTRIES = 10_000
HIDDEN_PREFIXES = (".", "_")

# Avoid `functools.cache`: this module is pickled by value for executors, which its wrappers do not support.
_default_fs_by_app: dict[str, str] = {}


def _default_file_system(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _default_fs_by_app:
        _default_fs_by_app[app_id] = spark.sql("SET fs.defaultFS").first().value
    return _default_fs_by_app[app_id]


def to_uri(location: str) -> str:
    """Convert a location to a URI, as tasks require. As in Spark, plain paths use the default file system."""
    if location.startswith("file:") or "://" in location:
        return location
    default_fs = _default_file_system(SparkSession.active())
    if default_fs.startswith("file:"):
        return "file:" + os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(
            f"give {location} as a URI, or as an absolute path on {default_fs}"
        )
    return default_fs.rstrip("/") + location


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return a location's file system and its path within that file system."""
    uri = to_uri(location)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def join(folder: str, *parts: str) -> str:
    """Append path components to `folder`."""
    return "/".join([folder.rstrip("/"), *parts])


def base_name(location: str) -> str:
    """Return the last path component of a location."""
    return posixpath.basename(location.rstrip("/"))


def canonical(location: str) -> str:
    """Normalize a location so that equivalent paths on the same file system compare equal."""
    filesystem, path = resolve(location)
    return f"{filesystem.type_name}:{path.rstrip('/')}"


def is_same_location(location: str, other: str) -> bool:
    """Return whether two locations resolve to the same file system and path."""
    (filesystem, path), (other_filesystem, other_path) = resolve(location), resolve(
        other
    )
    return filesystem.equals(other_filesystem) and path.rstrip(
        "/"
    ) == other_path.rstrip("/")


def is_file(location: str) -> bool:
    """Return whether `location` exists and is a file."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).is_file


def exists(location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def iter_entry_pages(folder: str) -> Iterator[Sequence[fs.FileInfo]]:
    """Yield the non-hidden entries directly in `folder`, in pages of up to `PAGE_ENTRIES`.

    Local and mounted folders are listed lazily. For other stores, Arrow fetches the full listing up front.
    """
    filesystem, path = resolve(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        yield from batched(
            (
                info
                for info in entries
                if not info.base_name.startswith(HIDDEN_PREFIXES)
            ),
            PAGE_ENTRIES,
        )
    elif exists(folder):
        with os.scandir(path) as entries:
            paths = (
                entry.path
                for entry in entries
                if not entry.name.startswith(HIDDEN_PREFIXES)
            )
            yield from (
                filesystem.get_file_info(list(page))
                for page in batched(paths, PAGE_ENTRIES)
            )


def _entries(folder: str) -> list[fs.FileInfo]:
    return list(chain.from_iterable(iter_entry_pages(folder)))


def list_file_sizes(folder: str) -> dict[str, int]:
    """Map file name to size for the files directly in `folder`, excluding those Spark treats as hidden."""
    return {entry.base_name: entry.size for entry in _entries(folder) if entry.is_file}


def get_file_sizes(locations: Sequence[str]) -> list[int | None]:
    """Return the file size at each location, or None if there is no file. All must be on the same file system."""
    if not locations:
        return []
    filesystems, paths = zip(*map(resolve, locations))
    return [entry.size for entry in filesystems[0].get_file_info(list(paths))]


def list_subfolders(folder: str) -> list[str]:
    """Return the sorted names of the non-hidden folders directly in `folder`."""
    return sorted(
        entry.base_name
        for entry in _entries(folder)
        if entry.type == fs.FileType.Directory
    )


def read_blocks(location: str) -> Iterator[bytes]:
    """Stream a file's raw bytes in blocks, without decompressing."""
    filesystem, path = resolve(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(COPY_BUFFER_BYTES):
            yield block


def read_text(location: str) -> str:
    """Read a small UTF-8 file into a string."""
    return b"".join(read_blocks(location)).decode()


@contextmanager
def atomic_writer(location: str, drafts: str = "") -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `location` on success.

    Each attempt writes its own hidden temporary file, in the target's folder or its `drafts` subfolder,
    so retried and speculative tasks cannot interleave their output.
    """
    filesystem, path = resolve(location)
    temp_folder = posixpath.normpath(posixpath.join(posixpath.dirname(path), drafts))
    temp_path = posixpath.join(temp_folder, f".{uuid.uuid4().hex}.draft")
    filesystem.create_dir(temp_folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_text(location: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""
    with atomic_writer(location) as stream:
        stream.write(text.encode())
