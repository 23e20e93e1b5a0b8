"""Tests that listing, validation and reads run on executors, so driver memory does not grow with the file count."""

import os
import zlib

import pytest

from celltally.core import storage
from celltally.core.frames import create_file_names_df
from celltally.core.listing import folder_files, has_visible_entries, list_files_by_name
from celltally.core.receipts import (
    RECEIPT_SHARDS,
    RUNS_DIR,
    Run,
    is_complete,
    exclude_stale_files,
)
from celltally.sinks.files import Mode, open_outputs, check_no_stale_files
from celltally.sources.lines import validate_location, list_files, read_lines
from celltally.sources.reports import read_reports
from tests.helpers import write_file

FILE_NAMES = ["plain", "a [1]+%20*.txt", "zellé 字.gz", "empty"]


@pytest.fixture
def folder(tmp_path):
    for name in [*FILE_NAMES, "_hidden", ".draft", "inner/nested"]:
        write_file(tmp_path / "files" / name, "" if name == "empty" else name)
    write_file(tmp_path / "outside", "beside the folder")
    return tmp_path / "files"


@pytest.fixture
def listed_here(monkeypatch):
    """Record the size of each directory listing on the driver. Workers have their own `os` and are not counted."""
    sizes, scandir = [], os.scandir
    monkeypatch.setattr(
        os, "scandir", lambda path: sizes.append(len(os.listdir(path))) or scandir(path)
    )
    return sizes


def test_listing_returns_visible_files_with_size_and_mtime(spark, folder, monkeypatch):
    monkeypatch.setattr(storage, "PAGE_ENTRIES", 1)
    files_df = folder_files(spark, f"{folder}/").selectExpr(
        "folder", "file_name", "size", "unix_seconds(written_at)"
    )
    stats = {name: (folder / name).stat() for name in FILE_NAMES}
    expected = [
        (f"file:{folder}", name, stat.st_size, stat.st_mtime_ns // 10**9)
        for name, stat in stats.items()
    ]
    assert sorted(files_df.collect()) == sorted(expected)
    assert folder_files(spark, str(folder / "absent")).isEmpty()


def test_lookup_by_name_matches_full_listing(spark, folder):
    invalid_names = [
        "absent",
        "_hidden",
        "inner",
        "inner/nested",
        "../outside",
        "",
        None,
    ]
    files_df = list_files_by_name(
        create_file_names_df(spark, FILE_NAMES * 2 + invalid_names), str(folder)
    )
    assert sorted(files_df.collect()) == sorted(
        folder_files(spark, str(folder)).collect()
    )


def test_location_can_be_a_single_file(spark, folder):
    location = str(folder / "plain")
    assert list_files(spark, location).collect() == [("plain",)]
    assert read_lines(
        spark, location, create_file_names_df(spark, FILE_NAMES)
    ).collect() == [("plain", 1, "plain")]
    assert read_lines(
        spark, location, create_file_names_df(spark, FILE_NAMES[1:])
    ).isEmpty()


def test_visible_entries_include_subfolders_but_not_hidden_files(spark, tmp_path):
    write_file(tmp_path / "hidden" / "_marker", "")
    write_file(tmp_path / "nested" / "inner" / "file", "")
    actual = [
        has_visible_entries(spark, str(tmp_path / name))
        for name in ("absent", "hidden", "nested")
    ]
    assert actual == [False, False, True]


def test_stale_files_are_excluded_using_per_folder_run_history(spark, tmp_path):
    for name, runs in {
        "thrice": [["a", "b"], ["b", "é"], ["a"]],
        "once": [["a", "b", "é"]],
    }.items():
        for files in runs:
            run = Run.start(str(tmp_path / name), {})
            for file in files:
                run.publish(file, [b"text"])
    rows = [
        (f"file:{tmp_path}/{name}", file, name)
        for name in ("thrice", "once", "never")
        for file in "abé"
    ]
    actual = exclude_stale_files(
        spark.createDataFrame(rows, "folder string, file_name string, mark string")
    ).collect()
    assert sorted(actual) == sorted(
        row for row in rows if row[2] != "thrice" or row[1] == "a"
    )


def test_run_is_complete_only_when_marked_and_files_are_intact(spark, tmp_path):
    assert not is_complete(spark, None)
    run = Run.start(str(tmp_path), {})
    run.publish("twice", [b"first attempt"])
    run.publish("twice", [b"second"])
    assert not is_complete(spark, run)
    run.mark_complete()
    assert is_complete(spark, run)
    write_file(tmp_path / "twice", "cut")
    assert not is_complete(spark, run)


def test_validates_and_reads_100000_files_without_listing_on_driver(
    spark, tmp_path, listed_here
):
    location, num_files = str(tmp_path), 100_000
    Run.start(location, {}).publish("replaced.htseq.txt", [b"old\t1\n"])
    run = Run.start(location, {})
    receipts_dir = tmp_path / RUNS_DIR / run.run_id
    for shard in range(RECEIPT_SHARDS):
        (receipts_dir / str(shard)).mkdir(parents=True)
    for name in (f"{i}.fq" for i in range(num_files - 1)):
        (tmp_path / name).touch()
        (
            receipts_dir / str(zlib.crc32(name.encode()) % RECEIPT_SHARDS) / f"0-{name}"
        ).touch()
    run.publish("current.htseq.txt", [b"new\t2\n"])
    run.mark_complete()

    validate_location(spark, location)
    assert is_complete(spark, run) and list_files(spark, location).count() == num_files
    assert read_lines(spark, location).collect() == [("current.htseq.txt", 1, "new\t2")]
    reports_df = read_reports(spark, location).select("file_name", "report_text")
    assert reports_df.collect() == [("current.htseq.txt", "new\t2\n")]
    with pytest.raises(FileExistsError, match="already holds output"):
        open_outputs([location], Mode.ERROR, job="test")
    with pytest.raises(FileExistsError, match=r"\['0.fq'\]"):
        check_no_stale_files(
            location, spark.range(1, num_files).selectExpr("concat(id, '.fq')"), "'fq$'"
        )
    assert max(listed_here) <= RECEIPT_SHARDS + 1
