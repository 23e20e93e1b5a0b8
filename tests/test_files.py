"""Tests for reading and writing text files, matrices and stored tables."""

import gzip
import zlib

import pytest

from celltally.core import storage
from celltally.core.frames import create_file_names_df
from celltally.core.receipts import RECEIPT_SHARDS, RUNS_DIR, get_completed_files
from celltally.operators.measures import MEASURES_SCHEMA
from celltally.plans.full_run import read_results
from celltally.plans.merge import merge_matrices, upsert_chunk_counts
from celltally.queries.study import Study
from celltally.sinks.files import Mode, open_outputs, write_lines
from celltally.sinks.matrix import write_reports
from celltally.sinks.table import StoredTable
from celltally.sources.archive import FolderArchive
from celltally.sources.fasta import read_adapters
from celltally.sources.fastq import read_fastq
from celltally.sources.gtf import read_gtf
from celltally.sources.lines import add_line_numbers, read_lines, read_text_paths
from celltally.sources.splits import scan_files
from tests.helpers import (
    write_table_as_files,
    assert_same_rows,
    join_lines_by_file,
    create_lines_df,
    read_folder,
    collect_rows,
    session_settings,
    write_file,
)
from tests.plain.measures import get_latest_attempts


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f'"line\t{i}' + "\r" * (i % 2) for i in range(500)]
    for name in ("plain [1]+%.txt", "packed.gz", "_hidden"):
        write_file(tmp_path / name, "\n".join(lines))
    (tmp_path / "bytes").write_bytes(b"\xff\n\nok\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = read_text_paths(spark, [str(tmp_path)]).collect()
        assert sorted(read_lines(spark, str(tmp_path)).collect()) == sorted(actual)
        filtered_df = read_lines(
            spark,
            str(tmp_path),
            only=create_file_names_df(spark, ["plain [1]+%.txt", "absent"]),
        )
    expected = [
        (name, line_no, text)
        for name in ("plain [1]+%.txt", "packed.gz")
        for line_no, text in enumerate(lines, 1)
    ]
    assert sorted(actual) == sorted(
        [*expected, ("bytes", 1, None), ("bytes", 2, ""), ("bytes", 3, "ok")]
    )
    assert sorted(filtered_df.collect()) == expected[:500]


@pytest.mark.parametrize("name", ["", "absent"])
def test_empty_or_missing_folder_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / name))


def test_fastq_files_parse_same_as_source_table(spark, odd, tmp_path):
    assert_same_rows(
        collect_rows(
            read_fastq(
                read_lines(spark, write_table_as_files(odd, "fastq_lines", tmp_path))
            )
        ),
        odd.read_fastq(),
    )


def test_read_adapters_follows_standard_fasta_parsing_rules(spark, odd):
    for name, sequences in odd.fasta.items():
        assert list(
            read_adapters(Study(spark, odd.folder).lines("fasta_lines", name)).items()
        ) == list(sequences.items())


def test_read_gtf_with_custom_feature_type_and_gene_attribute(spark, odd):
    exons_df = read_gtf(Study(spark, odd.folder).lines("gtf_lines"), "CDS", "gene_id")
    assert exons_df.select("gene", "start_pos", "end_pos").collect() == [
        ("id;bad", 1, 50)
    ]


def test_file_compressed_in_parallel_preserves_line_order(spark, tmp_path):
    lines_df = spark.range(60_000).selectExpr(
        "'big.gz' AS file_name", "id + 1 AS line_no", "string(id) AS line_text"
    )
    (run,) = open_outputs([str(tmp_path)], Mode.ERROR, job="test")
    write_lines(
        lines_df.repartition(5),
        run,
        even_if_empty=create_file_names_df(spark, ["big.gz", "empty.gz"]),
    )
    assert read_folder(tmp_path) == {
        "big.gz": "".join(f"{i}\n" for i in range(60_000)),
        "empty.gz": "",
    }
    assert (tmp_path / "empty.gz").read_bytes() == gzip.compress(b"", mtime=0)
    assert lines_df.exceptAll(read_lines(spark, str(tmp_path))).isEmpty()


def test_parallel_gzip_read_preserves_line_numbers(spark, tmp_path):
    lines_df = spark.range(150_000).selectExpr(
        "'big.gz' AS file_name", "id + 1 AS line_no", "sha2(string(id), 256)"
    )
    (run,) = open_outputs([str(tmp_path)], Mode.ERROR, job="test")
    write_lines(lines_df.toDF("file_name", "line_no", "line_text"), run)
    files_df = spark.createDataFrame([(f"file:{tmp_path}/big.gz",)], "path string")
    scan_df = scan_files(files_df, split_bytes=1 << 20)
    assert scan_df.selectExpr("spark_partition_id()").distinct().count() >= 4
    for actual_df in (add_line_numbers(scan_df), read_lines(spark, str(tmp_path))):
        assert actual_df.count() == 150_000 and lines_df.exceptAll(actual_df).isEmpty()

    write_file(tmp_path / "big.gz", "replaced by hand\n")
    assert read_lines(spark, str(tmp_path)).collect() == [
        ("big.gz", 1, "replaced by hand")
    ]


@pytest.mark.parametrize("split_bytes", [2, 7, 1000])
def test_scan_files_matches_spark_text_reader(spark, tmp_path, split_bytes):
    contents = {
        "plain +%.txt": b"\xef\xbb\xbfa\n\nlonger line\r\n\xff\nend",
        "empty": b"",
        "blank": b"\n",
    }
    contents |= {
        "two.gz": gzip.compress(b"a\nb") + gzip.compress(b"c\n"),
        "none.gz": gzip.compress(b""),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_df = spark.createDataFrame(
        [(f"file:{tmp_path}/{name}",) for name in contents], "path string"
    )
    expected = collect_rows(read_text_paths(spark, [str(tmp_path)]))
    assert_same_rows(
        collect_rows(add_line_numbers(scan_files(files_df, split_bytes))), expected
    )


def test_download_of_100000_files_resumes_without_listing_them_on_driver(
    spark, tmp_path, monkeypatch
):
    (run,), names = open_outputs([str(tmp_path / "out")], Mode.ERROR, job="test"), [
        f"{n}.fq" for n in range(100_000)
    ]
    receipts_dir = tmp_path / "out" / RUNS_DIR / run.run_id
    for shard in range(RECEIPT_SHARDS):
        (receipts_dir / str(shard)).mkdir(parents=True)
    for name in names[2:]:
        (tmp_path / "out" / name).touch()
        (
            receipts_dir / str(zlib.crc32(name.encode()) % RECEIPT_SHARDS) / f"0-{name}"
        ).touch()
    write_file(tmp_path / "out" / names[2], "damaged")
    # The mirror contains only the incomplete files, so copying any other file would fail.
    for name in names[:3]:
        write_file(tmp_path / "mirror" / "run" / name, f"text of {name}")

    listing_sizes = []
    original_entries = storage._entries
    monkeypatch.setattr(
        storage,
        "_entries",
        lambda folder: listing_sizes.append(len(entries := original_entries(folder)))
        or entries,
    )
    files_df = spark.range(len(names)).selectExpr(
        "'run' AS folder", "concat(id, '.fq') AS file_name"
    )
    FolderArchive(str(tmp_path / "mirror")).copy(files_df, run)
    assert all(
        (tmp_path / "out" / name).read_text() == f"text of {name}" for name in names[:3]
    )
    assert (
        get_completed_files(spark, run).count() == len(names)
        and max(listing_sizes) == RECEIPT_SHARDS
    )


def test_replacing_output_requires_overwrite_mode_and_deletes_nothing(spark, tmp_path):
    (first_run,) = open_outputs([str(tmp_path)], Mode.ERROR, size=1)
    write_lines(
        create_lines_df(spark, ["old"], "a").union(
            create_lines_df(spark, ["old"], "b")
        ),
        first_run,
    )
    with pytest.raises(FileExistsError):
        open_outputs([str(tmp_path)], Mode.ERROR, size=1)
    with pytest.raises(ValueError, match="cannot resume"):
        open_outputs([str(tmp_path)], Mode.RESUME, size=2)

    (second_run,) = open_outputs([str(tmp_path)], Mode.OVERWRITE, size=2)
    write_lines(create_lines_df(spark, ["new"], "a"), second_run)
    write_file(tmp_path / "own", "mine\n")
    assert read_folder(tmp_path) == {"a": "new\n", "b": "old\n", "own": "mine\n"}
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == [
        ("a", 1, "new"),
        ("own", 1, "mine"),
    ]


def test_job_cannot_overwrite_its_input(spark, tmp_path):
    with pytest.raises(ValueError, match="that it reads"):
        open_outputs([f"file://{tmp_path}/"], Mode.OVERWRITE, source=str(tmp_path))


def test_publish_rejects_path_traversal(spark, tmp_path):
    (run,) = open_outputs([str(tmp_path / "out")], Mode.ERROR, job="test")
    with pytest.raises(ValueError):
        run.publish("../escaped", [b""])


def test_matrix_distinguishes_missing_values_from_zeros(spark, tmp_path):
    measures_df = spark.createDataFrame(
        [("s1", "gene", "b", 3), ("s2", "gene", "b", 0), ("s1", "gene", "Z", 5)],
        MEASURES_SCHEMA,
    )
    write_reports(measures_df, *open_outputs([str(tmp_path)], Mode.ERROR, job="test"))
    assert read_folder(tmp_path) == {
        "samples_expression.csv": ",s1,s2\nZ,5,\nb,3,0\n",
        "samples_qc_report.csv": ",s1,s2\n",
    }


@pytest.mark.parametrize("width", [1, 7])
def test_matrices_with_edge_case_names_round_trip(spark, odd, tmp_path, width):
    write_reports(
        Study(spark, odd.folder).measures(),
        *open_outputs([str(tmp_path)], Mode.ERROR, job="test"),
        width,
    )
    assert read_folder(tmp_path) == join_lines_by_file(
        odd.write_matrix_reports(), "report"
    )
    expected = [
        row.pick("sample_name", "kind", "feature", "tally")
        for row in odd.merge_measures()
    ]
    assert_same_rows(collect_rows(read_results(spark, str(tmp_path))), expected)


def test_matrix_supports_more_samples_than_pivot_limit(spark, tmp_path):
    measures_df = spark.range(25_000).selectExpr(
        "string(id) AS sample_name",
        "'gene' AS kind",
        "string(id % 3) AS feature",
        "id AS tally",
    )
    write_reports(measures_df, *open_outputs([str(tmp_path)], Mode.ERROR, job="test"))
    assert sorted(read_results(spark, str(tmp_path)).collect()) == sorted(
        measures_df.collect()
    )


def test_matrices_merge_by_name_not_position(spark, tmp_path):
    first_path = write_file(
        tmp_path / "one" / "m.csv", ',007,"a,b"\r\nNA,1,\r\nna,0,2.0\r\n'
    )
    second_path = write_file(tmp_path / "two" / "m.csv", ",new,007\nna,,5\nNA,4,\n")
    assert sorted(
        merge_matrices(
            spark, [first_path, second_path], str(tmp_path / "out")
        ).collect()
    ) == [
        ("007", "NA", 1, 1),
        ("007", "na", 5, 2),
        ("a,b", "na", 2, 1),
        ("new", "NA", 4, 1),
    ]
    with pytest.raises(Exception, match="not a count"):
        merge_matrices(
            spark,
            [write_file(tmp_path / "bad.csv", ",s\ng,1.5\n")],
            str(tmp_path / "other"),
        )


def test_upserts_are_commutative_idempotent_and_atomic(spark, odd, tmp_path):
    counts_df = Study(spark, odd.folder).chunk_counts()
    table = StoredTable(spark, str(tmp_path), buckets=4)
    for batch_filter in ("attempt_id > 1", "attempt_id <= 1", "attempt_id = 1"):
        upsert_chunk_counts(table, counts_df.filter(batch_filter))
    version_before = table.version()
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            table.read(),
            ["sample_name", "chunk_no"],
            lambda df: df.filter("raise_error('stopped') IS NULL"),
        )
    assert table.version() == version_before

    upsert_chunk_counts(table, counts_df.filter("sample_name = 'copy1'"))
    assert len(table.version().folders.items() - version_before.folders.items()) == 1
    assert_same_rows(
        collect_rows(table.read()), get_latest_attempts(odd.table("chunk_counts"))
    )
    assert not any(
        path.startswith(folder.replace("file:", "file://"))
        for folder in table.unused_folders()
        for path in table.read().inputFiles()
    )
