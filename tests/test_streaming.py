"""Tests that streaming results match the batch jobs, regardless of micro-batch boundaries or replays."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from celltally.queries.ingest import READ_COLUMNS
from celltally.queries.study import Study
from celltally.sinks import table as tables
from celltally.sinks.table import DELTAS_PER_LEVEL, MergeSpec, StoredTable
from celltally.streaming import counts, reads
from celltally.streaming.batches import LandingFolder
from tests.helpers import (
    assert_same_rows,
    chunk_files,
    read_rejected_files,
    collect_rows,
    session_settings,
    get_expected_rejected_files,
)
from tests.odd_study import SCHEMAS, START_TIME

NUM_BATCHES = 3


@pytest.fixture
def replay(spark, odd, tmp_path, monkeypatch):
    """Stream a table in micro-batches, fail right after the second batch's first commit, then restart the query."""
    commit = StoredTable._commit

    def commit_then_fail(table, version):
        commit(table, version)
        if version.label == "batch 1":
            raise InterruptedError("stopped")

    def run(input_table, batch_key, start_query, output_table):
        rows = pq.read_table(f"{odd.folder}/{input_table}.parquet")
        batch_ids = [
            zlib.crc32(str(key).encode()) % NUM_BATCHES
            for key in rows[batch_key].to_pylist()
        ]
        (tmp_path / "in").mkdir()
        for batch in range(NUM_BATCHES):
            pq.write_table(
                rows.filter(pa.array(batch_id == batch for batch_id in batch_ids)),
                tmp_path / "in" / f"{batch}.parquet",
            )
        source = LandingFolder(str(tmp_path / "in"), files_per_batch=1)
        output = str(tmp_path / "out")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(StoredTable, "_commit", commit_then_fail)
            start_query(spark, source, output).awaitTermination()
        start_query(spark, source, output).awaitTermination()
        return StoredTable(spark, f"{output}/{output_table}").read()

    return run


def test_cleaning_matches_batch_job(spark, odd, replay):
    recipe = Study(spark, odd.folder).adapter_recipe()
    cleaned_df = replay(
        "chunk_lines",
        "file_name",
        lambda *args: reads.clean_chunk_stream(*args, recipe),
        reads.READS_TABLE,
    )
    assert_same_rows(
        collect_rows(cleaned_df.select(*READ_COLUMNS)), odd.clean_adapters_job()
    )


def test_cleans_chunk_files_from_landing_folder(spark, odd, tmp_path):
    source = LandingFolder(
        chunk_files(odd, tmp_path / "in"), text=True, files_per_batch=7
    )
    reads.clean_chunk_stream(
        spark, source, str(tmp_path / "out"), Study(spark, odd.folder).adapter_recipe()
    ).awaitTermination()
    cleaned_df = StoredTable(spark, str(tmp_path / "out" / reads.READS_TABLE)).read()
    assert_same_rows(
        collect_rows(cleaned_df.select(*READ_COLUMNS)), odd.clean_adapters_job()
    )
    assert read_rejected_files(spark, tmp_path / "out") == get_expected_rejected_files(
        odd
    )


def test_hourly_yield_uses_utc_regardless_of_session_time_zone(spark, odd, replay):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        yield_df = replay(
            "chunk_lines",
            "file_name",
            lambda *args: reads.track_hourly_yield(*args, 2),
            reads.YIELD_TABLE,
        )
    assert_same_rows(collect_rows(yield_df), odd.hourly_yield())


def test_pairing_matches_batch_job(spark, odd, replay):
    manifest_df = Study(spark, odd.folder).lines("manifest_lines")
    paired_df = replay(
        "fastq_lines",
        "file_name",
        lambda *args: reads.pair_mate_stream(*args, manifest_df),
        reads.FRAGMENTS_TABLE,
    )
    assert_same_rows(
        collect_rows(paired_df),
        [
            row.pick("sample_name", "record_no", "line_text")
            for row in odd.split_fastq_job()
        ],
    )


def test_gene_counts_match_batch_job(spark, odd, replay):
    exons_df = Study(spark, odd.folder).exons()
    counts_df = replay(
        "sam_lines",
        "line_no",
        lambda *args: counts.stream_alignment_counts(*args, exons_df, 2),
        counts.COUNTS_TABLE,
    )
    assert_same_rows(collect_rows(counts_df), odd.count_genes())


def test_report_totals_match_batch_job(odd, replay):
    totals_df = replay(
        "tool_reports",
        "report_id",
        lambda *args: counts.merge_report_stream(*args, 2),
        counts.TOTALS_TABLE,
    )
    expected = [
        row.pick("sample_name", "kind", "feature", "tally")
        for row in odd.merge_reports_job()
    ]
    assert_same_rows(collect_rows(totals_df.drop("mentions")), expected)


def alignment_of(sample, batch):
    return {
        "file_name": f"{sample}.sam",
        "line_no": batch,
        "line_text": "r\t0\tc\t5\t60\t9M\t*\t0\t0\t*\t*",
    }


def report_of(sample, batch):
    return {
        "report_id": batch,
        "file_name": f"{sample}_part0.htseq.txt",
        "written_at": START_TIME,
        "report_text": "G\t1",
    }


@pytest.mark.parametrize(
    ("table", "row_of", "state"),
    [("sam_lines", alignment_of, "fragments"), ("tool_reports", report_of, "reports")],
)
def test_batch_scans_only_state_for_its_own_samples(
    spark, tmp_path, monkeypatch, table, row_of, state
):
    scan = StoredTable._scan
    folder_counts = []
    num_batches = 20

    def spy_scan(stored_table, folders, schema):
        if stored_table.location.endswith(state):
            folder_counts.append(len(folders))
        return scan(stored_table, folders, schema)

    (tmp_path / "in").mkdir()
    for batch in range(num_batches):
        rows = pa.Table.from_pylist(
            [row_of(f"s{batch % 10}", batch)], pa.schema(SCHEMAS[table])
        )
        pq.write_table(rows, tmp_path / "in" / f"{batch}.parquet")
    stream_args = (
        spark,
        LandingFolder(str(tmp_path / "in"), files_per_batch=1),
        str(tmp_path / "out"),
    )
    exons_df = spark.sql(
        "SELECT 'c' AS contig, 1L AS start_pos, 99L AS end_pos, '+' AS strand, 'G' AS gene"
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_scan", spy_scan)
        if state == "fragments":
            counts.stream_alignment_counts(*stream_args, exons_df).awaitTermination()
        else:
            counts.merge_report_stream(*stream_args).awaitTermination()
    state_table = StoredTable(spark, str(tmp_path / "out" / state))
    assert len(folder_counts) == num_batches and max(folder_counts) == 1
    assert len(state_table.version().folders) > 5 and state_table.read().count() == 10


def test_bytes_written_per_batch_stay_bounded_over_50_batches_of_one_sample(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for batch in range(50):
        read_ids = (
            hashlib.md5(f"{batch} {i}".encode()).hexdigest() for i in range(300)
        )
        lines = [alignment_of("s", 300 * batch + i) for i in range(300)]
        rows = [
            line | {"line_text": read_id + line["line_text"]}
            for read_id, line in zip(read_ids, lines)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / "in" / f"{batch}.parquet")
    exons_df = spark.sql(
        "SELECT 'c' AS contig, 1L AS start_pos, 99L AS end_pos, '+' AS strand, 'G' AS gene"
    )
    source = LandingFolder(str(tmp_path / "in"), files_per_batch=1)
    counts.stream_alignment_counts(
        spark, source, str(tmp_path / "out"), exons_df
    ).awaitTermination()

    versions = sorted((tmp_path / "out" / "fragments").glob("v*"))
    bytes_written = [
        sum(path.stat().st_size for path in folder.rglob("*.parquet"))
        for folder in versions
    ]
    max_ratios = [
        DELTAS_PER_LEVEL if version_no % DELTAS_PER_LEVEL == 0 else 1.1
        for version_no in range(1, 51)
    ]
    assert all(
        size <= max_ratio * bytes_written[0]
        for size, max_ratio in zip(bytes_written, max_ratios, strict=True)
    )
    assert (
        len(StoredTable(spark, str(tmp_path / "out" / "fragments")).version().folders)
        == 6 + 2
    )
    assert StoredTable(
        spark, str(tmp_path / "out" / counts.COUNTS_TABLE)
    ).read().collect() == [("s", "G", 15_000)]


def test_deltas_are_compacted_by_level_and_zero_totals_are_dropped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "DELTAS_PER_LEVEL", 2)
    table = StoredTable(spark, str(tmp_path), buckets=1)
    merge_spec = MergeSpec(["key"], {"total": "sum(total)"}, "total != 0")
    deltas = [(1, 5), (2, 1), (1, -5), (2, -1), (3, 7)]
    expected_states = [
        ([0], [(1, 5)]),
        ([1], [(1, 5), (2, 1)]),
        ([0, 1], [(2, 1)]),
        ([], []),
        ([0], [(3, 7)]),
    ]
    for i, ((key, total), expected) in enumerate(zip(deltas, expected_states)):
        for _ in range(2):
            table.accumulate(
                spark.sql(f"SELECT {key} AS key, {total}L AS total"),
                ["key"],
                merge_spec,
                f"change {i}",
            )
        assert (
            sorted(table.version().levels.values()),
            sorted(table.read().collect()),
        ) == expected
