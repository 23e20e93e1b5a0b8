"""Shared test assertions and utilities."""

import gzip
import math
import tomllib
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb

from celltally.sinks.table import REJECTED_TABLE, StoredTable
from celltally.sources.lines import LINES_SCHEMA
from tests.odd_study import SCHEMAS
from tests.plain import guarantees, measures
from tests.plain.text import Row, group_lines_by_file, group_by

EXPECTED_COLUMNS = tomllib.loads(Path(__file__).with_name("columns.toml").read_text())


def collect_rows(df):
    return [Row(**row) for row in df.toArrow().to_pylist()]


def run_duckdb_query(query, folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return [Row(**dict(zip(result.columns, row))) for row in result.fetchall()]


def _row_sort_key(values):
    return repr(
        [
            round(value, 3) + 0.0 if isinstance(value, float) else value
            for value in values
        ]
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found, wanted):
    """Assert that both inputs have the same columns in the same order, and the same rows in any order."""
    found, wanted = [vars(row) for row in found], [vars(row) for row in wanted]
    if found and wanted:
        assert list(found[0]) == list(wanted[0])
    found, wanted = (
        Counter(tuple(row.values()) for row in rows) for rows in (found, wanted)
    )
    found, wanted = (
        sorted(unmatched.elements(), key=_row_sort_key)
        for unmatched in (found - wanted, wanted - found)
    )
    for actual_row, expected_row in zip(found, wanted):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row} ({len(found)} and {len(wanted)} unmatched)"
    assert found[len(wanted) :][:3] == wanted[len(found) :][:3] == []


def create_lines_df(spark, lines, file_name="input"):
    return spark.createDataFrame(
        [(file_name, line_no, text) for line_no, text in enumerate(lines, start=1)],
        LINES_SCHEMA,
    )


def write_file(path, text):
    """Write text, gzip-compressed if the path ends in `.gz`, and return the path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def read_folder(folder):
    """Return the text of each non-hidden file in a folder, keyed by file name."""
    paths = [
        path
        for path in Path(folder).iterdir()
        if path.is_file() and path.name[0] not in "._"
    ]
    return {
        path.name: (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        ).decode()
        for path in paths
    }


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def assert_matches_reference(name, df, study):
    """Check the schema, then compare with the reference implementation, or check invariants for inexact analyses."""
    assert df.dtypes == [
        tuple(column.split()) for column in EXPECTED_COLUMNS[name].split(",")
    ]
    if hasattr(study, name):
        assert_same_rows(collect_rows(df), getattr(study, name)())
    else:
        getattr(guarantees, name)(collect_rows(df), study)


def write_table_as_files(study, table, folder):
    """Write a table of lines as text files, filling gaps in the line numbers with blank lines."""
    rows = [
        row.but(file_name=getattr(row, "file_name", table))
        for row in study.table(table)
    ]
    for file_name, lines in group_lines_by_file(rows).items():
        text_by_line_no = {line.line_no: line.line_text for line in lines}
        write_file(
            folder / file_name,
            "".join(
                (text_by_line_no.get(i + 1) or "") + "\n"
                for i in range(max(text_by_line_no))
            ),
        )
    return str(folder if "file_name" in SCHEMAS[table] else folder / table)


def chunk_files(study, folder):
    """Write a study's chunk files, plus a zero-byte file and a file with an empty gzip stream."""
    write_file(folder / "hollow_part0.fq.gz", "")
    (folder / "hollow_part1.fq.gz").touch()
    return write_table_as_files(study, "chunk_lines", folder)


def get_expected_rejected_files(study):
    """Return sorted (file name, reason) pairs for the `chunk_files` that a job should reject entirely."""
    visible_files = [
        (row.file_name, row.status)
        for row in study.validate_chunks()
        if not row.file_name.startswith("_")
    ]
    empty_files = [(f"hollow_part{part_no}.fq.gz", "empty") for part_no in (0, 1)]
    return sorted(
        file
        for file in visible_files + empty_files
        if file[1] not in ("single", "paired")
    )


def read_rejected_files(spark, folder):
    rejected_df = StoredTable(spark, f"{folder}/{REJECTED_TABLE}").read()
    return sorted(
        rejected_df.filter("line_no IS NULL").select("file_name", "reason").collect()
    )


def render_csv_reports(rows):
    rows, kind_by_file = list(rows), {
        "samples_expression.csv": "gene",
        "samples_qc_report.csv": "qc",
    }
    return {
        name: "".join(line + "\n" for line in measures.format_csv_lines(rows, kind))
        for name, kind in kind_by_file.items()
    }


def join_lines_by_file(rows, file_column):
    """Group rows by `file_column` and concatenate each file's lines in line number order."""
    lines_by_file = group_by(sorted(rows, key=lambda row: row.line_no), file_column)
    return {
        file: "".join(row.line_text + "\n" for row in lines)
        for file, lines in lines_by_file.items()
    }
