"""DuckDB reference SQL for the `ingest` queries, run against views named after the study's tables."""

from __future__ import annotations

SAFE_NAME = "[A-Za-z0-9][A-Za-z0-9._-]*"
WHITESPACE = r"[ \t\r\n\v\f]"


def strip(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace, treating null as an empty string."""
    return f"regexp_replace(coalesce({expr}, ''), '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def tokenize_sql(expr: str) -> str:
    """Return SQL that splits a string into a list of whitespace-delimited tokens."""
    return f"regexp_extract_all(coalesce({expr}, ''), '[^{WHITESPACE[1:]}+')"


def number(expr: str) -> str:
    """Return SQL that casts a string of 1 to 12 digits to BIGINT and yields null otherwise."""
    return f"try_cast(regexp_extract({expr}, '^[0-9]{{1,12}}$') AS BIGINT)"


def read_id(header: str) -> str:
    """Return SQL that extracts the read ID: the first header token without its `@` prefix or mate suffix."""
    return (
        f"regexp_replace(coalesce({tokenize_sql(header)}[1], ''), '^@|/[12]$', '', 'g')"
    )


def _record_status_sql(header: str, seq: str, plus: str, qual: str) -> str:
    return f"""CASE WHEN '' IN ({header}, {seq}, {plus}, {qual}) THEN 'incomplete'
        WHEN {header}[1] != '@' OR {plus}[1] != '+' THEN 'bad_marker'
        WHEN NOT regexp_full_match({seq}, '[ACGTNacgtn]+') THEN 'bad_bases'
        WHEN length({qual}) != length({seq}) OR NOT regexp_full_match({qual}, '[!-~]+') THEN 'bad_quality'
        ELSE 'ok' END"""


SAMPLE_NAME_FROM_FILE = r"""CASE WHEN regexp_matches(file_name, '_part[0-9]+\.')
    THEN regexp_extract(file_name, '(?s)^(.*)_part[0-9]+\.', 1)
    ELSE regexp_replace(regexp_replace(file_name, '\.gz$', ''), '\.[^.]*$', '') END"""

VALIDATED_MANIFEST = rf"""
WITH words AS (SELECT line_no, {tokenize_sql("line_text")} AS names FROM manifest_lines),
entries AS (
    SELECT line_no, names[1] AS file1, if(len(names) = 2, names[2], NULL) AS file2,
        regexp_replace(file1, '\.gz$', '') AS plain,
        if(contains(plain, '.'), regexp_replace(plain, '\.[^.]*$', ''), NULL) AS sample_name,
        sample_name IS NOT NULL
            AND regexp_full_match(concat_ws(' ', file1, file2), '{SAFE_NAME}( {SAFE_NAME})?') AS is_safe
    FROM words WHERE len(names) > 0)
SELECT line_no, sample_name, file1, file2,
    CASE WHEN NOT is_safe THEN 'bad_name'
        WHEN row_number() OVER (PARTITION BY sample_name, is_safe ORDER BY line_no) > 1 THEN 'repeated'
        WHEN file1 NOT IN (SELECT file_name FROM fastq_lines)
            OR coalesce(file2, file1) NOT IN (SELECT file_name FROM fastq_lines) THEN 'missing_file'
        ELSE 'ok' END AS status
FROM entries
"""

FASTQ_RECORDS = f"""
WITH stripped AS (SELECT file_name, line_no, {strip("line_text")} AS text FROM fastq_lines WHERE line_no >= 1),
records AS (
    SELECT file_name, (line_no + 3) // 4 AS record_no,
        max(if(line_no % 4 = 1, text, '')) AS header, max(if(line_no % 4 = 2, text, '')) AS seq,
        max(if(line_no % 4 = 3, text, '')) AS plus, max(if(line_no % 4 = 0, text, '')) AS qual
    FROM stripped WHERE text != '' GROUP BY ALL)
SELECT *, {_record_status_sql("header", "seq", "plus", "qual")} AS status FROM records
"""

PAIRING_AUDIT = f"""
WITH samples AS (SELECT * FROM ({VALIDATED_MANIFEST}) WHERE status = 'ok' AND file2 IS NOT NULL),
ids AS (
    SELECT sample_name, record_no,
        max({read_id("header")}) FILTER (file_name = file1) AS id1,
        max({read_id("header")}) FILTER (file_name = file2) AS id2
    FROM samples LEFT JOIN ({FASTQ_RECORDS}) ON file_name IN (file1, file2) GROUP BY ALL)
SELECT sample_name, count(id1 = id2) AS pairs, count(id1) - pairs AS only_mate1, count(id2) - pairs AS only_mate2,
    count(*) FILTER (id1 != id2) AS id_mismatches, min(record_no) FILTER (id1 != id2) AS first_mismatch
FROM ids GROUP BY sample_name
"""

PAIRS_BY_ID = f"""
WITH valid AS (SELECT *, {read_id("header")} AS read_id FROM ({FASTQ_RECORDS}) WHERE status = 'ok'),
latest AS (SELECT * FROM valid QUALIFY record_no = max(record_no) OVER (PARTITION BY file_name, read_id))
SELECT sample_name, row_number() OVER (PARTITION BY sample_name ORDER BY b.record_no) AS pair_no, a.read_id,
    a.record_no AS record1, b.record_no AS record2, a.seq AS seq1, a.qual AS qual1, b.seq AS seq2, b.qual AS qual2
FROM ({VALIDATED_MANIFEST}) m JOIN latest a ON a.file_name = file1
JOIN valid b ON b.file_name = file2 AND b.read_id = a.read_id
WHERE m.status = 'ok'
"""


def _chunked_fragments_sql(max_bytes: int) -> str:
    return rf"""
WITH texts AS (SELECT *, concat_ws(chr(9), header, seq, plus, qual) AS text FROM ({FASTQ_RECORDS})),
fragments AS (
    SELECT sample_name, file1, a.record_no, concat_ws(chr(9), a.text, b.text) AS line_text,
        strlen(line_text) + 1 AS size
    FROM ({VALIDATED_MANIFEST}) m JOIN texts a ON a.file_name = file1
    LEFT JOIN texts b ON b.file_name = file2 AND b.record_no = a.record_no
    WHERE m.status = 'ok' AND (file2 IS NULL OR b.text IS NOT NULL))
SELECT *, (sum(size) OVER (PARTITION BY sample_name ORDER BY record_no) - size)::BIGINT // {max_bytes} AS chunk_no,
    concat(sample_name, '_part', chunk_no, regexp_extract(regexp_replace(file1, '\.gz$', ''), '\.[^.]*$'), '.gz')
        AS chunk_file
FROM fragments
"""


SPLIT_LINES = f"""
SELECT chunk_file, row_number() OVER (PARTITION BY chunk_file ORDER BY record_no) AS line_no,
    sample_name, record_no, line_text
FROM ({_chunked_fragments_sql(256 << 20)})
"""

SMALL_CHUNK_MANIFEST = f"""
SELECT sample_name, chunk_no, chunk_file, min(record_no) AS first_record, max(record_no) AS last_record,
    count(*) AS fragments, sum(size)::BIGINT AS size_bytes, row_number() OVER (ORDER BY chunk_file) AS report_line
FROM ({_chunked_fragments_sql(8192)}) GROUP BY sample_name, chunk_no, chunk_file
"""

CHUNK_FRAGMENTS = rf"""
WITH split AS (
    SELECT file_name, line_no, string_split({strip("line_text")}, chr(9)) AS f,
        regexp_extract(file_name, '^({SAFE_NAME})_part[0-9]{{1,12}}\.(fastq|fq)\.gz$', 1) AS sample_name
    FROM chunk_lines WHERE {strip("line_text")} != ''),
regular AS (SELECT * FROM split QUALIFY len(f) = first(len(f)) OVER (PARTITION BY file_name ORDER BY line_no))
SELECT file_name, line_no, sample_name, {read_id("f[1]")} AS read_id,
    upper(f[2]) AS seq1, f[4] AS qual1, upper(f[6]) AS seq2, f[8] AS qual2
FROM regular
WHERE sample_name != '' AND len(f) IN (4, 8) AND {_record_status_sql("f[1]", "f[2]", "f[3]", "f[4]")} = 'ok'
    AND (len(f) = 4 OR {_record_status_sql("f[5]", "f[6]", "f[7]", "f[8]")} = 'ok')
"""
