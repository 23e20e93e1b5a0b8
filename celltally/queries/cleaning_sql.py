"""DuckDB reference SQL for the `cleaning` queries, run against views named after the study's tables."""

from celltally.queries.ingest_sql import CHUNK_FRAGMENTS

_MATES = f"""
SELECT file_name, line_no, sample_name, mate, [seq1, seq2][mate] AS bases, [qual1, qual2][mate] AS scores
FROM (SELECT *, unnest([1, 2]) AS mate FROM ({CHUNK_FRAGMENTS})) WHERE mate = 1 OR seq2 IS NOT NULL
"""

TRIMMED_ENDS = f"""
SELECT file_name, line_no, mate, substr(bases, cut + 1, length(kept)) AS seq, kept AS qual,
    cut::INT AS cut_start, (length(bases) - cut - length(kept))::INT AS cut_end
FROM (SELECT *, trim(scores, '!"#') AS kept, length(regexp_extract(scores, '^[!"#]*')) AS cut FROM ({_MATES}))
"""

CYCLE_PROFILE = f"""
WITH cycles AS (SELECT *, unnest(generate_series(1, length(bases)))::INT AS cycle_no FROM ({_MATES})),
calls AS (SELECT sample_name, mate, cycle_no, bases[cycle_no] AS base, ascii(scores[cycle_no]) - 33 AS q FROM cycles)
SELECT sample_name, mate, cycle_no, count(*) AS bases, count(*) FILTER (base IN ('G', 'C')) AS gc_bases,
    count(*) FILTER (base = 'N') AS n_bases, sum(q)::DOUBLE / count(*) AS mean_quality,
    list(q ORDER BY q)[(count(*) + 1) // 2] AS median_quality
FROM calls GROUP BY sample_name, mate, cycle_no
"""
