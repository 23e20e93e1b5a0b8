"""DuckDB reference SQL for the `matrix` queries, run against views named after the study's tables."""

MERGED_MEASURES = """
WITH latest AS (
    SELECT DISTINCT sample_name, chunk_no, feature, tally FROM chunk_counts
    QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY sample_name, chunk_no))
SELECT sample_name, feature, if(starts_with(feature, 'QC_'), 'qc', 'gene') AS kind,
    sum(tally)::BIGINT AS tally, count(*) AS chunks
FROM latest WHERE tally >= 0 GROUP BY sample_name, feature
"""


def _csv_escape_sql(expr: str) -> str:
    return rf"""if(regexp_matches({expr}, '[,"\r\n]'), '"' || replace({expr}, '"', '""') || '"', {expr})"""


REPORT_RECORDS = f"""
WITH measures AS ({MERGED_MEASURES}),
samples AS (SELECT coalesce(list(DISTINCT sample_name ORDER BY sample_name), []) AS names FROM measures),
features AS (
    SELECT kind, feature, map_from_entries(list((sample_name, tally))) AS tallies, (FROM samples) AS names
    FROM measures GROUP BY kind, feature)
SELECT unnest(['samples_expression.csv', 'samples_qc_report.csv']) AS report, 1::BIGINT AS line_no,
    array_to_string([''] || [{_csv_escape_sql("name")} FOR name IN names], ',') AS line_text
FROM samples
UNION ALL
SELECT if(kind = 'gene', 'samples_expression.csv', 'samples_qc_report.csv'),
    1 + row_number() OVER (PARTITION BY kind ORDER BY feature),
    array_to_string([{_csv_escape_sql("feature")}] || [coalesce(tallies[name]::VARCHAR, '') FOR name IN names], ',')
FROM features
"""
