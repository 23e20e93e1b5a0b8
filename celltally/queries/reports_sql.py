"""DuckDB reference SQL for the `reports` queries, run against views named after the study's tables."""

from celltally.queries.ingest_sql import (
    SAMPLE_NAME_FROM_FILE,
    WHITESPACE,
    number,
    strip,
    tokenize_sql,
)


def _report_metrics_sql(suffix: str, metrics_query: str, key: str = "feature") -> str:
    """Return SQL that sums metrics by file and `key`, using the latest version of each report ending in `suffix`.

    `metrics_query` must select (file_name, feature, value) from the `lines` CTE.
    """
    return f"""
WITH current AS (
    SELECT file_name, string_split(report_text, chr(10)) AS texts FROM tool_reports
    WHERE ends_with(file_name, '{suffix}')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY written_at DESC, report_id DESC) = 1),
lines AS (
    SELECT *, {strip("raw")} AS line, string_split(line, chr(9)) AS fields, {tokenize_sql("raw")} AS words
    FROM (SELECT file_name, unnest(texts) AS raw, generate_subscripts(texts, 1) AS place FROM current))
SELECT file_name, {key}, {SAMPLE_NAME_FROM_FILE} AS sample_name, sum({number("value")})::BIGINT AS tally
FROM ({metrics_query}) GROUP BY file_name, {key} HAVING tally IS NOT NULL
"""


ALIGNER_LOG_METRICS = _report_metrics_sql(
    ".Log.final.out",
    rf"""SELECT file_name, trim(fields[1], '| ') AS label, 'QC_STAR_' || replace(label, ' ', '_') AS feature,
        {strip("fields[2]")} AS value
    FROM lines WHERE regexp_full_match(lower(label),
        'number of input reads|uniquely mapped reads number|number of reads mapped to (multiple|too many) loci|'
        || 'number of splices: (total|annotated \(sjdb\)|gt/ag|gc/ag|at/ac|non-canonical)')""",
)

ALIGNER_SUMMARY_METRICS = _report_metrics_sql(
    ".hisat.txt",
    rf"""SELECT file_name, regexp_extract(line, '^[0-9]+') AS value,
        'QC_HISAT_' || replace(regexp_replace(line, '^[0-9]+{WHITESPACE}?(\([0-9.]+%\))?{WHITESPACE}?', ''), ' ', '_') AS feature
    FROM lines WHERE NOT regexp_matches(line, '^[0-9.]+%')""",
)

COUNT_TABLE_METRICS = _report_metrics_sql(
    ".counts.txt",
    "SELECT file_name, words[1] AS feature, words[-1] AS value FROM lines WHERE place > 2 AND len(words) > 1",
)

COUNT_SUMMARY_METRICS = _report_metrics_sql(
    ".counts.txt.summary",
    """SELECT file_name, 'QC_featureCount_' || lower(fields[1]) AS feature, fields[2] AS value
    FROM lines WHERE len(fields) = 2 AND fields[1] != 'Status'""",
)

SET_COUNT_METRICS = _report_metrics_sql(
    ".htseq.txt",
    """SELECT file_name, if(starts_with(line, '__'), 'qc', 'gene') AS kind,
        if(kind = 'qc', 'QC_HTSeq_' || trim(words[1], '_'), words[1]) AS feature, words[2] AS value
    FROM lines WHERE len(words) = 2""",
    key="kind, feature",
)

RNA_REPORT_METRICS = _report_metrics_sql(
    ".RNA_Metrics",
    f"""WITH marked AS (
        SELECT file_name, string_split(lead(raw, 1) OVER report, chr(9)) AS names,
            string_split(lead(raw, 2) OVER report, chr(9)) AS cells
        FROM lines WINDOW report AS (PARTITION BY file_name ORDER BY place)
        QUALIFY regexp_matches(line, '^##{WHITESPACE}*METRICS CLASS'))
    SELECT file_name, 'QC_picard_' || lower({strip("name")}) AS feature, {strip("cell")} AS value
    FROM (SELECT file_name, unnest(names) AS name, unnest(cells) AS cell FROM marked)
    WHERE regexp_full_match(feature, 'QC_picard_((ignored|correct_strand|incorrect_strand)_reads|'
        || '(pf|pf_aligned|ribosomal|coding|utr|intronic|intergenic)_bases)')""",
)

REPORT_TOTALS = f"""
SELECT sample_name, coalesce(kind, 'qc') AS kind, feature, sum(tally)::BIGINT AS tally, count(*) AS reports
FROM (
    SELECT *, 'gene' AS kind FROM ({COUNT_TABLE_METRICS})
    UNION ALL BY NAME ({SET_COUNT_METRICS}) UNION ALL BY NAME ({COUNT_SUMMARY_METRICS})
    UNION ALL BY NAME ({ALIGNER_LOG_METRICS}) UNION ALL BY NAME ({ALIGNER_SUMMARY_METRICS})
    UNION ALL BY NAME ({RNA_REPORT_METRICS}))
GROUP BY ALL
"""
