"""DuckDB equivalents of the corpus queries that can be expressed in SQL. They assume `doc_id` is unique."""

_WINDOWS_CTE = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT *, if(count(*) OVER ahead = {size}, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING)
), counted AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY {alike}) AS occurrences FROM windows
), marked AS (
    SELECT *, max(occurrences) OVER (PARTITION BY doc_id ORDER BY place ROWS {size} - 1 PRECEDING) > 1 AS repeated
    FROM counted
), totals AS (
    SELECT doc_id, count_if(repeated) AS n_repeated,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT repeated) AS unrepeated
    FROM marked GROUP BY doc_id
)
"""

SUBSTRING_DEDUP_SQL = f"""{_WINDOWS_CTE.format(size=35, alike="passage")}
SELECT doc_id, len(words) AS n_words, coalesce(n_repeated, 0)::BIGINT AS n_removed,
    sha256(coalesce(unrepeated, '')) AS kept_sha256
FROM worded LEFT JOIN totals USING (doc_id)
"""

TEXT_STATISTICS_SQL = rf"""{_WINDOWS_CTE.format(size=8, alike="doc_id, passage")}, lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeated, 0)::BIGINT AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN totals USING (doc_id)
"""
