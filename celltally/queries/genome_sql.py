"""DuckDB reference SQL for the `genome` queries, run against views named after the study's tables."""

from celltally.queries.ingest_sql import number, strip, tokenize_sql

SEQUENCES = f"""
WITH stripped AS (SELECT file_name, line_no, {strip("line_text")} AS text FROM fasta_lines),
entries AS (
    SELECT *, max(line_no) FILTER (text[1] = '>') OVER (PARTITION BY file_name ORDER BY line_no) AS header_no
    FROM stripped WHERE text != ''),
joined AS (
    SELECT file_name, header_no, max({tokenize_sql("text[2:]")}[1]) FILTER (line_no = header_no) AS seq_name,
        string_agg(upper(regexp_replace(text, '[^ACGTacgt]', 'N', 'g')), '' ORDER BY line_no)
            FILTER (line_no > header_no) AS bases
    FROM entries GROUP BY file_name, header_no)
SELECT file_name, seq_name, arg_min(bases, header_no) AS bases
FROM joined WHERE seq_name IS NOT NULL AND bases IS NOT NULL GROUP BY file_name, seq_name
"""

SEQUENCE_TILES = f"""
SELECT file_name, seq_name, unnest(starts) AS start_pos,
    unnest([substr(bases, start, 1300) FOR start IN starts]) AS seq, length(bases) AS seq_length
FROM (SELECT *, generate_series(1, length(bases), 1000) AS starts FROM ({SEQUENCES}))
"""


def _attribute_sql(key: str) -> str:
    attribute = f"[part FOR part IN parts IF {tokenize_sql('part')}[1] = '{key}'][1]"
    value = strip(f"{strip(attribute)}[{len(key) + 1}:]")
    return rf"""if({attribute} IS NULL, NULL, regexp_replace({value}, '(?s)^"(.*)"$', '\1'))"""


GENE_EXONS = f"""
WITH split AS (SELECT line_no, string_split({strip("line_text")}, chr(9)) AS f FROM gtf_lines),
chosen AS (
    SELECT *, regexp_extract_all(f[9], '(?:[^;"]|"[^"]*"?)+') AS parts FROM split
    WHERE len(f) = 9 AND f[1] NOT LIKE '#%' AND f[3] = 'exon' AND f[7] IN ('+', '-', '.'))
SELECT line_no, f[1] AS contig, {number("f[4]")} AS start_pos, {number("f[5]")} AS end_pos, f[7] AS strand,
    {_attribute_sql("gene_name")} AS gene, {_attribute_sql("gene_id")} AS gene_id,
    {_attribute_sql("gene_type")} AS gene_type, {_attribute_sql("transcript_id")} AS transcript_id
FROM chosen WHERE start_pos BETWEEN 1 AND end_pos AND gene != ''
"""

EXON_POSITIONS = f"SELECT *, unnest(generate_series(start_pos, end_pos)) AS place FROM ({GENE_EXONS})"

GENE_SEGMENTS = f"""
WITH sets AS (SELECT contig, place, list(DISTINCT gene ORDER BY gene) AS genes FROM ({EXON_POSITIONS}) GROUP BY ALL),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY contig, genes ORDER BY place) AS run FROM sets)
SELECT contig, min(place) AS start_pos, unnest(genes) AS gene, max(place) AS end_pos, len(genes)::INT AS gene_count
FROM runs GROUP BY contig, genes, run
"""

TRANSCRIPT_POSITIONS = f"""
WITH split AS (SELECT DISTINCT string_split({strip("line_text")}, chr(9)) AS f FROM refflat_lines),
typed AS (
    SELECT f[1] AS gene, f[3] AS contig, [{number("one")} FOR one IN f[5:9]] AS n,
        [{number("one")} FOR one IN string_split(regexp_replace(f[10], ',$', ''), ',')] AS starts,
        [{number("one")} FOR one IN string_split(regexp_replace(f[11], ',$', ''), ',')] AS ends
    FROM split WHERE len(f) = 11 AND f[1] NOT LIKE '#%' AND f[4] IN ('+', '-'))
SELECT gene, contig, n[1] + 1 AS tx_start, n[2] AS tx_end,
    flatten([range(starts[i] + 1, ends[i] + 1) FOR i IN range(1, len(starts) + 1)]) AS exonic
FROM typed
WHERE list_count(n || starts || ends) = 5 + 2 * n[5] AND len(starts) = n[5] AND len(ends) = n[5]
    AND starts[1] >= n[1] AND ends[-1] <= n[2] AND list_bool_and(
        [starts[i] < ends[i] AND (i = 1 OR ends[i - 1] <= starts[i]) FOR i IN range(1, len(starts) + 1)])
"""
