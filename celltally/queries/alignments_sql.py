"""DuckDB SQL reference implementations of the queries in `alignments`, over views named after a study's tables.

Overlaps are computed per position, so the results are independent of the library's binned joins.
"""

from celltally.queries.genome_sql import EXON_POSITIONS, TRANSCRIPT_POSITIONS
from celltally.queries.ingest_sql import SAMPLE_NAME_FROM_FILE, number, strip

SAM_RECORDS = f"""
WITH split AS (SELECT file_name, line_no, string_split({strip("line_text")}, chr(9)) AS f FROM sam_lines),
typed AS (
    SELECT *, {SAMPLE_NAME_FROM_FILE} AS sample_name, {number("f[2]")} AS flag, {number("f[4]")} AS start,
        {number("f[5]")} AS mapq, flag & 4 = 0 AS mapped, if(flag & 128 > 0, 2, 1) AS mate,
        [tag FOR tag IN f[12:] IF regexp_full_match(tag, 'NH:i:[0-9]{{1,12}}')][1] AS tag
    FROM split WHERE len(f) >= 11 AND f[1] NOT LIKE '@%')
SELECT file_name, line_no, sample_name, f[1] AS read_id, mate, flag, if(mapped, f[3], NULL) AS contig,
    if(mapped, start, NULL) AS pos, mapq, if(mapped, f[6], NULL) AS cigar,
    coalesce(tag[6:]::BIGINT, mapped::BIGINT) AS nh, if(f[10] = '*', 0, length(f[10]))::INT AS read_len,
    flag & 2304 = 0 AND 1 = row_number()
        OVER (PARTITION BY sample_name, f[1], mate, flag & 2304 ORDER BY file_name, line_no) AS is_primary
FROM typed
WHERE flag + start + mapq IS NOT NULL AND (NOT mapped OR (
    f[3] != '*' AND start > 0 AND regexp_full_match(f[6], '([0-9]{{1,12}}[MIDNSHP=X])+')
    AND regexp_matches(f[6], '[M=X]') AND NOT regexp_matches(f[6], '(^|[^0-9])0+[^0-9]')))
"""

_FRAGMENT_CTES = f"""
records AS ({SAM_RECORDS}),
fragments AS (
    SELECT sample_name, read_id, max(nh) FILTER (pos > 0) AS loci, min(mapq) FILTER (pos > 0) AS lowest_mapq,
        max(nh) AS highest_nh, bool_or(flag & 1 = 1) AS paired
    FROM records WHERE is_primary GROUP BY ALL),
operations AS (
    SELECT *, unnest(ops) AS op, generate_subscripts(ops, 1) AS op_no
    FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+[MDN=X]') AS ops FROM records)),
steps AS (
    SELECT *, op[:-2]::BIGINT AS size,
        pos + (sum(op[:-2]::BIGINT) OVER (PARTITION BY file_name, line_no ORDER BY op_no))::BIGINT AS beyond
    FROM operations),
covered AS (
    SELECT sample_name, read_id, mate, contig, unnest(range(beyond - size, beyond)) AS place,
        if((flag & 16 = 0) = (mate = 1), '+', '-') AS sense
    FROM steps JOIN fragments USING (sample_name, read_id) WHERE is_primary AND loci <= 1 AND op[-1] NOT IN ('D', 'N'))
"""

MAPPING_METRICS = f"""
WITH {_FRAGMENT_CTES}
UNPIVOT (
    SELECT sample_name, count(*) AS QC_STAR_Number_of_input_reads,
        count(*) FILTER (loci <= 1) AS QC_STAR_Uniquely_mapped_reads_number,
        count(*) FILTER (loci > 1) AS QC_STAR_Number_of_reads_mapped_to_multiple_loci,
        count(*) FILTER (loci IS NULL AND highest_nh > 10) AS QC_STAR_Number_of_reads_mapped_to_too_many_loci
    FROM fragments GROUP BY sample_name)
ON COLUMNS('^QC_') INTO NAME feature VALUE tally
"""

PAIR_CLASSES = f"""
WITH {_FRAGMENT_CTES},
placements AS (
    SELECT sample_name, read_id, mate, contig, pos, flag & 16 = 0 AS ahead, cigar, max(beyond) - 1 AS last
    FROM steps WHERE flag & 2048 = 0 GROUP BY ALL),
hits AS (
    SELECT sample_name, read_id, count(*) FILTER (mate = 1) AS n1, count(*) FILTER (mate = 2) AS n2
    FROM placements GROUP BY ALL),
facing AS (
    SELECT sample_name, read_id, greatest(a.last, b.last) - least(a.pos, b.pos) + 1 AS span
    FROM placements a JOIN placements b USING (sample_name, read_id, contig)
    WHERE a.mate != b.mate AND a.ahead AND NOT b.ahead AND a.pos <= b.last AND span <= 20000)
SELECT sample_name, read_id, coalesce(n1, 0) AS hits1, coalesce(n2, 0) AS hits2,
    count(span) AS concordant_hits, min(span) AS min_span,
    CASE WHEN count(span) > 0 THEN 'concordant' WHEN n1 = 1 AND n2 = 1 THEN 'discordant'
        ELSE 'unpaired' END AS pair_class
FROM fragments LEFT JOIN hits USING (sample_name, read_id) LEFT JOIN facing USING (sample_name, read_id)
WHERE paired GROUP BY sample_name, read_id, n1, n2
"""

OVERLAP_ASSIGNMENTS = f"""
WITH {_FRAGMENT_CTES},
votes AS (
    SELECT sample_name, read_id, gene, count(DISTINCT mate) AS mates
    FROM covered JOIN ({EXON_POSITIONS}) USING (contig, place) GROUP BY ALL),
candidates AS (SELECT * FROM votes QUALIFY mates = max(mates) OVER (PARTITION BY sample_name, read_id))
SELECT sample_name, read_id,
    CASE WHEN loci IS NULL THEN 'unmapped' WHEN loci > 1 THEN 'multimapping' WHEN count(gene) = 0 THEN 'nofeatures'
        WHEN count(gene) > 1 THEN 'ambiguity' ELSE 'assigned' END AS status,
    if(count(gene) = 1, min(gene), NULL) AS gene
FROM fragments LEFT JOIN candidates USING (sample_name, read_id) GROUP BY sample_name, read_id, loci
"""

SET_ASSIGNMENTS = f"""
WITH {_FRAGMENT_CTES},
bases AS (
    SELECT sample_name, read_id, mate, c.place, list(DISTINCT gene) FILTER (gene IS NOT NULL) AS genes
    FROM covered c LEFT JOIN ({EXON_POSITIONS}) e ON e.contig = c.contig AND e.place = c.place
        AND strand IN ('.', sense)
    GROUP BY ALL),
sizes AS (SELECT sample_name, read_id, count(*) AS aligned, count(genes) AS annotated FROM bases GROUP BY ALL),
shares AS (
    SELECT *, count(*) AS held FROM (SELECT sample_name, read_id, unnest(genes) AS gene FROM bases) GROUP BY ALL),
modes AS (
    SELECT *, unnest(['union', 'intersection-strict', 'intersection-nonempty']) AS set_mode,
        unnest([gene, if(held = aligned, gene, NULL), if(held = annotated, gene, NULL)]) AS candidate
    FROM fragments LEFT JOIN sizes USING (sample_name, read_id) LEFT JOIN shares USING (sample_name, read_id))
SELECT sample_name, read_id, set_mode,
    CASE WHEN loci IS NULL THEN 'not_aligned' WHEN loci > 1 THEN 'alignment_not_unique'
        WHEN lowest_mapq < 10 THEN 'too_low_aQual' WHEN count(candidate) = 0 THEN 'no_feature'
        WHEN count(candidate) > 1 THEN 'ambiguous' ELSE 'assigned' END AS status,
    if(status = 'assigned', min(candidate), NULL) AS gene
FROM modes GROUP BY sample_name, read_id, set_mode, loci, lowest_mapq
"""

COUNTER_COMPARISON = f"""
SELECT sample_name, a.status AS overlap_status, b.status AS union_status, count(*) AS fragments,
    count(*) FILTER (a.gene = b.gene) AS same_gene
FROM ({OVERLAP_ASSIGNMENTS}) a JOIN ({SET_ASSIGNMENTS}) b USING (sample_name, read_id)
WHERE set_mode = 'union' GROUP BY ALL
"""

GENE_COUNTS = f"""
SELECT sample_name, gene, count(*) AS tally FROM ({OVERLAP_ASSIGNMENTS}) WHERE status = 'assigned' GROUP BY ALL
"""

EXON_COUNTS = f"""
WITH {_FRAGMENT_CTES}
SELECT sample_name, gene, contig, start_pos, end_pos, count(DISTINCT read_id) AS fragments
FROM covered JOIN ({EXON_POSITIONS}) USING (contig, place) GROUP BY ALL
"""

DEPTH_RUNS = f"""
WITH {_FRAGMENT_CTES},
depths AS (SELECT contig, place, count(*) AS depth FROM covered GROUP BY ALL),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY contig, depth ORDER BY place) AS run FROM depths)
SELECT contig, min(place) AS start_pos, max(place) AS end_pos, depth FROM runs GROUP BY contig, depth, run
"""

DUPLICATE_MARKS = f"""
WITH {_FRAGMENT_CTES},
mates AS (
    SELECT sample_name, read_id, mate, contig, flag & 16 = 0 AS ahead, pos, max(beyond) - 1 AS last,
        regexp_extract(cigar, if(flag & 16 = 0, '^([0-9]+[SH])*', '([0-9]+[SH])*$')) AS clips,
        nullif(string_split({strip("line_text")}, chr(9))[11], '*') AS qual
    FROM steps JOIN fragments USING (sample_name, read_id) JOIN sam_lines USING (file_name, line_no)
    WHERE is_primary AND loci <= 1 GROUP BY ALL),
signed AS (
    SELECT sample_name, read_id,
        list((mate, contig, ahead, if(ahead, pos - clipped, last + clipped)) ORDER BY mate) AS signature,
        coalesce(sum(list_sum([unicode(one) - 33 FOR one IN string_split(qual, '') IF one != ''])), 0) AS quality
    FROM (SELECT *, coalesce(list_sum(regexp_extract_all(clips, '[0-9]+')::BIGINT[]), 0) AS clipped FROM mates)
    GROUP BY ALL),
molecules AS (
    SELECT sample_name, read_id, count(*) OVER alike AS copies,
        first(read_id) OVER (alike ORDER BY quality DESC, read_id) AS keeper_id
    FROM signed WINDOW alike AS (PARTITION BY sample_name, signature))
SELECT file_name, line_no, sample_name, read_id, if(keeper_id != read_id, flag | 1024, flag & ~1024) AS flag,
    keeper_id, copies
FROM records LEFT JOIN molecules USING (sample_name, read_id)
"""

SPLICE_STATES = f"""
WITH {_FRAGMENT_CTES},
spans AS (
    SELECT sample_name, read_id, min(contig) AS contig, min(place) AS low, max(place) AS high, list(place) AS places
    FROM covered GROUP BY sample_name, read_id HAVING count(DISTINCT covered.contig) = 1),
hosted AS (
    SELECT sample_name, min(gene) AS gene, bool_and(list_has_all(exonic, places)) AS in_all,
        bool_or(list_has_all(exonic, places)) AS in_any
    FROM spans JOIN ({TRANSCRIPT_POSITIONS}) models USING (contig)
    WHERE low >= tx_start AND high <= tx_end GROUP BY sample_name, read_id HAVING count(DISTINCT models.gene) = 1)
SELECT sample_name, gene, count(*) FILTER (in_all) AS spliced, count(*) FILTER (NOT in_any) AS unspliced,
    count(*) FILTER (in_any AND NOT in_all) AS ambiguous
FROM hosted GROUP BY ALL
"""
