"""DuckDB SQL reference implementations of the queries in `cells`, over views named after a study's tables."""

from celltally.queries.matrix_sql import MERGED_MEASURES

CELL_QC_SUMMARY = f"""
WITH figures AS (
    SELECT sample_name, sum(if(kind = 'gene', tally, 0))::BIGINT AS total_counts,
        count(*) FILTER (kind = 'gene' AND tally > 0) AS genes_detected,
        sum(if(starts_with(feature, 'MT-'), tally, 0))::DOUBLE / nullif(total_counts, 0) AS mito_share,
        max(tally) FILTER (feature = 'QC_STAR_Uniquely_mapped_reads_number')
            / nullif(max(tally) FILTER (feature = 'QC_STAR_Number_of_input_reads'), 0) AS unique_share
    FROM ({MERGED_MEASURES}) GROUP BY sample_name),
depths AS (SELECT *, ln(1 + total_counts) AS x, median(ln(1 + total_counts)) OVER () AS middle FROM figures)
SELECT * EXCLUDE (x, middle), x < middle - 3 * median(abs(x - middle)) OVER () AS too_shallow FROM depths
"""
