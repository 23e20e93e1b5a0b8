"""Streaming jobs that update counts incrementally, retracting contributions that later rows supersede.

State has one row per fragment or report and is hash-bucketed by sample. Each micro-batch appends only its own
changes, as deltas that are compacted periodically, so its write volume does not grow with the stream. It scans
state only for the samples it contains, and shuffles only the rows it may update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltally.core import storage
from celltally.core.frames import with_columns
from celltally.core.joins import prefilter_by_hash
from celltally.core.scratch import checkpoint
from celltally.functions.text import extract_sample_name
from celltally.operators.assignment import Counter, OverlapCounter
from celltally.operators.fragments import (
    FRAGMENT_KEY,
    IS_PRIMARY_CANDIDATE,
    add_fragment_attributes,
    sortable_record_sql,
)
from celltally.operators.measures import MEASURE_KEY
from celltally.sinks.table import DEFAULT_BUCKETS, MergeSpec, StoredTable
from celltally.sources.reports import get_latest_reports, parse_report_entries
from celltally.sources.sam import read_sam
from celltally.streaming.batches import LandingFolder

COUNTS_TABLE = "counts"
TOTALS_TABLE = "totals"

SUM_COUNTS = MergeSpec(["sample_name", "gene"], {"tally": "sum(tally)"}, "tally != 0")
KEEP_EARLIEST_RECORDS = MergeSpec(
    FRAGMENT_KEY, {"first1": "min(first1)", "first2": "min(first2)"}
)
SUM_TOTALS = MergeSpec(
    MEASURE_KEY,
    {"tally": "sum(tally)", "mentions": "sum(mentions)"},
    "mentions != 0 OR tally != 0",
)
KEEP_LATEST_UPLOAD = MergeSpec(["file_name"], {"upload": "max(upload)"})


def _read_state_for_keys(
    state: StoredTable,
    incoming_df: DataFrame,
    bucket_keys: list[str],
    merge_spec: MergeSpec,
) -> DataFrame:
    """Return the merged state for the keys in `incoming_df`. The hash prefilter may let other keys through."""
    return merge_spec(
        prefilter_by_hash(
            state.related(incoming_df, bucket_keys),
            incoming_df,
            f"xxhash64({', '.join(merge_spec.keys)})",
        )
    )


def stream_alignment_counts(
    spark: SparkSession,
    sam: LandingFolder,
    output: str,
    exons: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
    counter: Counter = OverlapCounter(),
) -> StreamingQuery:
    """Maintain (sample_name, gene, tally) counts of assigned fragments in the `counts` table.

    A fragment's records may arrive out of order and across micro-batches. For each fragment in a batch,
    the previous assignment is retracted (-1) and the new one is added (+1); other fragments are unaffected.
    """
    counts = StoredTable(spark, storage.join(output, COUNTS_TABLE), buckets)
    state = StoredTable(spark, storage.join(output, "fragments"), buckets)
    exon_index = counter.index(exons)

    def process_batch(lines: DataFrame, batch_label: str) -> None:
        records = with_columns(
            read_sam(lines).filter(IS_PRIMARY_CANDIDATE),
            first1=sortable_record_sql(1),
            first2=sortable_record_sql(2),
        )
        incoming_df = checkpoint(KEEP_EARLIEST_RECORDS(records))
        existing_df = _read_state_for_keys(
            state, incoming_df, ["sample_name"], KEEP_EARLIEST_RECORDS
        ).toDF(*FRAGMENT_KEY, "held1", "held2")
        changelog_df = incoming_df.join(existing_df, FRAGMENT_KEY, "left").selectExpr(
            *FRAGMENT_KEY,
            """stack(2, -1L, held1.record, held2.record, 1L, least(held1, first1).record, least(held2, first2).record)
                AS (tally, mate1, mate2)""",
        )
        # Give a fragment's old and new versions distinct IDs so that the counter assigns them independently.
        fragments = with_columns(changelog_df, read_id="concat(tally, ':', read_id)")
        deltas = counter.assign(
            add_fragment_attributes(fragments).filter("is_unique"), exon_index
        ).filter("gene IS NOT NULL")
        # Commit counts before state, so a replayed batch finds either the counts committed or the state unchanged.
        counts.accumulate(
            checkpoint(SUM_COUNTS(deltas)), ["sample_name"], SUM_COUNTS, batch_label
        )
        state.accumulate(
            incoming_df, ["sample_name"], KEEP_EARLIEST_RECORDS, batch_label
        )

    return sam.each_batch_of_lines(spark, output, process_batch)


def merge_report_stream(
    spark: SparkSession,
    reports: LandingFolder,
    output: str,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain the aggregated measures of the latest reports in the `totals` table.

    When a later upload supersedes a report, the old report's values are retracted. `mentions` counts
    the entries that contribute to a total, which distinguishes a reported zero from a removed feature.
    """
    totals = StoredTable(spark, storage.join(output, TOTALS_TABLE), buckets)
    state = StoredTable(spark, storage.join(output, "reports"), buckets)
    bucket_keys = [extract_sample_name("file_name")]

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        upload_expr = "struct(written_at, report_id, report_text) AS upload"
        incoming_df = checkpoint(
            get_latest_reports(batch_df).selectExpr("file_name", upload_expr)
        )
        existing_df = _read_state_for_keys(
            state, incoming_df, bucket_keys, KEEP_LATEST_UPLOAD
        ).toDF("file_name", "held")
        joined_df = incoming_df.toDF("file_name", "offered").join(
            existing_df, "file_name", "left"
        )
        changelog_df = joined_df.filter("held IS NULL OR offered > held").selectExpr(
            "file_name",
            "stack(2, -1L, held.report_text, 1L, offered.report_text) AS (mentions, report_text)",
        )
        deltas = with_columns(
            parse_report_entries(changelog_df).filter("tally IS NOT NULL"),
            tally="mentions * tally",
        )
        totals.accumulate(
            checkpoint(SUM_TOTALS(deltas)), ["sample_name"], SUM_TOTALS, batch_label
        )
        state.accumulate(incoming_df, bucket_keys, KEEP_LATEST_UPLOAD, batch_label)

    return reports.each_batch_of_reports(spark, output, process_batch)
