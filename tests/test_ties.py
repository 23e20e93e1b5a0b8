"""Test that only reads with tied best hits are ranked, using synthetic hits."""

from celltally.operators.alignment import ties


def test_read_with_unique_best_hit_skips_ranking(spark, monkeypatch):
    ranked_counts = []
    original_keep_best = ties.keep_best
    monkeypatch.setattr(
        ties,
        "keep_best",
        lambda hits_df, *args: ranked_counts.append(hits_df.count())
        or original_keep_best(hits_df, *args),
    )
    best_hits_df = spark.sql(
        """SELECT *, 'c' AS contig, '+' AS strand, '50M' AS cigar, 0 AS mismatches, 50 AS score
        FROM VALUES ('A', 5, 1), ('C', 7, 1), ('G', 9, 2), ('G', 3, 2) AS hits(seq, pos, ties)"""
    )
    placements_df = ties.collect_single_end_placements(best_hits_df, 10).select(
        "seq", "placements.pos"
    )
    assert sorted(placements_df.collect()) == [("A", [5]), ("C", [7]), ("G", [3, 9])]
    assert ranked_counts == [2]
