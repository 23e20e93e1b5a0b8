"""Break ties among any number of equally good placements of a mate, using its partner's placements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import join_lookup, prefilter_by_hash
from celltally.core.scratch import checkpoint
from celltally.operators.alignment.mates import (
    SEQ_HASH_SQL,
    PLACEMENT_COLUMNS,
    Mates,
    collect_placements,
    keep_best,
)
from celltally.operators.concordance import MAX_PAIR_SPAN

PAIR_KEY = ["digest", "partner"]
HIT_STRUCT_SQL = f"struct({PLACEMENT_COLUMNS}, mismatches, score)"


def collect_single_end_placements(best: DataFrame, max_loci: int) -> DataFrame:
    """Collect each `seq`'s `best` hits into `placements` with their `score`, ignoring pairing. Most have just one."""
    tied_placements = collect_placements(
        keep_best(best.filter("ties > 1"), "score DESC", PLACEMENT_COLUMNS, max_loci),
        "score",
    )
    return union_all(
        [
            best.filter("ties = 1").selectExpr(
                "seq", f"array({HIT_STRUCT_SQL}) AS placements"
            ),
            tied_placements,
        ]
    )


def _find_concordant_placements(
    mates: Mates, best: DataFrame, max_loci: int, max_span: int
) -> DataFrame:
    """For each `PAIR_KEY` whose mate has tied best hits, collect as `facing` those concordant with a best hit of its partner.

    The side with fewer hits is enumerated, and the other side's hits are range-joined to it by position band. So
    a mate in a repeat of any size costs one lookup if its partner maps uniquely.
    """
    hits = best.selectExpr(
        f"{SEQ_HASH_SQL} AS digest", f"{HIT_STRUCT_SQL} AS hit", "end_pos", "ties"
    )
    paired_mates = mates.rows.filter("paired").selectExpr(
        f"{SEQ_HASH_SQL} AS digest", "partner"
    )
    multimappers = hits.filter("ties > 1").select("digest", "ties").distinct()
    tied_pairs = checkpoint(
        join_lookup(paired_mates, multimappers, ["digest"]).distinct()
    )
    hits = prefilter_by_hash(
        hits.drop("ties"),
        tied_pairs.selectExpr("explode(array(digest, partner)) AS digest"),
        "digest",
    )
    hit_counts = aggregate_by(hits, ["digest"], ties="count(*)")
    pairs = tied_pairs.join(
        hit_counts.toDF("partner", "partner_ties").hint("merge"), "partner"
    ).selectExpr(
        *PAIR_KEY,
        "if(ties <= partner_ties, digest, partner) AS few",
        "if(ties <= partner_ties, partner, digest) AS many",
    )
    band_sql = f"one.pos div {max_span}"
    probe_hits = pairs.join(
        hits.toDF("few", "one", "one_end").hint("merge"), "few"
    ).selectExpr(
        "*", "one.contig", f"explode(sequence({band_sql} - 1, {band_sql} + 1)) AS band"
    )
    other_hits = with_columns(
        hits.toDF("many", "other", "other_end"),
        contig="other.contig",
        band=f"other.pos div {max_span}",
    )
    concordant_pairs = probe_hits.join(
        other_hits.hint("merge"), ["many", "contig", "band"]
    ).filter(
        f"""one.strand != other.strand AND if(one.strand = '+', one.pos <= other_end, other.pos <= one_end)
        AND greatest(one_end, other_end) - least(one.pos, other.pos) < {max_span}"""
    )
    mate_hits = concordant_pairs.selectExpr(
        *PAIR_KEY, "if(few = digest, one, other) AS hit"
    )
    ranked = with_columns(
        mate_hits, place="dense_rank() OVER (PARTITION BY digest, partner ORDER BY hit)"
    )
    return aggregate_by(
        ranked.filter(f"place <= {max_loci + 1}"),
        PAIR_KEY,
        facing="sort_array(collect_set(hit))",
    )


def prefer_concordant(
    mates: Mates, best: DataFrame, max_loci: int, max_span: int = MAX_PAIR_SPAN
) -> DataFrame:
    """Add `placements` to every mate from its checkpointed `best` hits, keeping only the concordant ones if there are any."""
    with_placements = with_columns(
        mates.join(collect_single_end_placements(best, max_loci)), digest=SEQ_HASH_SQL
    )
    with_concordant = join_lookup(
        with_placements,
        _find_concordant_placements(mates, best, max_loci, max_span),
        PAIR_KEY,
        "left",
    )
    return with_columns(
        with_concordant, placements="coalesce(facing, placements)"
    ).drop("digest", "facing")
