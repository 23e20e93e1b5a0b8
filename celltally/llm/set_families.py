"""Exact optimizations for large families of similar sets that Chosen Path bucketing cannot split.

Pairwise comparison is quadratic in the family size. Two properties resolve most pairs by counting instead:

- *Twins* are sets of equal size that differ only in shingles no other set has, such as copies of a form
  letter. All are equally similar to any other set, so only one representative, the leader, enters the join.
- Jaccard distance is a metric, so the sets within half the maximum distance of a family's centroid are
  all linked to each other. They form a *clique*, whose internal pairs need no comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import join_aggregate, join_lookup
from celltally.core.scratch import materialize

# Prevents floating-point rounding from admitting a set to a clique.
EPSILON = 1e-9


def assign_families(bucketed_df: DataFrame, max_bucket_size: int) -> DataFrame:
    """Assign a `family` to each set in a bucket larger than `max_bucket_size`, and null to sets sharing other buckets with them.

    `bucketed_df` has one row per `set_id` and bucket `path`, with the bucket size `n`. A family is identified
    by the largest bucket that overlaps one of the set's own buckets. A poor grouping affects only performance.
    """
    largest_per_set_df = aggregate_by(
        bucketed_df.filter(f"n > {max_bucket_size}"),
        ["set_id"],
        home="max(struct(n, path))",
    )
    largest_per_path_df = aggregate_by(
        bucketed_df.join(largest_per_set_df, "set_id"), ["path"], largest="max(home)"
    )
    joined_df = join_aggregate(bucketed_df, largest_per_path_df, ["path"])
    return aggregate_by(
        joined_df,
        ["set_id"],
        family=f"max(if(n > {max_bucket_size}, largest, NULL)).path",
    )


def _drop_unshared_shingles(sets_df: DataFrame) -> DataFrame:
    """Return the sets that belong to a family, with only their `shared` shingles and a `twins` grouping key."""
    exploded_df = sets_df.selectExpr("set_id", "explode(shingles) AS shingle")
    shingle_counts_df = aggregate_by(
        exploded_df, ["shingle"], set_id="min(set_id)", n="count(*)"
    )
    unshared_df = aggregate_by(
        shingle_counts_df.filter("n = 1"), ["set_id"], private="collect_list(shingle)"
    )
    members_df = sets_df.filter("family IS NOT NULL").join(
        unshared_df, "set_id", "left"
    )
    shared_df = with_columns(
        members_df, shared="array_except(shingles, coalesce(private, array()))"
    ).drop("shingles", "private")
    return with_columns(shared_df, twins="xxhash64(size, shared)")


def _assign_cliques(leaders_df: DataFrame, threshold: float) -> DataFrame:
    """Add a `clique` column: the family id if the set is close to the family's centroid, otherwise the set's own id.

    The centroid contains the shingles found in a majority of the family, so it is less than twice the mean set size.
    """
    with_size_df = join_aggregate(
        leaders_df,
        aggregate_by(leaders_df, ["family"], family_size="count(*)"),
        ["family"],
    )
    exploded_df = with_size_df.selectExpr(
        "family", "family_size", "explode(shared) AS shingle"
    )
    majority_votes_df = aggregate_by(
        exploded_df, ["family", "shingle"], is_usual="2 * count(*) > max(family_size)"
    )
    centroids_df = aggregate_by(
        majority_votes_df.filter("is_usual"), ["family"], centre="collect_list(shingle)"
    )
    with_centroid_df = join_lookup(leaders_df, centroids_df, ["family"], "left")
    with_overlap_df = with_columns(
        with_centroid_df, overlap="array_size(array_intersect(shared, centre))"
    )
    is_near_centroid = f"overlap / (size + array_size(centre) - overlap) >= {(1 + threshold) / 2 + EPSILON}D"
    return with_columns(
        with_overlap_df, clique=f"if({is_near_centroid}, family, leader)"
    )


@dataclass(frozen=True)
class SetFamilies:
    """Set families: `members` has one row per set (set_id, copies, twins), and `leaders` one row per twin group.

    A `leaders` row has the `leader`, its `clique`, the group's total `group_copies`, and whether its twins are `linked`.
    """

    members: DataFrame
    leaders: DataFrame

    @classmethod
    def of(cls, sets_df: DataFrame, threshold: float) -> SetFamilies:
        """Build from the materialized output of `assign_families`, joined with `size`, `copies` and sorted `shingles`."""
        members_df = materialize(_drop_unshared_shingles(sets_df))
        common_aggs = dict(
            family="max(family)", size="max(size)", shared="first(shared)"
        )
        groups_df = materialize(
            aggregate_by(
                members_df,
                ["twins"],
                leader="min(set_id)",
                group_copies="sum(copies)",
                **common_aggs,
            )
        )
        linked_expr = (
            f"size(shared) / (2 * size - size(shared)) >= {threshold}D AS linked"
        )
        leaders_df = _assign_cliques(groups_df, threshold).selectExpr(
            "twins", "leader", "clique", "group_copies", linked_expr
        )
        return cls(
            members_df.select("set_id", "copies", "twins"), materialize(leaders_df)
        )

    def representatives(self, sets_df: DataFrame) -> DataFrame:
        """Return the sets that still need joining, with their `clique`. A leader's `copies` is the total for its twin group."""
        with_leader_df = join_aggregate(
            self.members.drop("copies"), self.leaders, ["twins"]
        )
        remaining_df = sets_df.join(with_leader_df, "set_id", "left").filter(
            "leader IS NULL OR leader = set_id"
        )
        merged_df = with_columns(
            remaining_df,
            copies="coalesce(group_copies, copies)",
            clique="coalesce(clique, set_id)",
        )
        return merged_df.select(*sets_df.columns, "clique")

    def complete(self, inter_clique_df: DataFrame) -> DataFrame:
        """Add the intra-clique and twin links to the (set_id, links, root) rows in `inter_clique_df`."""
        clique_totals_df = aggregate_by(
            self.leaders,
            ["clique"],
            clique_copies="sum(group_copies)",
            root="min(leader)",
        )
        clique_members_df = join_aggregate(
            self.leaders, clique_totals_df, ["clique"]
        ).filter("clique_copies > group_copies")
        intra_clique_df = materialize(
            clique_members_df.selectExpr(
                "leader AS set_id", "clique_copies - group_copies AS links", "root"
            )
        )

        external_links_df = aggregate_by(
            union_all([inter_clique_df, intra_clique_df]),
            ["set_id"],
            outward="sum(links)",
        )
        leaders_df = self.leaders.join(
            external_links_df.withColumnRenamed("set_id", "leader"), "leader", "left"
        )
        links_expr = "if(set_id = leader, 0, coalesce(outward, 0)) + if(linked, group_copies - copies, 0) AS links"
        twin_links_df = join_aggregate(self.members, leaders_df, ["twins"]).selectExpr(
            "set_id", links_expr, "leader AS root"
        )
        return union_all(
            [
                inter_clique_df,
                intra_clique_df,
                materialize(twin_links_df.filter("links > 0")),
            ]
        )
