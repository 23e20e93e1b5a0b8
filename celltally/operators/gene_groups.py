"""Group genes that share ambiguously mapped reads so that they can be counted together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celltally.core.frames import aggregate_by, union_all
from celltally.core.graphs import connected_components
from celltally.core.joins import join_lookup
from celltally.core.scratch import checkpoint
from celltally.operators.abundance import find_overlapping_genes


def group_confusable_genes(records: DataFrame, exons: DataFrame) -> DataFrame:
    """Return each annotated `gene` with its group_name, group_size and group_mates.

    Two genes are connected if one mate's alignments overlap both, and each group is a connected component.
    An edge from a mate's first gene to each of its genes is enough, which avoids enumerating all pairs.
    """
    mate_genes = find_overlapping_genes(records, exons).selectExpr(
        "explode(array(sort_array(genes1), sort_array(genes2))) AS genes"
    )
    gene_sets = checkpoint(
        aggregate_by(mate_genes.filter("size(genes) > 0"), ["genes"], mates="count(*)")
    )
    components = connected_components(
        gene_sets.selectExpr("genes[0] AS a", "explode(genes) AS b")
    )
    gene_attributes = union_all(
        [
            exons.select("gene"),
            components.selectExpr("node AS gene", "root"),
            gene_sets.selectExpr("genes[0] AS gene", "mates"),
        ]
    )
    genes = checkpoint(
        aggregate_by(
            gene_attributes,
            ["gene"],
            group_name="coalesce(max(root), gene)",
            mates="sum(mates)",
        )
    )
    groups = aggregate_by(
        genes,
        ["group_name"],
        group_size="count(*)",
        group_mates="coalesce(sum(mates), 0)",
    )
    return join_lookup(genes.drop("mates"), groups, ["group_name"])
