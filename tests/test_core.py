"""Tests for joins, running totals, connected components and shared storage."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from celltally.core import storage
from celltally.core.frames import run_concurrently
from celltally.core.graphs import connected_components
from celltally.core.joins import BROADCAST_BYTES_CONF, Lookup, join_skewed
from celltally.core.ordering import with_running_totals, with_row_number
from celltally.core.scratch import get_shared_folder, materialize, temporary_tables
from tests.helpers import session_settings

SHUFFLE_ONLY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr("id", "if(id % 3 > 0, 7, id) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_matches_standard_join_with_and_without_broadcast(spark, how, limit):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (4, None)], "key int, left string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (None, "z"), (4, None)], "key int, right string"
    )
    with session_settings(spark, {BROADCAST_BYTES_CONF: str(limit)}):
        lookup = Lookup.of(right_df)
    assert lookup.is_small == bool(limit)
    assert sorted(map(str, lookup.join(left_df, ["key"], how).collect())) == sorted(
        map(str, left_df.join(right_df, "key", how).collect())
    )


def test_hot_keys_are_spread_across_partitions(spark, skewed):
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark,
        SHUFFLE_ONLY_CONF
        | {BROADCAST_BYTES_CONF: "0", "spark.sql.shuffle.partitions": "32"},
    ):
        for joined_df in (
            join_skewed(skewed, lookup_df, ["key"]),
            Lookup.of(lookup_df).join(skewed, ["key"]),
        ):
            assert joined_df.where("value = -key").count() == 30_000
            assert largest_partition_fraction(joined_df) < 0.25


def test_salt_count_scales_with_key_frequency_and_partition_count(spark):
    df = spark.range(40_000).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 4200 THEN 1 ELSE id END AS key"
    )
    with session_settings(
        spark, SHUFFLE_ONLY_CONF | {"spark.sql.shuffle.partitions": "150"}
    ):
        joined_df = join_skewed(
            df, spark.range(40_000).selectExpr("int(id) AS key"), ["key"]
        )
        partitions_pdf = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).toPandas()
    tasks_per_key = partitions_pdf.groupby("key")["task"].nunique()
    assert (
        len(partitions_pdf) == 40_000
        and 2 <= tasks_per_key[0] <= 4
        and tasks_per_key[1] > 30
    )


def test_lookup_leaves_session_usable_for_spark_ml(spark):
    Lookup.of(spark.range(3))
    train_df = spark.range(4).select(
        (F.col("id") % 2).alias("label"),
        array_to_vector(F.array("id")).alias("features"),
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


def test_running_totals_carry_across_blocks_and_split_skewed_group(spark, skewed):
    with session_settings(spark, SHUFFLE_ONLY_CONF):
        totals_df = with_running_totals(
            skewed,
            ["key"],
            "id",
            {"total": "id % 5"},
            block="id div 100",
            next_order="next",
        )
        rows = totals_df.where("key = 7").orderBy("id").collect()
        assert largest_partition_fraction(totals_df) < 0.25
    assert [row.total for row in rows] == list(accumulate(row.id % 5 for row in rows))
    assert [row.next for row in rows] == [row.id for row in rows[1:]] + [None]


def test_row_numbers_follow_lexicographic_order_across_partitions(spark):
    names = [f"part{i}" for i in range(200)] + ["Z", "é", ""]
    with session_settings(spark, SHUFFLE_ONLY_CONF):
        numbered_df = with_row_number(
            spark.createDataFrame(names, "string"), ["value"], "place"
        )
    assert sorted(numbered_df.collect()) == [
        (name, row_number) for row_number, name in enumerate(sorted(names), start=1)
    ]


def test_connected_components_of_long_chains(spark):
    nodes = [f"n{i}" for i in range(120)]
    random.Random(0).shuffle(nodes)
    chains = nodes[:100], nodes[100:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        ("self", "self"),
        (nodes[5], nodes[0]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(3))
    folders_before = storage.list_subfolders(get_shared_folder(spark))
    with temporary_tables():
        assert run_concurrently(
            spark,
            lambda: materialize(outer_df).count(),
            lambda: materialize(outer_df).count(),
        ) == [3, 3]
    assert [
        name
        for name in storage.list_subfolders(get_shared_folder(spark))
        if name not in folders_before
    ] == []
    assert outer_df.count() == 3


def test_paths_without_scheme_resolve_to_default_file_system(spark, monkeypatch):
    assert storage.to_uri("/data") == "file:/data"
    monkeypatch.setattr(storage, "_default_file_system", lambda _: "hdfs://names:8020/")
    assert [storage.to_uri(path) for path in ("/data", "s3a://b/k")] == [
        "hdfs://names:8020/data",
        "s3a://b/k",
    ]
    with pytest.raises(ValueError, match="absolute"):
        storage.to_uri("data")


def test_failed_atomic_write_keeps_original_and_removes_temp_file(spark, tmp_path):
    storage.write_text(f"file://{tmp_path}/kept.txt", "old")
    with pytest.raises(KeyError), storage.atomic_writer(
        str(tmp_path / "kept.txt")
    ) as stream:
        stream.write(b"new")
        raise KeyError
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("kept.txt", "old")
    ]
