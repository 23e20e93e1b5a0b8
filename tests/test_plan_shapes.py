"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from dataclasses import replace

import pytest

from celltally.core.joins import BROADCAST_BYTES_CONF
from celltally.operators.alignment.mates import Mates
from celltally.operators.chunking import assign_chunks
from celltally.operators.quantification import Analysis, align_sequences
from celltally.plans.index import build_index
from celltally.plans.split import FastqSplit
from celltally.queries import alignments, cleaning, ingest, reports
from celltally.queries.study import Study
from tests.helpers import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange (?:hash|range)partitioning\((\w+)", plan)


def test_read_validation_and_cleaning_do_not_shuffle_by_key(spark, odd, plan_of):
    study = Study(spark, odd.folder)
    plan = plan_of(study.adapter_recipe().clean(study.reads()))
    assert extract_shuffle_keys(plan) == []
    assert plan.count("ArrowEvalPython") == 3
    assert plan.count("split(") == 1


def test_counting_shuffles_records_once(spark, odd, plan_of):
    plan = plan_of(alignments.compare_counters(spark, odd.folder))
    assert extract_shuffle_keys(plan) == ["sample_name", "read_id"]


@pytest.mark.parametrize(
    "analysis",
    [
        alignments.assign_by_set_mode,
        alignments.pair_alignments,
        alignments.coverage_depth,
        alignments.gene_body_coverage,
        cleaning.crop_and_route_pairs,
        ingest.repair_mates_by_id,
    ],
)
def test_plan_has_no_nested_loop_join_single_partition_or_python_udf(
    spark, odd, plan_of, analysis
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|InArrow",
        plan_of(analysis(spark, odd.folder)),
    )


def test_report_parsing_pushes_down_file_name_filter_and_shuffles_once(
    spark, odd, plan_of
):
    plan = plan_of(reports.parse_count_tables(spark, odd.folder))
    assert "StringEndsWith(file_name,.counts.txt)" in plan
    assert extract_shuffle_keys(plan) == ["file_name"]


def test_splitting_shuffles_fastq_lines_once(spark, odd, plan_of):
    study = Study(spark, odd.folder)
    split = FastqSplit.of_manifest(
        spark, study.location("manifest_lines"), study.location("fastq_lines"), 1500
    )
    fragments_plan = plan_of(assign_chunks(split.lines, split.plan)).split("FileScan")[
        0
    ]
    assert extract_shuffle_keys(fragments_plan) == ["sample_name"]


@pytest.mark.parametrize("method", ["genome", "local", "transcriptome"])
def test_index_is_scanned_once_and_filtered_before_any_shuffle(
    spark, odd, plan_of, monkeypatch, tmp_path, method
):
    study, plans = Study(spark, odd.folder), []
    mates = Mates.of(study.reads())
    targets = study.organism().targets(spark, method)
    targets.index.words.write.parquet(str(tmp_path / "all_words"))
    index = replace(
        targets.index, words=spark.read.parquet(str(tmp_path / "all_words"))
    )
    checkpoint = type(index.words).checkpoint
    monkeypatch.setattr(
        type(index.words),
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or checkpoint(df),
    )
    no_broadcast_conf = {
        BROADCAST_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, no_broadcast_conf | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plans.append(
            plan_of(
                align_sequences(mates, replace(targets, index=index), Analysis(method))
            )
        )
    (scan_plan,) = [plan for plan in plans if "all_words" in plan]
    plan_above_scan, _ = scan_plan.split("all_words")
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_bucketed_index_is_joined_without_being_shuffled(
    spark, odd, plan_of, monkeypatch, tmp_path
):
    """There is no exchange, sort or checkpoint between any scan of the k-mer index and the join above it."""
    study, plans = Study(spark, odd.folder), []
    mates = Mates.of(study.reads())
    index = build_index(spark, study.organism(), str(tmp_path), words_per_bucket=900)
    checkpoint = type(mates.rows).checkpoint
    monkeypatch.setattr(
        type(mates.rows),
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or checkpoint(df),
    )
    with session_settings(
        spark, {BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        for method in ("genome", "local", "transcriptome"):
            plans.append(
                plan_of(
                    align_sequences(
                        mates, index.targets(spark, method), Analysis(method)
                    )
                )
            )
    scan_pattern = r"FileScan parquet \S+slot#"
    join_pattern = (
        rf"SortMergeJoin \[slot#\d+L\], \[(slot#\d+L)\](?=.*\n(\W*):- .*\n(?:\2:.*\n)*"
    )
    join_pattern += (
        rf"(?:\2 *\+- (?:Project|Filter) .*\n)*\2 *\+- {scan_pattern}.*Bucketed: true)"
    )
    assert (
        len(re.findall(scan_pattern, "".join(plans)))
        == len(re.findall(join_pattern, "".join(plans)))
        >= 5
    )
    assert spark.catalog.listTables() == []


def test_seeds_are_not_shuffled_when_joined_to_small_index(
    spark, odd, plan_of, monkeypatch
):
    study, plans = Study(spark, odd.folder), []
    mates = Mates.of(study.reads())
    targets = study.organism().targets(spark, "genome")
    checkpoint = type(mates.rows).checkpoint
    monkeypatch.setattr(
        type(mates.rows),
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or checkpoint(df),
    )
    align_sequences(mates, targets)
    (seeding_plan,) = [plan for plan in plans if "to_beat" in plan]
    assert extract_shuffle_keys(seeding_plan) == ["seq", "seq"]
