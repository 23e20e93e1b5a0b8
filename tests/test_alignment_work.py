"""Tests that the aligners avoid unnecessary work. All sequences are synthetic."""

import numpy as np
import pytest

from celltally.core.joins import BROADCAST_BYTES_CONF, can_broadcast
from celltally.functions import chaining
from celltally.functions.stretches import ReferenceRegion
from celltally.operators.alignment import local
from celltally.queries.genome import align_with_indels
from tests.helpers import session_settings
from tests.test_planted import (
    bases,
    substitute_base,
    join_exons_with_introns,
    write_study_from_reads,
)


def get_chained_cigars(contig, read, starts):
    region = ReferenceRegion(
        1,
        np.frombuffer((contig + "N" * len(read)).encode(), np.uint8),
        np.empty((2, 0), np.int64),
    )
    reads = np.frombuffer(read.encode(), np.uint8)[None]
    diagonals = chaining.Diagonals(
        region, reads, np.array([len(read)]), np.array(sorted(starts))
    )
    return chaining.find_best_alignments(diagonals, range(21, 20_001), local.MIN_SCORE)[
        "cigar"
    ].to_pylist()


def test_chaining_visits_per_cell_are_bounded_with_many_introns(monkeypatch):
    exons = [f"C{bases(seed, 98)}C" for seed in range(40)]
    visit_counts = []
    original_fn = chaining._offer_introns
    monkeypatch.setattr(
        chaining,
        "_offer_introns",
        lambda best, *args: visit_counts.append(best.size) or original_fn(best, *args),
    )
    assert get_chained_cigars(
        join_exons_with_introns(exons, 200), "".join(exons), range(0, 8000, 200)
    ) == ["200N".join(["100M"] * 40)]
    assert sum(visit_counts) <= 4 * 40 * 4000


@pytest.mark.parametrize("window", [7, 64, 256, 1000])
def test_finds_insertion_regardless_of_window_boundaries(monkeypatch, window):
    monkeypatch.setattr(chaining, "WINDOW", window)
    contig = bases(1, 500)
    assert get_chained_cigars(
        contig, contig[100:330] + "N" * 40 + contig[330:430], [60, 100]
    ) == ["230M40I100M"]


def test_only_reads_with_frequent_seeds_are_rechecked(spark, tmp_path, monkeypatch):
    unique_seq = bases(1, 2000)
    repeat_unit = bases(2, 60)
    read_counts = []
    original_unproven = local._unproven

    def spy_unproven(seeds, *args):
        read_counts.append(seeds.select("seq").distinct().count())
        return original_unproven(seeds, *args)

    monkeypatch.setattr(local, "_unproven", spy_unproven)
    reads = [
        [substitute_base(unique_seq[start : start + 70], 30)]
        for start in range(500, 600)
    ]
    folder = write_study_from_reads(
        tmp_path,
        {"c": unique_seq, "copies": ("N" * 30).join([repeat_unit] * 40)},
        [*reads, [repeat_unit]],
    )
    for settings in ({}, {BROADCAST_BYTES_CONF: "0"}):
        with session_settings(spark, settings):
            hits = (
                align_with_indels(spark, folder)
                .orderBy("line_no")
                .select("pos", "nh")
                .collect()
            )
        assert hits == [*((start + 1, 1) for start in range(500, 600)), (None, 11)]
    assert read_counts == [1, 1]


def test_index_too_large_for_heap_is_not_broadcast(spark):
    with session_settings(spark, {BROADCAST_BYTES_CONF: str(1 << 40)}):
        assert can_broadcast(spark.range(1), 1 << 20) and not can_broadcast(
            spark.range(1), 1 << 30
        )
