"""Tests that the full run sizes its waves (sample batches) by input size. All reads are synthetic."""

import pytest

from celltally.plans import waves
from celltally.queries.matrix import fastq_to_matrix_job
from tests.helpers import assert_matches_reference


@pytest.mark.parametrize(("wave_bytes", "samples"), [(1, 2), (600, 3), (10_000, 5)])
def test_small_samples_share_wave_up_to_byte_limit(
    spark, tmp_path, monkeypatch, wave_bytes, samples
):
    monkeypatch.setattr(waves, "SAMPLES_PER_WAVE", 2)
    monkeypatch.setattr(waves, "CHUNK_BYTES_PER_WAVE", wave_bytes)
    for i in range(10):
        (tmp_path / f"s{i // 2}_part{i % 2}.fq.gz").write_bytes(bytes(100))
    assert waves.estimate_samples_per_wave(spark, str(tmp_path)) == samples


def test_full_run_aligns_small_samples_in_single_wave(spark, odd, monkeypatch):
    calls, original_plan_waves = [], waves.plan_waves

    def spy_plan_waves(files_df, wave_size):
        calls.append(
            (
                wave_size,
                len(
                    {row.file_name.rpartition("_part")[0] for row in files_df.collect()}
                ),
            )
        )
        return original_plan_waves(files_df, wave_size)

    monkeypatch.setattr(waves, "SAMPLES_PER_WAVE", 1)
    monkeypatch.setattr(waves, "plan_waves", spy_plan_waves)
    assert_matches_reference(
        "fastq_to_matrix_job", fastq_to_matrix_job(spark, odd.folder), odd
    )
    ((wave_size, num_samples),) = calls
    assert wave_size == num_samples > 1
