"""Intermediate results persisted in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from celltally.core import storage

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_PARTITIONS_TO_COALESCE = 8

_shared_folder_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("stored_in_scope")
_use_parquet_checkpoints: ContextVar[bool] = ContextVar(
    "checkpoints_are_tables", default=False
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
            if folder is None and sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="celltally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return storage.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to avoid recomputation. Use when several consumers each need most columns."""
    if _use_parquet_checkpoints.get():
        return materialize(rows)
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a materialized DataFrame with few partitions into one, so aggregating it saves a shuffle and a job."""
    return (
        df.coalesce(1)
        if 0 < df.rdd.getNumPartitions() <= MAX_PARTITIONS_TO_COALESCE
        else df
    )


def collect_aggregates(df: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Evaluate SQL aggregates over a materialized DataFrame and return the results by name."""
    (result,) = (
        coalesce_if_small(df)
        .selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
        .collect()
    )
    return result.asDict()


def checkpoint_and_aggregate(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and evaluate SQL aggregates over the checkpoint."""
    rows = checkpoint(rows)
    return rows, collect_aggregates(rows, **aggregates)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back, enabling split reads, pruning and size estimates."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    rows.write.parquet(folder)
    _scoped_scratch_paths.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created inside the block.

    DataFrames created inside the block must not be used after it. Spark removes checkpoints itself
    if `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for filesystem, path in map(storage.resolve, created_paths):
            filesystem.delete_dir(path)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup inside the block, so each query's shuffle files are deleted as soon as it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def leaving_nothing(spark: SparkSession) -> Iterator[None]:
    """Delete all of the block's intermediate data on exit, including checkpoints, which are written as Parquet."""
    token = _use_parquet_checkpoints.set(True)
    try:
        with freed_shuffles(spark), temporary_tables():
            yield
    finally:
        _use_parquet_checkpoints.reset(token)
