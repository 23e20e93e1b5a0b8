"""Helpers for building and running DataFrame plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_columns_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a derived column's expression at every reference, so ten
    predicates on the fields of a line would split the line ten times. Filters are not pushed
    through a generator, and a one-row generator stays inside whole-stage code generation.
    """
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")


def aggregate_by(df: DataFrame, keys: Iterable[str], **aggregates: str) -> DataFrame:
    """Group by `keys` and compute aggregates given as SQL expressions."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if `df` has at most half that many.

    A large input already has enough partitions and is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core, for small but expensive rows that Spark must not partition by size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def create_file_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single `file_name` column from `names`."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(list(names), pa.string())})
    )


@contextmanager
def started(spark: SparkSession, *steps: Callable[[], Any]) -> Iterator[list[Future]]:
    """Run `steps` in background threads, yield their futures and wait for them on exit."""
    with ThreadPoolExecutor(len(steps)) as pool:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle."""
    with started(spark, *steps) as futures:
        return [future.result() for future in futures]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Slice a task's sorted batches wherever one of `keys` changes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        key_changed = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        boundaries = [0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)
