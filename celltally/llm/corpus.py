"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.core.scratch import freed_shuffles, temporary_tables
from celltally.llm.arrays import SLICE_BYTES, slice_by_text_size

DOC_KEY = ["doc", "version"]

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def select_with_doc_key(docs_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `DOC_KEY` followed by `columns`. The key is never null and distinguishes texts that share an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return docs_df.select(
        doc_id.alias("doc"), F.xxhash64("doc_id", "text").alias("version"), *columns
    )


def _other_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    excluded_names = set(exclude)
    return [name for name in df.columns if name.lower() not in excluded_names]


def join_on_doc_key(docs_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join `right_df`, which must be unique on `DOC_KEY`. Its columns are null for unmatched documents."""
    new_cols = _other_columns(right_df, DOC_KEY)
    joined_df = select_with_doc_key(docs_df, F.struct("*").alias("_row")).join(
        right_df.hint("shuffle_hash"), DOC_KEY, "left"
    )
    return joined_df.select(
        *(
            F.col("_row")[name].alias(name)
            for name in _other_columns(docs_df, new_cols)
        ),
        *new_cols,
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. It is evaluated once, regardless of downstream filters."""
    fields = F.inline(F.array(struct))
    return df.select(
        *(df[f"`{name}`"] for name in _other_columns(df, df.select(fields).columns)),
        fields,
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB instead of 64 MiB, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "8m")


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, slicing batches to about `size` bytes of the `text` column each."""
    limit_arrow_batches(df.sparkSession)

    def apply_to_slices(batches: Batches) -> Batches:
        return func(
            batch[rows]
            for batch in batches
            for rows in slice_by_text_size(batch["text"], size)
        )

    return df.mapInArrow(apply_to_slices, schema)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Limit the disk usage of a chain of materialized steps.

    Within the block, each step's shuffle files are freed as soon as it is materialized. The temporary
    tables are dropped on exit, so any result needed after the block must be checkpointed.
    """
    with freed_shuffles(spark), temporary_tables():
        yield
