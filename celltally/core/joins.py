"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructType

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.scratch import (
    checkpoint,
    checkpoint_and_aggregate,
    collect_aggregates,
)

BROADCAST_BYTES_CONF = "spark.celltally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20
COLUMN_BUCKETS = 64

# Per-key totals grow with the data, so they are broadcast only up to this size.
TOTALS_BROADCAST_BYTES = 8 << 20

# Optional broadcasts are capped at the heap size divided by this, as building one takes several times its size.
BROADCAST_HEAP_DIVISOR = 16

# Maximum number of 64-bit words in the hash prefilter, regardless of the number of hashes.
PREFILTER_SIZE = 1 << 22

# Hot keys are split into salt buckets this many times smaller than the mean partition.
SALT_BUCKETS_PER_PARTITION = 4


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def _parse_memory_bytes(setting: str) -> int:
    number, unit = re.match(r"(\d+)([bkmgtp]?)", setting.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "m")


def can_broadcast(table: DataFrame, size: int) -> bool:
    """Check that `size` bytes fit within `spark.celltally.broadcastBytes` and a small fraction of every heap."""
    conf = table.sparkSession.conf
    driver_memory = conf.get("spark.driver.memory", "1g")
    min_heap_bytes = min(
        map(
            _parse_memory_bytes,
            (driver_memory, conf.get("spark.executor.memory", driver_memory)),
        )
    )
    return size <= min(
        _get_broadcast_limit(table), min_heap_bytes // BROADCAST_HEAP_DIVISOR
    )


def _row_size_expr(schema: StructType) -> str:
    """Return a SQL expression that estimates the in-memory size of a row."""
    size_exprs = [str(16 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, (ArrayType, StructType)):
            size_exprs.append(f"2 * coalesce(octet_length(to_json({field.name})), 0)")
    return " + ".join(size_exprs)


def _salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_count: int,
    count_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column to both sides of a join, with salt values per key proportional to its count in `df`.

    Only keys larger than one salt bucket are salted. There are at most `SALT_BUCKETS_PER_PARTITION` of them per
    shuffle partition, so they are broadcast and `table` barely grows. The salt is a hash of the row's atomic
    columns, so it is deterministic across task retries. Keys are counted unless `table` provides `count_col`.
    """
    bucket_size = max(
        row_count
        / SALT_BUCKETS_PER_PARTITION
        / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        1,
    )
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    source_df, count_expr = (
        (table.filter(F.col(count_col) > bucket_size), f"sum({count_col})")
        if count_col
        else (df, "count(*)")
    )
    salt_counts_df = aggregate_by(
        source_df.withColumn("_key", key_hash),
        ["_key"],
        _salts=f"int(ceil({count_expr} / {bucket_size}D))",
    )
    hot_keys_df = F.broadcast(salt_counts_df.filter("_salts > 1"))

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.withColumn("_key", key_hash).join(
            hot_keys_df, "_key", "left"
        )
        return joined_df.selectExpr("* EXCEPT (_key, _salts)", f"{salt_expr} AS _salt")

    atomic_cols = ", ".join(
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    return (
        add_salt(df, f"int(pmod(xxhash64({atomic_cols}), coalesce(_salts, 1)))"),
        add_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))"),
    )


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, materialized once with a size estimate.

    It is broadcast if its estimated size is within `spark.celltally.broadcastBytes`. Otherwise
    the other side is checkpointed and its keys are counted, and both are shuffled with the hot keys salted.
    """

    table: DataFrame
    is_small: bool
    is_empty: bool
    measured: Mapping[str, Any]

    @classmethod
    def of(cls, table: DataFrame, **aggregates: str) -> Lookup:
        """Checkpoint `table` and estimate its size; results of extra SQL `aggregates` are stored in `measured`."""
        return cls.of_stored(checkpoint(table), **aggregates)

    @classmethod
    def of_stored(cls, table: DataFrame, **aggregates: str) -> Lookup:
        """Build a lookup from a `table` that is already materialized."""
        stats = collect_aggregates(
            table, size=f"sum({_row_size_expr(table.schema)})", **aggregates
        )
        size = stats["size"] or 0
        return cls(
            table,
            is_small=size <= _get_broadcast_limit(table),
            is_empty=size == 0,
            measured=stats,
        )

    def join(
        self, df: DataFrame, on: Sequence[str], how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Join `df` (the left side) to the lookup table on the `on` keys and the SQL condition `where`."""
        if self.is_small:
            table, strategy = self.table, "broadcast"
        else:
            df, stats = checkpoint_and_aggregate(df, size="count(*)")
            df, table = _salt_hot_keys(df, self.table, on, stats["size"])
            on, strategy = [*on, "_salt"], "merge"
        key_aliases = {key: f"_lookup_{key}" for key in on}
        condition = " AND ".join(
            [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({where})"]
        )
        joined_df = df.join(
            table.withColumnsRenamed(key_aliases).hint(strategy), F.expr(condition), how
        )
        return joined_df.drop("_salt", *key_aliases.values())


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a single-use `Lookup` of `table`."""
    return Lookup.of(table).join(df, on, how)


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame, hash_expr: str) -> DataFrame:
    """Keep the rows of `df` whose 64-bit SQL `hash_expr` also occurs in `keys_df`, plus a few false positives.

    Like a Bloom filter, this drops most non-matching rows before a join, using a bounded broadcast and no shuffle of `df`.
    """
    word_index = f"{hash_expr} & {PREFILTER_SIZE - 1}"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned({hash_expr}, 58)))"
    bitmap_df = aggregate_by(
        with_columns(keys_df, _cell=word_index), ["_cell"], _bits=f"bit_or({bit_mask})"
    )
    return (
        with_columns(df, _cell=word_index)
        .join(F.broadcast(bitmap_df), "_cell")
        .filter(f"_bits & {bit_mask} != 0")
        .select(*df.columns)
    )


def join_skewed(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Shuffle-join a materialized `df` to an equally large `table` with one row per key, salting the hot keys."""
    df, table = _salt_hot_keys(
        df, table, on, df.count() if row_count is None else row_count
    )
    return df.join(table, [*on, "_salt"], how).drop("_salt")


def _can_broadcast_totals(totals_df: DataFrame, max_rows: int) -> bool:
    return 16 * len(totals_df.columns) * max_rows <= min(
        TOTALS_BROADCAST_BYTES, _get_broadcast_limit(totals_df)
    )


def join_aggregate(
    df: DataFrame, totals_df: DataFrame, on: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Join a materialized `df` to its numeric per-key totals, whose size is bounded by the row count of `df`.

    The totals are broadcast if they fit within `TOTALS_BROADCAST_BYTES`; otherwise this falls back to `join_skewed`.
    """
    row_count = df.count() if row_count is None else row_count
    if _can_broadcast_totals(totals_df, row_count):
        return df.join(F.broadcast(totals_df), list(on))
    return join_skewed(df, totals_df, on, row_count=row_count)


def join_totals(
    df: DataFrame, totals_df: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Like `join_aggregate`, for a materialized `totals_df` with per-key row counts in `count_col`. Reads `df` only once."""
    stats = collect_aggregates(
        totals_df, keys="count(*)", row_count=f"coalesce(sum({count_col}), 0)"
    )
    if _can_broadcast_totals(totals_df, stats["keys"]):
        return df.join(F.broadcast(totals_df), list(on))
    df, totals_df = _salt_hot_keys(df, totals_df, on, stats["row_count"], count_col)
    return df.join(totals_df.hint("shuffle_hash"), [*on, "_salt"]).drop("_salt")


def densify(
    sparse_df: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    columns_df: DataFrame,
    **aggregates: str,
) -> DataFrame:
    """Densify a sparse matrix: pair every `row_key` with every row of `columns_df`, with a null `value_col` if absent.

    Intended for outputs that need explicit zeros and so are as large as the full matrix. Only the sparse
    entries are shuffled; they are joined to `columns_df` by bucket, and the rest is generated in place.
    A null `column_key` only ensures that its row appears. `aggregates` are SQL aggregates over a row's entries.
    """
    entry_expr = (
        f"if({column_key} IS NULL, NULL, struct({column_key} AS key, {value_col}))"
    )
    grouped_df = aggregate_by(
        sparse_df, [row_key], _entries=f"collect_list({entry_expr})", **aggregates
    )
    bucketed_df = grouped_df.selectExpr(
        "*", f"explode(sequence(0, {COLUMN_BUCKETS - 1})) AS _bucket"
    )
    bucket_entries_expr = f"map_from_entries(filter(_entries, entry -> pmod(hash(entry.key), {COLUMN_BUCKETS}) = _bucket))"
    slices_df = with_columns(bucketed_df, _entries=bucket_entries_expr).repartition(
        row_key, "_bucket"
    )
    dense_df = join_lookup(
        slices_df,
        with_columns(columns_df, _bucket=f"pmod(hash({column_key}), {COLUMN_BUCKETS})"),
        ["_bucket"],
    )
    return dense_df.selectExpr(
        "* EXCEPT (_entries, _bucket)",
        f"try_element_at(_entries, {column_key}) AS {value_col}",
    )
