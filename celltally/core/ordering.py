"""Running totals and row numbers that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.scratch import checkpoint, coalesce_if_small

BLOCK_BITS = 14

# `monotonically_increasing_id` stores the row's index within its partition in this many low bits.
ROW_ID_BITS = 33


def block_id_expr(order: str) -> str:
    """Return a SQL expression that maps an integer to its block of 16,384 consecutive values."""
    return f"shiftright({order}, {BLOCK_BITS})"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    totals: Mapping[str, str],
    block: str | None = None,
    next_order: str | None = None,
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each expression in `totals`.

    Sums are partitioned by `keys` and ordered by the column `order`, which must be unique per group.
    Each group is split into blocks; one window sums within each block, and a second window over
    the block subtotals computes each block's offset. `df` is read twice.

    Args:
        block: SQL expression that is non-decreasing in `order`. The default suits integer columns.
        next_order: Name of an extra column for the next row's `order`, null in the last row.
    """
    blocked_df = with_columns(df, _block=block or block_id_expr(order))
    block_keys = [*keys, "_block"]
    group_window = f"PARTITION BY {', '.join(keys)} ORDER BY _block"
    block_window = f"PARTITION BY {', '.join(block_keys)} ORDER BY {order}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    subtotal_exprs = {f"_{name}": f"sum({expr})" for name, expr in totals.items()}
    offset_exprs = {
        name: f"coalesce(sum({name}) OVER ({group_window} {preceding_frame}), 0)"
        for name in subtotal_exprs
    }
    output_exprs = {
        name: f"_{name} + sum({expr}) OVER ({block_window} ROWS UNBOUNDED PRECEDING)"
        for name, expr in totals.items()
    }
    if next_order:
        subtotal_exprs["_next"] = f"min({order})"
        offset_exprs["_next"] = f"lead(_next) OVER ({group_window})"
        output_exprs[next_order] = (
            f"coalesce(lead({order}) OVER ({block_window}), _next)"
        )

    offsets_df = with_columns(
        aggregate_by(blocked_df, block_keys, **subtotal_exprs), **offset_exprs
    )
    return with_columns(
        blocked_df.join(offsets_df.hint("shuffle_hash"), block_keys), **output_exprs
    ).drop("_block", *offset_exprs)


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number by `order`, using a range sort and one offset per partition."""
    sorted_df = checkpoint(
        df.orderBy(*order).selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_id_expr = f"int(shiftright(_id, {ROW_ID_BITS}))"
    partition_sizes = dict(
        coalesce_if_small(sorted_df)
        .selectExpr(f"{partition_id_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_id)",
        f"{offset_expr} + (_id & {(1 << ROW_ID_BITS) - 1}) AS {output_col}",
    )
