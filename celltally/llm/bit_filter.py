"""A fixed-size, single-hash Bloom filter that prunes most non-matching rows before a join, with no false negatives."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by

FILTER_BITS = 26


def build_bit_filter(df: DataFrame, column: str) -> Broadcast:
    """Broadcast a bitmap indexed by the low `FILTER_BITS` bits of each hash in `column`. Its size is always 8 MiB."""
    cells_df = with_columns(
        df, cell=f"shiftright({column} & {(1 << FILTER_BITS) - 1}, 6)"
    )
    cell_masks = aggregate_by(
        cells_df, ["cell"], bits=f"bit_or(shiftleft(1L, int({column} & 63)))"
    ).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bits)


def passing(hashes: np.ndarray, bits: Broadcast) -> np.ndarray:
    """Return the indices of the `hashes` whose bit is set in the filter."""
    return np.flatnonzero(
        bits.value[(hashes & ((1 << FILTER_BITS) - 1)) >> 6] >> (hashes & 63) & 1
    )
