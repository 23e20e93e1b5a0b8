"""Sparse log-expression vectors per cell, and distributed operations for fitting models to them.

Cell data stays on the executors. Only models, whose size depends on the number of genes and is
validated, are aggregated across the cluster and sent back to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import aggregate_by
from celltally.core.joins import join_lookup
from celltally.core.ordering import with_row_number
from celltally.core.scratch import checkpoint_and_aggregate
from celltally.functions.text import literal
from celltally.operators.measures import normalize_cpm

MAX_GENES = 1 << 20
MAX_MODEL_VALUES = 1 << 26
PREFERRED_MODEL_VALUES = 1 << 24
VALUES_PER_BLOCK = 1 << 24
VALUES_PER_SLICE = 1 << 12


@dataclass(frozen=True)
class ProfileBlock:
    """A batch of `Profiles.cells` rows, with `levels` as a dense matrix over only the `genes` they express."""

    cells: pa.RecordBatch
    genes: np.ndarray
    levels: np.ndarray

    @property
    def names(self) -> pa.Array:
        """The sample names of the cells in this block."""
        return self.cells["sample_name"]

    def times(self, model: np.ndarray) -> np.ndarray:
        """Multiply the cell profiles by a matrix with one row per gene."""
        return self.levels @ model[self.genes]


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ProfileBlock]:
    """Yield `batches` as dense blocks, recursively halving any batch whose matrix would be too large."""
    for batch in filter(len, batches):
        gene_indices, values = batch["levels"].flatten().flatten()
        gene_mask = np.bincount(gene_indices) > 0
        if len(batch) > 1 and len(batch) * gene_mask.sum() > VALUES_PER_BLOCK:
            yield from iter_blocks([batch[: len(batch) // 2], batch[len(batch) // 2 :]])
        else:
            matrix = np.zeros((len(batch), gene_mask.sum()))
            matrix[
                pc.list_parent_indices(batch["levels"]),
                (np.cumsum(gene_mask) - 1)[gene_indices],
            ] = values
            yield ProfileBlock(batch, np.flatnonzero(gene_mask), matrix)


@dataclass(frozen=True)
class Profiles:
    """Checkpointed (sample_name, levels) rows for samples with any counts; `levels` holds (gene_no, level)."""

    cells: DataFrame
    cell_count: int
    gene_count: int

    @classmethod
    def of(cls, gene_counts: DataFrame) -> Profiles:
        """Normalise the counts and collect a sparse vector per cell. Expects at most one row per cell and gene."""
        normalized = normalize_cpm(gene_counts)
        genes, gene_stats = checkpoint_and_aggregate(
            normalized.select("gene").distinct(), genes="count(*)"
        )
        if gene_stats["genes"] > MAX_GENES:
            raise ValueError(
                f"profiles may have {MAX_GENES} genes, not {gene_stats['genes']}; select genes first"
            )
        indexed = join_lookup(
            normalized.filter("log_level > 0"),
            with_row_number(genes, ["gene"], "position"),
            ["gene"],
        )
        levels_sql = (
            "collect_list(struct(int(position - 1) AS gene_no, log_level AS level))"
        )
        cells, cell_stats = checkpoint_and_aggregate(
            aggregate_by(indexed, ["sample_name"], levels=levels_sql), cells="count(*)"
        )
        return cls(cells, cell_stats["cells"], gene_stats["genes"])

    def first(self, count: int, *order: str) -> tuple[list[str], np.ndarray]:
        """Return the names and gene-by-cell matrix of the first `count` cells, ordered by SQL on `sample_name`."""
        self._check_size(count * self.gene_count)
        first_rows = (
            self.cells.select("sample_name").orderBy(*map(F.expr, order)).take(count)
        )
        names = [row.sample_name for row in first_rows]
        selected = self.cells.filter(
            f"sample_name IN ({', '.join(map(literal, names))})"
        ).toArrow()
        matrix = np.zeros((self.gene_count, len(names)))
        for block in iter_blocks(selected.to_batches()):
            matrix[np.ix_(block.genes, pc.index_in(block.names, pa.array(names)))] = (
                block.levels.T
            )
        return names, matrix

    def total(
        self,
        shape: tuple[int, ...],
        accumulate: Callable[[np.ndarray, ProfileBlock], None],
    ) -> np.ndarray:
        """Sum all blocks into a zero-initialised array of `shape`; `accumulate` adds one block's part in place."""
        size = math.prod(shape)
        self._check_size(size)

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = np.zeros(shape)
            for block in iter_blocks(batches):
                accumulate(partial_sum, block)
            for start in range(0, size, VALUES_PER_SLICE):
                if (
                    values := partial_sum.ravel()[start : start + VALUES_PER_SLICE]
                ).any():
                    yield pa.record_batch(
                        {"start": [start], "values": [values.tobytes()]}
                    )

        def merge_slices(slices: pa.Table) -> pa.Table:
            values = sum(np.frombuffer(part.as_buffer()) for part in slices["values"])
            return pa.table(
                {"start": slices["start"][:1], "values": [values.tobytes()]}
            )

        partial_sums = self.cells.mapInArrow(
            aggregate_partition, "start bigint, values binary"
        )
        if size * self.cells.rdd.getNumPartitions() > PREFERRED_MODEL_VALUES:
            partial_sums = partial_sums.groupBy("start").applyInArrow(
                merge_slices, partial_sums.schema
            )
        result = np.zeros(size)
        for start, values in partial_sums.collect():
            result[start : start + VALUES_PER_SLICE] += np.frombuffer(values)
        return result.reshape(shape)

    def transform(self, schema: str, func: Callable[[ProfileBlock], dict]) -> DataFrame:
        """Apply `func` to each block of cells and return the resulting columns as a DataFrame."""
        return self.cells.mapInArrow(
            lambda batches: map(pa.record_batch, map(func, iter_blocks(batches))),
            schema,
        )

    def _check_size(self, num_values: int) -> None:
        if num_values > MAX_MODEL_VALUES:
            raise ValueError(
                f"a model over {self.gene_count} genes would hold {num_values} values; select genes first"
            )
