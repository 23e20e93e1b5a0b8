"""Predefined read-cleaning pipelines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame

from celltally.core.frames import with_columns, aggregate_by
from celltally.core.scratch import checkpoint
from celltally.functions.reads import count_bases_with_min_quality
from celltally.operators import cleaning

BASES = "octet_length(seq1) + coalesce(octet_length(seq2), 0)"
Q30_BASES = count_bases_with_min_quality("concat_ws('', qual1, qual2)", 30)


class Recipe(Protocol):
    """Interface for read-cleaning pipelines. The `repr` should include all settings, since resumed jobs compare it."""

    needs_whole_samples: bool
    """Whether a chunk's result depends on the other chunks of its sample."""

    def clean(self, reads: DataFrame) -> DataFrame:
        """Return the cleaned fragments that pass the recipe's filters."""


@dataclass(frozen=True)
class AdapterRecipe:
    """Default recipe for transposase libraries: clip known adapters, trim by quality and drop short reads.

    `adapters` maps names to sequences. The `<prefix>/1` and `<prefix>/2` sequences precede the inserts
    and are used to detect read-through. Sequences whose names do not start with Prefix are clipped.
    """

    adapters: Mapping[str, str]
    prefix: str = "Prefix"
    end_quality: int = 3
    window: int = 4
    window_quality: int = 15
    min_length: int = 36

    needs_whole_samples: ClassVar[bool] = False

    @classmethod
    def from_adapters(cls, adapters: Mapping[str, str]) -> AdapterRecipe:
        """Create a recipe using the first prefix pair in `adapters`. Kits use names such as `PrefixNX/1`."""
        prefix_names = (
            name.removesuffix("/1")
            for name in adapters
            if name.startswith("Prefix") and name.endswith("/1")
        )
        return cls(adapters, next(prefix_names, cls.prefix))

    @property
    def prefixes(self) -> list[str]:
        """The sequence preceding each mate's insert, or an empty string if not provided."""
        return [self.adapters.get(f"{self.prefix}/{mate}", "") for mate in (1, 2)]

    @property
    def clipped(self) -> list[str]:
        """The adapter sequences to clip wherever they occur in a read."""
        return [
            sequence
            for name, sequence in self.adapters.items()
            if not name.startswith("Prefix")
        ]

    def trim(self, reads: DataFrame) -> DataFrame:
        """Trim the reads in a single stage without dropping any rows."""
        return (
            reads.transform(cleaning.clip_read_through, *self.prefixes)
            .drop("insert_len", "insert_score")
            .transform(cleaning.clip_adapters, self.clipped)
            .transform(cleaning.trim_ends, self.end_quality, self.end_quality)
            .transform(cleaning.trim_sliding_window, self.window, self.window_quality)
            .transform(cleaning.filter_length, self.min_length)
        )

    def clean(self, reads: DataFrame) -> DataFrame:
        """Return the cleaned fragments that pass the recipe's filters."""
        return cleaning.survivors(self.trim(reads))


@dataclass(frozen=True)
class ComplexityRecipe:
    """Crop reads, drop low-complexity ones, then detect each sample's adapter among `candidates` and trim it."""

    candidates: Mapping[str, str]
    crop: int = 10
    end_quality: int = 25
    min_cropped_length: int = 30
    min_complexity: float = 65
    tail_quality: int = 20
    min_length: int = 20

    needs_whole_samples: ClassVar[bool] = True

    def cropped(self, reads: DataFrame) -> DataFrame:
        """Apply only the initial steps: crop the 5' end, quality-trim the 3' end and mark short mates as failed."""
        return (
            reads.transform(cleaning.crop_head, self.crop)
            .transform(cleaning.trim_ends, trailing=self.end_quality)
            .transform(cleaning.filter_length, self.min_cropped_length)
        )

    def trim(self, reads: DataFrame) -> DataFrame:
        """Trim the reads in two passes without shuffling or dropping any rows."""
        filtered = (
            self.cropped(reads)
            .transform(cleaning.filter_low_complexity, self.min_complexity)
            .transform(cleaning.fail_orphans)
            .transform(checkpoint)
        )
        return (
            filtered.transform(cleaning.trim_quality_tail, self.tail_quality)
            .transform(
                cleaning.trim_adapter_3p,
                cleaning.detect_adapter(filtered, self.candidates),
            )
            .transform(cleaning.filter_length, self.min_length)
        )

    def clean(self, reads: DataFrame) -> DataFrame:
        """Return the cleaned fragments that pass the recipe's filters."""
        return cleaning.survivors(self.trim(reads))


def compare_recipes(
    reads: DataFrame, adapter_recipe: AdapterRecipe, complexity_recipe: ComplexityRecipe
) -> DataFrame:
    """Compute fragments, bases, q30_bases and only_here per sample and recipe (raw, adapters, complexity).

    Both recipes run sequentially on the same rows, so their results can be compared without a join.
    """
    columns = ("seq1", "qual1", "seq2", "qual2")
    restore_exprs = {name: f"raw_{name}" for name in columns}
    retained_stats = f"if({cleaning.NON_EMPTY_MATES_CONDITION}, struct({BASES} AS bases, {Q30_BASES} AS q30_bases), NULL)"

    df = reads.selectExpr(
        "sample_name", *columns, *(f"{name} AS raw_{name}" for name in columns)
    )
    df = with_columns(
        complexity_recipe.trim(df), complexity=retained_stats, **restore_exprs
    )
    df = with_columns(adapter_recipe.trim(df), adapters=retained_stats, **restore_exprs)
    unpivoted = with_columns(df, raw=retained_stats).selectExpr(
        "sample_name",
        """stack(3, 'raw', raw, raw, 'adapters', adapters, complexity, 'complexity', complexity, adapters)
            AS (recipe, kept, rival)""",
    )
    return aggregate_by(
        unpivoted,
        ["sample_name", "recipe"],
        fragments="count(kept)",
        bases="coalesce(sum(kept.bases), 0)",
        q30_bases="coalesce(sum(kept.q30_bases), 0)",
        only_here="count_if(kept IS NOT NULL AND rival IS NULL)",
    )
