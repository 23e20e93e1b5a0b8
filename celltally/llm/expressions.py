"""Array expression helpers for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def zip_with_offset(
    items: Column, combine: Callable[[Column, Column], Column], distance: int = 1
) -> Column:
    """Combine each array element with the element `distance` positions after it."""

    def zip_slices(array: Column) -> Column:
        count = F.greatest(F.size(array) - distance, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, count),
            F.slice(array, 1 + distance, count),
            lambda a, b: combine(a, b),
        )

    return let(items, zip_slices)
