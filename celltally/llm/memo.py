"""Memoization for functions on Arrow arrays, without allocating a Python object per entry."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa


class BatchCache:
    """Cache of about `capacity` bytes that calls `compute_fn` only on distinct, uncached keys.

    When the cache is full, the newest entries are evicted, because frequent keys tend to appear first.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int
    ) -> None:
        self._compute = compute_fn
        self._capacity = capacity
        self._keys: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key. `keys` must not contain nulls."""
        num_cached = sum(map(len, self._keys))
        encoded_keys = pa.concat_arrays([*self._keys, keys]).dictionary_encode()
        values = pa.concat_arrays(
            [*self._values, self._compute(encoded_keys.dictionary[num_cached:])]
        )
        max_entries = (
            len(values)
            * self._capacity
            // max(encoded_keys.dictionary.nbytes + values.nbytes, 1)
        )
        self._keys, self._values = [encoded_keys.dictionary[:max_entries]], [
            values[:max_entries]
        ]
        return values.take(encoded_keys.indices[num_cached:])
