"""Quality classification by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman 1998).

The model operates on UTF-8 bytes, so it needs no vocabulary and supports every script. Each n-gram packs
losslessly into a long, with its last byte least significant. Counts and probabilities are stored in tables
partitioned by n-gram. Joins between n-gram orders have at most 256 rows per join key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import with_columns, aggregate_by, union_all
from celltally.core.joins import Lookup
from celltally.core.scratch import checkpoint, materialize
from celltally.llm.arrays import to_list_array, flatten_text_bytes
from celltally.llm.corpus import (
    DOC_KEY,
    Batches,
    join_on_doc_key,
    select_with_doc_key,
    map_slices,
    working_space,
)

ORDER = 5
KEEP_QUANTILE = 0.9

# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
BEGIN, END = b"\xff", b"\xfe"

# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Costs are stored as integer millionths of a bit, so totals do not depend on summation order.
COST_SCALE = 1_000_000

MAX_HOT_NGRAMS = 1 << 22
COUNTING_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class KneserNeyModel:
    """A byte-level Kneser-Ney language model.

    `contexts` has one row per n-gram `length` and `context`, with the discounted probability of each next
    byte (`shares`) and the `backoff` weight. A byte's probability is its discounted probability plus the
    backoff weight times its lower-order probability, which drops the first byte of the context.
    """

    order: int
    contexts: DataFrame


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, and the offsets of the text boundaries."""
    data, offsets = flatten_text_bytes(texts, BEGIN * (order - 1), END)
    byte_windows = np.ndarray(len(data), ">i8", np.pad(data, (7, 0)), strides=(1,))
    ngrams = byte_windows & ((1 << 8 * order) - 1)
    return ngrams[data != ord(BEGIN)], offsets - np.arange(len(offsets)) * (order - 1)


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique(_grams(batch["text"], order)[0], return_counts=True)),
                ["gram", "n"],
            )

    partial_counts = map_slices(
        docs.select("text"), count_batches, "gram long, n long", COUNTING_SLICE_BYTES
    )
    return aggregate_by(partial_counts, ["gram"], n="sum(n)")


def _suffix_sql(length: int | str) -> str:
    return f"gram & (shiftleft(1L, 8 * ({length})) - 1)"


def _get_distinct_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Return the distinct suffixes of `ngrams` for every `length` from 1 to `order`."""
    lengths = ngrams.selectExpr("gram", f"explode(sequence(1, {order})) AS length")
    return lengths.selectExpr("length", f"{_suffix_sql('length')} AS gram").distinct()


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train_kneser_ney(training_docs: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train a model on every byte of every non-empty `text`. Empty input gives a uniform distribution over bytes.

    Highest-order n-grams use raw counts. Lower orders use continuation counts (distinct preceding bytes).
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7")
    with working_space(training_docs.sparkSession):
        raw_counts = materialize(
            _count_ngrams(training_docs.where("text != ''"), order)
        )
        suffixes = _get_distinct_suffixes(raw_counts, order).where("length > 1")
        continuations = with_columns(
            suffixes, length="length - 1", gram=_suffix_sql("length - 1")
        )
        continuation_counts = aggregate_by(
            continuations, ["length", "gram"], n="count(*)"
        )
        counts = materialize(
            union_all(
                [continuation_counts, with_columns(raw_counts, length=str(order))]
            )
        )
        frequency_rows = counts.where("n <= 4").groupBy("length", "n").count().collect()
        count_of_counts = {
            (length, n): num_ngrams for length, n, num_ngrams in frequency_rows
        }
        discounts = [
            _estimate_discounts(
                [count_of_counts.get((length, n), 0) for n in (1, 2, 3, 4)]
            )
            for length in range(1, order + 1)
        ]
        discount = F.element_at(
            F.lit(list(sum(discounts, ()))),
            F.expr("int(3 * (length - 1) + least(n, 3))"),
        )
        contexts = aggregate_by(
            counts.withColumns(
                {"context": F.expr("shiftright(gram, 8)"), "discount": discount}
            ),
            ["length", "context"],
            shares="""transform_values(
                map_from_entries(collect_list((int(gram & 255), n - discount))), (_, left) -> left / sum(n))""",
            backoff="sum(discount) / sum(n)",
        )
        return KneserNeyModel(order, checkpoint(contexts))


def _compute_ngram_costs(counts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add each distinct n-gram's `cost` (scaled negative log probability), interpolating upward one order at a time."""
    suffixes = materialize(
        _get_distinct_suffixes(counts, model.order).where(f"length < {model.order}")
    )
    probabilities = None
    for length in range(1, model.order + 1):
        ngrams = (
            counts
            if length == model.order
            else suffixes.where(f"length = {length}").select("gram")
        )
        if probabilities is None:
            ngrams = with_columns(ngrams, lower="1 / 256")
        else:
            lower_order = probabilities.selectExpr(
                "gram AS suffix", "probability AS lower"
            )
            ngrams = with_columns(ngrams, suffix=_suffix_sql(length - 1)).join(
                lower_order, "suffix"
            )
        contexts = model.contexts.where(f"length = {length}")
        probabilities = with_columns(
            with_columns(ngrams, context="shiftright(gram, 8)").join(
                contexts, "context", "left"
            ),
            probability="coalesce(try_element_at(shares, int(gram & 255)), 0) + coalesce(backoff, 1) * lower",
        )
    return probabilities.selectExpr(
        "gram", "n", f"bigint(rint(-log2(probability) * {COST_SCALE})) AS cost"
    )


def _sum_hot_costs(batches: Batches, order: int, hot: Broadcast) -> Batches:
    """Yield the total cost of each document's hot n-grams and a list of its remaining (`cold`) n-grams."""
    hot_index = pd.Index(hot.value["gram"].to_numpy())
    costs = np.append(hot.value["cost"].to_numpy(), 0)
    for batch in batches:
        ngrams, offsets = _grams(batch["text"], order)
        cost_indices = hot_index.get_indexer(ngrams)
        cold_positions = np.flatnonzero(cost_indices < 0)
        cost_columns = {
            "size": np.diff(offsets),
            "cost": np.add.reduceat(costs[cost_indices], offsets[:-1]),
            "cold": to_list_array(
                np.searchsorted(cold_positions, offsets), ngrams[cold_positions]
            ),
        }
        yield pa.record_batch({name: batch[name] for name in DOC_KEY} | cost_columns)


def score_perplexity(
    docs: DataFrame, model: KneserNeyModel, max_hot_ngrams: int = MAX_HOT_NGRAMS
) -> DataFrame:
    """Add the per-byte `perplexity` of the full text, including its end marker. It is null for null or empty text.

    Costs are computed for the corpus's distinct n-grams by joining with the model, then attached to
    documents with a skew-aware join. An n-gram is hot if it accounts for at least 1 / `max_hot_ngrams`
    of all occurrences, so at most `max_hot_ngrams` are hot. Hot n-grams are broadcast and the rest
    use a shuffle join. The result does not depend on this limit.
    """
    texts = docs.where("text != ''")
    with working_space(docs.sparkSession):
        ngram_costs = materialize(
            _compute_ngram_costs(materialize(_count_ngrams(texts, model.order)), model)
        )
        (total_count,) = ngram_costs.selectExpr("coalesce(sum(n), 0)").first()
        hot_costs = (
            ngram_costs.where(F.col("n") >= total_count / max_hot_ngrams)
            .select("gram", "cost")
            .toArrow()
        )
        sum_costs = partial(
            _sum_hot_costs,
            order=model.order,
            hot=docs.sparkSession.sparkContext.broadcast(hot_costs),
        )
        schema = "doc long, version long, size long, cost long, cold array<long>"
        partial_sums = materialize(
            map_slices(select_with_doc_key(texts, "text"), sum_costs, schema)
        )
        cold_costs = partial_sums.selectExpr(*DOC_KEY, "explode(cold) AS gram").join(
            ngram_costs.hint("shuffle_hash"), "gram"
        )
        bits_per_byte_sql = f"sum(cost) / sum(size) / {COST_SCALE}"
        scores = checkpoint(
            aggregate_by(
                union_all([partial_sums, cold_costs]),
                DOC_KEY,
                perplexity=f"round(pow(2, {bits_per_byte_sql}), 4)",
            )
        )
    return join_on_doc_key(docs, scores)


def compute_language_thresholds(
    scored: DataFrame, quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Return the perplexity at `quantile` of the scored rows for each `lang`, as `threshold`.

    Rows are pre-aggregated into bins 0.01% wide, so a single task processes only a language's bins
    rather than its rows. The threshold is the maximum perplexity in the bin containing the quantile.
    """
    binned = with_columns(
        scored.where("perplexity IS NOT NULL"), bin="floor(ln(perplexity) * 1e4)"
    )
    histogram = aggregate_by(
        binned, ["lang", "bin"], n="count(*)", top="max(perplexity)"
    )
    cdf = with_columns(
        histogram,
        share="sum(n) OVER (PARTITION BY lang ORDER BY bin) / sum(n) OVER (PARTITION BY lang)",
    )
    return aggregate_by(
        cdf.where(F.col("share") >= quantile), ["lang"], threshold="min(top)"
    )


def classify_by_perplexity(
    docs: DataFrame, model: KneserNeyModel, quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Add `perplexity`, the `threshold` for the document's `lang`, and `kept` (perplexity <= threshold).

    A null `lang` is treated as a separate language. Rows equal to the threshold are kept, and duplicate rows
    are each counted. A null or empty text has null perplexity, does not affect any threshold and is not kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    scored = score_perplexity(docs.drop("threshold"), model)
    join_key_sql = "to_json(struct(lang)) AS language"
    thresholds = Lookup.of(
        compute_language_thresholds(scored, quantile).selectExpr(
            join_key_sql, "threshold"
        )
    )
    joined = thresholds.join(
        scored.selectExpr(join_key_sql, "doc_id", "struct(*) AS row"),
        ["language"],
        "left",
    )
    return with_columns(
        joined.select("row.*", "threshold"),
        kept="coalesce(perplexity <= threshold, false)",
    )
