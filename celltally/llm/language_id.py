"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter maps to a fixed random bipolar vector. A trigram's vector binds the vectors of its letters, each
permuted by its position. A text's profile bundles (sums) the vectors of its trigrams, and a language's
prototype bundles the profiles of its texts. Training and prediction each take one scan, and only the
prototypes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.core.frames import aggregate_by
from celltally.llm.arrays import to_code_points, mix64, slice_by_text_size
from celltally.llm.corpus import (
    Batches,
    limit_arrow_batches,
    map_slices,
    with_struct_fields,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGE_COUNT = 1024

# The cosine similarity of unrelated profiles has mean 0 and standard deviation 1 / sqrt(DIMENSIONS), or 0.022.
MIN_SCORE = 0.1

PROFILE_SLICE_BYTES = 1 << 18
TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in lexicographic order, with one row of `prototypes` per language."""

    languages: list[str]
    prototypes: np.ndarray


def _extract_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams as rows of code points, plus sparse (text index, trigram index, weight) arrays.

    A trigram is a letter and its two neighbours, lowercased, with non-letters replaced by spaces. Its
    weight is the bit length of its count, so that a single repeated word cannot dominate the prediction.
    """
    code_points, offsets = to_code_points(texts)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, distinct_points)
    ]
    alphabet_index = np.zeros(distinct_points[-1] + 1, np.int64)
    alphabet, alphabet_index[distinct_points] = np.unique(
        normalized, return_inverse=True
    )
    base = len(alphabet)
    letter_ids = np.pad(alphabet_index[code_points], 1)
    keys = (letter_ids[:-2] * base + letter_ids[1:-1]) * base + letter_ids[2:]
    keys += np.repeat(np.arange(len(texts)) * base**3, np.diff(offsets))
    keys, counts = np.unique(keys[letter_ids[1:-1] > 0], return_counts=True)
    trigram_keys, trigram_ids = np.unique(keys % base**3, return_inverse=True)
    trigrams = alphabet[
        np.stack(np.unravel_index(trigram_keys, (base, base, base)), axis=1)
    ]
    return (
        trigrams,
        keys // base**3,
        trigram_ids,
        np.frexp(counts)[1].astype(np.float32),
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, using XOR for binding (sign multiplication) and rotation for permutation."""
    lanes = np.arange(dimensions // 64)
    permuted = [
        mix64(trigrams[:, [position]] << 32 | np.roll(lanes, position))
        for position in range(3)
    ]
    return np.unpackbits(np.bitwise_xor.reduce(permuted).view(np.uint8), axis=1)


def _sum_profiles(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the text profiles in each group. The sums are integers, so they do not depend on summation order."""
    trigrams, row_ids, trigram_ids, weights = _extract_trigrams(texts)
    profiles = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(trigrams), TRIGRAM_BATCH_SIZE):
        bits = _encode_trigrams(
            trigrams[start : start + TRIGRAM_BATCH_SIZE], dimensions
        ).astype(np.float32)
        in_batch = np.flatnonzero(
            (trigram_ids >= start) & (trigram_ids < start + len(bits))
        )
        group_weights = np.zeros((len(profiles), len(bits)), np.float32)
        np.add.at(
            group_weights.ravel(),
            group_ids[row_ids[in_batch]] * len(bits) + trigram_ids[in_batch] - start,
            weights[in_batch],
        )
        profiles += group_weights.sum(axis=1, keepdims=True) - 2 * (
            group_weights @ bits
        )
    return profiles.astype(np.int64)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGE_COUNT:
        raise ValueError(f"lang has more than {MAX_LANGUAGE_COUNT} values")


def _compute_partial_prototypes(batches: Batches, dimensions: int) -> Batches:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        profiles = _sum_profiles(batch["text"], labels.indices.to_numpy(), dimensions)
        for language, profile in zip(labels.dictionary.to_pylist(), profiles):
            sums[language] = sums.get(language, 0) + profile
        _check_language_count(len(sums))
    for language, profile in sums.items():
        if profile.any():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "axis": np.arange(dimensions),
                    "value": profile,
                }
            )


def train_language_model(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageModel:
    """Train one prototype per `lang` from the `text` of all its rows.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time.
    To bound the model size, more than `MAX_LANGUAGE_COUNT` languages raise an error.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")
    training_rows = labelled_docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text"
    )
    compute_partials = partial(_compute_partial_prototypes, dimensions=dimensions)
    partial_sums = map_slices(
        training_rows,
        compute_partials,
        "lang string, axis long, value long",
        PROFILE_SLICE_BYTES,
    )
    sums = (
        aggregate_by(partial_sums, ["lang", "axis"], value="sum(value)")
        .limit((MAX_LANGUAGE_COUNT + 1) * dimensions)
        .toArrow()
    )
    _check_language_count(len(sums) // dimensions)
    sums = sums.sort_by([("lang", "ascending"), ("axis", "ascending")])
    return LanguageModel(
        sums["lang"].unique().to_pylist(),
        sums["value"].to_numpy().reshape(-1, dimensions),
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _predict(
    texts: pa.Array, languages: list[str], prototypes: np.ndarray
) -> pa.StructArray:
    label_ids = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        profiles = _sum_profiles(texts, np.arange(len(texts)), prototypes.shape[1])
        similarities = (_normalize_rows(profiles) @ prototypes.T).round(9)
        label_ids = np.where(
            profiles.any(axis=1), similarities.argmax(axis=1), label_ids
        )
        scores = similarities.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array([*languages, UNDETERMINED]).take(label_ids), scores],
        ["lang_pred", "score"],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `lang_pred`, the language of the nearest prototype, and its cosine similarity as `score` (0 to 1).

    `kept` is true if a language was identified with at least `min_score`. Ties are broken lexicographically.
    Texts that are null or have no letters get `und` and a score of 0, as do all texts if the model is empty.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, _normalize_rows(model.prototypes))
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_by_text_size(texts, PROFILE_SLICE_BYTES)
            yield pa.concat_arrays(
                [_predict(texts[chunk], *broadcast_model.value) for chunk in chunks]
            )

    predictions = with_struct_fields(docs, predict("text"))
    return predictions.withColumn(
        "kept", (F.col("score") > 0) & (F.col("score") >= min_score)
    )
