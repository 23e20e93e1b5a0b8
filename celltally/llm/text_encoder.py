"""Fast full-text encoding with a Hugging Face `tokenizers` tokenizer."""

from __future__ import annotations

import os
import re
from array import array
from itertools import batched, chain, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from celltally.llm.vocabulary import WordCache

# Delimits words that are batched into a single tokenizer call.
SEPARATOR = " ^ "
WORDS_PER_CALL = 256
WORD_CACHE_CAPACITY = 450_000


def _normalize_words(words: pa.Array) -> pa.Array:
    """Strip leading whitespace, and lowercase ASCII words that cannot contain a special token."""
    can_lowercase = pc.and_not(
        pc.string_is_ascii(words), pc.match_substring(words, "<")
    )
    return pc.ascii_ltrim_whitespace(
        pc.if_else(can_lowercase, pc.ascii_lower(words), words)
    )


class TextEncoder:
    """Produces the same token ids as the library, without added special tokens, truncation or padding.

    If the tokenizer encodes words independently and ignores case and whitespace, each distinct word is
    encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge, self._separator = self._tokenizer.model.tokenize, self._ids(
            SEPARATOR
        )
        self._cache = (
            WordCache(self._encode_words, WORD_CACHE_CAPACITY)
            if self._works_by_word()
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if self._cache:
            return self._cache.encode(texts, key=_normalize_words)
        return pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def close(self) -> None:
        """Release the word cache, which references this encoder and would otherwise be freed only by the cyclic GC."""
        self._cache = None

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _works_by_word(self) -> bool:
        letter_ids = [token.id for token in self._merge(ascii_lowercase)]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return (
            len(self._separator) == 1
            and self._ids(f" {ascii_lowercase} \n {ascii_uppercase}.")
            == 2 * letter_ids + self._ids(".")
            and all(re.fullmatch(r"<[^\s.,]+>", content) for content in added_tokens)
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word. Words of only ASCII letters need no normalization or pre-tokenization, so call the model directly."""
        alpha_mask = [word.isascii() and word.isalpha() for word in words]
        non_alpha_words = (
            word for word, is_alpha in zip(words, alpha_mask) if not is_alpha
        )
        encoded = chain.from_iterable(
            map(self._encode_together, batched(non_alpha_words, WORDS_PER_CALL))
        )
        return [
            (
                array("i", [token.id for token in self._merge(word)]).tobytes()
                if is_alpha
                else next(encoded)
            )
            for word, is_alpha in zip(words, alpha_mask)
        ]

    def _encode_together(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode all words in one call, falling back to one call per word if any contains the separator token."""
        ids = np.array(self._ids(SEPARATOR.join(words)) + self._separator, "<i4")
        ends = (4 * np.flatnonzero(ids == self._separator[0])).tolist()
        packed = ids.tobytes()
        if len(ends) == len(words):
            return [
                packed[prev_end + 4 : end] for prev_end, end in pairwise([-4, *ends])
            ]
        return [array("i", self._ids(word)).tobytes() for word in words]
