"""A common interface over SentencePiece and Hugging Face tokenizers: text to token ids, and token id to bytes."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from celltally.core import storage
from celltally.llm.arrays import split_at_offsets, from_lists, flatten_text_bytes

MAX_DEFINITION_BYTES = 64 << 20
TEXTS_PER_CALL = 4096
SENTENCEPIECE_SPACE = "▁"

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points above U+00FF.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class ByteTokenizer:
    """A loaded tokenizer with access to the raw bytes of each token.

    Attributes:
        ids_of: Encodes texts, each of which must start with a space. Special tokens are neither added nor recognised.
        entries: The bytes of each token, indexed by token id.
        works_by_word: Whether splitting a text before a space that follows a word leaves its token ids unchanged.
    """

    ids_of: Callable[[list[str]], list[list[int]]]
    entries: pa.BinaryArray
    works_by_word: bool

    @cached_property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.entries).to_numpy()

    @cached_property
    def is_space_marked(self) -> np.ndarray:
        """A boolean mask of the tokens that start with a space."""
        return pc.starts_with(self.entries, " ").to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        encoded_batches = map(
            self.ids_of,
            map(list, batched(texts.to_numpy(zero_copy_only=False), TEXTS_PER_CALL)),
        )
        return pa.chunked_array(encoded_batches, pa.list_(pa.int32())).combine_chunks()

    def spells(self, token_ids: pa.ListArray, texts: pa.Array) -> pa.BooleanArray:
        """Check whether each list of token ids decodes to exactly the bytes of its text."""
        flat_ids, offsets = from_lists(token_ids)
        data, byte_offsets = flatten_text_bytes(self.entries.take(flat_ids))
        return pc.equal(
            split_at_offsets(data, byte_offsets[offsets]).view(pa.binary()),
            texts.view(pa.binary()),
        )


def _load_byte_level_tokenizer(definition: bytes) -> ByteTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=256)
    )
    added_tokens = {
        token_id: token
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
        if not token.special
    }

    def get_token_bytes(token_id: int) -> bytes:
        if token_id in added_tokens:
            return added_tokens[token_id].content.encode()
        return (
            (tokenizer.id_to_token(token_id) or "")
            .translate(code_point_to_byte)
            .encode("latin-1", "replace")
        )

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    pre_tokenizer = json.loads(definition)["pre_tokenizer"] or {}
    splits_by_word = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    token_bytes = pa.array(
        map(get_token_bytes, range(tokenizer.get_vocab_size())), pa.binary()
    )
    return ByteTokenizer(
        encode_texts,
        token_bytes,
        splits_by_word and tokenizer.normalizer is None and not added_tokens,
    )


def _load_sentencepiece_tokenizer(definition: bytes) -> ByteTokenizer:
    model = SentencePieceProcessor(model_proto=definition)

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
        )

    def encode_texts(texts: list[str]) -> list[list[int]]:
        """Encode texts without their leading space, since the model prepends its own."""
        return model.encode([text[1:] for text in texts], num_threads=1)

    token_bytes = list(map(get_token_bytes, range(model.vocab_size())))
    return ByteTokenizer(
        encode_texts,
        pa.array(token_bytes, pa.binary()),
        not any(b" " in token.lstrip(b" ") for token in token_bytes),
    )


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a SentencePiece `.model` file or a byte-level tokenizer's `.json` file."""

    definition: bytes
    is_sentence_piece: bool

    @classmethod
    def read(cls, location: str) -> TokenizerFile:
        """Read the file into memory to ship to tasks. Raises ValueError if it exceeds `MAX_DEFINITION_BYTES`."""
        definition = b""
        for block in storage.read_blocks(location):
            definition += block
            if len(definition) > MAX_DEFINITION_BYTES:
                raise ValueError(f"{location} is too large for a tokenizer")
        return cls(definition, location.endswith(".model"))

    def load(self) -> ByteTokenizer:
        """Build the tokenizer from its definition."""
        return (
            _load_sentencepiece_tokenizer
            if self.is_sentence_piece
            else _load_byte_level_tokenizer
        )(self.definition)
