"""An adaptive context-mixing range coder for token ids.

Ids are split into blocks. Each block has its own freshly initialized model, so any block can be
decoded independently. A block is further split into lanes of consecutive ids. The lanes share the model
and advance in lockstep, each with its own coder state, so every step is vectorized across lanes.

Block layout: the header (`BLOCK_HEADER_FORMAT`), the delta-encoded and deflated alphabet, each lane's
word count (16 bits), and the coders' 32-bit output words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd

from celltally.llm.arrays import counts_to_offsets

# A prime length keeps the lanes out of phase with periodic text.
IDS_PER_LANE = 509
IDS_PER_BLOCK = 2048 * IDS_PER_LANE

# Header fields: id count, packed alphabet size, CRC-32 of the ids, CRC-32 of the block body.
BLOCK_HEADER_FORMAT = "<IIII"

PRECISION_BITS = 22
TOTAL_FREQUENCY = 1 << PRECISION_BITS

# A coder's range stays between 2^30 and 2^62; when it drops below that, renormalization shifts out 32 bits.
LOW_BITS = 30

ORDER_0_MASS = 1 << 14
ORDER_2_SLOTS = 1 << 15
MIN_WEIGHT = 1 << 12

# Counts and weights are updated at each of the first N steps, then every N steps.
WEIGHT_UPDATE_INTERVAL = 8

# When both orders predict the same symbol, the order-1 weight precedes the order-2 weight.
TIE_BREAK_BIAS = np.array([[0], [1]], np.int32)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixingModel:
    """A linear mixture of three predictors of each lane's next symbol.

    Order 0 uses the block's running symbol counts. Orders 1 and 2 each predict the symbol that last
    followed the same one- or two-symbol context; their table stores that symbol with its hit streak in the
    two low bits. The prediction weights depend on both streaks and are learned by expectation maximization.
    Predictions use only integer values, so they are deterministic across machines.
    """

    def __init__(self, size: int, history: np.ndarray) -> None:
        self._size = size
        self._history = history
        self._counted = 0
        self._counts = np.ones(size, np.int64)
        self._table = np.zeros(size + ORDER_2_SLOTS, np.int32)
        self._contexts = np.tile([[0], [size]], history.shape[1])
        self._mixer = np.full((2, 16), TOTAL_FREQUENCY // 16, np.int32)

    def _refresh_order_0(self, step: int) -> None:
        self._counts += np.bincount(
            self._history[self._counted : step].ravel(), minlength=self._size
        )
        self._shares = (self._counts * ORDER_0_MASS // self._counts.sum() + 1).astype(
            np.int32
        )
        self._below = counts_to_offsets(self._shares).astype(np.int32)
        self._mass, self._slots, self._counted = int(self._below[-1]), None, step

    def _learn_weights(self, hit_weights: np.ndarray, widths: np.ndarray) -> None:
        """Move each weight toward its predictor's mean share of the probability assigned to the actual symbols."""
        available_mass = (
            TOTAL_FREQUENCY - max(self._mass, TOTAL_FREQUENCY // 32) - 2 * MIN_WEIGHT
        )
        targets = hit_weights.astype(np.int64) * available_mass // widths + MIN_WEIGHT
        sums = np.stack([np.bincount(self._state, row, 16) for row in targets]).astype(
            np.int64
        )
        self._mixer[:] = (sums + 32 * self._mixer) // (
            np.bincount(self._state, minlength=16) + 32
        )

    def predict(self, step: int) -> None:
        """Compute the mixture distribution for the symbols at `step`."""
        self._is_learning = (
            step < WEIGHT_UPDATE_INTERVAL or step % WEIGHT_UPDATE_INTERVAL == 0
        )
        if self._is_learning:
            self._refresh_order_0(step)
        entries = self._table.take(self._contexts)
        self._guesses, self._streaks = entries >> 2, entries & 3
        self._state = self._streaks[0] << 2 | self._streaks[1]
        self._weights = self._mixer.take(self._state, axis=1)
        self._scale = (
            TOTAL_FREQUENCY - self._weights[0] - self._weights[1]
        ) // self._mass

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `points`: subtract the prediction weights, then look up order 0."""
        if self._slots is None:
            self._slots = np.repeat(np.arange(self._size, dtype=np.int32), self._shares)
        starts = self._below.take(self._guesses) * self._scale
        starts += self._weights[::-1] * (
            self._guesses[::-1] < self._guesses + TIE_BREAK_BIAS
        )
        weights_below = np.minimum(np.maximum(points, starts) - starts, self._weights)
        return self._slots.take(
            (points - weights_below[0] - weights_below[1]) // self._scale, mode="clip"
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start and width out of `TOTAL_FREQUENCY`, and update the model in lane order."""
        indices = symbols.astype(np.intp)
        hits = self._guesses == symbols
        hit_weights = self._weights * hits
        weights_below = self._weights * (self._guesses < symbols)
        starts = (
            self._below.take(indices) * self._scale
            + weights_below[0]
            + weights_below[1]
        )
        widths = (
            self._shares.take(indices) * self._scale + hit_weights[0] + hit_weights[1]
        )

        if self._is_learning:
            self._learn_weights(hit_weights, widths)
        self._table.put(
            self._contexts, np.minimum(self._streaks * hits, 2) + (symbols * 4 + 1)
        )
        self._contexts[1] = self._size + (
            (self._contexts[0] * 20_011 + indices) & (ORDER_2_SLOTS - 1)
        )
        self._contexts[0] = indices
        return starts, widths


def _encode_lanes(symbols: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode `symbols` (one row per step) and return the per-lane word counts and the concatenated words."""
    model = _ContextMixingModel(size, symbols)
    num_lanes = symbols.shape[1]
    capacity = 3 * len(symbols) // 4 + 4
    words = np.zeros(num_lanes * capacity, np.int64)
    cursors = np.arange(num_lanes) * capacity
    low, range_size = np.zeros(num_lanes, np.int64), np.full(
        num_lanes, 1 << (LOW_BITS + 32)
    )

    def renormalize(lanes: np.ndarray) -> None:
        lane_lows, positions = low[lanes], cursors[lanes]
        words[positions], cursors[lanes] = lane_lows >> LOW_BITS, positions + 1
        low[lanes] = (lane_lows & ((1 << LOW_BITS) - 1)) << 32
        range_size[lanes] <<= 32

    for step, row in enumerate(symbols):
        model.predict(step)
        starts, widths = model.advance(row)
        range_size >>= PRECISION_BITS
        low += range_size * starts
        range_size *= widths
        renormalize((range_size < 1 << LOW_BITS).nonzero()[0])
    for _ in range(2):
        renormalize(np.arange(num_lanes))

    word_counts = cursors - np.arange(num_lanes) * capacity
    stream = words.reshape(num_lanes, capacity)[
        np.arange(capacity) < word_counts[:, None]
    ]
    while len(carry_positions := np.flatnonzero(stream >> 32)):
        stream[carry_positions] -= 1 << 32
        stream[carry_positions - 1] += 1
    return word_counts.astype("<u2"), stream.astype("<u4")


def _decode_lanes(
    word_counts: np.ndarray, words: np.ndarray, size: int, num_steps: int
) -> np.ndarray:
    """Decode all lanes and return the symbols, one row per step."""
    cursors = counts_to_offsets(word_counts)[:-1]
    # The code is initialized with the first 62 bits, so each later 32-bit refill straddles two words.
    refills = words[:-1] << LOW_BITS | words[1:] >> (32 - LOW_BITS)
    code = words[cursors].astype(np.int64) << LOW_BITS | refills[cursors]
    range_size = np.full(len(word_counts), 1 << (LOW_BITS + 32))
    symbols = np.zeros((num_steps, len(word_counts)), np.int32)
    model = _ContextMixingModel(size, symbols)
    for step in range(num_steps):
        model.predict(step)
        range_size >>= PRECISION_BITS
        symbols[step] = model.symbols_at((code // range_size).astype(np.int32))
        starts, widths = model.advance(symbols[step])
        code -= range_size * starts
        range_size *= widths
        (refill_lanes,) = (range_size < 1 << LOW_BITS).nonzero()
        cursors[refill_lanes] = positions = cursors[refill_lanes] + 1
        code[refill_lanes] = code[refill_lanes] << 32 | refills[positions]
        range_size[refill_lanes] <<= 32
    return symbols


def _pack_alphabet(alphabet: np.ndarray) -> bytes:
    deltas = np.ediff1d(alphabet, to_begin=alphabet[:1])
    return zlib.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_alphabet(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<u4").cumsum(dtype="<u4")


def _get_block_shape(num_ids: int) -> tuple[int, int]:
    """Return the lane and step counts for a block of `num_ids` ids. The last lane is padded with the first symbol."""
    return -(-num_ids // IDS_PER_LANE), min(num_ids, IDS_PER_LANE)


def _encode_block(ids: np.ndarray) -> bytes:
    (num_lanes, num_steps), (symbols, alphabet) = _get_block_shape(
        len(ids)
    ), pd.factorize(ids, sort=True)
    by_lane = np.pad(
        symbols.astype(np.int32), (0, num_lanes * num_steps - len(ids))
    ).reshape(num_lanes, num_steps)
    word_counts, words = _encode_lanes(by_lane.T.copy(), len(alphabet))
    packed = _pack_alphabet(alphabet)
    body = packed + word_counts.tobytes() + words.tobytes()
    return (
        struct.pack(
            BLOCK_HEADER_FORMAT,
            len(ids),
            len(packed),
            zlib.crc32(ids),
            zlib.crc32(body, len(ids)),
        )
        + body
    )


def _decode_block(block: bytes) -> np.ndarray:
    num_ids, alphabet_bytes, ids_checksum, body_checksum = struct.unpack_from(
        BLOCK_HEADER_FORMAT, block
    )
    body, (num_lanes, num_steps) = block[
        struct.calcsize(BLOCK_HEADER_FORMAT) :
    ], _get_block_shape(num_ids)
    if zlib.crc32(body, num_ids) != body_checksum:
        raise CorruptBlockError("a block's bytes do not match their checksum")
    alphabet = _unpack_alphabet(body[:alphabet_bytes])
    word_counts = np.frombuffer(body, "<u2", num_lanes, alphabet_bytes)
    words = np.frombuffer(body[alphabet_bytes + word_counts.nbytes :], "<u4")
    ids = alphabet.take(
        _decode_lanes(word_counts, words, len(alphabet), num_steps).T.ravel()[:num_ids]
    )
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("a block's ids do not match their checksum")
    return ids


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Compress unsigned 32-bit ids into blocks of `IDS_PER_BLOCK` ids; the last block may be shorter."""
    ids = np.ascontiguousarray(ids, "<u4")
    return [
        _encode_block(ids[start : start + IDS_PER_BLOCK])
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]


def decode_blocks(blocks: Iterable[bytes]) -> np.ndarray:
    """Decode the blocks and concatenate their ids. Raises `CorruptBlockError` on a checksum mismatch."""
    return np.concatenate([np.zeros(0, "<u4"), *map(_decode_block, blocks)])
