"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Each value is split into chunks, least significant first. Level 0 stores the first chunk of every value and a
continuation bitmap; level 1 stores the second chunk of the values that continue, and so on. A value's position in the
next level is its rank (the number of set bits before it), which a rank directory provides in constant time. A lookup
reads a few words per level.

The layout uses little-endian 64-bit words: the number of levels, each level's width and count, and then each level's
chunks, followed by its bitmap and rank directory. The last level has no bitmap or rank directory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketlens.llm.workers import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")

_VALUE_BITS = 32
_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, including bitmap and rank directory overhead."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(max_bits)):
        plans = [(counts[low] * (max_bits - low), [max_bits - low])]
        for high in range(low + 1, max_bits):
            plans.append(
                (
                    counts[low] * (high - low + _BITS_PER_FLAG) + best[high][0],
                    [high - low, *best[high][1]],
                )
            )
        best[low] = min(plans, key=lambda plan: plan[0])
    return best[0][1]


def _chunk_word_count(count: int, width: int) -> int:
    """Return the number of words for the chunks, plus a padding word so any chunk can be read with one 8-byte load."""
    return count * width // 64 + 2


def _rank_count(count: int) -> int:
    return count // _BITS_PER_RANK + 1


def _pack_bits(bits: np.ndarray, num_words: int) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * num_words - len(packed))).view(WORD_DTYPE)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode integers in the range [0, 2**32) as an array of 64-bit words."""
    if len(values) and not 0 <= values.min() <= values.max() < 1 << _VALUE_BITS:
        raise ValueError(
            f"only numbers of {_VALUE_BITS} bits without a sign can be stored"
        )
    values = values.astype("<u4")
    widths = optimal_chunk_widths(values)
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little"
        )
        parts.append(_pack_bits(bits, _chunk_word_count(len(values), width)))
        if level < len(widths):
            has_next = values >= 1 << width
            flags = _pack_bits(has_next, _rank_count(len(values)) * _WORDS_PER_RANK)
            parts += [
                flags,
                lengths_to_offsets(np.bitwise_count(flags))[:-1:_WORDS_PER_RANK].astype(
                    WORD_DTYPE
                ),
            ]
            values = values.compress(has_next) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *parts])


@dataclass(frozen=True)
class _Level:
    width: int
    words: np.ndarray
    flags: np.ndarray
    ranks: np.ndarray

    def chunks(self, positions: np.ndarray) -> np.ndarray:
        word_at_byte = np.ndarray(
            self.words.nbytes - 7, WORD_DTYPE, self.words, strides=1
        )
        bits = positions * self.width
        return (
            word_at_byte[bits >> 3] >> (bits & 7).view(WORD_DTYPE)
            & (1 << self.width) - 1
        ).astype(np.uint32)

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return self.flags.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set flags before each position, using the rank directory and a popcount of up to eight words."""
        blocks = positions // _BITS_PER_RANK
        prefix_bits = np.clip(
            (positions % _BITS_PER_RANK)[:, None] - 64 * np.arange(_WORDS_PER_RANK),
            0,
            64,
        )
        prefix_words = self.flags.reshape(-1, _WORDS_PER_RANK)[blocks] << (
            64 - prefix_bits
        ).astype(WORD_DTYPE)
        return (self.ranks[blocks] + np.bitwise_count(prefix_words).sum(axis=1)).astype(
            np.int64
        )


class DacArray:
    """Random-access view of DAC-encoded integers. With a memory-mapped file, only the required words are loaded."""

    def __init__(self, words: np.ndarray):
        offset = 1 + 2 * int(words[0])
        shapes = words[1:offset].reshape(-1, 2).tolist()
        self._count, self._levels = shapes[0][1], []
        for level, (width, count) in enumerate(shapes, 1):
            ranks = _rank_count(count) if level < len(shapes) else 0
            *ends, next_offset = offset + np.cumsum(
                [_chunk_word_count(count, width), ranks * _WORDS_PER_RANK, ranks]
            )
            self._levels.append(
                _Level(width, *np.split(words[:next_offset], [offset, *ends])[1:])
            )
            offset = next_offset

    def __len__(self) -> int:
        return self._count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at arbitrary positions without decoding their neighbours."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self._count)).any():
            raise IndexError(f"there are only {self._count} numbers")
        values = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks(positions) << shift
            if len(level.flags):
                has_next = level.goes_on(positions)
                pending = pending[has_next]
                positions = level.rank(positions[has_next])
                shift = shift + level.width
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the range ``[start, stop)``. It is contiguous in every level, so two rank queries locate it."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"there are only {self._count} numbers")
        return self._run(0, start, stop)

    def _run(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks(np.arange(start, stop))
        if len(level.flags):
            flags = np.unpackbits(
                level.flags.view(np.uint8)[start // 8 : stop // 8 + 1],
                bitorder="little",
            )
            pending = np.flatnonzero(flags[start % 8 :][: stop - start].view(bool))
            values[pending] |= (
                self._run(depth + 1, *level.rank(np.array([start, stop])))
                << level.width
            )
        return values
