"""Compressed integer sequences with vectorized lookup and search, without decompression."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_ONE_IN_BYTE = (
    np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


class PackedInts(NamedTuple):
    """Bit-packed non-negative integers of ``width`` bits each, up to a width of 56."""

    data: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> PackedInts:
        """Pack the low ``width`` bits of each value, defaulting to the maximum bit length."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        # Eight values fill whole bytes, so each column has the same bit offset in every row.
        groups = np.pad(values & 2**width - 1, (0, -len(values) % 8)).reshape(-1, 8)
        rows = np.zeros((len(groups), width + 8), dtype=np.uint8)
        for i, column in enumerate(groups.T):
            byte, bit = divmod(i * width, 8)
            rows[:, byte : byte + 8].view("<i8")[:, 0] |= column << bit
        return cls(np.pad(rows[:, :width].ravel(), (0, 8)), width)

    @classmethod
    def read(cls, arrays: Iterator[np.ndarray]) -> PackedInts:
        return cls(next(arrays), next(arrays).item())

    def at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        unaligned_words = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            2**self.width - 1
        )

    def search(
        self, begin: np.ndarray, end: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each sorted range with a value >= its target, or its end.

        Runs a binary search on all ranges at once. The longest ranges are ordered first, so those
        still active at each step form a contiguous slice.
        """
        steps = np.frexp(end - begin)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        lower = begin[order]
        end = end[order]
        targets = targets[order]
        for step in reversed(range(steps.max(initial=0))):
            active = slice(np.count_nonzero(steps > step))
            probe = np.minimum(lower[active] + 2**step, end[active])
            lower[active] += (self.at(probe - 1) < targets[active]) * (
                probe - lower[active]
            )
        indices = np.empty_like(begin)
        indices[order] = lower
        return indices


class EliasFano(NamedTuple):
    """A non-decreasing sequence encoded in about ``2 + log2(mean gap)`` bits per value.

    The low bits of each value are bit-packed. The high bits determine its bucket, and ``high``
    stores the bucket sizes in unary: a zero followed by a one per value. ``ones_before`` is the
    rank index, holding the number of set bits before each word of ``high``.
    """

    low: PackedInts
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        bits = np.zeros(
            ((max_value >> width) + len(values) + 3 + 63) // 64 * 64, dtype=bool
        )
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones_before = np.pad(np.bitwise_count(high).cumsum(dtype=np.int32), (1, 0))
        return cls(PackedInts.of(values, width), high, ones_before)

    @classmethod
    def read(cls, arrays: Iterator[np.ndarray]) -> EliasFano:
        return cls(PackedInts.read(arrays), next(arrays), next(arrays))

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._value(
            _select_set_bits(self.high, self.ones_before, indices), indices
        )

    def at_and_next(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``indices`` and ``indices + 1`` for about the cost of one lookup."""
        positions, next_positions = _select_set_bits_with_next(
            self.high, self.ones_before, indices
        )
        return self._value(positions, indices), self._value(next_positions, indices + 1)

    def _value(self, positions: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return (positions - indices - 1) << self.low.width | self.low.at(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        zeros = ~self.high
        zeros_before = 64 * np.arange(len(self.high) + 1) - self.ones_before
        buckets = np.minimum(values >> self.low.width, zeros_before[-1] - 2)
        start_bits, end_bits = _select_set_bits_with_next(zeros, zeros_before, buckets)
        begin = start_bits - buckets
        end = end_bits - buckets - 1
        low_bits = values & (2**self.low.width - 1)
        indices = self.low.search(begin, end, low_bits)
        return indices, (indices < end) & (self.low.at(indices) == low_bits)


def _select_set_bits_with_next(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the set bits at ``ranks`` and ``ranks + 1``.

    The next set bit is usually in the same word, which avoids a second select.
    """
    positions = _select_set_bits(words, ones_before, ranks)
    remaining_bits = words.take(positions >> 6) >> (positions & 63).view(np.uint64) >> 1
    next_positions = positions + np.bitwise_count(remaining_bits ^ (remaining_bits - 1))
    in_later_word = np.flatnonzero(remaining_bits == 0)
    next_positions[in_later_word] = _select_set_bits(
        words, ones_before, ranks[in_later_word] + 1
    )
    return positions, next_positions


def _select_set_bits(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the set bits with the given zero-based ranks."""
    word_indices = np.searchsorted(ones_before, ranks, side="right") - 1
    word = words[word_indices]
    rank = (ranks - ones_before[word_indices]).astype(np.uint8)
    bit_offset = np.zeros(len(ranks), dtype=np.uint8)
    for half_dtype in (np.uint32, np.uint16, np.uint8):
        lower_popcount = np.bitwise_count(word.astype(half_dtype))
        in_upper_half = rank >= lower_popcount
        shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
        word >>= shift
        rank -= in_upper_half * lower_popcount
        bit_offset += shift
    offset_in_byte = _NTH_ONE_IN_BYTE.take((word.view(np.int64) & 0xFF) << 3 | rank)
    return word_indices << 6 | bit_offset + offset_in_byte
