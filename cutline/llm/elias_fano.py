"""Elias-Fano encoding of sorted integers, with random access and search without decompression.

Each value's low bits are stored verbatim. Its high part is stored in unary: the value at index
``i`` sets bit ``high + i`` of a bit vector. This uses about ``2 + log2(largest / count)`` bits per
value. All methods are vectorised.
"""

from typing import NamedTuple, Self

import numpy as np

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)

# At this many select queries per word, it is faster to unpack the entire bit vector.
_DENSE = 2

# Select lookup table: entry 8 * byte + n is the position of the byte's set bit with rank n.
_SELECT_IN_BYTE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class EliasFano(NamedTuple):
    """An encoded sequence backed by plain arrays, usable directly from a memory-mapped file.

    ``shape`` holds the value count, the number of low bits per value, and the maximum high part.
    ``ones`` and ``zeros`` hold the cumulative bit counts before each word of ``highs``.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-empty, non-decreasing array of non-negative longs below 2**56."""
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        byte_view = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(byte_view, axis=1, count=low_bits, bitorder="little")
        lows = np.append(np.packbits(lows, bitorder="little"), np.zeros(8, np.uint8))

        max_high = int(values[-1]) >> low_bits
        unary = np.zeros(64 * ((max_high + len(values) + 1) // 64 + 1), bool)
        unary[(values >> low_bits) + np.arange(len(values))] = True
        highs = np.packbits(unary, bitorder="little").view("<u8")
        ones = np.append(0, np.cumsum(np.bitwise_count(highs[:-1]), dtype=np.int64))
        zeros = 64 * np.arange(len(highs)) - ones
        shape = np.array([len(values), low_bits, max_high])
        return cls(shape, lows, highs, ones.astype(np.int32), zeros.astype(np.int32))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = self._select(positions, self.ones, flipped=False)
        values -= positions
        if self.shape[1]:
            values <<= self.shape[1]
            values |= self._low(positions)
        return values

    def find(
        self, values: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return each value's first position in ``[start, stop)``, or -1 if it is not found.

        This is a successor search: the high part locates the small bucket of values that share it,
        and a binary search on their low bits finds the lower bound.
        """
        _, low_bits, max_high = self.shape
        high = np.minimum(values >> low_bits, max_high + 1)
        low = values & (1 << low_bits) - 1
        zero_ranks = np.stack([np.maximum(high - 1, 0), high])
        bucket_start, bucket_stop = (
            self._select(zero_ranks, self.zeros, flipped=True) - zero_ranks
        )
        start = np.maximum(start, bucket_start * (high > 0))
        stop = np.minimum(stop, bucket_stop)

        # Sort the longest searches first so that each step operates on a prefix of the arrays.
        pending = np.flatnonzero(stop - start > 1)
        steps = np.frexp(stop[pending] - start[pending] - 1)[1].astype(np.int8)
        pending = pending[np.argsort(-steps, kind="stable")]
        first = start[pending]
        last = stop[pending] - 1
        targets = low[pending]
        for step in reversed(range(steps.max(initial=0))):
            active = slice(np.count_nonzero(steps > step))
            probe = np.minimum(first[active] + (2**step - 1), last[active])
            first[active] += (self._low(probe) < targets[active]) * 2**step
        start[pending] = first
        in_range = start < stop
        return np.where(in_range & (self._low(start * in_range) == low), start, -1)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        low_bits = self.shape[1]
        bit_offsets = positions * low_bits
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=1)
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << low_bits) - 1
        )

    def _select(
        self, ranks: np.ndarray, counts: np.ndarray, flipped: bool
    ) -> np.ndarray:
        """Return the positions of the set bits (clear bits if ``flipped``) with the given ranks."""
        if ranks.size >= _DENSE * len(self.highs):
            byte_view = (~self.highs if flipped else self.highs).view(np.uint8)
            return np.flatnonzero(
                np.unpackbits(byte_view, bitorder="little").view(bool)
            )[ranks]
        ranks = ranks.astype(np.int32)
        word_index = counts.searchsorted(ranks, "right") - 1
        words = ~self.highs[word_index] if flipped else self.highs[word_index]
        rank_in_word = (ranks - counts[word_index]).astype(np.uint64)
        # Each byte of `sums` holds a cumulative popcount, and all eight are compared in parallel.
        sums = np.bitwise_count(words.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
        skip_mask = (
            rank_in_word * _BYTE_LSB_MASK | _BYTE_MSB_MASK
        ) - sums & _BYTE_MSB_MASK
        shift = np.bitwise_count(skip_mask) << 3
        lookup_index = (
            (words >> shift & 255) * 8 + rank_in_word - (sums << 8 >> shift & 255)
        )
        return 64 * word_index + shift + _SELECT_IN_BYTE[lookup_index.view(np.int64)]
