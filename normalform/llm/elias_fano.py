"""Compact integer sequences that support vectorized lookups without decompression.

Each sequence is encoded as an array of 64-bit words and read through a view, such as a memory map.
"""

import numpy as np

_HEADER_WORDS = 3

# Lookup table: row b starts with the positions of the set bits in byte b.
_BIT_POSITIONS = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
)


class PackedIntegers:
    """Bit-packed non-negative integers with a fixed width of up to 57 bits."""

    def __init__(self, words: np.ndarray, width: int):
        self._width = width
        # View a 64-bit word at every byte offset so that any value can be fetched in one read.
        self._windows = np.ndarray(words.nbytes - 7, "<i8", words, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        values = values.astype(np.uint64) & (1 << width) - 1
        bit_offsets = np.arange(len(values)) * width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).astype(np.uint8)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(words, word_idx, values << shift)
        np.add.at(words[1:], word_idx, values >> 1 >> 63 - shift)
        return words

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (
            self._windows[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )


class EliasFano:
    """A non-decreasing sequence of n integers up to u, stored in about 3 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: the i-th value sets
    the bit at i plus its high part. Cumulative popcounts per word locate the i-th one or zero.
    """

    def __init__(self, words: np.ndarray):
        self._length, self._width, size = map(int, words[:_HEADER_WORDS])
        self._highs, counts, lows = np.split(
            words[_HEADER_WORDS:], [size, size + size // 2]
        )
        self._ones_before = counts.view(np.uint32)
        self._lows = PackedIntegers(lows, self._width)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        length = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(length, 1)).bit_length() - 1, 0)
        bits = np.zeros((((max_value >> width) + length) // 128 + 2) * 128, bool)
        bits[(values >> width) + np.arange(length)] = True
        highs = np.packbits(bits, bitorder="little").view(np.uint64)
        popcounts = np.bitwise_count(highs)
        counts = (np.cumsum(popcounts) - popcounts).astype(np.uint32).view(np.uint64)
        header = np.array([length, width, len(highs)], np.uint64)
        return np.concatenate(
            [header, highs, counts, PackedIntegers.encode(values, width)]
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        highs = _select_set_bits(self._highs, self._ones_before, positions) - positions
        return highs << self._width | self._lows[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and a mask of exact matches."""
        zeros_before = np.arange(len(self._highs)) * 64 - self._ones_before
        last_zero = len(self._highs) * 64 - self._length - 1
        highs = np.minimum(targets >> self._width, last_zero)
        lows = targets & (1 << self._width) - 1

        # Values with high part h lie between the zero bits of rank h - 1 and h.
        zeros = ~self._highs
        end = _select_set_bits(zeros, zeros_before, highs) - highs
        previous = np.maximum(highs - 1, 0)
        begin = np.where(
            highs > 0, _select_set_bits(zeros, zeros_before, previous) - previous, 0
        )

        pending = np.flatnonzero(begin < end)
        left, right = begin[pending], end[pending]
        while len(pending):
            middle = (left + right) >> 1
            too_low = self._lows[middle] < lows[pending]
            left = np.where(too_low, middle + 1, left)
            right = np.where(too_low, right, middle)
            begin[pending] = left
            unresolved = np.flatnonzero(left < right)
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
        return begin, (begin < end) & (self._lows[begin] == lows)


def _select_set_bits(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the set bits with the given zero-based `ranks`."""
    word_idx = np.searchsorted(ones_before, ranks, "right") - 1
    word = words[word_idx]
    rank = (ranks - ones_before[word_idx]).astype(np.uint8)
    offset = np.zeros(len(ranks), np.uint8)
    for dtype in (np.uint32, np.uint16, np.uint8):
        n_lower = np.bitwise_count(word.astype(dtype))
        in_upper = n_lower <= rank
        shift = in_upper * np.uint8(np.iinfo(dtype).bits)
        word = (word >> shift).astype(dtype)
        rank = rank - in_upper * n_lower
        offset = offset + shift
    return word_idx * 64 + (offset + _BIT_POSITIONS[word, rank])
