"""Monotone sequences in Elias-Fano form, read and searched as they are stored."""

from __future__ import annotations

from functools import cached_property

import numpy as np


def search_within(values: np.ndarray, begins: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted value its place in values[begin:end], a sorted range of its own, or -1."""
    low, high = begins.copy(), ends.copy()
    open_ranges = np.flatnonzero(low < high)
    while len(open_ranges):
        middle = (low[open_ranges] + high[open_ranges]) >> 1
        below = values[middle] < wanted[open_ranges]
        low[open_ranges[below]] = middle[below] + 1
        high[open_ranges[~below]] = middle[~below]
        open_ranges = open_ranges[low[open_ranges] < high[open_ranges]]
    inside = np.flatnonzero(low < ends)
    found = np.full(len(low), -1, np.int64)
    found[inside] = np.where(values[low[inside]] == wanted[inside], low[inside], -1)
    return found


class EliasFano:
    """A non-decreasing sequence of non-negative integers that takes little space.

    The low 0, 8, 16 or 32 bits of each value are stored as they are.  The high parts are a
    bit string in which the i-th one stands at place high part + i; ``ones`` counts the
    ones before each 64-bit word of it.
    """

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, np.int64)
        mean_gap = (int(values[-1]) + 1) // len(values) if len(values) else 1
        width = (mean_gap.bit_length() - 1) / 8
        self.low_bits = 0 if width < 0.5 else 8 if width < 1.5 else 16 if width < 3 else 32
        high = (values >> self.low_bits) + np.arange(len(values))
        bits = np.zeros((int(high[-1]) // 64 + 1 if len(high) else 1) * 64, np.uint8)
        bits[high] = 1
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        self.low = (values & ((1 << self.low_bits) - 1)).astype(f"<u{max(1, self.low_bits // 8)}")
        self.ones = np.append(0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64))[:-1]

    def __len__(self) -> int:
        return len(self.low)

    @cached_property
    def zeros(self) -> np.ndarray:
        """Places of the zeros in the bit string, between one before its start and its end."""
        bits = np.unpackbits(self.high.view(np.uint8), bitorder="little")
        return np.concatenate([[-1], np.flatnonzero(bits == 0), [len(bits)]])

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at some places of the sequence."""
        word = np.searchsorted(self.ones, places, side="right") - 1
        rest = places - self.ones[word]
        bits = self.high[word]
        at = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            lower = bits & np.uint64((1 << width) - 1)
            count = np.bitwise_count(lower)
            above = rest >= count
            rest = rest - count * above
            at += width * above
            bits = np.where(above, bits >> np.uint64(width), lower)
        return (at - places << self.low_bits) + self.low[places]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, or -1.

        The zero after the h-th group of ones ends the values with high part h, so two
        neighbouring zeros bound the few values that are left to compare.
        """
        wanted, zeros = np.asarray(wanted, np.int64), self.zeros
        high = np.minimum(wanted >> self.low_bits, len(zeros) - 2)
        begins = np.minimum(zeros[high] + 1 - high, len(self))
        ends = np.minimum(zeros[high + 1] - high, len(self))
        ends = np.where(wanted >> self.low_bits == high, ends, begins)
        return search_within(self.low, begins, ends, wanted & ((1 << self.low_bits) - 1))
