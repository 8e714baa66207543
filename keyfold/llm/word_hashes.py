"""Hashes of words and of runs of words, as arrays."""

from __future__ import annotations

import numpy as np
import xxhash

FACTOR = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 1_000_000


class WordHashes(dict):
    """64-bit hashes of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of_words(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word."""
    count = max(0, len(hashes) - size + 1)
    mixed = np.zeros(count, np.uint64)
    for place in range(size):
        mixed = mixed * FACTOR + hashes[place : place + count]
    mixed ^= mixed >> np.uint64(32)
    return mixed * FACTOR
