"""Keys that 23-bit words at Hamming distance 2 or less always share.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly
one codeword.  A word takes the index of that codeword as its key and, when it is three
bits away, also the indices of the five codewords four bits away.  Any two words that
differ in at most two bits then have a key in common.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each bit, and the error patterns to undo for each remainder."""
    of_bit = [_remainder(1 << bit) for bit in range(LENGTH)]
    patterns: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            rest = error = 0
            for bit in bits:
                rest, error = rest ^ of_bit[bit], error | 1 << bit
            patterns[rest].append(error)
    width = max(map(len, patterns))
    filled = np.full((len(patterns), width), -1, np.int64)
    for rest, errors in enumerate(patterns):
        filled[rest, :len(errors)] = errors
    return np.array(of_bit, np.int64), filled


def codeword_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` for each codeword near each of the 23-bit ``words``."""
    of_bit, patterns = _tables()
    words = words.astype(np.int64)
    rest = np.zeros(len(words), np.int64)
    for bit in range(LENGTH):
        rest ^= (words >> bit & 1) * of_bit[bit]
    errors = patterns[rest]
    rows, columns = np.nonzero(errors >= 0)
    return rows, (words[rows] ^ errors[rows, columns]) >> CHECK_BITS
