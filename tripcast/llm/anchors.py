"""Cutting sequences so that equal windows in different texts are cut alike.

Every window of fixed length takes its smallest-hashed gram as its anchor.  Equal windows
have the same anchor at the same place, so texts that share a window also share a gram,
and only about one gram in ``grams per window / 2`` has to be compared between texts.
Consecutive windows with one anchor form a *stretch*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
FIRST, SECOND = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)  # mixing multipliers
HALF = np.uint64(32)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    out = (values ^ values >> HALF) * FIRST
    out ^= out >> HALF
    out *= SECOND
    return out ^ out >> HALF


def powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to exponent ``n``."""
    while len(_powers[0]) <= n:
        have = len(_powers[0])
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(base, have, 2**64))])
    return _powers


class Sums:
    """Hashes of any part of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = powers(len(values))
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=self.total[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))

    def grams(self, length: int) -> np.ndarray:
        """The hash of every gram of ``length`` values."""
        n = len(self.total) - length
        return mixed((self.total[length:] - self.total[:n]) * self.down[:n] + np.uint64(length))


class Stretches(NamedTuple):
    first: np.ndarray  # first window start of each stretch
    last: np.ndarray  # last window start
    at: np.ndarray  # where the anchor gram starts
    anchor: np.ndarray  # its hash
    content: np.ndarray  # hash of everything the stretch's windows cover


def stretches(sums: Sums, window: int, gram: int, ends: np.ndarray | None = None) -> Stretches:
    """The stretches of a sequence, or of several that end at ``ends``, one after the other."""
    size = len(sums.total) - 1
    if size < window:
        none = np.empty(0, np.int64)
        return Stretches(none, none, none, none.view(np.uint64), none.view(np.uint64))
    hashes = sums.grams(gram)
    least, where = hashes, np.arange(len(hashes))
    covered, wanted = 1, window - gram + 1
    while covered < wanted:  # the leftmost smallest gram of ever wider ranges
        step = min(covered, wanted - covered)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        where = np.where(later, where[step:], where[:-step])
        covered += step
    if ends is not None:
        where = np.where(whole_windows(ends, window), where, -1)
    cuts = np.flatnonzero(where[1:] != where[:-1]) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts - 1, [len(where) - 1]])
    at = where[first]
    if ends is not None:
        real = at >= 0
        first, last, at = first[real], last[real], at[real]
    return Stretches(first, last, at, hashes[at], sums.between(first, last + window))


def whole_windows(ends: np.ndarray, window: int) -> np.ndarray:
    """For every window start over sequences that end at ``ends``: does the window end within its own?"""
    size = int(ends[-1])
    own_end = np.repeat(ends, np.diff(ends, prepend=0))[:max(0, size - window + 1)]
    return np.arange(window, window + len(own_end)) <= own_end


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that occur more than once, which are few as a rule."""
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.flatnonzero(np.isin(hashes, np.unique(again))) if len(again) else np.empty(0, np.int64)


def in_document(hashes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one document."""
    return hashes.view(np.uint64) ^ mixed(document.astype(np.uint64) + np.uint64(1))


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column and the row of each."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return lists.flatten(), row


def covered(starts: np.ndarray, window: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window that begins where ``starts`` is true."""
    edge = np.zeros(length + 1, np.int32)
    edge[:len(starts)] += starts
    edge[window:window + len(starts)] -= starts
    return np.cumsum(edge[:length]) > 0


def as_long(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)
