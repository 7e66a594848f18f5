"""Suffix arrays in linear time, without recursion, by grouping suffixes first.

Suffixes with the same longest Lyndon prefix form a group.  Groups are taken from the
highest to the lowest: each of their suffixes points to the nearest earlier suffix of a
lower group, and what is pointed at moves into a new group just above its old one.  One
pass in ascending order then emits the order within each group.
"""

from __future__ import annotations

from collections import defaultdict


def _lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each suffix's group, the groups in descending order, and the previous-smaller pointers."""
    by_symbol = defaultdict(list)
    for i, symbol in enumerate(symbols):
        by_symbol[symbol].append(i)
    members = [by_symbol[symbol] for symbol in sorted(by_symbol)]
    group = [0] * len(symbols)
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    # For place p = position + 1: itself, or a place further left once its group is done.
    left = list(range(len(symbols) + 1))
    smaller = [-1] * len(symbols)
    order, current = [], len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = own
        order.append(current)
        for i in own:
            left[i + 1] = i
        pointed: dict[int, int] = {}
        for i in own:
            place = i
            while left[place] != place:
                left[place] = place = left[left[place]]
            left[i + 1] = place
            smaller[i] = place - 1
            if place:
                pointed[place - 1] = pointed.get(place - 1, 0) + 1
        moved = defaultdict(list)
        for i, times in pointed.items():
            moved[times, group[i]].append(i)
        for times, old in sorted(moved, reverse=True):  # more pointers: further above the old group
            new, over = len(members), above[old]
            members.append(moved[times, old])
            for i in members[new]:
                group[i] = new
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
        current = below[current]
    return group, order, smaller


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of the suffixes of ``symbols`` in ascending order.

    The last symbol must be smaller than all others.
    """
    if not symbols:
        return []
    group, order, smaller = _lyndon_groups(symbols)
    size = [0] * (max(order) + 1)
    for g in group:
        size[g] += 1
    free, at = [0] * len(size), 0
    for g in reversed(order):
        free[g], at = at, at + size[g]
    out, waiting = [-1] * len(symbols), [True] * len(symbols)
    out[0], waiting[-1] = len(symbols) - 1, False
    for k in range(len(symbols)):
        i = out[k] - 1
        while i >= 0 and waiting[i]:
            g = group[i]
            out[free[g]], waiting[i] = i, False
            free[g] += 1
            i = smaller[i]
    return out
