"""Longest earlier match of every suffix of several strings at once, in numpy.

Strings are given as one array of symbols and the end of each symbol's string.
In suffix order, the longest match of a suffix with one that starts earlier is
with the nearest such suffix on either side: the previous and the next one with a
smaller start.
"""

from __future__ import annotations

import numpy as np


def _dense(values: np.ndarray) -> np.ndarray:
    """Ranks from 1; equal values share one."""
    return np.unique(values, return_inverse=True)[1] + 1


def prefix_ranks(symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For the prefixes of 1, 2, 4, ... symbols of all suffixes, their ranks; a suffix that ends sooner counts as it is."""
    n = len(symbols)
    at = np.arange(n)
    ranks = [_dense(symbols)]
    while 1 << len(ranks) < 2 * int((ends - at).max(initial=1)):
        reach = at + (1 << (len(ranks) - 1))
        then = np.where(reach < ends, ranks[-1][np.minimum(reach, n - 1)], 0)
        ranks.append(_dense(ranks[-1] * (n + 1) + then))
    return ranks


def common_prefix(ranks: list[np.ndarray], ends: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Symbols that the suffixes at `one` and `other` have in common, pair by pair."""
    one, other, start = one.copy(), other.copy(), one
    last = len(ends) - 1
    stop_one, stop_other = ends[one], ends[other]
    for level in range(len(ranks) - 1, -1, -1):
        same = (one < stop_one) & (other < stop_other) & (ranks[level][np.minimum(one, last)] == ranks[level][np.minimum(other, last)])
        step = np.where(same, np.minimum(1 << level, stop_one - one), 0)
        one, other = one + step, other + step
    return one - start


def previous_smaller(values: np.ndarray, reach: int) -> np.ndarray:
    """For each place the nearest one before it that holds a smaller value, or -1; one more than `reach` places away may be missed."""
    lows = [values]  # the least of the 1, 2, 4, ... values up to each place
    while 1 << len(lows) <= min(reach, len(values)):
        low, step = lows[-1].copy(), 1 << (len(lows) - 1)
        np.minimum(low[step:], lows[-1][:-step], out=low[step:])
        lows.append(low)
    at = np.arange(len(values)) - 1
    for level in range(len(lows) - 1, -1, -1):
        none = (at >= 0) & (lows[level][np.maximum(at, 0)] > values)
        at = np.where(none, np.maximum(at - (1 << level), -1), at)
    return np.where((at >= 0) & (values[np.maximum(at, 0)] < values), at, -1)


def longest_previous_factors(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(length, source): the longest match of each suffix with an earlier one, and where that starts; 0 and -1 without any.

    Matches may overlap the suffix but don't go on beyond the end of a string.
    """
    n = len(symbols)
    length, source = np.zeros(n, np.int64), np.full(n, -1)
    if not n:
        return length, source
    ranks = prefix_ranks(symbols, ends)
    order = np.argsort(ranks[-1], kind="stable")
    most = int(np.bincount(ranks[0]).max())  # suffixes that share their first symbol stand together
    before, after = previous_smaller(order, most), n - 1 - previous_smaller(order[::-1], most)[::-1]
    for near in (before, after):
        some = np.flatnonzero((near >= 0) & (near < n))
        here, there = order[some], order[near[some]]
        common = common_prefix(ranks, ends, here, there)
        longer = common > length[here]
        length[here[longer]], source[here[longer]] = common[longer], there[longer]
    return length, source
