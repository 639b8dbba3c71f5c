"""Longest earlier matches against a comparison of every pair of suffixes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plantpulse.llm.previous_factors import longest_previous_factors, previous_smaller

STRINGS = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=6)


def common(symbols, ends, a, b):
    k = 0
    while a + k < ends[a] and b + k < ends[b] and symbols[a + k] == symbols[b + k]:
        k += 1
    return k


@settings(max_examples=300, deadline=None)
@given(STRINGS)
def test_longest_earlier_match(strings):
    symbols = np.array([c for s in strings for c in s], np.int64)
    ends = np.repeat(np.cumsum([len(s) for s in strings], dtype=np.int64), [len(s) for s in strings])
    length, source = longest_previous_factors(symbols, ends)
    for i in range(len(symbols)):
        assert length[i] == max((common(symbols, ends, i, j) for j in range(i)), default=0)
        assert source[i] == -1 if not length[i] else source[i] < i and common(symbols, ends, i, source[i]) == length[i]


@given(st.permutations(range(17)))
def test_previous_smaller(values):
    want = [max((j for j in range(i) if values[j] < v), default=-1) for i, v in enumerate(values)]
    assert previous_smaller(np.array(values), len(values)).tolist() == want
