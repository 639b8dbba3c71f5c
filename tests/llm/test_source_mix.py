"""Targets against the sharing rule done step by step; budgets, repeats and odd rows."""

import re
from collections import defaultdict

import pytest

from plantpulse.llm.source_mix import mix_sources


def shared_by_steps(sizes, weights, share, most):
    """Share by weight, cut what is above the most, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while left > 1e-6 and free:
        unit = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def check(rows, docs):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    by_id = {r.doc_id: r for r in rows}
    for d in docs:
        r = by_id[d.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) and r.taken <= 2 * r.size
        sizes[d.source] += r.size
        taken[d.source] += r.taken
        largest[d.source] = max(largest[d.source], r.size)
    want = shared_by_steps(sizes, (5, 2, 1), 1.5, 2)
    for d in docs:
        assert by_id[d.doc_id].source_size == sizes[d.source]
        assert by_id[d.doc_id].target == pytest.approx(want[d.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1


def test_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = mix_sources(docs).collect()
        check(rows, docs.collect())
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_odd_rows(spark):
    rows = [(1, None, "a", 0), (2, "", "a", 0), (3, "x y", None, 0), (4, "x", "b", 0), (4, "x", "b", 0), (None, "p q r", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    got = mix_sources(docs).collect()
    assert len(got) == 6 and all(r.taken <= 2 * r.size for r in got)
    assert mix_sources(docs.limit(0)).collect() == []
    assert [r.taken for r in mix_sources(docs.limit(2)).collect()] == [0, 0]


def test_documents_of_more_weight_come_first(spark):
    rows = [(i, f"one two {i}", "a", [0.1, 0.9, None, float("nan"), -1.0, float("inf")][i % 6]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double")
    got = mix_sources(docs, share=0.4, quality="score").collect()
    taken = [0] * 6
    for r in got:
        taken[r.doc_id % 6] += r.taken > 0
    # 2400 of 6000: the 1000 of endless weight, then n of weight w by 1 - exp(-w t), where t gives 1400 in all
    assert taken[5] == 1000 and taken[1] > 950 and 330 < taken[0] < 480 and taken[2:5] == [0, 0, 0]
    low = spark.createDataFrame([(i, "a b c", "x", 0.01) for i in range(3000)], "doc_id long, text string, source string, score double")
    assert sum(r.taken for r in mix_sources(low, share=0.5, quality="score").collect()) == pytest.approx(4500, abs=3)
