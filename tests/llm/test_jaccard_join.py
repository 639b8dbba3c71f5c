"""Groups of linked documents against a comparison of all pairs."""

import random
import re

from plantpulse.llm import jaccard_join
from plantpulse.llm.jaccard_join import jaccard_groups


def by_all_pairs(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    top = {d: d for d in sets}

    def root(d):
        while top[d] != d:
            d = top[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                top[y] = x
    return {(d, len(sets[d]), root(d)) for d in ids}


def corpus():
    """Made-up texts: copies with a few words changed, of many lengths, around the threshold."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for length in (1, 2, 3, 4, 9, 11, 12, 13, 15, 20, 25, 30, 40, 60, 120, 400):
        for _ in range(4):
            base = rng.choices(vocabulary, k=length)
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.choice([0, 0, 1, 1, 2, length // 40, length // 25])):
                    copy[rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])] = rng.choice(vocabulary)
                rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, " \n"), (len(rows) + 3, rows[70][1].upper())]
    return rows


def test_groups_equal_those_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((3, 90), (5, 80), (1, 100)):
        got = {tuple(r) for r in jaccard_groups(docs, width, percent).collect()}
        assert got == by_all_pairs(rows, width, percent)


def test_shared_passages_give_no_hints(spark):
    """Made-up texts: one passage in a third of every text, and some near copies among them."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(50)]
    rows = []
    for _ in range(60):
        own = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        for _ in range(rng.choice([1, 1, 2, 3])):
            copy = list(own)
            copy[rng.randrange(100)] = "changed"
            rows.append((len(rows), " ".join(copy + passage)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    want = by_all_pairs(rows, 5, 80)
    assert len({top for _, _, top in want}) == 60
    assert {tuple(r) for r in jaccard_groups(docs).collect()} == want
    hints = jaccard_join._hints(docs, 5, 80)
    met = jaccard_join.connected_components(hints.toDF("a", "b")).join(hints.selectExpr("set_key as node").distinct(), "node")
    assert met.groupBy("component").count().agg({"count": "max"}).first()[0] <= len(rows) // 10


def test_sliced_groups_and_one_document_of_each(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "SLICE_SHINGLES", 300)
    want = by_all_pairs(rows, 5, 80)
    assert {tuple(r) for r in jaccard_groups(docs).collect()} == want
    kept = jaccard_join.keep_one_of_each_group(docs.unionByName(docs.limit(20)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({top for _, _, top in want})


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "x"), (1, "a b c d e", "x"), (None, "a b c d e", "y"), (None, "q r s t", "z")], "doc_id long, text string, set_key string")
    got = sorted((tuple(r) for r in jaccard_groups(docs, 3, 90).collect()), key=str)
    assert got == sorted([(1, 3, 1), (1, 3, 1), (None, 3, 1), (None, 2, None)], key=str)
    assert jaccard_groups(docs.limit(0)).collect() == []
