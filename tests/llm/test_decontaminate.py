"""Benchmark passages against a search for every window in every text."""

import re

from plantpulse.llm.decontaminate import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def searched(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(len(words) - window + 1) if len(words) > window else [0] * bool(words):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        yield doc_id, len(words), len(hit), sorted(str(x) for x in found if x is not None)


def result(frame):
    return sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in frame.collect())


def test_given_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = sorted(searched([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()]))
    assert sum(w[2] > 0 for w in want) > 5
    assert result(benchmark_hits(docs, items)) == want


def test_short_items_overlaps_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(14))
    items = [(1, long), (2, "Été! 42"), (3, "one"), (4, None), (5, "--"), (6, "a a a a"), (None, "lone x y"), (1, long), (7, " ".join(f"w{i}" for i in range(10)))]
    docs = [
        (1, "x " + long.upper() + " y " + long), (2, "an été-42 and ONE"), (3, None), (4, ""), (5, "a a a a a a b a a a"),
        (6, "w0 w1 w2 w3 w4 w5 w6 w7 w8"), (7, "so lone x,y"), (8, "one"), (8, "one"), (9, "one " * 3000),
    ]
    documents = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, token string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert result(benchmark_hits(documents, benchmark)) == sorted(searched(docs, items))
    assert [r.n_hit for r in benchmark_hits(documents, benchmark.limit(0)).collect()] == [0] * len(docs)
    assert benchmark_hits(documents.limit(0), benchmark).collect() == []
