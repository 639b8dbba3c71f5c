"""The audit of filter orders against playing every document through every order in plain Python."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from plantpulse.llm.filter_audit import audit_filters


def failures(rows):
    """The letters of the filters that each row fails."""
    smallest = {}
    for r in rows:
        if r["doc_id"] is not None:
            key = r["text"] or ""
            smallest[key] = min(smallest.get(key, r["doc_id"]), r["doc_id"])
    found = []
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        found.append(fails + "E" * (r["doc_id"] is not None and smallest[text] < r["doc_id"]))
    return found


def played(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    total, removals = Counter(), Counter()
    for r, fails in zip(rows, failures(rows)):
        part = r["lang"] or ""
        for order in permutations("ABCDE"):
            alive = True
            for step, letter in enumerate(order, 1):
                key, removed = (part, "".join(order), step), alive and letter in fails
                total[key, "redundant"] += letter in fails and not alive
                total[key, "unique_fails"] += fails == letter
                total[key, "removed"] += removed
                total[key, "good_lost"] += removed and r["doc_id"] in good
                total[key, "toxic_lost"] += removed and r["doc_id"] in toxic
                alive = alive and not removed
                total[key, "kept"] += alive
                removals[part, letter] += removed
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    keys = [(part, "".join(o), s) for part in {r["lang"] or "" for r in rows} for o in permutations("ABCDE") for s in range(1, 6)]
    return {k: tuple(total[k, n] for n in names) + (removals[k[0], k[1][k[2] - 1]],) for k in keys}


def results(df):
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_tables(spark, sf001, odd, scale):
    folder = odd if scale == "odd" else sf001
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    want = played([r.asDict() for r in docs.collect()], [(r.doc_id, r.quality, r.toxic) for r in labels.collect()])
    assert results(audit_filters(docs, labels)) == want


def test_odd_rows_and_clashing_columns(spark):
    # Made-up texts, each failing another mix of the filters.
    rng = random.Random(2)
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", " \n\t", long, long, long + " #", "A" * 900 + " " + long, "x " * 200, "X# " * 300, "é" * 99_000, long.replace(" ", "\x0b"), long.replace(" ", " ")]
    rows = [{"doc_id": i if i != 5 else None, "text": t, "lang": rng.choice([None, "", "en", "de"])} for i, t in enumerate(texts * 3)]
    labels = [(0, 1, None), (3, 1, 1), (3, 0, 0), (4, None, 1), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(r["doc_id"], r["text"], r["lang"], 1, 2, 3) for r in rows], "doc_id long, text string, lang string, mask int, part int, good int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert results(audit_filters(docs, known)) == played(rows, labels)
    assert audit_filters(docs.limit(0), known).collect() == []
    assert len(audit_filters(docs, known.limit(0)).collect()) == 600 * 3
