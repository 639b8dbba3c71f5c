"""Repeated passages against a count of every passage of every text."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from plantpulse.llm.substring_dedup import RUN_BLOCK_BYTES, pieces_to_compare, remove_repeats, repeated_spans, seen_runs


def counted(rows, least, keep_first=False):
    """Passages by where they start, in the order of the rows."""
    places = defaultdict(list)
    texts = [(i, (t or "").encode()) for i, t in rows]
    for n, (_, data) in enumerate(texts):
        for s in range(len(data) - least + 1):
            places[data[s : s + least]].append((n, s))
    drop = [bytearray(len(data)) for _, data in texts]
    for found in places.values():
        if len(found) > 1:
            for n, s in found[keep_first:]:
                drop[n][s : s + least] = b"\1" * least
    for (doc_id, data), gone in zip(texts, drop):
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield doc_id, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)


def result(frame):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in frame.collect())


def test_all_copies_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 350").cache()
    want = sorted(counted([(r.doc_id, r.text) for r in docs.collect()], 200))
    assert sum(w[2] > 0 for w in want) > 20
    assert result(remove_repeats(docs.repartition(3), keep_first=False)) == want


def test_made_up_overlaps_periods_and_odd_rows(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefghé \n\0", k=n))
    passages = [text(n) for n in (64, 65, 70, 100, 200, 500)]
    rows = [text(rng.randrange(80)) + "".join(rng.choice(passages)[rng.randrange(9) :] + text(rng.randrange(60)) for _ in range(rng.randrange(1, 4))) for _ in range(60)]
    rows += [None, "", "a" * 64, "b" * 65, "c" * 300, "xy" * 100, passages[3][:64], rows[0], rows[0]]
    rows = [(i, t) for i, t in enumerate(rows)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, anchor string")
    assert result(remove_repeats(docs, least=64, keep_first=False)) == sorted(counted(rows, 64))
    assert remove_repeats(docs.limit(0)).collect() == []


def test_one_copy_of_each_passage_stays(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = text(150)
    rows = [(i, text(90) + shared + text(90)) for i in range(12)] + [(20, shared), (21, shared)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = [r.doc_id for r in docs.selectExpr("doc_id", "xxhash64(doc_id, text) as k").orderBy("k").collect()]
    texts = dict(rows)
    want = sorted(counted([(i, texts[i]) for i in order], 100, keep_first=True))
    assert result(remove_repeats(docs, least=100)) == want


def test_runs_around_a_frequent_passage_do_not_meet_in_one_group(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = text(300)
    texts = [text(90) + shared[rng.randrange(3) :] + text(90) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string").repartition(4).cache()
    pieces = pieces_to_compare(docs, seen_runs(docs, 100, False, group_passages=2000), 100)
    largest = pieces.groupBy("anchor").agg(F.sum(F.coalesce(F.length("bytes") - 99, F.lit(1))).alias("n")).agg(F.max("n")).first()[0]
    assert largest <= 2000
    for keep_first in (False, True):
        gone = [bytearray(len(t)) for t in texts]
        for r in repeated_spans(docs, 100, keep_first, group_passages=2000).collect():
            gone[r.row_key][r.start : r.end] = b"\1" * (r.end - r.start)
        want = counted(enumerate(texts), 100, keep_first)
        assert [bytes(b for b, g in zip(t.encode(), drop) if not g) for t, drop in zip(texts, gone)] == [w[4] for w in want]


def test_texts_longer_than_a_part(spark):
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefgh ", k=5_000_000))
    edge = RUN_BLOCK_BYTES - 150
    texts = [long, "<" + long[edge : edge + 300] + ">", "-" * 6_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeats(docs, keep_first=False).collect()}
    assert bytes(got[0].kept).decode() == long[:edge] + long[edge + 300 :]
    assert (bytes(got[1].kept), bytes(got[2].kept)) == (b"<>", b"")
    assert [got[i].n_spans for i in range(3)] == [1, 1, 1]
