"""Text statistics against plain counts; verdicts on made-up clean and junk texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from plantpulse.llm.quality_rules import BUCKETS, bucket_counts, judge_documents, with_pairs, word_hashes


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def statistics(rows):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}


def test_given_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
        rows = judge_documents(docs, labels.where("quality = 1")).collect()
        assert statistics(rows) == {r.doc_id: counted(r.text) for r in docs.collect()}


def test_junk_is_dropped_and_odd_rows_have_results(spark):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(300)]
    good = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(60)]
    junk = [" ".join(f"x{rng.random()}" for _ in range(80)) for _ in range(20)]
    odd = [None, "", " \n\t ", "a b c d e a b c d e", "one two three four five six seven eight nine ten\x0bone", "a " * 5000, "é ß\n\né ß \né ß"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(good + junk + odd)], "doc_id long, text string, n_words int")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] + [(None,)], "doc_id long")
    rows = judge_documents(docs, trusted).collect()
    assert statistics(rows) == {i: counted(t) for i, t in enumerate(good + junk + odd)}
    assert all(r.kept == (r.doc_id < 60) for r in rows if r.doc_id < 80)
    assert judge_documents(docs.limit(0), trusted).collect() == []
    assert len(judge_documents(docs, trusted.limit(0)).collect()) == len(rows)


def test_every_trusted_document_counts(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('word', id % 7, ' rare', id) as text").cache()
    counts = bucket_counts(docs, docs.select("doc_id")).collect()
    assert sum(r.raw for r in counts) >= 12000 and all(r.raw == r.target for r in counts)


def test_order_of_words_counts(spark):
    # Made-up texts: all use the same words, the last twenty repeat each of them four times.
    word = lambda i: f"word{i % 300}"
    good = [" ".join(word(5 * k + i) for i in range(80)) for k in range(60)]
    stuttering = [" ".join(word(15 * k + i // 4) for i in range(80)) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + stuttering)), "doc_id long, text string")
    rows = judge_documents(docs, docs.where("doc_id < 60")).collect()
    assert not any(r.base_failed for r in rows)
    assert max(r.ratio for r in rows if r.doc_id >= 60) < min(r.ratio for r in rows if r.doc_id < 60) - 0.1


def test_ratios_and_threshold_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(40 + 10 * (k % 3))], k=30)) for k in range(90)]
    trusted = {i for i in range(90) if i % 3 == 0}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hashes = docs.select("doc_id", with_pairs(word_hashes(F.col("text"))).alias("h")).collect()
    found = {r.doc_id: [h % BUCKETS for h in r.h] for r in hashes}
    raw, target = Counter(b for h in found.values() for b in h), Counter(b for i in trusted for b in found[i])
    corpus = lambda b: (raw[b] + 1) / (sum(raw.values()) + BUCKETS)
    ratio = lambda b: math.log((target[b] / corpus(b) + BUCKETS) / (sum(target.values()) + BUCKETS))
    want = {i: sum(map(ratio, h)) / len(h) for i, h in found.items()}
    rows = judge_documents(docs, docs.where("doc_id % 3 = 0"), least_trusted=0.5, margin=0.3).collect()
    assert all(abs(r.ratio - want[r.doc_id]) < 1e-9 for r in rows)
    passed = sorted(want[r.doc_id] for r in rows if r.doc_id in trusted and not r.base_failed)
    least = min(0.0, passed[math.ceil(len(passed) / 2) - 1]) - 1e-9
    assert all(r.kept == (not r.base_failed and want[r.doc_id] >= least) for r in rows)
