"""Fingerprints of made-up texts: equal texts agree, likeness follows the share of common terms, frequent and rare words don't count."""

import random

from pyspark.sql import functions as F

from plantpulse.llm.fingerprints import fingerprint_documents, hashed_terms, lexicon, likeness
from plantpulse.llm.hash_sets import in_set
from plantpulse.llm.text_arrays import saved


def prints(docs, terms):
    return {r.doc_id: r.fingerprint for r in fingerprint_documents(docs, terms).collect()}


def alike(spark, pairs):
    df = spark.createDataFrame(pairs, "one string, other string")
    return [r[0] for r in df.select(likeness(F.col("one"), F.col("other"))).collect()]


def test_lexicon_holds_terms_within_the_band(spark):
    texts = [f"every tenth{i % 10} half{i % 2} pair{i // 2} single{i}" for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = spark.createDataFrame([(w,) for w in sorted({w for t in texts for w in t.split()})], "word string")
    terms = saved(lexicon(docs, least_share=0.002, most_share=0.2), "lexicon")
    known = words.select("word", terms.scalar().alias("bits"), F.get(hashed_terms(F.col("word")), F.lit(0)).alias("h")).where(in_set(F.col("bits"), F.col("h"))).select("word")
    assert {r.word for r in known.collect()} == {f"tenth{i}" for i in range(10)} | {f"pair{i}" for i in range(500)}


def test_likeness_follows_common_terms(spark):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(3000)]
    texts = []
    for size in (30, 200, 1500):
        for _ in range(20):
            words = rng.sample(vocabulary, size)
            near = words[: size - size // 20] + rng.sample(vocabulary, size // 20)
            half = words[: size // 2] + rng.sample(vocabulary, size // 2)
            texts += [words, words[::-1], near, half, rng.sample(vocabulary, size)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = prints(docs, saved(lexicon(docs, least_share=0.0, most_share=1.0), "lexicon"))
    groups = [alike(spark, [(found[i], found[i + k]) for i in range(0, len(texts), 5)]) for k in range(1, 5)]
    same, near, half, other = (sum(g) / len(g) for g in groups)
    assert same == 1.0 and near > 0.7 and 0.2 < half < 0.6 and other < half - 0.1


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "the", "The", "the the", "one two", "é ß", "x" * 1_000_000, "word " * 400_000]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, hash string, bits int")
    terms = saved(lexicon(docs), "lexicon")
    found = prints(docs, terms)
    assert found[0] == found[1] == found[2] and found[3] == found[4] == found[5]
    assert len(set(found.values())) == 6
    assert alike(spark, [(found[0], found[1]), (found[0], found[3]), (found[6], found[7])]) == [1.0, 0.0, 0.0]
    assert fingerprint_documents(docs, terms).columns == [*docs.columns, "fingerprint"]
    nothing = docs.limit(0)
    assert prints(nothing, terms) == {} and prints(docs, saved(lexicon(nothing), "lexicon"))[3] == found[3]
