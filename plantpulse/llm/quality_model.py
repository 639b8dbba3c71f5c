"""Score documents by a supervised subword model.

A document is the average of learned vectors of its hashed words and character
n-grams; a softmax layer turns the average into the chance of each label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from plantpulse.llm.text_arrays import EXACT_CODES, NOT_SPACE, U, find_words, running_hash, span_hash, text_blocks

#: Words take one half of the buckets, character n-grams the other; in bucket 0 is any word that repeats the one before.
BUCKETS = 1 << 16
CHARACTERS = 4
#: The model is fitted on so many labelled documents at most, chosen by hash.
TRAINING_DOCUMENTS = 4000
#: Documents that score less are taken for label 0.
LEAST_SCORE = 0.3
DIMENSIONS, EPOCHS, BATCH, RATE = 8, 12, 32, 1.0


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a block of texts, and the text of each."""
    half = U(BUCKETS // 2 - 1)
    starts, ends, before = find_words(data, offsets, NOT_SPACE)
    words = span_hash(running_hash(data, EXACT_CODES), starts, ends) & half
    word_rows = np.repeat(np.arange(len(before) - 1), np.diff(before))
    stutters = word_rows[1:][(words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])]
    grams = np.zeros(max(0, len(data) - CHARACTERS + 1), np.uint32)
    for k in range(CHARACTERS):
        grams |= data[k : k + len(grams)].astype(np.uint32) << np.uint32(8 * k)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(grams)]
    inside = np.arange(len(grams)) + CHARACTERS <= offsets[rows + 1] if len(grams) else np.zeros(0, bool)
    hashed = (grams[inside] * np.uint32(0x9E3779B1)) >> np.uint32(17)
    buckets = [np.zeros(len(stutters), np.int64), words.astype(np.int64), hashed.astype(np.int64) + BUCKETS // 2]
    return np.concatenate(buckets), np.concatenate([stutters, word_rows, rows[inside]])


def _sparse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct buckets and their shares."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column("text")):
            bucket, row = features(data, offsets)
            key, count = np.unique(row * BUCKETS + bucket, return_counts=True)
            row = key // BUCKETS
            bounds = np.searchsorted(row, np.arange(end - first + 1))
            share = count / np.bincount(row, count, end - first)[row]
            lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(kind)))
            yield pa.record_batch([batch.column("label").slice(first, end - first), lists(key % BUCKETS, np.int32), lists(share, np.float32)], names=["label", "buckets", "shares"])


def fit(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray], seed: int = 1) -> tuple[np.ndarray, float]:
    """Train by stochastic gradient descent; returns what each bucket adds to the log-odds of label 1, and the bias.

    Softmax over two labels depends on the difference of their scores only, so
    the trained vectors and output layer reduce to one number a bucket.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps, step = max(1, EPOCHS * -(-len(labels) // BATCH)), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            ids, weights = np.concatenate([buckets[i] for i in chosen]), np.concatenate([shares[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(buckets[i]) for i in chosen])
            hidden = np.stack([np.bincount(owner, weights * vectors[ids, d], len(chosen)) for d in range(DIMENSIONS)], 1)
            scores = hidden @ output + bias
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(chosen)), labels[chosen]] -= 1
            rate = RATE * (1 - step / steps)
            back = chance @ output.T
            output -= rate * hidden.T @ chance
            bias -= rate * chance.mean(0)
            for d in range(DIMENSIONS):
                vectors[:, d] -= rate * np.bincount(ids, weights * back[owner, d], BUCKETS)
            step += 1
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on (doc_id, label) rows, label 0 or 1; other labels are ignored. At most TRAINING_DOCUMENTS texts are read."""
    chosen = labels.select("doc_id", F.col("label").cast("int")).where("label in (0, 1)").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    table = sample.mapInArrow(_sparse, "label int, buckets array<int>, shares array<float>").toArrow().combine_chunks()
    # the order rows arrive in must not matter
    rows = sorted(zip(table["label"].to_pylist(), (b.values.to_numpy() for b in table["buckets"]), (s.values.to_numpy() for s in table["shares"])), key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))
    if not rows:
        return np.zeros(BUCKETS), 0.0
    return fit(np.array([r[0] for r in rows]), [r[1] for r in rows], [r[2] for r in rows])


def score(docs: DataFrame, model: tuple[np.ndarray, float], into: str = "score") -> DataFrame:
    """`docs` with a column `into`: the chance of label 1, from the whole text. A null or empty text gets the score of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, bias = shared.value
        for batch in batches:
            found = [np.zeros(0)]
            for first, end, data, offsets in text_blocks(batch.column("text")):
                bucket, row = features(data, offsets)
                mean = np.bincount(row, odds[bucket], end - first) / np.maximum(np.bincount(row, minlength=end - first), 1)
                found.append(1 / (1 + np.exp(-(mean + bias))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], names=[*batch.schema.names, into])

    docs = docs.drop(into)
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DoubleType())]))
