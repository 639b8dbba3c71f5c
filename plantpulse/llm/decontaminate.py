"""Find benchmark passages in documents by an exact, prefix-filtered join.

Every window of an item is a short run of words. Its rarest shingle in the
corpus must occur wherever the window does, so that shingle alone is joined;
the bounds on its position and the exact comparison of the window follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.text_arrays import (
    ALPHANUMERIC, FOLDED_CODES, U, find_words, running_hash, saved, shingle_hashes, span_hash, text_blocks,
)

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words in a shingle; shorter items have one shingle of all their words.
SHINGLE = 3
#: Size of the filter that tells document shingles which may be looked for: 2 MB whatever the benchmark.
FILTER_BITS = 1 << 24


def _item_windows(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = WORD.findall((text or "").encode().lower())
                for i in range(len(words) - window + 1) if len(words) > window else [0] * bool(words):
                    part = words[i : i + window]
                    data = b" ".join(part)
                    hashes = _word_hashes(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
                    rows += [(item, data.decode(), len(part), k, int(h)) for k, h in enumerate(shingle_hashes(hashes, min(SHINGLE, len(part))).view(np.int64))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (batch.column("item_id").type, pa.string(), pa.int32(), pa.int32(), pa.int64()))], names=["item_id", "window", "length", "place", "token"])

    return run


def _word_hashes(data: np.ndarray, offsets: np.ndarray):
    starts, ends, before = find_words(data, offsets, ALPHANUMERIC)
    return span_hash(running_hash(data, FOLDED_CODES), starts, ends), starts, ends, before


def shingle_filter(tokens: DataFrame) -> np.ndarray:
    """A bit for each token; made by merging bits, so its size is fixed."""
    bit = F.pmod("token", F.lit(FILTER_BITS))
    words = tokens.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(token, 64) as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(U)


def _positions(hashes: np.ndarray, before: np.ndarray, length: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shingles that pass the filter, and their hashes; none reaches into the next row."""
    tokens = shingle_hashes(hashes, length)
    slot = tokens & U(FILTER_BITS - 1)
    at = np.flatnonzero((bits[slot >> U(6)] >> (slot & U(63))) & U(1))
    row = np.searchsorted(before, at, "right") - 1
    at = at[at + length <= before[row + 1]]
    return at, tokens[at].view(np.int64)


def _count(bits, lengths: list[int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                hashes, _, _, before = _word_hashes(data, offsets)
                found = np.concatenate([_positions(hashes, before, n, bits.value)[1] for n in lengths])
                token, count = np.unique(found, return_counts=True)
                yield pa.record_batch([token, count], names=["token", "count"])

    return run


def _candidates(bits, lengths: list[int], window: int):
    """A row for each document, and one for each shingle that may start a match, with the words around it."""
    names = ["row_key", "doc_id", "n_words", "at", "token", "lead", "around"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column("text")):
                hashes, starts, ends, before = _word_hashes(data, offsets)
                rows = batch.slice(first, end - first)
                none = pa.nulls(end - first, pa.int64())
                yield pa.record_batch([rows.column("row_key"), rows.column("doc_id"), np.diff(before), none, none, none, none.cast(pa.string())], names=names)
                for n in lengths:
                    at, token = _positions(hashes, before, n, bits.value)
                    row = np.searchsorted(before, at, "right") - 1
                    low = np.maximum(before[row], at - window + n)
                    high = np.minimum(before[row + 1], at + window)
                    around = [" ".join(bytes(data[starts[k] : ends[k]]).lower().decode() for k in range(a, b)) for a, b in zip(low.tolist(), high.tolist())]
                    take = pa.array(row)
                    yield pa.record_batch(
                        [rows.column("row_key").take(take), rows.column("doc_id").take(take), pa.nulls(len(at), pa.int64()), at - before[row], token, at - low, pa.array(around, pa.string())], names=names
                    )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, text, ...) -> (row_key, doc_id, n_words, n_hit, n_items, item_ids), one row per row.

    Words are runs of ASCII letters and digits, lower-cased, and of all
    characters beyond ASCII. An item's windows are its runs of `window` words,
    or all its words if fewer. n_hit counts the document's words inside any
    occurrence of a window; item_ids are the items with an occurring window,
    as sorted strings. Null texts have no words; items without words match
    nothing; hits of items with a null id count as words only. Repeated rows
    get the same result.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    items = benchmark.select("item_id", "text")
    kind = dict(items.dtypes)["item_id"]
    shingles = saved(items.mapInArrow(_item_windows(window), f"item_id {kind}, window string, length int, place int, token long"), "benchmark-shingles")
    lengths = sorted(min(r[0], SHINGLE) for r in shingles.select(F.least("length", F.lit(SHINGLE))).distinct().collect()) or [SHINGLE]
    share = docs.sparkSession.sparkContext.broadcast

    counts = docs.mapInArrow(_count(share(shingle_filter(shingles)), lengths), "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    rarest = F.min_by(F.struct("place", "token"), F.struct(F.coalesce("count", F.lit(0)), "token", "place"))
    needed = shingles.join(counts, "token", "left").groupBy("item_id", "window", "length").agg(rarest.alias("r")).select("item_id", "window", "length", "r.*")
    needed = saved(needed, "benchmark-needed")

    schema = "row_key long, doc_id long, n_words long, at long, token long, lead long, around string"
    found = saved(docs.mapInArrow(_candidates(share(shingle_filter(needed)), lengths, window), schema), "benchmark-candidates")
    inside = F.expr("array_join(slice(split(around, ' '), cast(lead - place + 1 as int), length), ' ') = window")
    matches = (
        found.where("token is not null").join(needed, "token")
        .where(F.when(F.col("lead") >= F.col("place"), inside).otherwise(False))
        .select("row_key", "item_id", (F.col("at") - F.col("place")).alias("start"), "length").distinct()
    )
    # a word counts once, for the first window over it
    reached = "max(start + length) over (partition by row_key order by start, length rows between unbounded preceding and 1 preceding)"
    spans = matches.groupBy("row_key", "start").agg(F.max("length").alias("length")).withColumn("reached", F.expr(reached))
    new_words = F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest("start", F.coalesce("reached", F.lit(0))))
    n_hit = spans.groupBy("row_key").agg(F.sum(new_words).alias("n_hit"))
    items_of = matches.groupBy("row_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hits = n_hit.join(items_of, "row_key")
    return (
        found.where("token is null").join(hits, "row_key", "left")
        .select("row_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )
