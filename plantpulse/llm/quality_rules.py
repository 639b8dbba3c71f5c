"""Keep or drop documents by text statistics and by how much their words and word pairs resemble trusted text.

Everything here is built from SQL functions; no document leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.text_arrays import saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
#: Words and word pairs are counted in so many hash buckets.
BUCKETS = 1 << 14
#: Words in the windows whose repetition counts.
REPEAT_WINDOW = 5
#: The threshold for all documents starts from the mean log-likelihood ratio below which this share of the trusted ones lies,
LEAST_TRUSTED = 0.001
#: and lies lower by so many times the way from there to their median, since trusted documents resemble themselves more than others do.
MARGIN = 1.0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, also where `use` refers to it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(text: Column) -> Column:
    """A hash of each word; no words for a null text."""
    words = F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    return F.transform(words, lambda w: F.xxhash64(w))


def with_pairs(words: Column) -> Column:
    """The hashes of words, then one for each two words in a row."""
    return F.concat(words, F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda w, i: F.xxhash64(F.get(words, i), w)))


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that occur twice or more in the text."""
    n = F.size(words)
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WINDOW)])
    windows = F.when(n >= REPEAT_WINDOW, F.transform(F.sequence(F.lit(0), n - REPEAT_WINDOW), window))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, j, e: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
        again = lambda s: F.filter(s, lambda e, j: same(s, j + 1, e) | same(s, j - 1, e))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reached"))
        grow = lambda acc, i: F.struct((acc["total"] + i + REPEAT_WINDOW - F.greatest(i, acc["reached"])).alias("total"), (i + REPEAT_WINDOW).alias("reached"))
        places = F.sort_array(F.transform(bound(ordered, again), lambda e: e["i"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.aggregate(places, start, grow)["total"])

    return F.coalesce(bound(windows, covered), F.lit(0)).cast("long")


def text_statistics(text: Column, ratios: Column) -> Column:
    """A struct of the counts that the base rules look at, 0 for a null text, and the mean of `ratios` over words and word pairs."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    long = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    total = lambda hashes: F.aggregate(hashes, F.lit(0.0), lambda acc, h: acc + F.get(ratios, F.pmod(h, F.lit(BUCKETS)).cast("int")))
    return bound(
        word_hashes(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            long(F.length(text) - F.regexp_count(text, F.lit(SPACE))).alias("word_chars"),
            long(F.regexp_count(text, F.lit(SYMBOL))).alias("n_symbols"),
            long(bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.coalesce(F.try_divide(total(with_pairs(words)), 2 * F.size(words) - 1), F.lit(0.0)).alias("ratio"),
        ),
    )


def bucket_counts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """(bucket, raw, target): how many words and word pairs of all documents and of the trusted ones fall into each bucket."""
    ids = trusted_ids.select("doc_id", F.lit(1).alias("trusted")).distinct()
    marked = docs.join(ids.hint("merge"), "doc_id", "left")  # the ids grow with the corpus, so they are not broadcast
    hashes = marked.select("trusted", F.explode(bound(word_hashes(F.col("text")), with_pairs)).alias("hash"))
    return hashes.groupBy(F.pmod("hash", F.lit(BUCKETS)).cast("int").alias("bucket")).agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row with an array: for each bucket, log p(bucket | trusted) - log p(bucket | corpus).

    The trusted distribution is smoothed towards the corpus, as if BUCKETS more
    words of the corpus were trusted, so a small trusted set judges mildly."""
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(bucket_counts(docs, trusted_ids), "bucket", "left").fillna(0)
    totals = counts.agg(F.collect_list(F.struct("bucket", "raw", "target")).alias("c"), F.sum("raw").alias("raws"), F.sum("target").alias("targets"))
    corpus = lambda e: (e["raw"] + 1) / (F.col("raws") + BUCKETS)
    ratio = lambda e: F.log((e["target"] / corpus(e) + BUCKETS) / (F.col("targets") + BUCKETS))
    return totals.select(F.transform(F.array_sort("c"), ratio).alias("ratios"))


def judge_documents(docs: DataFrame, trusted_ids: DataFrame, least_trusted: float = LEAST_TRUSTED, margin: float = MARGIN) -> DataFrame:
    """(doc_id, text, ...) -> doc_id, the text statistics, base_failed, ratio and kept, one row per row.

    `trusted_ids` (doc_id) names the trusted documents; all of them set the
    target distribution, all documents the corpus distribution. base_failed: under ten words, or more than a fifth of
    the words in repeated windows. ratio is the mean log-likelihood ratio of a
    text's words and word pairs, 0 for a text without any; documents that
    passed the base rules are kept if it reaches the threshold. That lies a
    `margin` below the quantile `least_trusted` of the ratios of trusted
    documents which pass the base rules, so it follows from each corpus, and
    never above 0, where a text is as likely trusted text as any other. Without such documents all that
    pass the base rules are kept.
    """
    docs = docs.select("doc_id", "text")
    ratios = saved(likelihood_ratios(docs, trusted_ids), "likelihood-ratios").scalar()
    scored = docs.select("doc_id", "text", ratios.alias("ratios")).select("doc_id", text_statistics(F.col("text"), F.col("ratios")).alias("s"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = saved(scored.select("doc_id", "s.*").withColumn("base_failed", failed), "text-statistics")
    trusted = judged.where("not base_failed").join(trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    quantiles = trusted.agg(F.percentile_approx("ratio", [least_trusted, 0.5], F.lit(100_000)).alias("q"))
    least = quantiles.select(F.least(F.lit(0.0), F.col("q")[0] - margin * (F.col("q")[1] - F.col("q")[0]))).scalar()
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("ratio") >= least, F.lit(True)))
