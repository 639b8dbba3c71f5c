"""Fingerprints of documents from the terms that tell texts apart.

Terms found in very many or very few documents are ignored. The others make
up a lexicon, from which random subsets are drawn, dense and sparse ones; a
fingerprint has a hash for each subset, over those of its terms that the text
uses, after one over all of them. Texts that differ in a few terms thus keep most of their hashes. All
steps are SQL functions; no document leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.hash_sets import PLACES, constant, hash_set, in_set
from plantpulse.llm.quality_rules import WORD, bound

#: Terms count if they stand in this share of all documents: natural logarithms of 1 / share between 1.6 and 7.6.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.2
#: Each density has so many subsets; they are disjoint, and the next density keeps a quarter of the terms.
SUBSETS = 16
DENSITIES = 6
#: Subsets in which a text has more terms than this for each density say nothing: any change of the text changes them all.
MOST_TERMS = 4 * SUBSETS
#: Hexadecimal digits for each subset; a subset without terms of the text has a dash.
DIGITS = 4
NOTHING = "-"


def hashed_terms(text: Column) -> Column:
    """Hashes of the words of a text, without regard to case."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """The set of terms that stand in a share of the documents between the two, as one row."""
    # a term is those 22 bits of its hash that a `hash_set` looks at
    terms = F.array_distinct(F.transform(hashed_terms(F.col("text")), lambda t: t.bitwiseAND(~((1 << (64 - PLACES)) - 1) | 63)))
    counts = docs.select(F.explode(terms).alias("hash")).groupBy("hash").agg(F.count("*").alias("documents"))
    n = F.broadcast(docs.agg(F.count("*").alias("n")))
    return hash_set(counts.join(n).where(F.col("documents").between(F.col("n") * least_share, F.col("n") * most_share)).select("hash"))


def quarters(terms: Column, bits_from: int) -> Column:
    """Four disjoint random subsets of terms, told apart by two of their bits."""
    return F.transform(F.array(*map(F.lit, range(4))), lambda k: F.filter(terms, lambda t: F.shiftright(t, bits_from).bitwiseAND(3) == k))


def subsets(terms: Column, density: int = 0) -> Column:
    """The terms that each subset of the lexicon shares with `terms`, dense subsets first."""
    sixteen = F.flatten(F.transform(quarters(terms, 4 * density), lambda part: quarters(part, 4 * density + 2)))
    here = F.when(F.size(terms) <= MOST_TERMS, sixteen).otherwise(F.array_repeat(F.array().cast("array<bigint>"), SUBSETS))
    if density == DENSITIES - 1:
        return here
    fewer = F.filter(terms, lambda t: F.shiftright(t, 24 + 2 * density).bitwiseAND(3) == 0)
    return F.concat(here, bound(fewer, lambda rest: subsets(rest, density + 1)))


def fingerprint(text: Column, bits: Column) -> Column:
    """The fingerprint of a text, given the bits of the lexicon."""
    digits = lambda terms: F.when(F.size(terms) > 0, F.right(F.lpad(F.lower(F.hex(F.xxhash64(terms))), 16, "0"), F.lit(DIGITS))).otherwise(NOTHING)

    def described(found: Column) -> Column:
        known = bound(F.filter(found, lambda t: in_set(bits, t)), lambda k: F.when(F.size(k) > 0, k).otherwise(found))
        return bound(known, lambda terms: F.array_join(F.transform(F.concat(F.array(terms), subsets(terms)), digits), " "))

    terms = F.coalesce(hashed_terms(text), F.array().cast("array<bigint>"))
    return bound(F.sort_array(F.array_distinct(terms)), described)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: about the share of terms that both texts have.

    One changed term changes a dense subset, so only densities count at which
    some subset has no term of either text. Texts without words are like each
    other only.
    """
    # the first hash is that of all terms together
    hashes = lambda text: F.slice(F.split(text, " "), 2, SUBSETS * DENSITIES)
    pairs = F.zip_with(hashes(one), hashes(other), lambda a, b: F.when((a == NOTHING) & (b == NOTHING), 0).when(a == b, 2).otherwise(1))

    def counted(found: Column, density: Column) -> Column:
        here = F.filter(F.slice(found, density * SUBSETS + 1, SUBSETS), lambda p: p > 0)
        return bound(here, lambda h: F.struct(F.size(h).alias("used"), F.size(F.filter(h, lambda p: p == 2)).alias("equal")))

    counts = bound(pairs, lambda found: F.transform(F.sequence(F.lit(0), F.lit(DENSITIES - 1)), lambda density: counted(found, density)))
    sparse = F.filter(counts, lambda c, density: (c["used"] < SUBSETS) | (density == DENSITIES - 1))
    total = lambda found, name: F.aggregate(found, F.lit(0), lambda acc, c: acc + c[name])
    share = bound(sparse, lambda found: F.try_divide(total(found, "equal"), total(found, "used")))
    return F.when(one == other, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def fingerprint_documents(docs: DataFrame, terms: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """`docs` with a column `into`, the fingerprints of the column `text`; `terms` is a `lexicon`.

    Equal texts have equal fingerprints. A text without any term of the lexicon
    is described by all its words; a null text is an empty one, whose
    fingerprint is all dashes.
    """
    return docs.withColumn(into, fingerprint(F.col(text), constant(terms)))
