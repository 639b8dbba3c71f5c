"""How text filters interact: what each removes, repeats or wrongly removes, for every order of applying them.

A document's verdicts are a mask with one bit for each filter. What happens to
a document depends on its mask alone, so each mask of each part of the corpus
is played once through every order of the filters, weighted by its number of
documents. Work after counting the masks does not grow with the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.quality_rules import WORD
from plantpulse.llm.text_arrays import saved

#: The text filters in the order of their bits; the last one is for repeated texts.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_mask(text: Column) -> Column:
    """The bits of the filters that a text fails by itself: A under 100 words, B under 80 % distinct words, C over 10 % capitals, D markup characters."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    of_words = F.get(F.transform(F.array(words), lambda w: (F.size(w) < 100).cast("int") + 2 * (100 * F.size(F.array_distinct(w)) < 80 * F.size(w)).cast("int")), F.lit(0))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text)
    return of_words + 4 * capitals.cast("int") + 8 * text.rlike(r"[#$%&*|]").cast("int")


def verdicts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """(doc_id, part, good, toxic, mask), one row per document.

    A text is repeated if a document with a smaller id has the same one. The
    smallest id of each text is found by an aggregate that combines copies
    before the shuffle; it is then looked up by text and id, so copies of one
    text are spread over the tasks.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), text_mask(text).alias("mask"))
    judged = saved(judged, "filter-verdicts")
    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "text_key"], "left").join(known, "doc_id", "left").select(
        "doc_id", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"),
        (F.col("mask") + F.when(repeated, REPEATED).otherwise(0)).alias("mask"),
    )


def played(mask: Column, orders: Column) -> Column:
    """For each step of each order one struct: what it does to the documents of a cell with the counts n, good and toxic."""

    def step(state: Column, bit: Column) -> Column:
        fails = mask.bitwiseAND(bit) != 0
        kept, removed = state["alive"] & ~fails, state["alive"] & fails
        weighted = lambda happens, weight: F.when(happens, F.col(weight)).otherwise(0)
        seen = F.struct(
            weighted(kept, "n").alias("kept"), weighted(removed, "n").alias("removed"), weighted(fails & ~state["alive"], "n").alias("redundant"),
            weighted(mask == bit, "n").alias("unique_fails"), weighted(removed, "good").alias("good_lost"), weighted(removed, "toxic").alias("toxic_lost"),
        )
        return F.struct(kept.alias("alive"), F.concat(state["seen"], F.array(seen)).alias("seen"))

    nothing = F.array().cast("array<struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">>")
    start = F.struct(F.lit(True).alias("alive"), nothing.alias("seen"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["seen"])))


def added(one: Column, other: Column) -> Column:
    """Elementwise sums of two arrays of structs."""
    return F.zip_with(one, other, lambda a, b: F.struct(*[(a[m] + b[m]).alias(m) for m in MEASURES]))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(doc_id, text, `part`) and (doc_id, quality, toxic) -> (part, filter_order, step, counts of documents, shapley).

    One row for each part, order of the five filters and step from 1 to 5; its
    filter is that letter of the order. kept and removed count the documents
    that pass or fail it among those still there, redundant those that fail it
    but were removed earlier, unique_fails those that fail no other filter,
    good_lost and toxic_lost the removed ones with these labels. shapley is what
    the filter removes in all orders together.

    A null text is an empty one, a null part an empty string. Documents without
    a label, or with a null one, are neither good nor toxic; of repeated labels
    a 1 counts. Rows repeated with their id are no copies of each other; a null
    id is neither smaller nor larger than others. An empty table gives no rows.
    """
    names = F.split(F.lit(" ".join("".join(order) for order in permutations(FILTERS))), " ")
    bit = lambda letter: F.pow(F.lit(2), F.instr(F.lit(FILTERS), letter) - 1).cast("int")
    orders = F.transform(names, lambda name: F.transform(F.split(name, ""), bit))
    cells = verdicts(docs, labels, part).groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = cells.select("part", played(F.col("mask"), orders).alias("seen")).groupBy("part").agg(F.collect_list("seen").alias("cells"))  # a cell for each mask, 32 at most
    totals = parts.select("part", F.aggregate(F.slice("cells", 2, 1 << len(FILTERS)), F.get("cells", F.lit(0)), added).alias("seen"))
    steps = totals.select("part", F.posexplode_outer("seen").alias("place", "counts")).select(
        "part", F.get(names, F.floor(F.col("place") / len(FILTERS)).cast("int")).alias("filter_order"), (F.col("place") % len(FILTERS) + 1).alias("step"), "counts.*"
    )
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.select("part", "filter_order", "step", *MEASURES, F.sum("removed").over(same_filter).alias("shapley"))
