"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.text_arrays import saved, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the priority scale while a key grows e-fold; budgets are first cut by step, then inside the one step they fall into.
STEPS = 1500
BEYOND_STEPS = 1 << 40
#: Quality weights are used between these bounds.
LEAST_WEIGHT, MOST_WEIGHT = 1e-6, 1e6


def text_quality(text: Column) -> Column:
    """A quality weight in [0.05, 1] for corpora without scores: falls with the share of markup and table characters."""
    marks = F.regexp_count(text, F.lit(r"[#*$%&|<>!]"))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - F.try_divide(F.lit(8.0) * marks, F.length(text))), F.lit(0.05))


def sampling_weight(docs: DataFrame, quality: str | None) -> Column:
    """The column `quality` within bounds; the least weight where it is null or not a number."""
    if quality is None:
        return text_quality(F.col("text"))
    weight = F.nanvl(docs[quality].cast("double"), F.lit(0.0))
    return F.greatest(F.lit(LEAST_WEIGHT), F.least(F.lit(MOST_WEIGHT), F.coalesce(weight, F.lit(0.0))))


def row_key() -> Column:
    """A hash of what tells rows apart; a missing source differs from an empty one."""
    return F.xxhash64("doc_id", "text", F.col("source").isNull(), "source")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """(source, source_size) -> with rank, weight and target.

    Sources take `weights` in turn by code point order, null last. Together
    they get `share` of all words in proportion to their weights, but none more
    than `most_epochs` times its size; the excess is shared again. With sources
    ordered by size per weight, those up to some point are full and the rest
    share what is left, so running sums give the final shares directly.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn("weight", weight)
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    most = F.col("source_size") * F.lit(float(most_epochs))
    every = Window.partitionBy()
    before = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.lit(float(share)) * F.sum("source_size").over(every) - before) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    leveled = ranked.withColumn("level", level).withColumn("full", most <= F.col("level") * F.col("weight"))
    rest = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return leveled.withColumn("target", F.when(F.col("full"), most).otherwise(rest * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2.0, seed: int = 7, quality: str | None = None) -> DataFrame:
    """(doc_id, text, source, ...) -> (row_key, doc_id, size, source_size, target, taken, copies), one row per row.

    A source whose target exceeds its size is taken whole as often as fits;
    the remaining budget goes to documents by an exponential key divided by
    the quality weight (Efraimidis-Spirakis), smallest first, until the words
    taken are as near the target as whole documents allow. The column that
    `quality` names holds the weights: of two documents, one of twice the weight
    is twice as likely to come first. Without it they follow from the text. Keys come from a
    hash of the row and `seed`, so reruns agree; identical rows share a key and
    are told apart by order only. A null or empty text has size 0 and is never
    taken. A null source is a source of its own.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    sized = saved(
        docs.select(
            "doc_id", "source", row_key().alias("row_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (-F.log(uniform) / sampling_weight(docs, quality)).alias("key"),
        ).withColumn("step", F.floor(F.log("key") * STEPS)),
        "mix-sizes",
    )
    steps = saved(sized.groupBy("source", "step").agg(F.sum("size").alias("step_size")), "mix-steps")
    targets = source_targets(steps.groupBy("source").agg(F.sum("step_size").alias("source_size")), weights, share, most_epochs)
    targets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = saved(targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    by_step = Window.partitionBy("source").orderBy("step")
    before = F.sum("step_size").over(by_step) - F.col("step_size")
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    cut = (
        steps.withColumn("before", before).alias("s").join(targets.alias("t"), same_source)
        .where("before <= budget and budget < before + step_size")
        .select("t.source", F.col("s.step").alias("cut"), "before")
    )
    plan = saved(targets.alias("t").join(cut.alias("s"), same_source, "left").select("t.*", F.coalesce("cut", F.lit(BEYOND_STEPS)).alias("cut"), "before"), "mix-plan")
    # documents meet their source's plan by step as well, so that a source of very many documents is spread
    by_steps = steps.alias("s").join(plan.alias("t"), same_source).select("t.*", "s.step")
    placed = sized.alias("s").join(by_steps.alias("t"), same_source & (F.col("s.step") == F.col("t.step"))).select("s.*", "source_size", "target", "epochs", "budget", "cut", "before")

    whole = placed.where("step <> cut").withColumn("chosen", F.col("step") < F.col("cut"))
    in_cut = Window.partitionBy("source", "step").orderBy("key", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(in_cut) - F.col("size") / 2
    partly = placed.where("step = cut").withColumn("chosen", middle <= F.col("budget"))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.col("chosen").cast("long")).otherwise(0)
    return whole.unionByName(partly).withColumn("copies", copies).select("row_key", "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2.0, seed: int = 7, quality: str | None = None) -> DataFrame:
    """The mix itself: `docs` with a row for each copy that `mix_sources` takes, numbered from 1 by a column `epoch`.

    Rows equal in doc_id, text and source are read as one row that is taken as
    often as all of them together. A column `epoch` of `docs` is replaced.
    """
    taken = mix_sources(docs, weights, share, most_epochs, seed, quality).groupBy("row_key").agg(F.sum("copies").alias("epochs")).where("epochs > 0")
    docs = docs.drop("epoch")
    key, times = unused_name(docs, "row_key"), unused_name(docs, "epochs")
    epochs = F.explode(F.sequence(F.lit(1).cast("long"), F.col(times))).alias("epoch")
    return docs.withColumn(key, row_key()).dropDuplicates([key]).join(taken.toDF(key, times), key).select(*docs.columns, epochs)
