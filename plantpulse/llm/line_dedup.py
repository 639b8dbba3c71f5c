"""Remove boilerplate lines: lines that very many different sites carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.quality_rules import SPACES
from plantpulse.llm.text_arrays import saved

#: 2**12 registers: the relative standard error of an estimate is 1.04 / sqrt(2**12).
SKETCH_BITS = 12
#: Six standard errors: outside this band around the threshold the estimate decides.
BAND = 6 * 1.04 / 2 ** (SKETCH_BITS / 2)


def bare(line: Column) -> Column:
    """The line without surrounding white space, line ends of any kind included."""
    return F.btrim(line, F.lit(SPACES))


def widespread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """(line, site) -> (line) for lines on `least_sites` distinct sites or more.

    Sites are counted by sketches of bounded size, merged on the way to each
    line's total; only lines near the threshold are counted exactly.
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = spread.where(F.col("sites") >= least_sites * (1 - BAND))
    near = spread.where(F.col("sites") <= least_sites * (1 + BAND)).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return spread.where(F.col("sites") > least_sites * (1 + BAND)).select("line").unionByName(exact.where(F.col("sites") >= least_sites).select("line"))


def remove_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = 10) -> DataFrame:
    """`docs` with boilerplate lines removed from `text`, plus n_lines and n_removed.

    A line is boilerplate when it stands on at least `least_sites` distinct
    values of `site`, compared without surrounding white space. Blank lines are
    never boilerplate and a null site counts as none. A text made of nothing but
    such lines is a copy of a page rather than a page with boilerplate; it is
    left whole for the removal of near duplicates. A null text stays null with 0
    lines. Existing columns named n_lines or n_removed are replaced.
    """
    row_key = F.xxhash64("doc_id", "text")
    line_keys = F.transform(F.split("text", "\n"), lambda x: F.when(bare(x) != "", F.xxhash64(bare(x))))
    occurrences = docs.select(row_key.alias("row_key"), F.col(site).cast("string").alias("site"), F.explode(F.array_distinct(line_keys)).alias("line")).where("line is not null")
    # written first, so that the join below can split a very common line
    found = saved(widespread_lines(occurrences.select("line", "site"), least_sites), "widespread-lines")
    hits = occurrences.select("row_key", "line").join(found, "line").groupBy("row_key").agg(F.collect_set("line").alias("boilerplate_keys"))

    lines = F.split("doc.text", "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("boilerplate_keys", F.xxhash64(bare(x))), F.lit(False)))
    # the document stays in one column, so that its own names can't clash with the others
    cleaned = (
        docs.select(F.struct(*docs.columns).alias("doc"), row_key.alias("row_key")).join(hits, "row_key", "left")
        .select("doc", F.when(F.col("boilerplate_keys").isNotNull(), kept).alias("kept_lines"))
    )
    applies = F.coalesce(F.exists("kept_lines", lambda x: bare(x) != ""), F.lit(False))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    text = F.when(applies, F.array_join("kept_lines", "\n")).otherwise(F.col("doc.text")).alias("text")
    return cleaned.select(
        *[text if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns if name not in ("n_lines", "n_removed")],
        F.when(F.col("doc.text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(applies, n_lines - F.size("kept_lines")).otherwise(0).cast("long").alias("n_removed"),
    )
