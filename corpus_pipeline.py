"""Turn raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, folder), where `folder` holds the stored tables
that the stage needs besides the documents, and returns the documents it
keeps. Every stage returns the columns of its input; the fourth adds quality
scores, which the last one uses up. `run` writes
what a stage keeps to the cluster's shared folder before the next one starts,
so lost executors cost the current stage's tasks at most.

Further columns of the documents come through unchanged whatever their names;
only the last stage replaces a column `epoch`. A null text counts as empty: it
is judged by the quality model like any other text, and the mix never takes a
document without words. From the near-duplicate join on, rows equal in doc_id
and text are one. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.decontaminate import benchmark_hits
from plantpulse.llm.jaccard_join import keep_one_of_each_group
from plantpulse.llm.line_dedup import remove_boilerplate
from plantpulse.llm.quality_model import LEAST_SCORE, score, train
from plantpulse.llm.source_mix import mixed_documents
from plantpulse.llm.text_arrays import saved, unused_name
from plantpulse.sources.tables import read_table


#: The column of scores that the mix weighs documents by; underscores come before it if the documents have such a column.
SCORE = "quality_score"


def with_quality(spark: SparkSession, docs: DataFrame, folder: str, labelled: DataFrame, name: str) -> DataFrame:
    """`docs` with a column `name`: scores of the quality model, fitted on the labelled ones among `labelled`."""
    model = train(labelled, read_table(spark, folder, "labels").withColumnRenamed("quality", "label"))
    return score(docs, model, name)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    name = unused_name(docs, "score")
    return with_quality(spark, docs, folder, docs, name).where(F.col(name) >= LEAST_SCORE).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more sources carry; n_chars follows the text."""
    own = [name for name in docs.columns if name not in ("n_lines", "n_removed")]
    cleaned = remove_boilerplate(docs.select(*own, *[F.col(name).alias(unused_name(docs, name)) for name in docs.columns if name not in own]))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.select(*[n_chars.alias(c) if c == "n_chars" else F.col(c if c in own else unused_name(docs, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each_group(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item, with their quality scores as a last column.

    The texts have changed since the first stage, so they are scored anew, by
    the model fitted on the stored documents: those still here hold hardly any
    example of poor text.
    """
    key = unused_name(docs, "row_key")
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0").select(F.col("row_key").alias(key))
    clean = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(hits, key, "left_anti").select(*docs.columns)
    return with_quality(spark, clean, folder, read_table(spark, folder, "documents"), unused_name(docs, SCORE))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row for each time that a document is taken, numbered by `epoch`.

    Better documents are likelier to be taken, by the scores in the last column,
    which isn't returned. Documents without scores are weighed by their text.
    """
    name = docs.columns[-1]
    if name.lstrip("_") != SCORE:
        return mixed_documents(docs)
    return mixed_documents(docs, quality=name).drop(name)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` in `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
