"""Each corpus operator applied to its whole table, with production settings.

Every function takes a SparkSession and a folder of `<table>.parquet` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.decontaminate import benchmark_hits
from plantpulse.llm.filter_audit import audit_filters
from plantpulse.llm.html_text import extract_pages
from plantpulse.llm.jaccard_join import jaccard_groups
from plantpulse.llm.line_dedup import remove_boilerplate
from plantpulse.llm.quality_model import LEAST_SCORE, score, train
from plantpulse.llm.quality_rules import judge_documents
from plantpulse.llm.source_mix import mix_sources
from plantpulse.llm.substring_dedup import remove_repeats
from plantpulse.llm.token_counts import read_vocabulary, section_tokens
from plantpulse.llm.whitening import whiten
from plantpulse.sources.tables import read_table


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources carry."""
    return remove_boilerplate(read_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, by windows of ten words."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"), width=3, percent=90)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict on every document; documents labelled good are the trusted text."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return judge_documents(read_table(spark, folder, "documents"), trusted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by a model that never saw the fifth of documents held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out).withColumnRenamed("quality", "label"))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its paragraphs; the vocabulary lies in the folder TOKENIZER_DIR names."""
    return section_tokens(read_table(spark, folder, "documents"), read_vocabulary())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without any byte of a 200-byte passage that occurs elsewhere."""
    kept = remove_repeats(read_table(spark, folder, "documents"), least=200, keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from the documents of each language, for every order of applying them."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four directions in which embeddings vary most, scaled to unit variance."""
    return whiten(read_table(spark, folder, "embeddings"), components=4)
