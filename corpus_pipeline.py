"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with all their columns; the last returns the packed pieces. Documents without
an id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import jaccard, jobs, packing, passages, quality, toxicity
from marquee.llm.steps import bounded, settle
from marquee.session import work_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ids are not among the rejected."""
    ids = settle(rejected.select(F.col("doc_id").alias("__id")))
    return docs.join(bounded(ids), F.col("doc_id") == F.col("__id"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return _without(docs, quality.judge_quality(docs).where("not kept"))


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are probably toxic."""
    tagger = jobs.toxicity_tagger(docs, jobs.read_table(spark, tables_dir, "labels"))
    return _without(docs, toxicity.tag_documents(docs, tagger).where("score >= 0.5"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of similar ones."""
    return _without(docs, jaccard.similar_documents(docs).where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves passages that several documents share in the first of them only."""
    cut = passages.cut_passages(docs, passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs, folder = jobs.read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
