"""The corpus operators applied to the tables of a folder; each job returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, html_text, infill, jaccard, packing, passages, pieces, quality, toxicity, urls, vectors, whitening

#: Hosts and paths to leave out of a crawl or keep in it; the longest rule that fits decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
HOLD_OUT = 5


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Marks the fifth of all documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % HOLD_OUT == 0


def toxicity_tagger(documents: DataFrame, labels: DataFrame) -> toxicity.Tagger:
    """A tagger that has learnt from the labelled documents outside the held-out fifth."""
    return toxicity.learn_tagger(documents, labels.where(~held_out()))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels that are nearly the same."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and where."""
    documents = read_table(spark, tables_dir, "documents")
    tagger = toxicity_tagger(documents, read_table(spark, tables_dir, "labels"))
    return toxicity.tag_documents(documents, tagger).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes decoded from them."""
    ranks_path = ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(documents, ranks_path), ranks_path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it is kept."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard.similar_documents(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages the URL rules allow."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def piece_round_trip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece counts of all documents, with digests of their ids and of the texts decoded from them."""
    model = pieces.read_model(model_path or tokenizer_file("piece_bpe_32k.model"))
    decoded = pieces.decode(pieces.encode(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training, with digests of the rewritten and restored text."""
    rewritten = infill.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = infill.restored_text(F.col("output"), F.col("form"))
    return rewritten.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                            _digest(F.col("output")).alias("output_sha256"), _digest(restored).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their strongest components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
