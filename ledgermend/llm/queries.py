"""The corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.llm import (archive, articles, bytepairs, importance, language, leakage, lines, neighbours, packing,
                            passages, scoring, similar)
from ledgermend.llm.common import fold, store


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def benchmark_overlaps_job(spark: SparkSession, source: str) -> DataFrame:
    """Every passage that a document shares with a benchmark item."""
    return leakage.benchmark_overlaps(table(spark, source, "documents"),
                                      table(spark, source, "benchmark"))


def remove_repeated_lines_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents, each line kept only where it stands first."""
    return lines.remove_repeated_lines(table(spark, source, "documents"))


def pack_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, source, "documents"))


def identify_languages_job(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, source, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    model = language.train_language_model(docs.where("NOT held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def similar_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its group of equal and similar texts."""
    return similar.similar_documents(table(spark, source, "documents"))


def score_texts_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's probability under a model that learned from six sevenths of them."""
    docs = table(spark, source, "documents").select("doc_id", "text")
    return scoring.score_texts(docs.withColumn("held_out", fold(F.col("doc_id"), 7) == 2))


def remove_repeated_passages_job(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur twice."""
    cleaned = passages.remove_repeated_passages(table(spark, source, "documents"))
    # A cut may fall inside a character, whose rest is no text.
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def nearest_vectors_job(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_vectors(table(spark, source, "embeddings"))


def archive_pages_job(spark: SparkSession, source: str) -> DataFrame:
    """All pages written to an archive and read back from it."""
    records = archive.read_archive(archive.write_archive(table(spark, source, "pages")))
    return records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                          F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def extract_articles_job(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, source, "pages").select("page_id", "url", "html")
    return articles.extract_articles(pages)


def encode_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's byte-pair tokens, and of the text decoded from them."""
    encoded = store(bytepairs.encode_texts(table(spark, source, "documents").select("doc_id", "text")).drop("text"), "tokens")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return bytepairs.decode_tokens(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def draw_benchmark_like_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's resemblance to the benchmark, and the rank of the tenth drawn by it."""
    return importance.draw_like_target(table(spark, source, "documents"), table(spark, source, "benchmark"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Repair reports with a digest of the repaired turns, one ``role:text`` a line."""
    lines_ = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines_, "\n"), 256)).drop("repaired")
