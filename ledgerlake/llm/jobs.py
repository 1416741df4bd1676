"""Runnable jobs: each takes a session and a folder of Parquet tables.

The folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``conversations``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    chat_format, decontamination, license_scan, ngram_join, pieces, quality, secret_scan,
    sentencepiece_codec, token_counts, topk_search, toxicity, vector_search,
)
from ledgerlake.llm.samples import held_out, training_sample


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(path: str | None = None) -> pieces.PieceModel:
    """A SentencePiece model; by default the one in the folder that TOKENIZER_DIR names."""
    return pieces.load_model(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the tokens again and tell whether the text came back."""
    model = vocabulary()
    tokens = sentencepiece_codec.encode_texts(table(spark, folder, "documents"), model, ("doc_id", "text"))
    return sentencepiece_codec.decode_texts(tokens, model).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary())


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(training_sample(docs, table(spark, folder, "labels"), "toxic"))
    return toxicity.toxic_passages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_words", "passages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(training_sample(docs, table(spark, folder, "labels"), "quality"))
    return quality.text_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets of every document: counts and positions, and a digest of the certain kinds."""
    found = secret_scan.secret_spans(table(spark, folder, "documents"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "weak")), 256).alias("base_sha256"),
        written("spans").alias("spans"), count("weak"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations for training and describe what can be read back from the result."""
    records = chat_format.canonical_turns(chat_format.gather_turns(rows))
    made = chat_format.format_turns(records).select(
        "conv_id", "formatted", "loss_spans", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss_spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that contain benchmark items."""
    return decontamination.benchmark_passages(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def embedding_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten highest inner products of every hundredth vector, exactly."""
    vectors = table(spark, folder, "embeddings")
    return topk_search.top_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices in every document."""
    return license_scan.license_notices(table(spark, folder, "documents"))
