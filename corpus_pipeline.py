"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mask and tokenize.

Each stage takes (spark, docs, folder), where the folder holds the side tables ``labels`` and
``benchmark``, and returns the documents it keeps with the columns they came with. The last stage returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, ngram_join, secret_scan, sentencepiece_codec, toxicity
from ledgerlake.llm.jobs import table, vocabulary
from ledgerlake.llm.samples import training_sample
from ledgerlake.sources.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(training_sample(docs, table(spark, folder, "labels"), "toxic"))
    scored = toxicity.toxic_passages(docs, model, tuple(docs.columns))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows with one id stay or go together; rows without an id stay.
    """
    groups = ngram_join.near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.benchmark_passages(docs, table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mask. All documents stay."""
    found = secret_scan.secret_spans(docs, tuple(docs.columns))
    masked = found.withColumn("text", secret_scan.mask_spans(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.size("spans") > 0, size).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every text into token ids."""
    keep = tuple(c for c in docs.columns if c not in ("text", "ids", "n_tokens"))
    tokens = sentencepiece_codec.encode_texts(docs, vocabulary(), keep)
    return tokens.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``. Each one's result is stored before the next starts."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
