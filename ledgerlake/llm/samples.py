"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: every fifth, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str,
                    limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Up to ``limit`` labelled documents as (text, label), chosen by a hash of their id.

    Documents that are held out or whose label is null never take part. The
    chosen ids are at most ``limit`` rows, so they are broadcast and the texts
    are not shuffled.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & ~held_out(F.col("_id")))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
        .select("text", "label")
    )
