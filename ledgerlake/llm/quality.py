"""Text quality: a factorisation machine over hashed words and text structure.

A text becomes one vector: how often its words fall into each of a fixed number
of hash buckets, its structure (shares of capitals, digits, marks, white
space, repeated words) and its size. The model scores single features and every
pair of them. Pairs share low-rank factors, and their sum is found in linear time as

    sum over pairs of <v_i, v_j> x_i x_j = 1/2 sum over factors of (V'x)^2 - (V^2)'(x^2)

The model is fitted on a bounded labelled sample and then scores all texts in one pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices, word_codes

BUCKETS = 256
FACTORS = 4
STEPS = 400
STEP_SIZE = 0.02
PENALTY = 1e-3

# Classes of bytes whose shares describe a text's structure.
CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"()?",
    "shout": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
    "space": b" \t\r\v\f",
}


class QualityModel(NamedTuple):
    """Feature scaling, then the machine's constant, single weights and pair factors."""

    mean: np.ndarray
    scale: np.ndarray
    constant: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -5, 5)
        raw = self.constant + x @ self.weights + pair_sum(x, self.factors)
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def pair_sum(x: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Sum over all feature pairs i < j of <factors_i, factors_j> x_i x_j, per row."""
    return 0.5 * ((x @ factors) ** 2 - (x**2) @ (factors**2)).sum(axis=1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text. Null and empty texts give zeros."""
    texts = pc.fill_null(texts, "")
    n = len(texts)
    words = word_codes(texts)
    length = np.diff(words.offsets)
    rows = np.repeat(np.arange(n), length)
    size = max(len(words.dictionary), 1)

    plain = pc.utf8_lower(words.dictionary)
    bucket = (pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False)
              % BUCKETS).astype(np.int64)
    counts = np.bincount(rows * BUCKETS + bucket[words.codes], minlength=n * BUCKETS)
    some = np.maximum(length, 1)
    hashed = np.sqrt(counts.reshape(n, BUCKETS) / some[:, None])

    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    n_bytes = np.diff(offsets)
    full = np.flatnonzero(n_bytes)
    shares = np.zeros((n, len(CLASSES) + 1))
    if len(full):
        data = data[:offsets[-1]]
        for k, members in enumerate((*CLASSES.values(), bytes(range(128, 256)))):
            table = np.zeros(256, np.int32)
            table[list(members)] = 1
            shares[full, k] = np.add.reduceat(table[data], offsets[full]) / n_bytes[full]
    distinct = np.bincount(np.unique(rows * size + words.codes) // size, minlength=n) / some
    structure = np.column_stack([
        np.sqrt(shares), distinct, n_bytes / some / 10, np.log1p(length), np.log1p(n_bytes)])
    return np.hstack([hashed, structure]).astype(np.float32)


def _featurize(batches):
    for batch in slices(batches):
        rows = [x.tobytes() for x in text_features(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(rows, pa.binary())], ["label", "features"])


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fit on a bounded sample of (text, label), label 1 being good.

    The vectors of the sample (about 1 KB each) are gathered on the driver. An
    empty sample gives a model that scores everything 0.5.
    """
    made = (sample.groupBy("text").agg(F.max("label").alias("label"))
            .mapInArrow(_featurize, "label int, features binary").toArrow())
    width = BUCKETS + len(CLASSES) + 5
    if not made.num_rows:
        return QualityModel(np.zeros(width), np.ones(width), 0.0, np.zeros(width),
                            np.zeros((width, FACTORS)))
    x = np.frombuffer(b"".join(made["features"].to_pylist()), np.float32).reshape(-1, width)
    y = made["label"].to_numpy() != 0
    order = np.lexsort(x.T[-4:])  # the result doesn't depend on the order of arrival
    x, y = x[order].astype(np.float64), y[order]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.clip((x - mean) / scale, -5, 5)

    start = np.random.default_rng(7).normal(0, 0.01, (width, FACTORS))
    values = np.concatenate([[0.0], np.zeros(width), start.ravel()])
    first, second = np.zeros_like(values), np.zeros_like(values)
    squares = x**2
    for step in range(1, STEPS + 1):
        constant, weights, v = values[0], values[1:width + 1], values[width + 1:].reshape(width, -1)
        sums = x @ v
        raw = constant + x @ weights + 0.5 * (sums**2 - squares @ v**2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - y) / len(y)
        slope = np.concatenate([
            [error.sum()], error @ x + PENALTY * weights,
            (x.T @ (error[:, None] * sums) - v * (error @ squares)[:, None] + PENALTY * v).ravel()])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        values = values - STEP_SIZE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, float(values[0]), values[1:width + 1],
                        values[width + 1:].reshape(width, -1))


def text_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a higher score means better text.

    Null and empty texts are scored as texts without words. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in slices(batches):
            score = shared.value.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, score double")
