"""Toxic passages: maximum-scoring segments over word log-odds.

Every word gets the log-odds of occurring in toxic rather than clean text,
learned from labelled documents. Word counts are small, so each estimate has a
Dirichlet prior: the estimate of the word's beginning, from long to short.
An inflected or compound form that was never seen is therefore scored by its stem.

A document's words, less a small drift, then form a sequence of scores. One
linear scan finds every maximal segment, that is, every passage whose score
cannot be raised by growing or shrinking it. Among clean documents the best segment
follows an extreme-value distribution that moves with the logarithm of the
length. Its two constants are fitted on the labelled sample, and the document's
score is the probability that a clean document of its length stays below its
best segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import Words, distinct_pairs, recode, slices, word_codes

STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_DOCUMENTS = 3
MODEL_UNITS = 50_000
PRIOR_DOCUMENTS = 2.0
PRIOR_LIMIT = 3.0
DRIFT = 0.7
MARKS = ".,;:!?*&%$#|'\"()[]<>{}-_+=/\\~`^@"

PASSAGE = "struct<first_word:int,last_word:int,score:double,p_value:double>"


class ToxicityModel(NamedTuple):
    """Log-odds of units: whole words, and stems written with a trailing ``*``.

    ``rate`` and ``log_size`` are the constants of the extreme-value distribution.
    """

    units: list[str]
    log_odds: list[float]
    rate: float
    log_size: float


def _normal_words(texts: pa.Array) -> Words:
    words = word_codes(texts)
    return recode(words, pc.utf8_trim(pc.utf8_lower(words.dictionary), characters=MARKS))


def _stems(words: pa.Array, length: int) -> pa.Array:
    """The first ``length`` characters of each longer word, marked; null for others."""
    stem = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, length), "*", "")
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stem, pa.scalar(None, pa.string()))


def _count_units(batches):
    """(unit, toxic documents, clean documents) of each piece of the sample."""
    for batch in slices(batches):
        words = _normal_words(batch.column("text"))
        label = batch.column("label").to_numpy(zero_copy_only=False) != 0
        for length in (*STEM_LENGTHS, None):
            names = words.dictionary if length is None else _stems(words.dictionary, length)
            units = recode(words, pc.fill_null(names, ""))
            rows, codes = distinct_pairs(units)
            size = len(units.dictionary)
            toxic = np.bincount(codes[label[rows]], minlength=size)
            clean = np.bincount(codes[~label[rows]], minlength=size)
            yield pa.RecordBatch.from_arrays(
                [units.dictionary, pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())],
                ["unit", "toxic", "clean"])


def _log_odds(unit: np.ndarray, toxic: np.ndarray, clean: np.ndarray,
              n_toxic: int, n_clean: int, max_units: int) -> dict[str, float]:
    """Smoothed log-odds of the most telling units, each with its next shorter stem as prior."""
    odds: dict[str, float] = {}
    news: dict[str, float] = {}  # how much a unit differs from the stem that would stand in for it
    # Shorter stems come first, whole words last.
    rank = [len(u) if u.endswith("*") else 1_000 for u in unit]
    for i in np.argsort(rank, kind="stable"):
        name = unit[i]
        word = name.removesuffix("*")
        parent = next((odds[s] for n in reversed(STEM_LENGTHS)
                       if len(word) > n and (s := word[:n] + "*") in odds), 0.0)
        share = 1 / (1 + np.exp(-np.clip(parent, -PRIOR_LIMIT, PRIOR_LIMIT)))
        a = toxic[i] / n_toxic + PRIOR_DOCUMENTS * share / (n_toxic + n_clean)
        b = clean[i] / n_clean + PRIOR_DOCUMENTS * (1 - share) / (n_toxic + n_clean)
        odds[name] = float(np.log(a / b))
        news[name] = abs(odds[name] - parent)
    return {u: odds[u] for u in sorted(odds, key=lambda u: (-news[u], u))[:max_units]}


def _word_scores(words: pa.Array, units: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    """Each word's own log-odds, else that of its longest known stem, else 0."""
    score = np.zeros(len(words))
    known = np.zeros(len(words), bool)
    for names in (words, *(_stems(words, n) for n in reversed(STEM_LENGTHS))):
        at = pc.fill_null(pc.index_in(names, value_set=units, skip_nulls=True), -1).to_numpy()
        new = ~known & (at >= 0)
        score[new] = log_odds[at[new]]
        known |= new
    return score - DRIFT


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, last, score), in one linear scan."""
    total = np.cumsum(scores)
    # Kept segments: first, last, sum before, sum after, and the nearest
    # earlier segment with a smaller sum before it.
    kept: list[tuple[int, int, float, float, int]] = []
    for last in np.flatnonzero(scores > 0).tolist():
        first, after = last, float(total[last])
        before = after - float(scores[last])
        while True:
            near = len(kept) - 1
            while near >= 0 and kept[near][2] >= before:
                near = kept[near][4]
            if near < 0 or kept[near][3] >= after:
                kept.append((first, last, before, after, near))
                break
            first, before = kept[near][0], kept[near][2]
            del kept[near:]
    return [(first, last, after - before) for first, last, before, after, _ in kept]


def _expected(best: np.ndarray, length: np.ndarray, rate: float, log_size: float) -> np.ndarray:
    """Segments as good as ``best`` that a clean text of ``length`` words leads one to expect."""
    return np.exp(np.clip(log_size + np.log(np.maximum(length, 1)) / 4 - rate * best, -700, 700))


def _scan(batches, column_names, model: ToxicityModel):
    units = pa.array(model.units, pa.string())
    log_odds = np.array(model.log_odds)
    for batch in slices(batches):
        words = _normal_words(batch.column("text"))
        scores = _word_scores(words.dictionary, units, log_odds)[words.codes]
        length = np.diff(words.offsets)
        best = np.zeros(batch.num_rows)
        passages = []
        # Only texts with a positive word have segments.
        rows = np.searchsorted(words.offsets, np.flatnonzero(scores > 0), side="right") - 1
        hit = set(rows.tolist())
        for i in range(batch.num_rows):
            own = maximal_segments(scores[words.offsets[i]:words.offsets[i + 1]]) if i in hit else []
            p = 1 - np.exp(-_expected(np.array([s for *_, s in own]), length[i], model.rate, model.log_size))
            passages.append([
                {"first_word": a, "last_word": b, "score": s, "p_value": float(q)}
                for (a, b, s), q in zip(own, p) if q < 0.5
            ])
            best[i] = max((s for *_, s in own), default=0.0)
        score = np.where(best > 0, np.exp(-_expected(best, length, model.rate, model.log_size)), 0.0)
        made = {
            "score": pa.array(score), "best": pa.array(best), "n_words": pa.array(length, pa.int64()),
            "passages": pa.array(passages, pa.list_(pa.struct([
                ("first_word", pa.int32()), ("last_word", pa.int32()),
                ("score", pa.float64()), ("p_value", pa.float64())]))),
        }
        yield pa.RecordBatch.from_arrays(
            [made[c] if c in made else batch.column(c) for c in column_names], column_names)


def fit_toxicity(sample: DataFrame, max_units: int = MODEL_UNITS) -> ToxicityModel:
    """Fit on a bounded sample of (text, label), label 1 being toxic.

    Repeated texts count once. The model keeps the ``max_units`` units that differ
    most from their stems. Without both toxic and clean texts the model scores everything 0.
    """
    sample = sample.groupBy("text").agg(F.max("label").alias("label"))
    sizes = sample.agg(F.count_if(F.expr("label != 0")), F.count_if(F.expr("label = 0"))).first()
    n_toxic, n_clean = sizes
    if not n_toxic or not n_clean:
        return ToxicityModel([], [], 1.0, 0.0)
    counts = (
        sample.mapInArrow(_count_units, "unit string, toxic long, clean long")
        .where("unit not in ('', '*')")
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS)
        .orderBy("unit").toArrow()
    )
    odds = _log_odds(counts["unit"].to_numpy(), counts["toxic"].to_numpy(),
                     counts["clean"].to_numpy(), n_toxic, n_clean, max_units)
    model = ToxicityModel(list(odds), list(odds.values()), 1.0, 0.0)

    columns = ["best", "n_words", "label"]
    seen = sample.mapInArrow(lambda b: _scan(b, columns, model),
                             "best double, n_words long, label int").toPandas()
    best, length, toxic = (seen[c].to_numpy() for c in columns)
    choices = []
    for rate in np.arange(0.25, 4.1, 0.25):
        for log_size in np.arange(-4, 16.1, 0.5):
            score = np.where(best > 0, np.exp(-_expected(best, length, rate, log_size)), 0)
            score = np.clip(score, 1e-3, 1 - 1e-3)
            loss = -np.mean(np.where(toxic != 0, np.log(score), np.log(1 - score)))
            choices.append((float(loss), float(rate), float(log_size)))
    _, rate, log_size = min(choices)
    return model._replace(rate=rate, log_size=log_size)


def toxic_passages(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every text of ``docs``.

    Returns the ``keep`` columns with ``score`` (0 to 1), ``n_words`` and ``passages``, the maximal
    segments that clean text would rather not show. Null, empty and wordless
    texts score 0 and have no passages. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inner = [f"_keep{i}" for i in range(len(keep))]
    source = docs.select(*(F.col(c).alias(n) for c, n in zip(keep, inner)), "text")
    columns = [*inner, "score", "n_words", "passages"]
    kept = ",".join(f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(keep, inner))
    scored = source.mapInArrow(lambda b: _scan(b, columns, shared.value),
                               f"{kept}, score double, n_words long, passages array<{PASSAGE}>")
    return scored.withColumnsRenamed(dict(zip(inner, keep)))
