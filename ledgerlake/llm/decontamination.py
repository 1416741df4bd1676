"""Benchmark passages in documents, also when some words were changed.

A passage leaks if a document has a run of words within the allowed edit distance of it.
Comparing every run with every item is out of the question, so:

1. Few edits leave many of an item's word triples in place. Each triple of the benchmark that a
   document has tells where the item would begin. Runs from there with fewer triples than
   that bound cannot match and are left out.
2. Each remaining run as long as an item is embedded by random walks (CGK): a walk
   copies the current word and moves on or stays, by a random bit of the word
   and the step. Two sequences a few edits apart fall back into step, so edit distance
   becomes Hamming distance.
3. Each of many hash tables samples a few steps of one walk. Items that share a bucket with a
   run are its candidates. Enough tables are used to reach the target recall.
4. An exact edit distance, with free ends in the document, decides.

Walks through long sequences with many edits drift apart. Long items are therefore looked for
in pieces, of which at least one has no more edits than a passage of its length may have.

The benchmark goes to the tasks in blocks of a fixed size, one pass each.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices, word_codes

MIN_WORDS = 5
PIECE_WORDS = 58
BLOCK_ITEMS = 5_000
SAMPLED_STEPS = 2
STEP_AGREEMENT = 0.35
TARGET_RECALL = 0.95

# P(some table agrees) = 1 - (1 - agreement ^ steps) ^ tables
TABLES = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - STEP_AGREEMENT**SAMPLED_STEPS))

_ODD = np.uint64(0x9E3779B97F4A7C15)


def allowed_edits(words: int) -> int:
    """Edits that still count as a leak. At least two fifths of the word triples then survive."""
    return max(0, (words - 3) // 5)


def piece_sizes(words: int) -> list[int]:
    """Sizes of about ``PIECE_WORDS`` at most that an item is cut into.

    All but the last are 3 more than a multiple of 5. If every piece had more than its ``allowed_edits``,
    the item would thus have more than its own.
    """
    sizes = []
    for left in range(math.ceil(words / PIECE_WORDS), 1, -1):
        sizes.append(5 * round((words / left - 3) / 5) + 3)
        words -= sizes[-1]
    return [*sizes, words]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and marks, and each text's offsets."""
    words = word_codes(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), r"[^\p{L}\p{N}]+", "")
    own = pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False)
    return own[words.codes], words.offsets


def _triples(words: np.ndarray) -> np.ndarray:
    if len(words) < 3:
        return np.zeros(0, np.uint64)
    return ((words[:-2] * _ODD + words[1:-1]) * _ODD + words[2:]) * _ODD


def _steps(length: int) -> np.ndarray:
    """The sampled steps of every table, for sequences of this length."""
    return np.random.default_rng(length).integers(0, 2 * length, (TABLES, SAMPLED_STEPS))


def walk_signatures(sequences: np.ndarray) -> np.ndarray:
    """One hash per table and row of ``sequences``, which are equally long."""
    n, length = sequences.shape
    sampled = _steps(length)
    made = np.zeros((n, TABLES), np.uint64)
    padded = np.hstack([sequences, np.zeros((n, 1), np.uint64)])
    at = np.zeros((n, TABLES), np.int64)
    tables = np.arange(1, TABLES + 1, dtype=np.uint64)
    for step in range(int(sampled.max()) + 1):
        words = np.take_along_axis(padded, at, axis=1)
        for samples in sampled.T:
            now = samples == step
            made[:, now] = (made[:, now] ^ words[:, now]) * _ODD + np.uint64(step)
        coin = (words + np.uint64(step * TABLES) + tables) * _ODD
        coin = (coin ^ (coin >> np.uint64(29))) * _ODD
        at = np.minimum(at + (coin >> np.uint64(63)).astype(np.int64), length)
    return made


class Benchmark(NamedTuple):
    """Items as word hashes; their pieces as item and place; the pieces' triples, sorted, with the place in
    and length of the piece; and per piece length the table buckets."""

    ids: list[int]
    words: list[np.ndarray]
    pieces: list[tuple[int, int]]
    triples: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    buckets: dict[int, dict[tuple[int, int], list[int]]]


def index_benchmark(ids: list[int], texts: list[str]) -> Benchmark:
    """Index items. Those of fewer than ``MIN_WORDS`` words prove nothing and are left out."""
    hashes, offsets = _word_hashes(pa.array(texts, pa.string()))
    found = [(i, hashes[a:b]) for i, a, b in zip(ids, offsets[:-1], offsets[1:]) if b - a >= MIN_WORDS]
    pieces, parts = [], []
    for item, (_, words) in enumerate(found):
        ends = np.cumsum(piece_sizes(len(words))).tolist()
        for start, end in zip([0, *ends], ends):
            pieces.append((item, start))
            parts.append(words[start:end])
    buckets: dict[int, dict[tuple[int, int], list[int]]] = {}
    by_length: dict[int, list[int]] = {}
    for k, words in enumerate(parts):
        by_length.setdefault(len(words), []).append(k)
    for length, same in by_length.items():
        own = buckets.setdefault(length, {})
        for k, values in zip(same, walk_signatures(np.stack([parts[k] for k in same])).tolist()):
            for key in enumerate(values):
                own.setdefault(key, []).append(k)
    triples = np.concatenate([np.zeros(0, np.uint64), *(_triples(w) for w in parts)])
    places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(w) - 2) for w in parts)])
    lengths = np.concatenate([np.zeros(0, np.int64), *(np.full(len(w) - 2, len(w)) for w in parts)])
    order = np.lexsort((places, lengths, triples))
    return Benchmark([i for i, _ in found], [w for _, w in found], pieces, triples[order], places[order],
                     lengths[order], buckets)


def best_match(item: np.ndarray, text: np.ndarray, guess: int = 0) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any run of words in ``text``, and where that run ends.

    An exact copy at ``guess`` needs no further search.
    """
    if guess >= 0 and np.array_equal(item, text[guess:guess + len(item)]):
        return 0, guess + len(item)
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = k
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _runs(benchmark: Benchmark, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of every run that has enough triples of the benchmark, sorted."""
    own = _triples(words)
    first = np.searchsorted(benchmark.triples, own)
    hits = np.flatnonzero(np.append(benchmark.triples, 0)[first] == own) if len(benchmark.triples) else first[:0]
    first = first[hits]
    owners = np.searchsorted(benchmark.triples, own[hits], side="right") - first
    entry = np.repeat(first - (np.cumsum(owners) - owners), owners) + np.arange(owners.sum())
    length = benchmark.lengths[entry]
    start = np.repeat(hits, owners) - benchmark.places[entry]
    # Triples of one leak agree on its start up to the number of edits.
    wide = len(words) + 1 + int(length.max(initial=0))
    key, count = np.unique(length * 2 * wide + start + wide // 2, return_counts=True)
    length, start = key // (2 * wide), key % (2 * wide) - wide // 2
    edits = np.maximum(0, (length - 3) // 5)
    before = np.concatenate([[0], np.cumsum(count)])
    kept = before[np.searchsorted(key, key + edits, side="right")] - before[np.searchsorted(key, key - edits)]
    enough = kept >= length - 2 - 3 * edits
    return start[enough], length[enough]


def _find(benchmark: Benchmark, texts: pa.Array):
    """(text index, item index, end word, edits) of every leak."""
    words, offsets = _word_hashes(texts)
    starts, lengths = _runs(benchmark, words)
    padded = np.concatenate([words, np.zeros(int(lengths.max(initial=0)), np.uint64)])
    checked = set()
    for length in np.unique(lengths).tolist():
        buckets = benchmark.buckets[length]
        own = np.maximum(starts[lengths == length], 0)
        signatures = walk_signatures(padded[own[:, None] + np.arange(length)])
        for start, values in zip(own.tolist(), signatures.tolist()):
            # The run may reach over the border of two texts; the larger part counts.
            row = int(np.searchsorted(offsets, start + length // 2, side="right")) - 1
            row = min(row, len(texts) - 1)
            for item, place in {benchmark.pieces[k] for key in enumerate(values) for k in buckets.get(key, ())}:
                size, begin = len(benchmark.words[item]), start - place
                # The searched range is wide enough for all beginnings within a tenth of the item.
                key = row, item, begin // (size // 10 + 1)
                if key not in checked:
                    checked.add(key)
                    low = max(int(offsets[row]), begin - size // 2)
                    high = min(int(offsets[row + 1]), begin + size + size // 2)
                    # Each edit breaks three triples at most.
                    kept = np.isin(_triples(benchmark.words[item]), _triples(words[low:high])).sum()
                    if kept < size - 2 - 3 * allowed_edits(size):
                        continue
                    edits, end = best_match(benchmark.words[item], words[low:high], begin - low)
                    if edits <= allowed_edits(size):
                        yield row, item, int(low + end - offsets[row]), edits


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, end_word, edits): each benchmark item that a document has, at its best place.

    ``benchmark`` has ``item_id`` and ``text``. Null ids or texts and items of fewer than five words are
    left out, as are documents without leaks. Repeated items are reported each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id is not null and text is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, end_word int, edits int"
    context = docs.sparkSession.sparkContext
    n_blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    found = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").collect()
        shared = context.broadcast(index_benchmark([r[0] for r in rows], [r[1] for r in rows]))

        def run(batches, shared=shared):
            for batch in slices(batches):
                leaks = list(_find(shared.value, batch.column("text")))
                at = pa.array([x[0] for x in leaks], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(at),
                    pa.array([shared.value.ids[x[1]] for x in leaks], pa.int64()),
                    pa.array([x[2] for x in leaks], pa.int32()), pa.array([x[3] for x in leaks], pa.int32()),
                ], ["doc_id", "item_id", "end_word", "edits"])

        found.append(docs.select("doc_id", "text").mapInArrow(run, schema))
    best = F.min(F.struct("edits", "end_word")).alias("best")
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.end_word", "best.edits"))
