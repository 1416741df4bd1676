"""Exact token counts without the tokens.

An Aho-Corasick automaton of the vocabulary enumerates the pieces in each distinct
chunk of text. ``pieces.relax`` then follows the tokenizer's own rule for the best
path, ties included, and carries the number of pieces along it. No path is ever stored
or traced back.
"""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.pieces import TEXT_BYTES, KnownChunks, PieceModel, blocks, chunks, relax
from ledgerlake.llm.words import slices


def automaton(model: PieceModel) -> ahocorasick.Automaton:
    """Finds every piece; each match tells the piece's number."""
    found = ahocorasick.Automaton()
    for i, piece in enumerate(model.pieces):
        found.add_word(piece, i)
    found.make_automaton()
    return found


class Counter:
    """Counts tokens, remembering the counts of chunks it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.matcher = automaton(model)
        self.known = KnownChunks()
        self.counts = np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text."""
        cut = chunks(texts)
        numbers, new, restart = self.known.number(cut.texts)
        kept = self.counts[:0] if restart else self.counts
        self.counts = np.concatenate([kept, *(self._count_block(points) for points in blocks(new))])
        sums = np.concatenate([[0], np.cumsum(self.counts[numbers[cut.codes]])])
        return np.diff(sums[cut.offsets])

    def _count_block(self, points: np.ndarray) -> np.ndarray:
        text = np.maximum(points, 0).astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
        matches = np.fromiter(chain.from_iterable(self.matcher.iter(text)), np.int64).reshape(-1, 2)
        last, piece = matches[:, 0], matches[:, 1]
        path = relax(self.model, points, last + 1 - self.model.lengths[piece], piece)
        return path.count[np.flatnonzero(points < 0)]


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, n_tokens) for every row of ``docs``, over its whole text.

    Null and empty texts have 0 tokens. Repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Counter(model))

    def run(batches):
        for batch in slices(batches, max_bytes=TEXT_BYTES):
            counts = shared.value.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")
