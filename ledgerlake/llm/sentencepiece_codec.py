"""SentencePiece encoding through a suffix array, and decoding.

A batch's distinct chunks are joined to one text. Its suffixes are sorted by as many
characters as the longest piece has, so all places where a piece occurs are
neighbours. A binary search finds that range for every piece of the vocabulary.
The places of all ranges are the edges that ``pieces.relax`` orders by position and
follows to the path that the tokenizer itself takes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.pieces import TEXT_BYTES, KnownChunks, PieceModel, blocks, chunks, relax
from ledgerlake.llm.words import slices


DECODED_IDS = 250_000  # decoded at a time


def suffix_keys(symbols: np.ndarray, width: int, bits: int) -> np.ndarray:
    """The next ``width`` symbols of every position, as big-endian bytes that sort like them."""
    per = 63 // bits
    padded = np.concatenate([symbols, np.zeros(width + per, np.uint64)])
    parts = []
    for first in range(0, width, per):
        key = np.zeros(len(symbols), np.uint64)
        for k in range(first, first + per):
            key = key << np.uint64(bits) | padded[k:k + len(symbols)]
        parts.append(key)
    return np.column_stack(parts)


def _as_bytes(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * keys.shape[1]}").ravel()


class SuffixMatcher:
    """Finds all occurrences of all pieces in a block of text."""

    def __init__(self, model: PieceModel):
        joined = "".join(model.pieces)
        self.width = int(model.lengths.max())
        self.alphabet, symbols = np.unique(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64), return_inverse=True)
        self.table = np.full((len(model.pieces), self.width), -1)
        self.table[np.arange(self.width) < model.lengths[:, None]] = symbols
        self.lengths = model.lengths

    def occurrences(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        known = self.alphabet[at] == points
        # Only characters of this text get symbols, from 1, so that more of them fit in a key.
        used = np.bincount(at[known], minlength=len(self.alphabet)) > 0
        symbol = np.where(used, np.cumsum(used), 0)
        bits = int(used.sum() + 1).bit_length()
        keys = suffix_keys(np.where(known, symbol[at], 0).astype(np.uint64), self.width, bits)
        order = np.lexsort(keys.T[::-1])
        suffixes = _as_bytes(keys[order])

        inside = self.table >= 0
        possible = np.flatnonzero((used[self.table] | ~inside).all(axis=1))
        table, inside = symbol[self.table[possible]], inside[possible]
        low = np.where(inside, table, 0).astype(np.uint64)
        high = np.where(inside, table, (1 << bits) - 1).astype(np.uint64)
        bounds = []
        for padded, fill, side in ((low, 0, "left"), (high, (1 << bits) - 1, "right")):
            per = 63 // bits
            rest = -self.width % per
            padded = np.hstack([padded, np.full((len(padded), rest), fill, np.uint64)])
            key = np.zeros((len(padded), padded.shape[1] // per), np.uint64)
            for k in range(padded.shape[1]):
                key[:, k // per] = key[:, k // per] << np.uint64(bits) | padded[:, k]
            bounds.append(np.searchsorted(suffixes, _as_bytes(key), side))
        first, count = bounds[0], bounds[1] - bounds[0]
        before = np.cumsum(count) - count
        places = np.repeat(first - before, count) + np.arange(count.sum())
        return order[places], np.repeat(possible, count)


def _ragged(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the rows ``values[offsets[r]:offsets[r + 1]]``; returns them and their lengths."""
    lengths = np.diff(offsets)[rows]
    ends = np.cumsum(lengths)
    shift = np.repeat(offsets[:-1][rows] - (ends - lengths), lengths)
    return values[shift + np.arange(len(shift))], lengths


class Encoder:
    """Encodes texts, remembering the ids of chunks it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.matcher = SuffixMatcher(model)
        self.known = KnownChunks()
        self.ids = np.zeros(0, np.int32)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text, as the tokenizer gives them."""
        cut = chunks(texts)
        numbers, new, restart = self.known.number(cut.texts)
        if restart:
            self.ids, self.offsets = self.ids[:0], self.offsets[:1]
        found = [self._encode_block(points) for points in blocks(new)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        sizes = np.concatenate([np.diff(self.offsets), *(n for _, n in found)])
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        values, counts = _ragged(self.ids, self.offsets, numbers[cut.codes])
        ends = np.concatenate([[0], np.cumsum(counts)])[cut.offsets]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    def _encode_block(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's chunks, and how many each chunk has."""
        model, unknown = self.model, len(self.model.pieces)
        last = relax(model, points, *self.matcher.occurrences(points)).piece
        lengths, ids = np.append(model.lengths, 1), np.append(model.ids, -1)
        ends = np.flatnonzero(points < 0)
        on_path = np.zeros(len(points), bool)
        begins, at = np.concatenate([[0], ends[:-1] + 1]), ends
        while len(at):
            on_path[at] = True
            at = at - lengths[last[at]]
            on = at > begins
            at, begins = at[on], begins[on]
        at = np.flatnonzero(on_path)
        piece, chunk = last[at], np.searchsorted(ends, at)
        # A character outside the vocabulary becomes its UTF-8 bytes.
        odd = np.flatnonzero(piece == unknown)
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in points[at[odd] - 1].tolist()]
        repeat = np.ones(len(at), np.int64)
        repeat[odd] = [len(x) for x in raw]
        own = np.repeat(ids[piece], repeat)
        own[np.repeat(piece == unknown, repeat)] = model.byte_ids[list(b"".join(raw))]
        return own, np.bincount(chunk, weights=repeat, minlength=len(ends)).astype(np.int64)


def decode_batch(decoded: list[bytes], ids: pa.ListArray) -> pa.Array:
    """The text of every row of ids. Bytes that are not UTF-8 become replacement characters."""
    data = np.frombuffer(b"".join(decoded), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in decoded])])
    rows = ids.flatten().to_numpy()
    values, lengths = _ragged(data, offsets, rows)
    starts = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    ends = np.concatenate([[0], np.cumsum(lengths)])[starts]
    # The space put before every text is taken away again.
    led = np.flatnonzero((np.diff(ends) > 0) & (np.append(values, 0)[ends[:-1]] == 32))
    values = np.delete(values, ends[led])
    removed = np.zeros(len(ends), np.int64)
    removed[led + 1] = 1
    ends = ends - np.cumsum(removed)
    made = pa.Array.from_buffers(pa.binary(), len(ids), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])
    try:
        return made.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in made.to_pylist()], pa.string())


def encode_texts(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``ids``, the token ids of the whole text, for every row of ``docs``.

    Null and empty texts have no tokens. Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(model))
    inner = [f"_keep{i}" for i in range(len(keep))]

    def run(batches):
        for batch in slices(batches, max_bytes=TEXT_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in inner), shared.value.encode(batch.column("text"))],
                [*inner, "ids"])

    source = docs.select(*(F.col(c).alias(n) for c, n in zip(keep, inner)), "text")
    kinds = "".join(f"{n} {source.schema[n].dataType.simpleString()}, " for n in inner)
    return source.mapInArrow(run, f"{kinds}ids array<int>").withColumnsRenamed(dict(zip(inner, keep)))


def decode_texts(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """``tokens`` with the text of its column ``ids`` as ``decoded``, in place of any such column.

    A null list gives an empty text. An id outside the vocabulary is an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(model.decoded)
    tokens = tokens.drop("decoded")

    def run(batches):
        for batch in slices(batches, "ids", DECODED_IDS, pc.list_value_length):
            ids = pc.coalesce(batch.column("ids"), pa.scalar([], pa.list_(pa.int32())))
            yield batch.append_column("decoded", decode_batch(shared.value, ids))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{kinds}, decoded string")
