"""Vocabularies of SentencePiece models, and the path a text takes through them.

No piece has a space inside: spaces only start a piece or form one. A text can
therefore be cut before each run of spaces, and equal chunks are worked on once.
Within a chunk every occurrence of a piece is an edge between two positions. The
edges are relaxed in order of their end, in all chunks at the same time.

* Unigram models take the path with the highest sum of scores. Of equal paths
  the one whose last piece starts first wins.
* Merge (BPE) models join the best-ranked neighbouring pair first. Their path
  is the only one on which every piece can follow the one before it, that is,
  where joining the two texts would not merge anything across the border.

Characters outside the vocabulary become one piece per UTF-8 byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
BLOCK_CHARS = 200_000
TEXT_BYTES = 2 << 20  # text handled at a time
NORMAL, CONTROL, BYTE = 1, 3, 6
MERGES = 2


class PieceModel(NamedTuple):
    """A vocabulary. Pieces are numbered by rank: characters first, then from the best score.

    ``pieces[i]`` has the id ``ids[i]``. ``left`` and ``right`` are the parts the
    piece was last merged from. ``pair_keys`` and ``pair_ranks`` are hash tables of all
    mergeable pairs. ``decoded`` is the text of every id as bytes.
    """

    pieces: list[str]
    ids: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    merges: bool
    left: np.ndarray
    right: np.ndarray
    pair_keys: list[np.ndarray]
    pair_ranks: list[np.ndarray]
    byte_ids: np.ndarray
    decoded: list[bytes]


_PRIMES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _slot(keys: np.ndarray, table: int) -> np.ndarray:
    return (keys * np.uint64(_PRIMES[table % 4] + 2 * (table // 4))) >> np.uint64(44)


def _merge(text: str, rank: dict[str, int], none: int) -> tuple[list[str], tuple[str, str]]:
    """The pieces of a short text under the merge rules, and the pair merged last."""
    parts, last = list(text), ("", "")
    while len(parts) > 1:
        best, i = min((rank.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == none:
            break
        last = (parts[i], parts[i + 1])
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts, last


def load_model(path: str) -> PieceModel:
    """Read a model file that keeps spaces, changes no characters and falls back to bytes."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    rules = proto.normalizer_spec
    if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or not proto.trainer_spec.byte_fallback):
        raise ValueError("only models without text normalization and with byte fallback are supported")
    merges = proto.trainer_spec.model_type == MERGES
    found = [(p.piece, p.score, i) for i, p in enumerate(proto.pieces) if p.type == NORMAL]
    if any(SPACE in p.lstrip(SPACE) for p, *_ in found):
        raise ValueError("pieces with a space inside are not supported")
    found.sort(key=lambda x: (len(x[0]) > 1, -x[1], x[2]))
    rank = {p: i for i, (p, *_) in enumerate(found)}
    left, right = np.full(len(found), -1), np.full(len(found), -1)
    reachable = np.ones(len(found), bool)
    keys, ranks = [], []
    if merges:
        mergeable = {p: i for p, i in rank.items() if len(p) > 1}
        for text, i in mergeable.items():
            parts, (a, b) = _merge(text, mergeable, len(found))
            reachable[i] = parts == [text] and a in rank and b in rank
            left[i], right[i] = rank.get(a, -1), rank.get(b, -1)
            for k in range(1, len(text)):
                if text[:k] in rank and text[k:] in rank:
                    keys.append(rank[text[:k]] << 32 | rank[text[k:]])
                    ranks.append(i)
    tables, values = [], []
    rest, rest_ranks = np.array(keys, np.uint64), np.array(ranks, np.int64)
    while len(rest) or not tables:
        slot = _slot(rest, len(tables))
        used, first = np.unique(slot, return_index=True)
        table, value = np.full(1 << 20, np.iinfo(np.uint64).max), np.zeros(1 << 20, np.int32)
        table[used], value[used] = rest[first], rest_ranks[first]
        tables.append(table)
        values.append(value)
        left_over = np.ones(len(rest), bool)
        left_over[first] = False
        rest, rest_ranks = rest[left_over], rest_ranks[left_over]
    scores = np.array([s for _, s, _ in found])
    scores[~reachable] = -np.inf
    byte_ids = np.zeros(256, np.int32)
    decoded = []
    for i, p in enumerate(proto.pieces):
        if p.type == BYTE:
            byte_ids[int(p.piece[3:-1], 16)] = i
            decoded.append(bytes([int(p.piece[3:-1], 16)]))
        else:
            decoded.append(b"" if p.type == CONTROL else p.piece.replace(SPACE, " ").encode())
    return PieceModel([p for p, *_ in found], np.array([i for *_, i in found], np.int32),
                      np.array([len(p) for p, *_ in found]), scores, merges, left, right,
                      tables, values, byte_ids, decoded)


class Chunks(NamedTuple):
    """Text ``i`` is the chunks ``texts[codes[offsets[i]:offsets[i + 1]]]`` in order."""

    texts: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array) -> Chunks:
    """Cut texts before every run of spaces. Null and empty texts have no chunks."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    lists = pc.split_pattern(texts, " ")
    ends = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.equal(words.dictionary, "").to_numpy(zero_copy_only=False)
    # A chunk is a word with all spaces before it; spaces at the end of a text have no word.
    keep = ~blank[codes]
    keep[ends[1:] - 1] = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    kept = np.flatnonzero(keep)
    begins = np.repeat(ends[:-1], np.diff(ends))[kept]
    spaces = kept - np.maximum(np.concatenate([[-1], kept[:-1]]), begins - 1)
    codes = codes[kept]
    many = np.flatnonzero(spaces > 1)
    size = len(words.dictionary)
    pairs, places = np.unique(spaces[many] * size + codes[many], return_inverse=True)
    codes[many] = size + places
    names = words.dictionary.take(pa.array(pairs % size)).to_pylist()
    made = pa.array([SPACE * n + w for n, w in zip((pairs // size).tolist(), names)], pa.string())
    single = pc.binary_join_element_wise(SPACE, words.dictionary, "")
    return Chunks(pa.concat_arrays([single, made]), codes,
                  np.concatenate([[0], np.cumsum(keep)])[ends])


class KnownChunks:
    """Numbers chunks, so that a Python worker handles each of them once in all its tasks.

    It forgets everything when it holds more than ``limit`` chunks.
    """

    def __init__(self, limit: int = 400_000):
        self.limit = limit
        self.texts = pa.array([], pa.string())

    def number(self, texts: pa.Array) -> tuple[np.ndarray, list[str], bool]:
        """Each chunk's number, the new chunks in the order of theirs, and whether old numbers ended."""
        restart = len(self.texts) > self.limit
        if restart:
            self.texts = self.texts.slice(0, 0)
        at = pc.fill_null(pc.index_in(texts, value_set=self.texts), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(at < 0)
        at[new] = len(self.texts) + np.arange(len(new))
        added = texts.take(pa.array(new))
        self.texts = pa.concat_arrays([self.texts, added])
        return at, added.to_pylist(), restart


def _can_follow(model: PieceModel, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the texts of ``a`` and ``b`` together leaves the border between them.

    Both pieces are taken apart again, the later merge first. Whenever two parts meet at
    the border, their own merge must not have been due before either was merged away.
    """
    size = len(model.pieces)
    good = np.ones(len(a), bool)
    at = np.flatnonzero((a >= 0) & (a < size) & (b < size))
    x, y = a[at], b[at]
    until_x = until_y = np.full(len(at), size)
    while len(at):
        key = x.astype(np.uint64) << np.uint64(32) | y.astype(np.uint64)
        merged = np.full(len(at), size + 1)
        for table, (keys, ranks) in enumerate(zip(model.pair_keys, model.pair_ranks)):
            slot = _slot(key, table)
            merged = np.where(keys[slot] == key, ranks[slot], merged)
        bad = (merged < until_x) & (merged <= until_y)
        good[at[bad]] = False
        split_x = x > y
        on_x, on_y = split_x & (model.left[x] >= 0), ~split_x & (model.left[y] >= 0)
        until_x, until_y = np.where(on_x, x, until_x), np.where(on_y, y, until_y)
        x, y = np.where(on_x, model.right[x], x), np.where(on_y, model.left[y], y)
        on = ~bad & (on_x | on_y)
        at, x, y, until_x, until_y = at[on], x[on], y[on], until_x[on], until_y[on]
    return good


class Path(NamedTuple):
    """Per position of a block: the piece that ends there (-1: none) and the pieces up to there."""

    piece: np.ndarray
    count: np.ndarray


def relax(model: PieceModel, points: np.ndarray, start: np.ndarray, piece: np.ndarray) -> Path:
    """Follow the edges (``start``, ``piece``) through a block of chunks.

    ``points`` are the block's code points, with a -1 after each chunk.
    """
    n, unknown = len(points), len(model.pieces)
    # Where no piece lies across a place, what is before it does not matter to what follows. Such parts of a chunk
    # are followed at the same time, so that long texts without spaces take few steps.
    across = np.bincount(start + 1, minlength=n + 2) - np.bincount(start + model.lengths[piece], minlength=n + 2)
    free = np.cumsum(across)[:n + 1] == 0
    alone = np.ones(n, bool)
    alone[start[model.lengths[piece] == 1]] = False
    usable = np.isfinite(model.scores[piece])
    extra = np.flatnonzero(alone & (points >= 0))
    start = np.concatenate([start[usable], extra])
    piece = np.concatenate([piece[usable], np.full(len(extra), unknown)])
    lengths = np.append(model.lengths, 1)
    scores = np.append(model.scores, model.scores[np.isfinite(model.scores)].min(initial=0) - 10)

    borders = np.concatenate([[-1], np.flatnonzero(points < 0)])
    chunk = np.repeat(borders[:-1] + 1, np.diff(borders))
    end = start + lengths[piece]
    begin = np.maximum.accumulate(np.where(free[:-1], np.arange(n), chunk))
    level = end - begin[start]
    order = np.argsort((level * (n + 1) + end) * 64 - np.minimum(lengths[piece], 63))
    start, piece, end, level = start[order], piece[order], end[order], level[order]
    first = begin[start] == start

    best = np.zeros(n + 1)
    last = np.full(n + 1, -1)
    count = np.zeros(n + 1, np.int64)
    width = np.where(points < 0x80, 1, np.where(points < 0x800, 2, np.where(points < 0x10000, 3, 4)))
    stops = np.concatenate([[0], np.flatnonzero(np.diff(level)) + 1, [len(level)]])
    for low, high in zip(stops[:-1], stops[1:]):
        group = low + np.concatenate([[0], np.flatnonzero(np.diff(end[low:high])) + 1])
        if model.merges:
            chosen, waiting = group.copy(), np.arange(len(group))
            while len(waiting):
                edge = chosen[waiting]
                waiting = waiting[~_can_follow(
                    model, np.where(first[edge], -1, last[start[edge]]), piece[edge])]
                chosen[waiting] += 1
                if np.any(end[np.minimum(chosen[waiting], high - 1)] != end[group[waiting]]):
                    raise ValueError("the vocabulary's merges contradict each other")
        else:
            total = np.where(first[low:high], 0, best[start[low:high]]) + scores[piece[low:high]]
            top = np.maximum.reduceat(total, group - low)
            sizes = np.diff(np.append(group, high))
            winners = np.flatnonzero(total == np.repeat(top, sizes))
            owner = np.repeat(np.arange(len(group)), sizes)[winners]
            chosen = low + winners[np.unique(owner, return_index=True)[1]]
            best[end[chosen]] = top
        last[end[chosen]] = piece[chosen]
        count[end[chosen]] = np.where(first[chosen], 0, count[start[chosen]]) + np.where(
            piece[chosen] == unknown, width[start[chosen]], 1)
    passed = np.cumsum(np.where(free, count, 0))
    count[1:] += passed[begin] - passed[chunk]
    return Path(last, count)


def blocks(texts: list[str]) -> Iterator[np.ndarray]:
    """Join chunks to blocks of bounded size: their code points, with a -1 after each chunk."""
    size = start = 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= BLOCK_CHARS or i == len(texts) - 1:
            own = texts[start:i + 1]
            points = np.frombuffer("\0".join([*own, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
            points = points.astype(np.int64)
            points[np.cumsum([len(x) + 1 for x in own]) - 1] = -1
            yield points
            size, start = 0, i + 1
