"""Near-duplicate documents: a Jaccard join on word n-grams with rare-first prefixes.

Two texts are linked when their sets of word n-grams have a Jaccard similarity of at least
the threshold. The join finds every such link that joins two groups, and never
lists the pairs within a group of copies:

1. Each piece of the input hashes its n-grams and deals the sorted hashes out by range.
2. Each range counts in how many texts its n-grams occur, and sends back those
   that several texts have. Only these can be common to two texts.
3. A text whose common n-grams are too few for the threshold has no partner.
   The others order their n-grams from rare to frequent. Two linked texts share
   one in the first few, so only these prefixes are joined.
4. In each list of texts with the same prefix n-gram, texts are first compared
   with one leader. What remains are texts of different groups in one list.
   These pass filters on length and position and are compared too.

Copies of one text have one fingerprint, and travel through steps 3 and 4 as one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices, word_codes
from ledgerlake.operators.graph import connected_components
from ledgerlake.sources.tables import stored

WORDS = 5
PERCENT = 75
LEADER_ROUNDS = 3
COUNT_BITS = 14

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every distinct n-gram of every text, sorted by hash.

    Letters A-Z count as lower case. A text of fewer than ``n`` words has its whole
    sequence as one n-gram; a text without words has none.
    """
    words = word_codes(pc.ascii_lower(texts))
    own = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    own = np.concatenate([own[words.codes], np.zeros(n, np.uint64)])
    length = np.diff(words.offsets)
    total = len(words.codes)
    rows = np.repeat(np.arange(len(length)), length)
    left = words.offsets[1:][rows] - np.arange(total)  # words from here to the text's end
    value = np.zeros(total, np.uint64)
    for k in range(n):
        value = np.where(k < left, _mix(value + own[k:k + total] + _MIX), value)
    keep = (left >= n) | ((left == length[rows]) & (left < n))
    value, rows = value[keep], rows[keep]
    order = np.argsort(value, kind="stable")
    value, rows = value[order], rows[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (rows[1:] != rows[:-1])
    return value[new], rows[new]


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, so that small numbers compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _pack(hashes: np.ndarray, owners: np.ndarray) -> tuple[bytes, bytes]:
    return _planes(np.diff(hashes, prepend=np.uint64(0))), _planes(owners)


PARTS = pa.schema([("part", pa.int64()), ("slice", pa.int64()), ("hashes", pa.binary()),
                   ("owners", pa.binary()), ("counts", pa.binary())])
PARTS_SQL = "part long, slice long, hashes binary, owners binary, counts binary"


def _deal(parts: int, n: int):
    """Step 1: a slice's hashes by range, and one row (part -1 - x) with its documents."""
    shift = np.uint64(64 - int(math.log2(parts)))

    def run(batches):
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(slices(batches)):
            hashes, owners = ngram_hashes(batch.column("text"), n)
            size = np.bincount(owners, minlength=batch.num_rows)
            prints = np.zeros(batch.num_rows, np.uint64)
            np.add.at(prints, owners, _mix(hashes + _MIX))
            name = task << 24 | k
            ids = pc.fill_null(batch.column("_row"), 0).to_numpy(zero_copy_only=False)
            rows = [(-1 - name % parts, name, _planes(ids.view(np.uint64)), _planes(prints), _planes(size))]
            part = (hashes >> shift).astype(np.int64)
            stops = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
            rows += [(int(part[a]), name, *_pack(hashes[a:b], owners[a:b]), b"")
                     for a, b in zip(stops[:-1], stops[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), PARTS.types)], schema=PARTS)

    return run


def _count(table: pa.Table) -> pa.Table:
    """Step 2: count the texts of each n-gram of one range; keep those of several."""
    if table["part"][0].as_py() < 0:
        return table
    hashes = [np.cumsum(_values(x), dtype=np.uint64) for x in table["hashes"].to_pylist()]
    together = np.sort(np.concatenate(hashes))
    first = np.flatnonzero(np.concatenate([[True], together[1:] != together[:-1]]))
    count = np.diff(np.append(first, len(together)))
    common, count = together[first[count > 1]], count[count > 1]
    rows = []
    for name, own, owners in zip(table["slice"].to_pylist(), hashes, table["owners"].to_pylist()):
        at = np.minimum(np.searchsorted(common, own), max(len(common) - 1, 0))
        kept = np.flatnonzero(common[at] == own) if len(common) else at[:0]
        if len(kept):
            rows.append((0, name, *_pack(own[kept], _values(owners)[kept]), _planes(count[at[kept]])))
    columns = zip(*rows) if rows else [[]] * 5
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, PARTS.types)], schema=PARTS)


SETS = pa.schema([("_row", pa.int64()), ("print", pa.int64()), ("size", pa.int64()),
                  ("grams", pa.list_(pa.int64())), ("prefix", pa.int32())])
SETS_SQL = "_row long, print long, size long, grams array<long>, prefix int"


def _prefixes(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Step 3: per text of one slice, its common n-grams from rare to frequent, if they are enough."""
        is_docs = pc.less(table["part"], 0)
        docs, parts = table.filter(is_docs), table.filter(pc.invert(is_docs))
        ids, prints, sizes = (_values(docs[c][0].as_py()).view(np.int64)
                              for c in ("hashes", "owners", "counts"))
        join = lambda xs: np.concatenate([np.zeros(0, np.uint64), *xs])
        hashes = join(np.cumsum(_values(x), dtype=np.uint64) for x in parts["hashes"].to_pylist())
        owners = join(_values(x) for x in parts["owners"].to_pylist()).astype(np.int64)
        counts = join(_values(x) for x in parts["counts"].to_pylist())
        # One number that orders by count and identifies the n-gram.
        top = np.uint64((1 << COUNT_BITS) - 1)
        gram = (np.minimum(counts, top) << np.uint64(63 - COUNT_BITS) | hashes >> np.uint64(COUNT_BITS + 1))
        common = np.bincount(owners, minlength=len(ids))
        prefix = common - -(-sizes * percent // 100) + 1
        # Equal texts of a slice need their n-grams once.
        first = np.zeros(len(ids), bool)
        first[np.unique(prints, return_index=True)[1]] = True
        chosen = first & (prefix > 0) & (sizes > 0)
        on = chosen[owners]
        gram, owners = gram[on].view(np.int64), owners[on]
        order = np.lexsort((gram, owners))
        ends = np.concatenate([[0], np.cumsum(np.where(chosen, common, 0))])
        grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gram[order]),
                                         mask=pa.array(~chosen))
        return pa.Table.from_arrays([
            pa.array(ids), pa.array(prints, mask=sizes == 0), pa.array(sizes), grams,
            pa.array(np.where(chosen, prefix, 0), pa.int32())], schema=SETS)

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold. All n-grams they share are in ``sets``."""
    a = sets.select(F.col("print").alias("a"), F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    b = sets.select(F.col("print").alias("b"), F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.col("size_a") + F.col("size_b") - both))
            .select("a", "b"))


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """Step 4: (node, component) for every fingerprint that has a link."""
    postings = sets.select(
        "print", "size", F.size("grams").alias("common"),
        F.posexplode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("place", "gram"))
    # N-grams with the same texts give the same pairs; the rarest stands for all.
    lists = (
        postings.groupBy("gram")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("print")).alias("x"),
             F.bit_xor(F.xxhash64("print", F.lit(1))).alias("y"))
        .where("n > 1").groupBy("n", "x", "y").agg(F.min("gram").alias("gram")).select("gram"))
    postings = stored(postings.join(lists, "gram"), "postings")

    guesses = []
    # An edited copy has n-grams of its own, its original hardly any: it is the best leader.
    own = (F.col("size") - F.col("common")) / F.col("size")
    for k in range(LEADER_ROUNDS):
        order = F.struct(own if k == 0 else F.lit(0.0), F.xxhash64("print", F.lit(k)))
        leaders = postings.groupBy("gram").agg(F.min_by("print", order).alias("leader"))
        guesses.append(
            postings.join(leaders, "gram").where("print <> leader")
            .groupBy("print", "leader").agg(F.count("*").alias("n"))
            .groupBy("print").agg(F.max_by("leader", F.struct("n", "leader")).alias("leader"))
            .select(F.least("print", "leader").alias("a"), F.greatest("print", "leader").alias("b")))
    pairs = guesses[0]
    for more in guesses[1:]:
        pairs = pairs.union(more)
    links = stored(_verified(pairs.distinct(), sets, percent), "links")

    groups = connected_components(links)
    grouped = stored(
        postings.join(groups, F.col("print") == F.col("node"), "left")
        .withColumn("group", F.coalesce("component", "print")).drop("node", "component"), "grouped")
    mixed = (grouped.groupBy("gram", "group").agg(F.count("*").alias("n"))
             .groupBy("gram").agg(F.max_by("group", F.struct("n", "group")).alias("main"),
                                  F.count("*").alias("groups"))
             .where("groups > 1").select("gram", "main"))
    others = grouped.join(mixed, "gram")
    x = others.where("group <> main").select("gram", *(F.col(c).alias(f"{c}_x") for c in ("print", "size", "common", "place", "group")))
    y = others.select("gram", *(F.col(c).alias(f"{c}_y") for c in ("print", "size", "common", "place", "group")))
    # J >= t needs an overlap of t / (1 + t) of both sizes, from this n-gram on.
    rest = (
        x.join(y, "gram").where(
            (F.col("group_x") != F.col("group_y"))
            & (100 * F.least("size_x", "size_y") >= percent * F.greatest("size_x", "size_y"))
            & ((100 + percent) * F.least(F.col("common_x") - F.col("place_x"), F.col("common_y") - F.col("place_y"))
               >= percent * (F.col("size_x") + F.col("size_y"))))
        .select(F.least("print_x", "print_y").alias("a"), F.greatest("print_x", "print_y").alias("b"))
        .distinct())
    # Links between groups join the groups, so the links inside them are not needed again.
    rest = _verified(rest, sets, percent)
    for side in ("a", "b"):
        rest = (rest.join(groups, F.col(side) == F.col("node"), "left")
                .withColumn(side, F.coalesce("component", side)).drop("node", "component"))
    joined = connected_components(rest).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    new = joined.join(groups, "component", "left_anti").select("component", "joined")
    return (groups.join(joined, "component", "left")
            .select("node", F.coalesce("joined", "component").alias("component")).union(new))


def near_duplicates(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``, which has integer ids.

    ``component_id`` is the smallest id that can be reached over links between texts with a
    Jaccard similarity of at least ``percent`` / 100 on their sets of ``n`` words. Null texts and
    texts without words have no set and are linked with nothing. Rows with a null id
    are left out: they cannot be named in the result.
    """
    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("_row"), "text")
    parts = 1 << max(6, (8 * source.rdd.getNumPartitions() - 1).bit_length())
    dealt = source.mapInArrow(_deal(parts, n), PARTS_SQL)
    counted = dealt.groupBy("part").applyInArrow(_count, PARTS_SQL)
    found = stored(counted.groupBy("slice").applyInArrow(_prefixes(percent), SETS_SQL), "ngrams")

    sets = stored(
        found.where("grams is not null").groupBy("print")
        .agg(F.first("size").alias("size"), F.first("grams").alias("grams"), F.first("prefix").alias("prefix")),
        "sets")
    groups = _groups(sets, percent)
    smallest = (
        found.where("print is not null").groupBy("print").agg(F.min("_row").alias("first"))
        .join(groups, F.col("print") == F.col("node"), "left")
        .withColumn("group", F.coalesce("component", "print")))
    named = smallest.groupBy("group").agg(F.min("first").alias("component_id"))
    names = smallest.join(named, "group").select("print", "component_id")
    kind = docs.schema["doc_id"].dataType
    return (found.select("_row", "print", "size").join(names, "print", "left")
            .select(F.col("_row").cast(kind).alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "_row").cast(kind).alias("component_id")))
