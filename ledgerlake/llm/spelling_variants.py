"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

All words form one trie, kept as a table of edges. A search state is a word, the node it has reached, and what
is left of the word. States and edges meet level by level, one join for each. A state starts where the
word's own path is left by one edit, and must then follow edges that spell the rest of the word. If it
arrives at the end of a word, the two words are neighbours.

Near the top of a trie nearly every edit finds some path. So each word is entered twice, forwards and backwards,
and edits are tried in the second half of each spelling only. The first half then leads to a node with few words.

Each level costs a join, which long words do not need: few of them are alike. Words of over ``TRIE_LETTERS``
letters are compared by hashes of what remains when one letter is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

TRIE_LETTERS = 40
END = "\x00"
PRIMES = (2147483629, 2147483587)
BASE = 1_000_003


def letter_runs(docs: DataFrame, least: int = 1) -> DataFrame:
    """(doc_id, word): every longest run of Latin letters in ``text`` of at least ``least`` letters, A to Z in lower case."""
    run = f"[A-Za-zÀ-ÿ]{{{least},}}"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(run), F.lit(0))).alias("word")).select(
        "doc_id", F.translate("word", capitals, capitals.lower()).alias("word"))


def _letter(word: Column | str, place: Column | int, length: int = 1) -> Column:
    """``length`` letters from ``place``, counted from 0."""
    return F.substring(word, place + 1, length)


def _spellings(words: DataFrame) -> DataFrame:
    """(spelling, start): each word forwards and backwards, and the first place of an edit in it."""
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("spelling"), (1 + half).alias("start")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("spelling"),
                 (1 + F.length("word") - half).alias("start")))
    return words.select(F.explode(ways).alias("way")).select("way.*")


def _edges(spellings: DataFrame, level: int) -> DataFrame:
    """(node, after, letters): the letters that lead on from each node, by the letter that can follow them."""
    return (spellings.where((F.length("spelling") > level) & (F.col("start") <= level))
            .groupBy(F.left("spelling", F.lit(level)).alias("node"), _letter("spelling", level + 1).alias("after"))
            .agg(F.collect_set(_letter("spelling", level)).alias("letters")))


def _edits(spellings: DataFrame, level: int) -> DataFrame:
    """States that leave their own path at ``level``.

    A replaced letter makes way for a smaller one, so each pair is found from one side. A deleted letter is skipped
    and the one after it taken, if that is another one. An insertion is the same pair seen from the longer word.
    """
    own, following = _letter("spelling", level), _letter("spelling", level + 1)

    def state(below: Column, exact: Column, skipped: int) -> Column:
        rest = F.substring("spelling", level + skipped + 2, TRIE_LETTERS + 2)
        return F.struct(below.alias("below"), exact.alias("exact"), rest.alias("rest"))

    nothing = F.lit(None).cast("string")
    states = F.array(state(own, nothing, 0), F.when(own != following, state(nothing, following, 1)))
    return (spellings.where((F.col("start") <= level) & (F.length("spelling") > level + 1))
            .select("spelling", F.left("spelling", F.lit(level)).alias("node"), F.explode(states).alias("state"))
            .where("state is not null").select("spelling", "node", "state.*"))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """(word, near): every pair of words at one edit, once or more, in one of its two directions."""
    longest = words.agg(F.max(F.length("word"))).first()[0]
    shortest = words.agg(F.min(F.length("word"))).first()[0]
    if longest is None:
        return words.select("word", F.col("word").alias("near"))
    spellings, frontier, levels = _spellings(words), None, []
    for level in range(1 + shortest // 2, longest + 2):
        states = _edits(spellings, level)
        if frontier is not None:
            going = frontier.where(~F.endswith("node", F.lit(END))).select(
                "spelling", "node", F.lit(None).cast("string").alias("below"), F.left("rest", F.lit(1)).alias("exact"),
                F.substring("rest", 2, TRIE_LETTERS + 2).alias("rest"))
            states = states.union(going)
        fitting = F.filter("letters", lambda x: (x == F.col("exact")) | ((x < F.col("below")) & (x != END)))
        frontier = stored(
            states.withColumn("after", F.left("rest", F.lit(1))).join(_edges(spellings, level), ["node", "after"])
            .select("spelling", "node", "rest", F.explode(fitting).alias("letter"))
            .select("spelling", F.concat("node", "letter").alias("node"), "rest"), "frontier")
        levels.append(frontier.where(F.endswith("node", F.lit(END))))

    def word(spelling: str) -> Column:
        letters = F.expr(f"substring({spelling}, 2, length({spelling}) - 2)")
        return F.when(F.startswith(spelling, F.lit(">")), letters).otherwise(F.reverse(letters))

    return reduce(DataFrame.union, levels).select(word("spelling").alias("word"), word("node").alias("near"))


def _left_out(word: str) -> np.ndarray:
    """Hashes of a word without one letter, for every place, and the hash of the whole word last.

    Two sums of letters times powers of one base, each below 2 ** 31, share the 64 bits of a hash.
    """
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
    hashes = np.zeros(len(letters) + 1, np.int64)
    for prime in PRIMES:
        power = np.ones(len(letters), np.int64)
        filled = 1
        while filled < len(power):
            size = min(filled, len(power) - filled)
            power[filled:filled + size] = power[:size] * pow(BASE, filled, prime) % prime
            filled += size
        before = np.zeros(len(letters) + 1, np.int64)
        # Sums restart often enough to stay within 64 bits.
        for first in range(0, len(letters), 1 << 20):
            part = np.cumsum(letters[first:first + (1 << 20)] * power[first:first + (1 << 20)] % prime)
            before[first + 1:first + 1 + len(part)] = (before[first] + part) % prime
        behind = (before[-1] - before[1:]) % prime * pow(BASE, -1, prime) % prime
        hashes = (hashes << 32) | np.append((before[:-1] + behind) % prime, before[-1])
    return hashes


def _long_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
            hashes = _left_out(word)
            places = np.append(np.arange(len(hashes) - 1), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (np.full(len(hashes), name), places, hashes, np.full(len(hashes), len(hashes) - 1))],
                ["id", "place", "hash", "length"])


def long_neighbours(words: DataFrame) -> DataFrame:
    """(word, near): the pairs at one edit among long words.

    Their hashes agree where one letter is left out of the longer one, or one at the same place of both.
    """
    named = stored(words.select("word").withColumn("id", F.monotonically_increasing_id()), "long_words")
    keys = stored(named.mapInArrow(_long_keys, "id long, place long, hash long, length long"), "long_keys")
    one_less = keys.where("place >= 0")
    whole = keys.where("place = -1").select(F.col("id").alias("near_id"), "hash", (F.col("length") + 1).alias("length"))
    shorter = one_less.join(whole, ["hash", "length"])
    replaced = one_less.join(one_less.withColumnRenamed("id", "near_id"), ["place", "hash", "length"]).where("id < near_id")
    columns = ["id", "near_id", "place"]
    pairs = shorter.select(columns).union(replaced.select(columns)).groupBy("id", "near_id").agg(F.min("place").alias("place"))

    def without(word: str) -> Column:
        place = F.col("place").cast("int")
        return F.concat(F.left(word, place), F.substring(word, place + 2, F.length(word)))

    near = F.when(F.length("word") == F.length("near"), without("near")).otherwise(F.col("near"))
    return (pairs.join(named, "id").join(named.select(F.col("id").alias("near_id"), F.col("word").alias("near")), "near_id")
            .where(without("word") == near).select("word", "near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) lead in the end. Every round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(onward, "root", "left"), "roots")
        if moved.where("next is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word's more usual spelling.

    ``occurrences`` has a row for every ``word`` that was written. Words with fewer letters or occurrences than asked
    for, and nulls, are left out. ``n`` counts a word's occurrences and ``n_near`` the words at one edit. ``form`` is the most
    frequent of these, the first in code-point order among equals, if it is ``ratio`` times as frequent as the word,
    else null. ``root`` is found by going from form to form, and is the word itself where there is none.
    """
    words = stored(occurrences.where(F.length("word") >= least_letters).groupBy("word")
                   .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    length = F.length("word")
    found = trie_neighbours(words.where(length <= TRIE_LETTERS))
    # Words of the last length that the trie takes can be near longer ones.
    found = found.union(long_neighbours(words.where(length >= TRIE_LETTERS)))
    pairs = stored(found.union(found.select("near", "word")).distinct(), "near_words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = pairs.join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    named = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
