"""The n-gram join against all pairs of small tables."""

import random
import re

from ledgerlake.operators.graph import connected_components
from ledgerlake.llm.ngram_join import near_duplicates


def all_pairs(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(s), group[d]) for d, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    passage = rnd.choices(words, k=60)
    texts = [None, "", " \n", "One two", "one  TWO", "three", "one two three four five", "ÀB c d e f", "àb c d e f"]
    for _ in range(12):
        base = rnd.choices(words, k=rnd.randrange(20, 120))
        for _ in range(rnd.randrange(1, 9)):
            copy = list(base)
            for _ in range(rnd.randrange(5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    # Texts that share a long passage but are no copies of each other.
    texts += [" ".join(passage + rnd.choices(words, k=rnd.randrange(4, 30))) for _ in range(25)]
    texts += ["word " * 4000, "word " * 4001]
    rows = list(enumerate(texts))
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows],
                                 "doc_id long, text string, component_id int, print int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == all_pairs(rows)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, None), (60, 60)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 60: 60}
