"""Spelling variants against a comparison of all pairs."""

import random

from ledgerlake.llm.spelling_variants import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def check(spark, counts, **rules):
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), (None, 1), ("", 1), ("", 1)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n int"), **rules)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == expected(
        {w: n for w, n in counts.items() if n >= 2 and len(w) >= rules["least_letters"]})


def test_equals_all_pairs(spark):
    chance = random.Random(2)
    words = {"".join(chance.choice("abé") for _ in range(chance.randint(1, 7))) for _ in range(400)}
    check(spark, {w: chance.choice([1, 2, 3, 20, 200]) for w in words}, least_letters=2)


def test_words_longer_than_the_trie(spark):
    long = "ab" * 20
    words = ["a" * n for n in (38, 39, 40, 41, 42, 43)] + [
        long[:-1], long, long + "a", long + "ab", "x" + long + "b", "x" + long + "c", "xx" + long, long[:20] + "b" + long[20:]]
    huge = "acgt" * 50_000
    counts = {w: 2 + 30 * (i % 2) for i, w in enumerate(words + [huge, huge[:777] + "t" + huge[778:], huge[1:]])}
    check(spark, counts, least_letters=5)


def test_no_words(spark):
    check(spark, {}, least_letters=7)


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "ÀB-cDé1xyz", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    assert [tuple(r) for r in letter_runs(docs, 3).collect()] == [(1, "cdé"), (1, "xyz")]
