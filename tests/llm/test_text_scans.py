"""Toxicity, quality, secrets, licences and benchmark passages on texts made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, license_scan, quality, secret_scan, toxicity

ODD = "doc_id long, text string, score string, spans int"


def test_segments_equal_the_definition():
    """A maximal segment is the best part of its range, chosen again left and right of it."""
    def literal(scores, low, high):
        best = max(((sum(scores[a:b + 1]), -(b - a), -a, a, b) for a in range(low, high) for b in range(a, high)),
                   default=(0,))
        if best[0] <= 0:
            return []
        _, _, _, a, b = best
        return literal(scores, low, a) + [(a, b, best[0])] + literal(scores, b + 1, high)

    rnd = random.Random(2)
    for _ in range(200):
        # Powers of two apart, so that no two sums are equal.
        scores = [rnd.choice((-1, 1)) * (rnd.randrange(1, 9) + 2.0**-k) for k in range(1, rnd.randrange(2, 14))]
        rounded = [[(a, b, round(s, 9)) for a, b, s in found] for found in (
            toxicity.maximal_segments(np.array(scores)), literal(scores, 0, len(scores)))]
        assert rounded[0] == rounded[1]


def test_toxic_words_and_unseen_forms_are_found(spark):
    rnd = random.Random(3)
    plain = [f"{a}{b}o" for a in "abcdefgh" for b in "lmnr"]
    rows = []
    for i in range(300):
        words = rnd.choices(plain, k=40)
        if i % 3 == 0:
            words[rnd.randrange(40)] = "grumpf" + rnd.choice(["ing", "ed", "er", "s"])
        rows.append((" ".join(words), int(i % 3 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    clean = " ".join(plain)
    docs = [(1, clean, "", 0), (2, clean + " GRUMPFISH! " + clean, "", 0), (3, None, "", 0), (4, "", "", 0), (4, "", "", 0)]
    found = toxicity.toxic_passages(spark.createDataFrame(docs, ODD), model).collect()
    assert [r.score >= 0.5 for r in sorted(found, key=lambda r: r.doc_id)] == [False, True, False, False, False]
    passage = next(r for r in found if r.doc_id == 2).passages[0]
    assert passage.first_word <= len(plain) <= passage.last_word
    nothing = toxicity.fit_toxicity(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in toxicity.toxic_passages(spark.createDataFrame(docs, ODD), nothing).collect()} == {0.0}


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    x, v = rng.normal(size=(5, 7)), rng.normal(size=(7, 3))
    wanted = [sum(v[i] @ v[j] * row[i] * row[j] for i in range(7) for j in range(i)) for row in x]
    assert quality.pair_sum(x, v) == pytest.approx(np.array(wanted))


def test_quality_tells_junk_from_prose(spark):
    rnd = random.Random(5)
    words = ["the", "house", "stands", "near", "a", "river", "and", "people", "walk", "there"]
    prose = lambda: " ".join(rnd.choices(words, k=50)).capitalize() + "."
    junk = lambda: " ".join(w + "$$$" for w in rnd.choices(words, k=50)).upper()
    sample = [(prose(), 1) for _ in range(80)] + [(junk(), 0) for _ in range(80)]
    model = quality.fit_quality(spark.createDataFrame(sample, "text string, label int"))
    docs = spark.createDataFrame([(1, prose(), "", 0), (2, junk(), "", 0), (3, None, "", 0), (4, "", "", 0)], ODD)
    score = {r.doc_id: r.score for r in quality.text_quality(docs, model).collect()}
    assert score[1] > 0.8 and score[2] < 0.2 and score[3] == score[4]
    empty = quality.fit_quality(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in quality.text_quality(docs, empty).collect()} == {0.5}


def test_secret_spans(spark):
    # All credentials here are made up.
    texts = {
        1: 'é😀 password = "abcdefghijkl" and AKIA' + "Z9" * 7 + " " + "0a" * 8,
        2: "password: token: 'abcdefghijklmnop'",   # the first match takes the second name as its value
        3: "secret=short77 " + "x " * 300,           # weak, alone
        4: "secret=short77 " + "x " * 20 + "user: maria " + "y " * 300 + "secret=other77",
        5: None, 6: "",
        7: "AKIA" + "A" * 13 + " token=" + "deadbeef" * 4,
    }
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in texts.items()], ODD)
    rows = {r.doc_id: r.spans for r in secret_scan.secret_spans(docs).collect()}
    found = {i: [(s.kind, texts[i][s.start:s.end]) for s in spans] for i, spans in rows.items()}
    assert found == {
        1: [("assign", 'password = "abcdefghijkl'), ("access", "AKIA" + "Z9" * 7), ("hex", "0a" * 8)],
        2: [], 3: [], 4: [("weak", "secret=short77")], 5: [], 6: [],
        7: [("assign", "token=" + "deadbeef" * 4), ("hex", "deadbeef" * 4)],
    }
    masked = {r[0]: r[1] for r in secret_scan.secret_spans(docs, ("doc_id", "text")).select(
        "doc_id", secret_scan.mask_spans(F.col("text"), F.col("spans"))).collect()}
    assert masked[1] == 'é😀 [SECRET]" and [SECRET] [SECRET]'
    assert masked[7] == "AKIA" + "A" * 13 + " [SECRET]" and masked[5] is None and masked[3] == texts[3]
    assert secret_scan.secret_spans(docs.limit(0)).count() == 0


def test_short_and_distant_weak_secrets(spark):
    # All credentials here are made up.
    texts = ["user=admin password=admin", "x " * 97 + " password=short77 " + "y" * 192 + " https://example.org", "password=admin"]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], ODD)
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in secret_scan.secret_spans(docs).collect()}
    assert found == {0: ["password=admin"], 1: ["password=short77"], 2: []}


def test_license_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    texts = [None, "", "licensed to drive under the bridge", notice, f"Some code.\n# {notice}\nMore. {notice}",
             "Licensed under the new Apache License Version 2.0", "Licensed under CC BY-NC 4.0"]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], ODD)
    found = [(r.doc_id, r.license) for r in license_scan.license_notices(docs).collect()]
    assert sorted(found) == [(3, "Apache-2.0"), (4, "Apache-2.0"), (4, "Apache-2.0"), (5, "Apache-2.0"), (6, "CC-BY-NC-4.0")]


def test_neighbouring_licenses_are_told_apart(spark):
    header = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        header.format("General", "2"): ["GPL-2.0"], header.format("General", "3"): ["GPL-3.0"],
        header.format("Lesser General", "3"): ["LGPL-3.0"], header.format("Lesser General", "2.1"): ["LGPL-2.1"],
        header.format("Affero General", "3"): ["AGPL-3.0"], header.format("Sleepycat General", "7"): [],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": ["CC-BY-NC-4.0"],
        "licensed under a Creative Commons Attribution NonCommercial 4.0 International License": ["CC-BY-NC-4.0"],
        "licensed under a Creative Commons Attribution 3.0 Unported License": ["CC-BY-3.0"],
    }
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], ODD)
    found = {i: [] for i in range(len(texts))}
    for r in license_scan.license_notices(docs).collect():
        found[r.doc_id].append(r.license)
    assert [sorted(f) for f in found.values()] == list(texts.values())


def test_usual_license_wordings_are_found(spark):
    texts = {
        "Licensed under a CC BY 4.0 license": ["CC-BY-4.0"], "Licensed under the MIT License.": ["MIT"],
        "licensed under the GNU General Public License, version 2 or version 3": ["GPL-2.0", "GPL-3.0"],
        "Distributed under the terms of the MIT licence": ["MIT"], "# SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "Licensed under the Apache License, Version 2.0 or the MIT License, at your option": ["Apache-2.0", "MIT"],
        "This code is released under the GNU GPL v3": ["GPL-3.0"], "released under the 3-clause BSD license": ["BSD"],
        "licensed under the Creative Commons Attribution-ShareAlike 3.0 License": ["CC-BY-SA-3.0"],
        "She studied at MIT and has a driving license": [],
    }
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], ODD)
    found = {i: [] for i in range(len(texts))}
    for r in license_scan.license_notices(docs).collect():
        found[r.doc_id].append(r.license)
    assert [sorted(f) for f in found.values()] == list(texts.values())


def test_patience_alignment():
    pairs = license_scan.patience_alignment("x a b the c the d".split(), "a the b the c d".split())
    assert pairs == [(1, 0), (2, 2), (3, 3), (4, 4), (6, 5)]


def test_benchmark_passages_with_edits(spark):
    rnd = random.Random(6)
    words = [f"t{i}" for i in range(500)]
    items = {k: rnd.choices(words, k=rnd.randrange(12, 60)) for k in range(40)}
    docs, wanted = [(900, None, "", 0), (901, "", "", 0), (902, " ".join(rnd.choices(words, k=900)), "", 0)], set()
    for i in range(400):
        item = rnd.randrange(40)
        text = list(items[item])
        for _ in range(rnd.randrange(decontamination.allowed_edits(len(text)) + 1)):
            at = rnd.randrange(len(text))
            text[at:at + rnd.randrange(2)] = rnd.choice([[], ["new"]])
        docs.append((i, " ".join(rnd.choices(words, k=30) + text + rnd.choices(words, k=30)).upper() + ".", "", 0))
        wanted.add((i, item))
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()] + [(77, None), (78, "too short"), (None, "x")],
                                  "item_id long, text string")
    rows = decontamination.benchmark_passages(spark.createDataFrame(docs, ODD), bench).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert found <= wanted and len(found) >= 0.95 * len(wanted)
    assert decontamination.benchmark_passages(spark.createDataFrame(docs, ODD), bench.limit(0)).count() == 0


def test_long_passages_with_inserted_words_are_found():
    rnd = random.Random(9)
    items = [[f"w{rnd.randrange(10**6)}" for _ in range(500)] for _ in range(40)]
    texts = []
    for item in items:
        text = list(item)
        for _ in range(decontamination.allowed_edits(500)):
            text.insert(rnd.randrange(1, len(text)), f"new{rnd.randrange(10**6)}")
        texts.append(" ".join(text))
    benchmark = decontamination.index_benchmark(list(range(40)), [" ".join(item) for item in items])
    found = {(row, item) for row, item, _, _ in decontamination._find(benchmark, pa.array(texts))}
    assert found <= {(i, i) for i in range(40)} and len(found) >= 0.95 * 40


def test_best_match_equals_the_literal_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    rng = np.random.default_rng(8)
    for _ in range(60):
        item, text = rng.integers(0, 4, 6), rng.integers(0, 4, 10)
        wanted = min(distance(item, text[a:b]) for a in range(11) for b in range(a, 11))
        assert decontamination.best_match(item, text)[0] == wanted


def test_many_secrets_in_one_text(spark):
    # Made-up keys. Their number is over what is counted at once, and their places lie on many pages.
    keys = [f"{i:032x}" for i in range(3000)]
    text = "é ".join(keys)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secret_scan.secret_spans(docs, ("text",)).withColumn(
        "masked", secret_scan.mask_spans(F.col("text"), F.col("spans"))).first()
    assert [text[s.start:s.end] for s in found.spans] == keys
    assert found.masked == "é ".join(["[SECRET]"] * len(keys))


def test_masks_of_overlapping_spans(spark):
    text = "0123456789" * 300
    spans = [(0, 3), (2, 5), (5, 6), (990, 2010), (1000, 1001), (2500, 3000)]
    rows = spark.createDataFrame([(text, spans), (text, []), ("", [])], "text string, spans array<struct<start:int, end:int>>")
    masked = [r[0] for r in rows.select(secret_scan.mask_spans(F.col("text"), F.col("spans"), "#")).collect()]
    assert masked == ["##" + text[6:990] + "#" + text[2010:2500] + "#", text, ""]
