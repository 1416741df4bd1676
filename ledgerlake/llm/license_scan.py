"""Licence notices in texts, found by patience alignment.

Where many words of a notice stand close together, text and notice are
aligned. Words that occur once in both are anchors. The longest run of anchors in the same order in both is kept,
and the gaps between them are aligned in the same way, where more words are unique. A gap
without anchors matches equal words from its two ends. The share of the notice's
words that found a partner is its coverage. Words that tell licences apart, such as a version or
"Lesser", must all have found theirs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlake.llm.words import slices, word_codes

MIN_COVERAGE = 0.85
# Other words that may stand within a short notice; within a long one, a quarter of its length. Notices of two or
# three words must stand as they are.
SPARE_WORDS = 3
MARKS = ".,;:!?\"'()[]*#/<>"

# Words that say the same in a notice.
SAME = {"licence": "license", "released": "licensed", "distributed": "licensed", "available": "licensed"}
# Words that turn one licence into another. A notice never matches across one that it does not have.
CHANGING = {
    "affero", "lesser", "library", "noncommercial", "sharealike", "noderivatives", "noderivs", "nc", "sa", "nd",
    "by-nc", "by-sa", "by-nd", "by-nc-sa", "by-nc-nd", "zero-clause", "attribution-noncommercial", "attribution-sharealike",
    "attribution-noderivatives", "attribution-noncommercial-sharealike", "attribution-noncommercial-noderivatives",
}
# Words that a notice cannot do without, besides these and all with a digit.
NAMES = {"apache", "attribution", "bsd", "gnu", "isc", "mit", "mozilla"}

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_CREATIVE = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _short(*names: str, codes: tuple[str, ...] = ()) -> list[str]:
    """The usual short wordings with a licence's names, and with its codes."""
    return [*(f"{start} {name}" for name in names for start in ("Licensed under the", "under the terms of the")),
            *(f"{start} {code}" for code in codes for start in ("SPDX-License-Identifier:", "License:", "Licensed under"))]


def _gnu(short: str, name: str, version: str) -> list[str]:
    full = f"GNU {name} Public License"
    point = version if "." in version else f"{version}.0"
    written = [x for v in dict.fromkeys((version, point)) for x in (f"version {v}", f"v{v}", v)]
    return [
        *_short(*(f"{n} {v}" for n in (full, short) for v in written), f"{short}v{version} license",
                codes=(*(f"{short}-{point}{end}" for end in ("", "-only", "-or-later", "+")), f"{short}v{version}")),
        f"under the terms of the {full} as published by the Free Software Foundation, either version {version} of the License",
        f"under the terms of the {full} version {version} as published by the Free Software Foundation",
        f"under the terms of version {version} of the {full} as published by the Free Software Foundation",
    ]


def _creative(short: str, name: str, version: str) -> list[str]:
    area = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    full = [f"Creative Commons {n} {version}" for n in dict.fromkeys((name, name.replace("-", " ")))]
    return [f"Licensed under CC {short} {version}", *(f"licensed under a {n} {area} License" for n in full),
            *_short(*(f"{n} License" for n in full), codes=(f"CC-{short}-{version}",))]


# Public wording by which texts state their licence.
NOTICES = {
    "Apache-2.0": [
        *_short("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                "Apache-2.0 License", codes=("Apache-2.0",)),
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ],
    "BSD": [
        *_short("BSD License", codes=("BSD", "BSD-2-Clause", "BSD-3-Clause")),
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "ISC": [
        *_short("ISC License", codes=("ISC",)),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ],
    "0BSD": [
        *_short("Zero-Clause BSD License", codes=("0BSD",)),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\"",
    ],
    "MIT": [
        *_short("MIT License", codes=("MIT",)),
        "or the MIT License, at your option",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ],
    "MPL-1.1": _short("Mozilla Public License Version 1.1", "Mozilla Public License 1.1", codes=("MPL-1.1",)),
    "MPL-2.0": [
        *_short("Mozilla Public License Version 2.0", "Mozilla Public License 2.0", codes=("MPL-2.0",)),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    **{f"{short}-{version if '.' in version else version + '.0'}": _gnu(short, _GNU[short], version)
       for short, version in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3"))},
    "LGPL-2.0": [*_gnu("LGPL", "Library General", "2"), *_gnu("LGPL", "Lesser General", "2")],
    **{f"CC-{short}-{version}": _creative(short, name, version)
       for short, name in _CREATIVE.items() for version in ("2.0", "2.5", "3.0", "4.0")},
}


def _longest_rising(values: list[int]) -> list[int]:
    """Indexes of a longest strictly rising subsequence."""
    ends: list[int] = []
    last: list[int] = []
    before = []
    for i, value in enumerate(values):
        k = bisect_left(ends, value)
        before.append(last[k - 1] if k else -1)
        ends[k:k + 1] = [value]
        last[k:k + 1] = [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def patience_alignment(text: list, notice: list) -> list[tuple[int, int]]:
    """Pairs (place in text, place in notice) of equal words, rising in both."""
    pairs = []
    todo = [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_notice = Counter(text[a:b]), Counter(notice[c:d])
        place = {w: i for i, w in enumerate(notice[c:d], c) if in_notice[w] == 1}
        shared = [(i, place[w]) for i, w in enumerate(text[a:b], a) if in_text[w] == 1 and w in place]
        anchors = [shared[i] for i in _longest_rising([y for _, y in shared])]
        pairs += anchors
        for (x, y), (u, v) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
            if anchors and x + 1 < u and y + 1 < v:
                todo.append((x + 1, u, y + 1, v))
    return sorted(pairs)


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), characters=MARKS)


class Notice(NamedTuple):
    """A wording as numbers of its words, and the places of the words it cannot do without."""

    license: str
    words: list[int]
    telling: list[int]


def _index(notices: dict[str, list[str]]) -> tuple[list[str], list[Notice]]:
    """All words of the notices and ``CHANGING``, and the notices in these."""
    split = [(name, [SAME.get(w, w) for w in _plain(pa.array(text.split())).to_pylist()])
             for name, texts in sorted(notices.items()) for text in texts]
    number = {w: i for i, w in enumerate(sorted(CHANGING.union(*(words for _, words in split))))}
    needed = {w for w in number if w in CHANGING | NAMES or any(c.isdigit() for c in w)}
    return list(number), [Notice(name, [number[w] for w in words], [i for i, w in enumerate(words) if w in needed])
                          for name, words in split]


def _best(found: list[tuple]) -> list[tuple]:
    """Of the notices of one text, those that do not rest on words of a better one."""
    kept, taken = [], set()
    for match in sorted(found):
        _, _, _, first, name, last, coverage, telling = match
        if not taken.issuperset(telling):
            kept.append((name, first, last, coverage))
            taken.update(range(first, last + 1))
    return kept


def _starts(own: np.ndarray, among: np.ndarray, near: np.ndarray | None, width: int, least: float) -> np.ndarray:
    """Places of notice words from where ``width`` words have ``least`` of them, and one of ``near``."""
    if near is None or len(near) * width > len(own):
        known = among[own]
        total = np.concatenate([[0], np.cumsum(known), np.full(width, known.sum())])
        return np.flatnonzero(known & (total[width:width + len(known)] - total[:len(known)] >= least))
    starts = np.unique(near[:, None] - np.arange(width))
    starts = starts[starts >= 0]
    starts = starts[among[own[starts]]]
    window = starts[:, None] + np.arange(width)
    known = among[own[np.minimum(window, len(own) - 1)]] & (window < len(own))
    return starts[known.sum(axis=1) >= least]


def _scan(vocabulary: list[str], notices: list[Notice], texts: pa.Array, min_coverage: float):
    """(text index, licence, first word, last word, coverage) of every notice."""
    words = word_codes(texts)
    names = [*vocabulary, *SAME]
    known_as = np.array([*range(len(vocabulary)), *(vocabulary.index(w) if w in vocabulary else len(vocabulary)
                                                    for w in SAME.values()), len(vocabulary)])
    number = pc.fill_null(pc.index_in(_plain(words.dictionary), value_set=pa.array(names)), len(names))
    own = known_as[number.to_numpy(zero_copy_only=False)][words.codes]
    count = np.bincount(own, minlength=len(vocabulary) + 1)
    changing = {i for i, w in enumerate(vocabulary) if w in CHANGING}
    decisive = np.zeros(len(vocabulary) + 1, bool)
    decisive[[notice[i] for _, notice, telling in notices for i in telling]] = True
    spots = np.flatnonzero(decisive[own])
    found: dict[int, list[tuple]] = {}
    for name, notice, telling in notices:
        needed = {notice[i] for i in telling}
        if not all(count[w] for w in needed):
            continue
        size = len(notice)
        width = size + (max(SPARE_WORDS, size // 4) if size > 3 else 0)
        among = np.zeros(len(vocabulary) + 1, bool)
        among[notice] = True
        near = spots[own[spots] == min(needed, key=lambda w: count[w])] if needed else None
        dense = _starts(own, among, near, width, min_coverage * size)
        done = -1
        for start in dense.tolist():
            if start <= done:
                continue
            row = int(np.searchsorted(words.offsets, start, side="right")) - 1
            part = own[start:min(int(words.offsets[row + 1]), start + width)].tolist()
            if not needed.issubset(part):
                continue
            pairs = patience_alignment(part, notice)
            place = {y: x for x, y in pairs}
            if len(pairs) < min_coverage * size or not place.keys() >= set(telling):
                continue
            first, last = pairs[0][0], pairs[-1][0]
            matched = {x for x, _ in pairs}
            if any(part[x] in changing and x not in matched for x in range(first, last)):
                continue
            if len(pairs) == size:
                done = start + last
            shift = start - int(words.offsets[row])
            found.setdefault(row, []).append((
                -len(pairs) / size, -len(pairs), last - first, shift + first, name, shift + last, len(pairs) / size,
                tuple(shift + x for x in (map(place.get, telling) if telling else sorted(matched)))))
    for row, matches in found.items():
        for match in _best(matches):
            yield row, *match


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES,
                    min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, license, first_word, last_word, coverage): every notice in every text of ``docs``.

    Words are counted from 0. Of notices that rest on the same words of a text, the one with the best coverage is
    reported, and of equal ones the longest. A text that names two licences has both. Null and empty texts have
    none; repeated rows are searched each.
    """
    vocabulary, known = _index(notices)
    kinds = [("license", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("coverage", pa.float64())]

    def run(batches):
        for batch in slices(batches):
            found = sorted(_scan(vocabulary, known, batch.column("text"), min_coverage))
            columns = list(zip(*found)) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                 *(pa.array(c, t) for c, (_, t) in zip(columns[1:], kinds))],
                ["doc_id", *(n for n, _ in kinds)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, first_word int, last_word int, coverage double")
