"""Words of many texts at once, as Arrow and numpy arrays.

Texts arrive in the Arrow batches Spark hands to a task. ``slices`` cuts them
into pieces of bounded size, so a task's memory does not depend on how long
the texts of a batch are. ``word_codes`` splits a piece into words and numbers
the distinct ones, so that costly work is done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """Text ``i`` has the words ``dictionary[codes[offsets[i]:offsets[i + 1]]]``."""

    dictionary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES, size=pc.binary_length) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``max_bytes`` of text, or one row.

    ``size`` measures other columns than text, and ``max_bytes`` is then in its unit.
    """
    for batch in batches:
        sizes = pc.fill_null(size(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_codes(texts: pa.Array) -> Words:
    """Split at runs of ASCII white space. A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    encoded = words.filter(real).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False),
                 before[lists.offsets.to_numpy()])


def recode(words: Words, names: pa.Array) -> Words:
    """Rename every distinct word, joining those that get the same name."""
    encoded = names.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False)[words.codes],
                 words.offsets)


def distinct_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word codes, as (text index, code)."""
    size = max(len(words.dictionary), 1)
    rows = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    pairs = np.unique(rows * size + words.codes)
    return pairs // size, pairs % size
