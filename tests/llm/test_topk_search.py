"""Exact top-k search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import topk_search

VECTORS = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    usable = sorted({(i, tuple(v)) for i, v, _ in rows if i is not None and v is not None
                     and all(x is not None and np.isfinite(x) for x in v)})
    whole = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in usable]
    found = []
    for query, asked in whole:
        if query % 3 == 0:
            best = {}
            for i, v in whole:
                if i != query and len(v) == len(asked):
                    best[i] = max(best.get(i, -2**63), sum(a * b for a, b in zip(v, asked)))
            ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
            found += [(query, rank, i, score) for rank, (i, score) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 40)
    random = np.random.default_rng(5)
    rows = [(i, (scale * random.normal(size=6)).round(3).tolist(), "x") for i in range(200)]
    # Many copies, a repeated row, other lengths, and vectors that take no part.
    rows += [(i, [1.0, 0.0, -1.0, 0.0, 0.0, 2.0], "x") for i in range(200, 300)]
    rows += [rows[0], (300, [0.0] * 6, "x"), (301, [1.0], "x"), (303, [2.0], "x"), (306, [], "x"), (307, None, "x"),
             (309, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (312, [float("nan")] * 6, "x"), (None, [1.0] * 6, "x")]
    table = spark.createDataFrame(rows, VECTORS)
    got = topk_search.top_scores(table, table.where(F.col("vec_id") % 3 == 0), 7)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 7)


def test_few_rows_and_scores_out_of_range(spark):
    def search(rows):
        table = spark.createDataFrame(rows, VECTORS)
        return [tuple(r) for r in topk_search.top_scores(table, table).collect()]

    assert search([]) == [] and search([(1, [1.0], None)]) == []
    assert search([(1, [1.0], None), (2, [0.5], None)]) == [(1, 1, 2, 524288), (2, 1, 1, 524288)]
    with pytest.raises(OverflowError):
        search([(1, [1e12], None), (2, [1e12], None)])
