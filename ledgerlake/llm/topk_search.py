"""Exact top-k search by inner product, in three phases with one uniform threshold.

A score is the sum of partial scores, one for each slice of the coordinates. The vectors
lie in blocks, and every block keeps its own list of partial scores for each query and slice.

1. Each block sends the entries that lead its lists. The k-th best score among all that were
   sent is a safe cutoff: the k-th best of all vectors cannot be lower.
2. The cutoff goes back to the blocks. A score that reaches it has at least one partial
   score of cutoff / slices, so every block collects the entries that have one.
3. The whole scores of these entries alone are resolved, and the best k are merged.

Components are made integers first, so scores are exact and do not depend on the order of sums.
Vectors and queries both lie in blocks of bounded size, and every pair of blocks is one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
SLICES = 2
BLOCK_ROWS = 20_000
MATRIX_CELLS = 4_000_000
RESULT = "query_id long, rank int, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): every component x as floor(scale * x).

    Rows without an id or a vector, or with a component that is null or not finite, are left out.
    """
    whole = F.col("embedding").cast("array<double>")
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(whole, lambda x: F.floor(x * scale)).alias("vector")))


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = column.combine_chunks().flatten()
    return parts.to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), len(parts) // len(column))


def _entries(block: pa.Table, asked: pa.Table, k: int, kind: type) -> Iterator[tuple[int, int, int]]:
    """(query_id, vec_id, score): at most ``k`` entries of a block for each query.

    Without a cutoff these are the leaders of the block's lists, with one the best that reach it.
    """
    own, ids = _matrix(block["vector"], kind), block["vec_id"].to_numpy()
    wanted, queries = _matrix(asked["vector"], kind), asked["vec_id"].to_pylist()
    cutoffs = asked["cutoff"].to_pylist()
    slices = np.array_split(np.arange(own.shape[1]), SLICES)
    step = max(1, MATRIX_CELLS // len(ids))
    for first in range(0, len(queries), step):
        partial = np.stack([wanted[first:first + step, s] @ own[:, s].T for s in slices], axis=1)
        for query, cutoff, lists in zip(queries[first:first + step], cutoffs[first:first + step], partial):
            if cutoff is not None:
                near = np.flatnonzero((lists * SLICES >= cutoff).any(axis=0))
            elif len(ids) > k:
                near = np.unique(np.argpartition(-lists, k, axis=1)[:, :k + 1])
            else:
                near = np.arange(len(ids))
            near = near[ids[near] != query]
            scores = lists[:, near].sum(axis=0)
            order = np.lexsort((ids[near], -scores))
            # An id that several vectors share counts once, with its best score.
            places = np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]
            for i in order[places]:
                if cutoff is None or scores[i] >= cutoff:
                    yield query, int(ids[near[i]]), int(scores[i])


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. Equal scores are ordered by id. A query never finds rows
    of its own id, and meets only vectors of its own length. Rows that ``integer_vectors`` leaves out
    take no part; repeated rows count once. Scores that might not fit a long raise an error.
    """
    spark = vectors.sparkSession
    vectors, queries = integer_vectors(vectors).distinct(), integer_vectors(queries).distinct()
    size = vectors.agg(
        F.count("*").alias("rows"), F.max(F.size("vector")).alias("length"),
        F.max(F.array_max(F.transform("vector", F.abs))).alias("largest")).first()
    n_queries = queries.count()
    if not size["rows"] or not n_queries:
        return spark.createDataFrame([], RESULT)
    asked_largest = queries.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    highest = SLICES * size["length"] * (size["largest"] or 0) * (asked_largest or 0)
    if highest >= 2**63:
        raise OverflowError("inner products of these vectors may not fit a long")
    kind = np.float64 if highest < 2**53 else np.int64
    blocks = max(spark.sparkContext.defaultParallelism, -(-size["rows"] // BLOCK_ROWS))
    query_blocks = -(-n_queries // BLOCK_ROWS)

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")

    grid = ["length", "block", "query_block"]
    lying = vectors.select("vec_id", "vector", F.size("vector").alias("length"), block(blocks).alias("block"),
                           numbers(query_blocks).alias("query_block"))

    def search(asked: DataFrame) -> DataFrame:
        def run(rows: pa.Table, wanted: pa.Table) -> pa.Table:
            found = list(_entries(rows, wanted, k, kind)) if rows.num_rows and wanted.num_rows else []
            columns = zip(*found) if found else [[]] * 3
            return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        sent = asked.select("vec_id", "vector", "cutoff", F.size("vector").alias("length"),
                            block(query_blocks).alias("query_block"), numbers(blocks).alias("block"))
        entries = lying.groupBy(*grid).cogroup(sent.groupBy(*grid)).applyInArrow(
            run, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (entries.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    leaders = search(queries.withColumn("cutoff", F.lit(None).cast("long")))
    cutoffs = leaders.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    return search(queries.join(cutoffs, "vec_id", "left")).select("query_id", "rank", "vec_id", "score")
