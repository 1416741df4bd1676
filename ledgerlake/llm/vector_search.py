"""Approximate nearest neighbours by permutations of pivots.

Close vectors see the same pivots in nearly the same order. Every vector is posted in the
inverted files of its nearest pivots. A query looks into the files of its own
nearest pivots, ranks the vectors there by the footrule distance between the two
orders, and computes exact distances for the best of them.

Equal vectors are searched as one, which carries the smallest of their ids. However many copies
there are, they thus take no other vector's place in the ranking.

A file that holds many vectors is split, and queries go to all of its parts. No task
thus holds more than a bounded number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

PIVOTS = 64
POSTED = 4
PROBED = 32
KEPT_SHARE = 0.4
KEPT_LEAST = 200
PART_ROWS = 20_000


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order of nearness, from 0."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    places = np.empty(far.shape, np.int16)
    np.put_along_axis(places, far.argsort(axis=1, kind="stable"), np.arange(len(pivots), dtype=np.int16)[None, :], 1)
    return places


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of rows that take part: with an id, of finite components, not all zero."""
    whole = F.col("embedding").cast("array<double>")
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad
                   & F.exists("vector", lambda x: x != 0)))


def distinct_vectors(vectors: DataFrame, n_ids: int) -> DataFrame:
    """(vector, ids): every vector once, with the ``n_ids`` smallest ids that have it, in order."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    return (vectors.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_ids)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``, with vectors of one length. ``score`` is the Euclidean
    distance. A query never finds rows of its own id. Equal distances are ordered by id.
    Rows that ``usable_vectors`` leaves out are neither searched nor found.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    schema = "query_id long, vec_id long, score double"
    # One id more than asked for, as a query leaves out its own.
    distinct = stored(distinct_vectors(vectors, k + 1), "vectors")
    chosen = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(4 * PIVOTS).toArrow()
    if not chosen.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = np.unique(_matrix(chosen["vector"]), axis=0)
    pivots = pivots[np.random.default_rng(3).permutation(len(pivots))[:PIVOTS]]
    total = distinct.count()
    parts = max(1, -(-total * POSTED // (len(pivots) * PART_ROWS)))

    def post(depth: int):
        def run(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                order = _places(_matrix(batch.column("vector")), pivots).argsort(axis=1)[:, :depth]
                yield batch.append_column("pivots", pa.array(order.tolist(), pa.list_(pa.int32())))
        return run

    posted = (distinct.mapInArrow(post(POSTED), "vector array<double>, ids array<long>, pivots array<int>")
              .select("ids", "vector", F.explode("pivots").alias("pivot"),
                      F.pmod(F.xxhash64("vector"), F.lit(parts)).alias("part")))
    asked = (queries.mapInArrow(post(PROBED), "vec_id long, vector array<double>, pivots array<int>")
             .select("vec_id", "vector", F.explode("pivots").alias("pivot"))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))

    def search(file: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if file.num_rows and wanted.num_rows:
            lists, own = file["ids"].combine_chunks(), _matrix(file["vector"])
            ids, starts = lists.values.to_numpy(), lists.offsets.to_numpy()
            starts, ends = starts[:-1], starts[1:]
            places = _places(own, pivots)
            keep = max(KEPT_LEAST, int(len(own) * KEPT_SHARE))
            asked_vectors = _matrix(wanted["vector"])
            for query, vector, place in zip(wanted["vec_id"].to_pylist(), asked_vectors,
                                            _places(asked_vectors, pivots)):
                near = np.arange(len(own))
                if keep < len(own):
                    footrule = np.abs(places - place).sum(axis=1)
                    near = np.flatnonzero(footrule <= np.partition(footrule, keep - 1)[keep - 1])
                lowest = starts[near] + (ids[starts[near]] == query)
                near, lowest = near[lowest < ends[near]], lowest[lowest < ends[near]]
                score = np.sqrt(((own[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[lowest], score))[:k]
                found = sorted((float(score[i]), v) for i in best
                               for v in ids[starts[near[i]]:ends[near[i]]].tolist() if v != query)
                out += [(query, v, far) for far, v in found[:k]]
        columns = zip(*out) if out else [[]] * 3
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                    ["query_id", "vec_id", "score"])

    found = (posted.groupBy("pivot", "part").cogroup(asked.groupBy("pivot", "part")).applyInArrow(search, schema)
             .distinct())
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
