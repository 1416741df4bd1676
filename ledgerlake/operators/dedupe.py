"""Keep the newest row per key (the deduplication every entity goes through)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import INGESTED_AT

_UNORDERABLE = (T.MapType, T.VariantType)


def survivor_order(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str | None = INGESTED_AT,
    tiebreak: Sequence[str] | None = None,
) -> list[Column]:
    """Ranking of rows within a key, best first.

    The newest ``order_col`` wins and a NULL time loses to any time. Rows tied
    on it are ranked by ``tiebreak`` (by default every other column in table
    order), each descending with NULL lowest. With every column taking part,
    exact repeats are interchangeable and the survivor does not depend on
    input order or partitioning.
    """
    if tiebreak is None:
        skip = set(keys) | ({order_col} if order_col else set())
        tiebreak = [
            f.name for f in df.schema.fields
            if f.name not in skip and not isinstance(f.dataType, _UNORDERABLE)
        ]
    order = [F.col(order_col).desc_nulls_last()] if order_col else []
    return order + [F.col(c).desc_nulls_last() for c in tiebreak]


def dedupe_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str | None = INGESTED_AT,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the top row of
    :func:`survivor_order`.

    Rows are dealt out by the first key before they are ranked. Each task then sorts
    its share of the keys once, instead of a whole split of the input as well, and
    later steps by the first key need no further shuffle.
    """
    keys = list(keys)
    return top_rows(df.repartition(keys[0]), keys, survivor_order(df, keys, order_col, tiebreak))


def top_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("__rank", F.row_number().over(window))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )
