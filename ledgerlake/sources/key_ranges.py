"""Which stored files may hold given keys.

A table that grows by loads is searched for few keys at a time. Next to it lies a small index: the lowest and
highest key in each part of each file. Files are written in order of their keys, so the parts are narrow, and keys that
grow with time, as most ids do, are found in the few files of their time. Only those files are opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 1000


def in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` laid out so that every file written from them holds a narrow range of keys, in order."""
    return rows.repartitionByRange(key).sortWithinPartitions(key)


def key_ranges(stored: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """(file, low, high, nulls) for every part of the files behind ``stored``, a plain read of a Parquet table.

    There are about ``ranges`` parts however large the table is, and at least one for each file. ``nulls`` tells
    whether a part holds rows without a key.
    """
    rows_per_part = max(1, -(-stored.count() // ranges))
    return (
        stored.select(F.col(key).alias("key"), F.col("_metadata.file_name").alias("file"),
                      F.expr(f"_metadata.row_index div {rows_per_part}").alias("part"))
        .groupBy("file", "part")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"), F.bool_or(F.col("key").isNull()).alias("nulls"))
        .drop("part")
    )


def may_share_keys(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``index`` whose range meets one of ``wanted``, the ranges of a single load."""
    own, other = index.alias("own"), F.broadcast(wanted.select("low", "high", "nulls")).alias("other")
    meets = (F.col("own.low") <= F.col("other.high")) & (F.col("own.high") >= F.col("other.low"))
    return own.join(other, meets | (F.col("own.nulls") & F.col("other.nulls")), "left_semi")
