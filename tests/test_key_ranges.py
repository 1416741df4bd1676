"""Loads by key leave alone the stored files that cannot hold their keys."""

import glob

from pyspark.sql import functions as F

from ledgerlake.operators.incremental import FactTable
from ledgerlake.schemas import INGESTED_AT
from ledgerlake.sources.key_ranges import in_key_order, key_ranges, may_share_keys
from ledgerlake.streaming.merge import LatestRowState


def _write(spark, folder, keys):
    rows = spark.createDataFrame([(k,) for k in keys], "k string")
    in_key_order(rows, "k").coalesce(1).write.parquet(folder)
    return key_ranges(spark.read.parquet(folder), "k", ranges=1)


def test_ranges_find_every_file_with_a_shared_key(spark, tmp_path):
    loads = [["a", "c"], ["d", "f"], ["x", None], []]
    indexes = [_write(spark, str(tmp_path / str(i)), keys).withColumn("load", F.lit(i)) for i, keys in enumerate(loads)]
    index = indexes[0].union(indexes[1]).union(indexes[2]).union(indexes[3])

    def found(name, keys):
        wanted = _write(spark, str(tmp_path / name), keys)
        return {r["load"] for r in may_share_keys(index, wanted).collect()}

    assert found("low", ["b"]) == {0}
    assert found("both", ["c", "d"]) == {0, 1}
    assert found("null", [None]) == {2}
    assert found("none", ["g"]) == found("empty", []) == set()


def test_a_micro_batch_opens_only_files_near_its_keys(spark, tmp_path):
    schema = spark.createDataFrame([], f"transaction_id string, amount int, {INGESTED_AT} timestamp").schema
    state = LatestRowState(spark, str(tmp_path / "state"), schema)

    def batch(number, ids):
        rows = [(i, number) for i in ids]
        return spark.createDataFrame(rows, "transaction_id string, amount int").withColumn(
            INGESTED_AT, F.timestamp_seconds(F.lit(number)))

    for day in range(5):
        previous, current = state.merge(batch(day, [f"{day}-{n}" for n in range(20)]), day)
        assert previous.isEmpty() and current.count() == 20
    previous, current = state.merge(batch(5, ["3-7", "3-7", "5-0"]), 5)
    files = state.files_with_keys_of(5)
    assert files and all("batch=3" in f for f in files)
    assert [(r.transaction_id, r.amount) for r in previous.collect()] == [("3-7", 3)]
    assert {(r.transaction_id, r.amount) for r in current.collect()} == {("3-7", 5), ("5-0", 5)}
    # A batch that comes again finds the state as it was before it.
    again, _ = state.merge(batch(5, ["3-7", "3-7", "5-0"]), 5)
    assert [(r.transaction_id, r.amount) for r in again.collect()] == [("3-7", 3)]


def test_an_upsert_opens_no_stored_file(spark, tmp_path):
    columns = ("transaction_id", "transaction_timestamp", "amount")

    def rows(*found):
        return spark.createDataFrame(found, "transaction_id string, t string, amount int").select(
            "transaction_id", F.col("t").cast("timestamp_ntz").alias("transaction_timestamp"), "amount")

    fact = FactTable(spark, str(tmp_path / "fact"), columns)
    fact.load_full(rows(("a", "2024-01-01", 1), ("b", "2024-01-02", 1)).coalesce(1))
    (stored,) = glob.glob(f"{fact.path}/load_seq=1/*/*.parquet")
    with open(stored, "rb") as f:
        kept = f.read()
    with open(stored, "wb") as f:
        f.write(b"unreadable")
    fact.replace_rows(rows(("b", "2024-01-03", 2), ("c", "2024-01-02", 1)))
    fact.load_incremental(rows(("a", "2024-01-04", 2), ("d", "2024-01-01", 1)))
    with open(stored, "wb") as f:
        f.write(kept)
    assert {(r.transaction_id, r.amount) for r in fact.read().collect()} == {("a", 2), ("b", 2), ("c", 1)}
    # The newest row moves back, which only the stored rows can tell.
    fact.replace_rows(rows(("a", "2024-01-01", 3)))
    assert str(fact.watermark()) == "2024-01-03 00:00:00"
    fact.replace_rows(rows(("c", "2023-01-01", 3)))
    assert str(fact.watermark()) == "2024-01-03 00:00:00"
