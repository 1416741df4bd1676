"""Account history kept up to date from snapshot files as they land.

A file holds one whole snapshot with its lineage columns. Each micro-batch first stores the rows of its files, under
its own number, and then applies every stored snapshot that the history does not name as applied. The history's new
version and the note of what it holds go live together. So a batch that comes again after a stop changes nothing,
whatever step the stop hit, and the result does not depend on how files were grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlake.plans.silver import HISTORY_TABLE, extend_account_history
from ledgerlake.schemas import ACCOUNTS, INGESTED_AT, SOURCE_FILE
from ledgerlake.sources.csv import EXACT_CSV_WRITE, READ_OPTIONS
from ledgerlake.sources.tables import TableStore, path_exists
from ledgerlake.streaming.ingest import ANY_AGE, drain_batches

SNAPSHOT_FILE = T.StructType([
    *ACCOUNTS.fields, T.StructField(SOURCE_FILE, T.StringType()), T.StructField(INGESTED_AT, T.TimestampType())])

# How snapshot files are written: as other landing files, but NULL and empty values stay apart.
SNAPSHOT_WRITE = {**EXACT_CSV_WRITE, "nullValue": "\\N"}
SNAPSHOT_READ = {**READ_OPTIONS, "nullValue": "\\N", "timestampFormat": EXACT_CSV_WRITE["timestampFormat"]}


def follow_account_snapshots(
    store: TableStore,
    landing: str,
    name: str = HISTORY_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply all snapshot files under ``landing`` that have not been applied, and return the stored history."""
    spark = store.spark
    landed = store.path("bronze", f"{name}_snapshots")

    def snapshots() -> DataFrame:
        if not path_exists(spark, landed):
            return spark.createDataFrame([], SNAPSHOT_FILE)
        return spark.read.schema(SNAPSHOT_FILE).parquet(landed)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        extend_account_history(store, snapshots(), name)

    reader = spark.readStream.options(**SNAPSHOT_READ, **ANY_AGE).schema(SNAPSHOT_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    drain_batches(reader.csv(landing), store.path("bronze", f"_{name}_snapshots_checkpoint"), on_batch)
    return extend_account_history(store, snapshots(), name)
