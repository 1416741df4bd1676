"""Stream-maintained silver transactions, fact and fraud summary.

The raw transaction table is read as a stream. For every micro-batch:

1. the batch is put in order of its keys and reduced to its newest row per ``transaction_id``;
2. the previous survivors of just those keys are looked up in the stored
   state, of which only files that may hold one of the keys are opened;
3. the new survivors are the top rows of previous and incoming rows under
   the deduplication order, which is total over the whole row, so the
   result does not depend on batch boundaries or arrival order;
4. the batch's newest rows are stored in the state under the batch id.

Silver and fact are kept as keyed loads: each batch appends only the rows
whose survivor changed, and readers take each key's row from the newest
load. The fraud summary is kept as additive partial sums per group: each
batch subtracts the previous survivors' contributions and adds the new
ones, so unchanged rows cancel and a redelivery moves a transaction between
groups instead of counting it twice. A batch replayed after a failure
overwrites its own folders and recomputes from the state before it, so no
row is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import cents, event_date, is_true, money_from_cents, safe_ratio
from ledgerlake.operators import marts
from ledgerlake.operators import standardize as std
from ledgerlake.operators.dedupe import dedupe_latest, survivor_order, top_rows
from ledgerlake.sources.key_ranges import in_key_order, key_ranges, may_share_keys
from ledgerlake.sources.tables import TableStore, path_exists
from ledgerlake.streaming.ingest import ANY_AGE, drain_batches

KEY = "transaction_id"
BATCH = "batch"
CHANGED = "__changed"
SUMMARY_KEYS = ("transaction_date", "merchant_category", "channel")


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH}={batch_id}"


class KeyedLoads:
    """A table kept as one folder per micro-batch; per key, the row of the
    newest batch is the live one."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = KEY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.names).write.mode("overwrite").parquet(_batch_folder(self.path, batch_id))

    def stored(self) -> DataFrame | None:
        """All stored rows with their batch id."""
        if not path_exists(self.spark, self.path):
            return None
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        rows = self.stored()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        first, last = rows.agg(F.min(BATCH), F.max(BATCH)).first()
        if first != last:  # a single batch has each key once
            rows = top_rows(rows.repartition(self.key), [self.key], [F.col(BATCH).desc()])
        return rows.select(*self.schema.names)


class LatestRowState:
    """Newest raw row per key, stored per micro-batch, with an index of the keys in each file."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = KEY):
        if path_exists(spark, _batch_folder(path, 0)):
            raise RuntimeError(f"{path} was written by an earlier release; start again from an empty folder")
        self.rows = KeyedLoads(spark, f"{path}/rows", schema, key)
        self.index = f"{path}/keys"
        self.key = key

    def files_with_keys_of(self, batch_id: int) -> list[str]:
        """The files of earlier batches that may hold a key of this one."""
        index = self.rows.spark.read.parquet(self.index)
        found = may_share_keys(index.where(F.col(BATCH) < batch_id), index.where(F.col(BATCH) == batch_id))
        return [f"{_batch_folder(self.rows.path, r[BATCH])}/{r['file']}" for r in found.select(BATCH, "file").distinct().collect()]

    def previous(self, keys: DataFrame, batch_id: int) -> DataFrame | None:
        """Survivors, as of the batches before ``batch_id``, of the given keys. None if no stored file may hold one."""
        spark, schema = self.rows.spark, self.rows.schema
        files = self.files_with_keys_of(batch_id)
        if not files:
            return None
        earlier = spark.read.schema(schema).parquet(*files)
        wanted = keys.select(F.col(self.key).alias("__k")).distinct()
        hits = earlier.join(wanted, earlier[self.key].eqNullSafe(wanted["__k"]), "left_semi")
        return dedupe_latest(hits, [self.key])

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store the batch; return (previous survivors, new survivors) of its keys.

        ``CHANGED`` tells which new survivors are not the previous ones.
        """
        rows = in_key_order(batch.select(*self.rows.schema.names), self.key)
        self.rows.write(top_rows(rows, [self.key], survivor_order(rows, [self.key])), batch_id)
        incoming = self.rows.spark.read.schema(self.rows.schema).parquet(_batch_folder(self.rows.path, batch_id))
        key_ranges(incoming, self.key).coalesce(1).write.mode("overwrite").parquet(_batch_folder(self.index, batch_id))
        previous = self.previous(incoming, batch_id)
        new = incoming.withColumn(CHANGED, F.lit(True))
        if previous is None:
            return self.rows.spark.createDataFrame([], self.rows.schema), new
        # Of two equal rows the previous one stays.
        order = [*survivor_order(incoming, [self.key]), F.col(CHANGED)]
        both = previous.withColumn(CHANGED, F.lit(False)).unionByName(new)
        return previous, top_rows(both.repartition(self.key), [self.key], order)


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet table at ``path``, one file or a folder to which files are added, as a stream.

    A table that does not exist is an error, as the stream would wait for it without a word.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The source takes a plain path for a folder; a pattern may also name a single file.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


Publisher = Callable[[DataFrame, DataFrame, int], None]


def maintain(stream: DataFrame, state: LatestRowState, checkpoint: str, publish: Publisher) -> None:
    """Drain ``stream`` into ``state``, publishing each batch's changes."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous, current = state.merge(batch, batch_id)
        # Publishers compare both, and the new survivors are made from the previous ones.
        previous.persist()
        try:
            publish(previous, current, batch_id)
        finally:
            previous.unpersist()

    drain_batches(stream, checkpoint, on_batch)


def _enrich(raw: DataFrame, merchants: DataFrame) -> DataFrame:
    return marts.transactions_enriched(marts.staging_transactions(std.standardize_transactions(raw)), merchants)


class SilverPublisher:
    """Silver transactions as keyed loads of changed survivors."""

    def __init__(self, store: TableStore, raw_schema: T.StructType):
        silver_schema = std.standardize_transactions(store.spark.createDataFrame([], raw_schema)).schema
        self.table = KeyedLoads(store.spark, store.path("silver", "transactions"), silver_schema)

    def __call__(self, previous: DataFrame, current: DataFrame, batch_id: int) -> None:
        self.table.write(std.standardize_transactions(current.where(CHANGED)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class FactPublisher:
    """The transaction fact as keyed loads of changed survivors, enriched
    with the merchant data given."""

    def __init__(self, store: TableStore, raw_schema: T.StructType, merchants: DataFrame):
        self.merchants = merchants
        fact_schema = _enrich(store.spark.createDataFrame([], raw_schema), merchants).schema
        self.table = KeyedLoads(store.spark, store.path("gold", "fact_transactions"), fact_schema)

    def __call__(self, previous: DataFrame, current: DataFrame, batch_id: int) -> None:
        self.table.write(_enrich(current.where(CHANGED), self.merchants), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def signed_partials(fact: DataFrame, sign: int) -> DataFrame:
    """Additive partial sums of the fraud summary per group, times ``sign``."""
    s = F.lit(sign)
    fraud = is_true("is_fraud")
    amount = F.col("amount")
    return fact.groupBy(
        event_date("transaction_timestamp").alias("transaction_date"), "merchant_category", "channel"
    ).agg(
        (s * F.count(F.lit(1))).alias("rows"),
        (s * F.count(amount)).alias("amounts"),
        (s * F.coalesce(F.sum(cents(amount)), F.lit(0))).alias("amount_cents"),
        (s * F.count_if(fraud)).alias("frauds"),
        (s * F.coalesce(F.sum(F.when(fraud, cents(amount)).otherwise(F.lit(0))), F.lit(0))).alias("fraud_cents"),
        (s * F.count_if(~fraud | amount.isNotNull())).alias("exposure_terms"),
    )


PARTIAL_COLUMNS = ("rows", "amounts", "amount_cents", "frauds", "fraud_cents", "exposure_terms")


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The fraud summary columns from stored partial sums."""
    return partials.where(F.col("rows") > 0).select(
        *SUMMARY_KEYS,
        F.col("rows").alias("transaction_count"),
        F.when(F.col("amounts") > 0, money_from_cents(F.col("amount_cents"))).alias("transaction_volume"),
        F.col("frauds").alias("fraudulent_transactions"),
        F.when(F.col("exposure_terms") > 0, money_from_cents(F.col("fraud_cents"))).alias("fraud_exposure"),
        safe_ratio("frauds", "rows").alias("fraud_rate"),
    )


class SummaryPublisher:
    """The fraud summary as partial sums, one version per micro-batch: the
    previous batch's version plus this batch's signed changes."""

    def __init__(self, store: TableStore, raw_schema: T.StructType, merchants: DataFrame):
        self.spark = store.spark
        self.merchants = merchants
        self.raw_schema = raw_schema
        self.path = store.path("gold", "fraud_summary_partials")

    def _latest(self, before: int | None = None) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        versions = self.spark.read.parquet(self.path)
        if before is not None:
            versions = versions.where(F.col(BATCH) < before)
        last = versions.agg(F.max(BATCH)).first()[0]
        if last is None:
            return None
        return versions.where(F.col(BATCH) == last).drop(BATCH)

    def __call__(self, previous: DataFrame, current: DataFrame, batch_id: int) -> None:
        delta = signed_partials(_enrich(previous, self.merchants), -1).unionByName(
            signed_partials(_enrich(current, self.merchants), 1)
        )
        before = self._latest(before=batch_id)
        combined = delta if before is None else before.unionByName(delta)
        totals = combined.groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in PARTIAL_COLUMNS])
        totals.where(F.col("rows") != 0).write.mode("overwrite").parquet(_batch_folder(self.path, batch_id))

    def read(self) -> DataFrame:
        latest = self._latest()
        if latest is None:
            empty = self.spark.createDataFrame([], self.raw_schema)
            latest = signed_partials(_enrich(empty, self.merchants), 1)
        return summary_from_partials(latest)


def stream_table(
    store: TableStore,
    source: str,
    schema: T.StructType,
    publisher,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream to completion and return the published table."""
    spark = store.spark
    state = LatestRowState(spark, store.path("stream", "transactions_state"), schema)
    stream = parquet_stream(spark, source, schema, max_files_per_trigger)
    maintain(stream, state, store.path("stream", "transactions_checkpoint"), publisher)
    return publisher.read()
