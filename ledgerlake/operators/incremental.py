"""Incremental loading of the transaction fact.

A load keeps the source rows strictly later than the target's newest
``transaction_timestamp`` (its high watermark), optionally re-reading a
lookback window before it, and replaces target rows by ``transaction_id``
(NULL matching NULL) or adds them.

:class:`FactTable` stores the fact as one Parquet folder per load plus a
small load log. A load appends only its own rows; the table's rows are, per
key, the row of the newest load. The log names each live folder and the table's watermark
after the load, so a load never rewrites earlier ones and seldom opens their files. What a stopped load
left behind is never read and never in the way. :meth:`FactTable.compact` folds the loads into one.
Many small loads in a row can buffer their log entries (:meth:`FactTable.batched_log`);
if such a run stops, none of them counts and the next run loads their rows again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import differs
from ledgerlake.operators.dedupe import top_rows
from ledgerlake.schemas import FACT_COLUMNS
from ledgerlake.sources.tables import path_exists

KEY = "transaction_id"
TS = "transaction_timestamp"


def watermark_condition(watermark, lookback: dt.timedelta | None = None) -> Column:
    """``ts > watermark - lookback`` on a literal bound, so the filter reaches the scan."""
    bound = watermark - lookback if lookback else watermark
    # As text, since a literal timestamp would be shifted by the session's time zone.
    return F.col(TS) > F.lit(bound.isoformat(sep=" ")).cast("timestamp_ntz")


def high_watermark_filter(source: DataFrame, target: DataFrame | None, lookback=None) -> DataFrame:
    """Source rows later than the target's newest timestamp; the whole source
    when the target is missing or has no rows."""
    if target is None:
        return source
    row = target.agg(F.max(TS).alias("wm"), F.count(F.lit(1)).alias("n")).first()
    if row["n"] == 0:
        return source
    if row["wm"] is None:
        return source.where(F.lit(False))
    return source.where(watermark_condition(row["wm"], lookback))


def upsert_by_key(target: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Target rows without a replacement, plus ``rows``; keys match null-safely."""
    keys = rows.select(F.col(key).alias("__k"))
    kept = target.join(keys, target[key].eqNullSafe(keys["__k"]), "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def fact_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rebuilt fact rows that ``stored`` lacks or holds with other values.

    Each keeps its rebuilt values and gets ``difference`` (``missing`` or ``outdated``) and
    ``changed_columns``. Keys and values match null-safely.

    Rows without a key are joined apart, as a null-safe join would shuffle both tables again that are already
    dealt out by key.
    """
    names = [c for c in rebuilt.columns if c != KEY]
    old = stored.select(F.lit(True).alias("__held"), *(F.col(c).alias(f"__{c}") for c in rebuilt.columns))
    new_key, old_key = F.col(KEY), F.col(f"__{KEY}")
    keyed = rebuilt.where(new_key.isNotNull()).join(old.where(old_key.isNotNull()), new_key == old_key, "left")
    unkeyed = rebuilt.where(new_key.isNull()).join(old.where(old_key.isNull()), F.lit(True), "left")
    missing = F.col("__held").isNull()
    changed = F.array_compact(F.array(*(F.when(differs(c, f"__{c}"), F.lit(c)) for c in names)))
    return (
        keyed.unionByName(unkeyed)
        .withColumn("difference", F.when(missing, "missing").otherwise("outdated"))
        .withColumn("changed_columns", F.when(missing, F.array().cast("array<string>")).otherwise(changed))
        .where(missing | (F.size("changed_columns") > 0))
        .select(*rebuilt.columns, "difference", "changed_columns")
    )


def fingerprint(df: DataFrame) -> tuple:
    """Row count and a sum of row hashes, equal for equal multisets of rows."""
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in df.columns))
    row = F.xxhash64(*df.columns, nulls).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row)).first())


_LOG_SCHEMA = T.StructType([
    T.StructField("load_seq", T.IntegerType()),
    T.StructField("folder", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("watermark", T.TimestampNTZType()),
    T.StructField("full_load", T.BooleanType()),
    T.StructField("rows", T.LongType()),
])


def _newest_load(rows: DataFrame) -> DataFrame:
    """Each key's row of the newest load."""
    return top_rows(rows.repartition(KEY), [KEY], [F.col("load_seq").desc()])


class FactTable:
    """The transaction fact, stored as appended loads under ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns=FACT_COLUMNS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = tuple(columns)
        self._live: list[tuple] | None = None
        self._pending: list[tuple] | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_loads"

    def loads(self) -> list[tuple]:
        """Log entries since the last full load, oldest first.

        Read once, then kept up to date by this object's own loads (a single writer is assumed).
        Compaction keeps the list short.
        """
        if self._live is None:
            self._live = []
            if path_exists(self.spark, self._log_path):
                log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
                base = log.where("full_load").agg(F.max("load_seq")).first()[0]
                if base is not None:
                    self._live = [tuple(r) for r in log.where(F.col("load_seq") >= base).orderBy("load_seq").collect()]
        return self._live

    def watermark(self):
        """The newest timestamp among the live rows."""
        return self.loads()[-1][3] if self.loads() else None

    def is_empty(self) -> bool:
        return not any(entry[5] for entry in self.loads())

    @contextmanager
    def batched_log(self):
        """Buffer load-log entries and write them once at the end."""
        self._pending = []
        try:
            yield self
        except BaseException:
            self._pending = self._live = None
            raise
        pending, self._pending = self._pending, None
        self._write_log(pending)

    def _write_log(self, entries: list[tuple]) -> None:
        if entries:
            # One file, so that either all entries count or none.
            self.spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)

    def _stored(self, loads: list[tuple]) -> DataFrame:
        """All rows of the given loads, with ``load_seq``."""
        return self.spark.read.option("basePath", self.path).parquet(*(f"{self.path}/{entry[1]}" for entry in loads))

    def read(self) -> DataFrame | None:
        """The live fact: per key, the row of the newest load since the last full load.

        The full load only gives up the keys that later loads replaced, so it is not shuffled while
        those are few, and filters on its columns reach the scan. When most rows came later, all loads are
        dealt out by key together, and later steps by key need no further shuffle.
        """
        loads = [entry for entry in self.loads() if entry[4] or entry[5]]
        if not loads:
            return None
        base = self.spark.read.parquet(f"{self.path}/{loads[0][1]}").select(*self.columns)
        if len(loads) == 1:
            return base
        if len(loads) == 2:  # a single load has each key once
            return upsert_by_key(base, self._stored(loads[1:]).select(*self.columns))
        mostly_later = sum(entry[5] for entry in loads[1:]) > loads[0][5]
        newest = _newest_load(self._stored(loads if mostly_later else loads[1:])).select(*self.columns)
        return newest if mostly_later else upsert_by_key(base, newest)

    def _holds_time(self, time: dt.datetime) -> bool:
        """Whether a live row has this timestamp. Only the keys that ever had it are looked up, which are few."""
        rows = self._stored([entry for entry in self.loads() if entry[4] or entry[5]])
        at_time = F.col(TS) == F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
        keys = rows.where(at_time).select(F.col(KEY).alias("__k")).distinct()
        hits = rows.join(F.broadcast(keys), rows[KEY].eqNullSafe(keys["__k"]), "left_semi")
        return not _newest_load(hits.select(KEY, TS, "load_seq")).where(at_time).isEmpty()

    def sql(self) -> str:
        """The live fact as a SQL query over the stored files, for a view by name."""
        loads = [entry for entry in self.loads() if entry[4] or entry[5]]
        columns = ", ".join(self.columns)
        runs = ", ".join(f"'{entry[1].rpartition('run=')[2]}'" for entry in loads)
        # Folders of stopped loads are left out by name, before any file is read.
        live = f"SELECT {columns}, load_seq FROM parquet.`{self.path}` WHERE run IN ({runs})"
        if len(loads) == 1:
            return f"SELECT {columns} FROM ({live})"
        first = loads[0][0]
        return f"""
            WITH later AS (
                SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY load_seq DESC) AS place
                               FROM ({live}) WHERE load_seq > {first})
                WHERE place = 1)
            SELECT {columns} FROM ({live}) AS base LEFT ANTI JOIN later ON base.{KEY} <=> later.{KEY}
            WHERE load_seq = {first}
            UNION ALL SELECT {columns} FROM later"""

    def _append(self, rows: DataFrame, full: bool, replaces_newest: bool = False, expected: tuple | None = None) -> int:
        live = self.loads()
        seq = live[-1][0] + 1 if live else 1
        folder = f"load_seq={seq}/run=r{uuid.uuid4().hex}"
        # The load's row count and newest timestamp are observed while it is
        # written, so recording them costs no extra pass.
        seen = Observation(f"fact_load_{seq}")
        observed = rows.select(*self.columns).observe(
            seen, F.max(TS).alias("watermark"), F.count(F.lit(1)).alias("rows")
        )
        observed.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        stats = seen.get
        if expected and fingerprint(self.spark.read.parquet(f"{self.path}/{folder}").select(*self.columns)) != expected:
            raise RuntimeError(f"the rows written to {folder} are not the rows of the table")
        marks = [m for m in (None if full else self.watermark(), stats["watermark"]) if m is not None]
        entry = (seq, folder, datetime.now(timezone.utc), max(marks, default=None), full, stats["rows"])
        self._live = [entry] if full else [*live, entry]
        if replaces_newest and stats["rows"] and stats["watermark"] != entry[3]:
            # Corrections may have moved the newest row back.
            if not self._holds_time(entry[3]):
                entry = (*entry[:3], self.read().agg(F.max(TS)).first()[0], *entry[4:])
                self._live[-1] = entry
        if self._pending is not None:
            self._pending.append(entry)
        else:
            self._write_log([entry])
        return seq

    def load_full(self, source: DataFrame) -> int:
        """Replace the fact by ``source``, which must hold one row per key."""
        return self._append(source, full=True)

    def load_incremental(self, source: DataFrame, lookback: dt.timedelta | None = None) -> int | None:
        """Load the source rows above the watermark; a full load when the fact
        is missing or empty. NULL-time rows never pass an incremental load.
        Returns the load number, or None when nothing could pass."""
        if self.is_empty():
            return self.load_full(source)
        if self.watermark() is None:
            return None
        rows = source.where(watermark_condition(self.watermark(), lookback))
        return self._append(rows, full=False, replaces_newest=bool(lookback))

    def replace_rows(self, rows: DataFrame) -> int:
        """Put ``rows``, one per key, in place of the rows with their keys, whatever their time."""
        return self._append(rows, full=False, replaces_newest=True)

    def full_load(self, source: DataFrame) -> DataFrame:
        self.load_full(source)
        return self.read()

    def incremental_load(self, source: DataFrame, lookback: dt.timedelta | None = None) -> DataFrame:
        self.load_incremental(source, lookback)
        return self.read()

    def compact(self, min_loads: int = 2) -> DataFrame | None:
        """Write the live rows as one new full load, if they lie in ``min_loads`` loads or more.

        The new load only goes live when its files hold exactly the rows of the table.
        """
        live = self.read()
        if live is None or len(self.loads()) < min_loads:
            return live
        self._append(live, full=True, expected=fingerprint(live))
        return self.read()
