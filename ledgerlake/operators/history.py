"""Type-2 account history (slowly changing dimension).

Each account snapshot is a full load of accounts sharing one ``_ingested_at``;
its ``as_of`` date is the UTC date of that time. Snapshots apply in load
order: a current version whose tracked columns differ from the incoming row
closes on ``as_of`` and the incoming row opens a new version; new keys open a
version; unchanged and missing keys keep their version untouched.

The whole history is computed in one shuffle by account: each account's
rows (one per snapshot, so bounded by the number of snapshots, not by the
data volume) are sorted and folded with Spark's ``aggregate`` higher-order
function, entirely inside the JVM. An incremental run folds the stored
current version together with the pending snapshots, and passes closed
versions through untouched, so it gives the same history as applying the
snapshots one at a time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import differs, instant, micros, utc_date
from ledgerlake.operators.dedupe import dedupe_latest
from ledgerlake.operators.standardize import standardize_accounts
from ledgerlake.schemas import HISTORY_COLUMNS, INGESTED_AT, TRACKED_ACCOUNT_COLUMNS

KEY = "account_id"
ROW_FIELDS = HISTORY_COLUMNS[:9]


def _null_date():
    return F.lit(None).cast("date")


def prepare_snapshots(bronze_accounts: DataFrame, key: str = KEY) -> DataFrame:
    """Deduplicate each snapshot on the key, standardize, and add ``as_of``.

    A NULL key fails the job when the rows are read.
    """
    guarded = bronze_accounts.withColumn(
        key,
        F.when(
            F.col(key).isNull(),
            F.raise_error(F.lit(f"account snapshot holds a NULL {key}")),
        ).otherwise(F.col(key)),
    )
    per_load = dedupe_latest(guarded, [key, INGESTED_AT])
    return standardize_accounts(per_load).withColumn("as_of", utc_date(INGESTED_AT))


def _changed(old: Column, new: Column, tracked, null_safe: bool) -> Column:
    if null_safe:
        tests = [differs(old[c], new[c]) for c in tracked]
    else:
        # SQL <>: a NULL on either side is no difference.
        tests = [old[c] != new[c] for c in tracked]
    return reduce(or_, tests)


def _element(kind: int, start: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col(INGESTED_AT).alias("loaded"),
        start.alias("start"),
        F.struct(*ROW_FIELDS).alias("row"),
    )


def _fold(elements: DataFrame, key: str, tracked, null_safe: bool) -> DataFrame:
    """Fold each key's time-ordered elements into its versions."""
    grouped = elements.groupBy(key).agg(F.array_sort(F.collect_list("e")).alias("es"))

    def version(cur: Column, end: Column) -> Column:
        return F.struct(cur["row"].alias("row"), cur["start"].alias("start"), end.alias("end"))

    def current(x: Column) -> Column:
        return F.struct(x["row"].alias("row"), x["start"].alias("start"))

    first = F.element_at(F.col("es"), 1)
    init = F.struct(
        current(first).alias("cur"),
        F.filter(F.array(version(first, _null_date())), lambda v: F.lit(False)).alias("done"),
    )

    def merge(acc: Column, x: Column) -> Column:
        opened = F.struct(
            current(x).alias("cur"),
            F.array_append(acc["done"], version(acc["cur"], x["start"])).alias("done"),
        )
        return F.when(_changed(acc["cur"]["row"], x["row"], tracked, null_safe), opened).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.array_append(acc["done"], version(acc["cur"], _null_date()))

    rest = F.slice(F.col("es"), 2, F.greatest(F.size("es") - 1, F.lit(0)))
    versions = grouped.select(F.explode(F.aggregate(rest, init, merge, finish)).alias("v"))
    return versions.select(
        *[F.col("v.row")[c].alias(c) for c in ROW_FIELDS],
        F.col("v.start").alias("effective_start_date"),
        F.col("v.end").alias("effective_end_date"),
        F.col("v.end").isNull().alias("is_current"),
    )


def build_history(
    prepared: DataFrame,
    history: DataFrame | None = None,
    null_safe: bool = False,
    tracked=TRACKED_ACCOUNT_COLUMNS,
) -> DataFrame:
    """Apply prepared snapshots (see :func:`prepare_snapshots`) to ``history``.

    With no history, the first snapshot opens every version. The snapshots
    must all be newer than anything already in ``history``.
    """
    incoming = prepared.select(KEY, _element(1, F.col("as_of")).alias("e"))
    if history is None:
        return _fold(incoming, KEY, tracked, null_safe)
    closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    seeds = history.where(F.col("is_current")).select(
        KEY, _element(0, F.col("effective_start_date")).alias("e")
    )
    folded = _fold(seeds.unionByName(incoming), KEY, tracked, null_safe)
    return closed.unionByName(folded)


def initial_load(prepared: DataFrame) -> DataFrame:
    """The first snapshot only: one open version per account."""
    first = prepared.agg(F.min(micros(INGESTED_AT))).first()[0]
    return prepared.where(F.col(INGESTED_AT) == instant(first)).select(
        *ROW_FIELDS,
        F.col("as_of").alias("effective_start_date"),
        _null_date().alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def valid_on(day: Column | dt.date) -> Column:
    """Version validity test ``start <= day < end`` (open end when NULL)."""
    d = day if isinstance(day, Column) else F.lit(day)
    return (F.col("effective_start_date") <= d) & (
        F.col("effective_end_date").isNull() | (d < F.col("effective_end_date"))
    )


def state_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    return history.where(valid_on(day)).select(
        "account_id", "customer_id", "account_type", "status", "effective_start_date"
    )


def snapshot_diff(prepared: DataFrame, null_safe: bool = False) -> DataFrame:
    """Classify each account of the newest snapshot against the history built
    from all earlier snapshots: new, changed, unchanged or absent."""
    last = prepared.agg(F.max(micros(INGESTED_AT))).first()[0]
    earlier = prepared.where(F.col(INGESTED_AT) < instant(last))
    latest = prepared.where(F.col(INGESTED_AT) == instant(last))
    cur = current_versions(build_history(earlier, null_safe=null_safe)).select(
        KEY, F.col("account_type").alias("old_type"), F.col("status").alias("old_status")
    )
    new = latest.select(
        KEY, F.col("account_type").alias("new_type"), F.col("status").alias("new_status"),
        F.lit(True).alias("in_snapshot"),
    )
    joined = cur.withColumn("in_history", F.lit(True)).join(new, KEY, "full_outer")
    both = F.col("in_history").isNotNull() & F.col("in_snapshot").isNotNull()
    changed = F.coalesce(
        (F.col("old_type") != F.col("new_type")) | (F.col("old_status") != F.col("new_status")),
        F.lit(False),
    )
    one_null = (
        (F.col("old_type").isNull() != F.col("new_type").isNull())
        | (F.col("old_status").isNull() != F.col("new_status").isNull())
    )
    kind = (
        F.when(F.col("in_history").isNull(), "new")
        .when(F.col("in_snapshot").isNull(), "absent")
        .when(changed, "changed")
        .otherwise("unchanged")
    )
    return joined.select(
        KEY,
        kind.alias("change_kind"),
        (both & ~changed & one_null).alias("null_change"),
    )


def change_log(history: DataFrame) -> DataFrame:
    """Each closed version paired with the version that follows it."""
    w = Window.partitionBy(KEY).orderBy("effective_start_date", INGESTED_AT)
    seq = history.select(
        KEY, "account_type", "status", "effective_start_date", "effective_end_date", INGESTED_AT,
        F.lead("account_type").over(w).alias("new_account_type"),
        F.lead("status").over(w).alias("new_status"),
    )
    return seq.where(F.col("effective_end_date").isNotNull()).select(
        KEY,
        F.col("effective_end_date").alias("changed_on"),
        F.col("account_type").alias("old_account_type"),
        "new_account_type",
        F.col("status").alias("old_status"),
        "new_status",
        differs("account_type", "new_account_type").alias("type_changed"),
        differs("status", "new_status").alias("status_changed"),
    )


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The versions that a repair of the history added, removed or gave another end.

    A version is known by its account and the load time of the row that opened it.
    """
    version = [KEY, INGESTED_AT]

    def ends(history: DataFrame, name: str) -> DataFrame:
        return history.select(*version, F.col("effective_end_date").alias(f"end_{name}"), F.lit(True).alias(name))

    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(differs("end_before", "end_after"), "redated"))
    return (ends(before, "before").join(ends(after, "after"), version, "full_outer")
            .withColumn("change", change).where("change is not null")
            .select(*version, "change", "end_before", "end_after"))


def status_trend(history: DataFrame, snapshot_dates: DataFrame) -> DataFrame:
    """Accounts per recorded status on each snapshot date.

    Each version adds one account to its status on its first day and takes it
    away on its end day. Summed per day, these changes are few rows per load,
    whatever the number of accounts; their running total holds until the
    status changes next, and is looked up for each snapshot date.
    """
    changes = (
        history.select("status", F.explode(F.array(
            F.struct(F.col("effective_start_date").alias("day"), F.lit(1).alias("n")),
            F.struct(F.col("effective_end_date").alias("day"), F.lit(-1).alias("n")),
        )).alias("c"))
        .where(F.col("c.day").isNotNull())
        .groupBy("status", "c.day").agg(F.sum("c.n").alias("n"))
    )
    by_day = Window.partitionBy("status").orderBy("day")
    totals = changes.select(
        "status", "day", F.lead("day").over(by_day).alias("until"),
        F.sum("n").over(by_day).alias("accounts"),
    ).where("accounts > 0")
    d = F.col("as_of_date")
    holds = (F.col("day") <= d) & (F.col("until").isNull() | (d < F.col("until")))
    return totals.join(snapshot_dates, holds).select("as_of_date", "status", "accounts")
