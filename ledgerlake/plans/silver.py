"""The silver layer job: deduplicate and standardize the bronze entities,
historize accounts, and fail when a silver table ends up empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import instant, micros
from ledgerlake.operators import history as hist
from ledgerlake.operators import standardize as std
from ledgerlake.operators.quality import enforce_non_empty, non_empty_report, row_counts
from ledgerlake.plans.catalog import FOLDER, VERSIONS, Catalog
from ledgerlake.schemas import HISTORY_COLUMNS, INGESTED_AT
from ledgerlake.sources.tables import TableStore

HISTORY_TABLE = "accounts"


def extend_account_history(
    store: TableStore,
    bronze_accounts: DataFrame,
    name: str = HISTORY_TABLE,
    null_safe: bool = False,
) -> DataFrame:
    """Apply every account snapshot not applied yet to the stored history and write the new version, which
    notes the load times of all snapshots in it.

    A snapshot older than one applied before is late. The accounts in it get their history anew from all snapshots,
    so ``bronze_accounts`` must still hold the earlier ones then; all other accounts are only extended.
    With nothing pending the stored history is returned unchanged. A NULL account id in a pending snapshot fails the run.
    """
    history = store.read_version("silver", name)
    live = store.live_version("silver", name)
    loads = {r[0] for r in bronze_accounts.select(micros(INGESTED_AT)).distinct().collect()}
    applied = set()
    if live:
        # Versions written before load times were noted tell the newest one only.
        applied = {t for t in loads if t <= (live["loaded_until"] or 0)} if live["loads"] is None else set(live["loads"])
    pending = loads - applied
    if not pending:
        if history is not None:
            return history
        empty = store.spark.createDataFrame([], hist.build_history(
            hist.prepare_snapshots(bronze_accounts.limit(0))).schema)
        return store.write_version(empty, "silver", name, loads=[])

    def build(rows: DataFrame, before: DataFrame | None = None) -> DataFrame:
        return hist.build_history(hist.prepare_snapshots(rows), before, null_safe=null_safe).select(*HISTORY_COLUMNS)

    newest = max(applied, default=None)
    late = [t for t in pending if newest is not None and t < newest]
    if not late:
        new = bronze_accounts if newest is None else bronze_accounts.where(F.col(INGESTED_AT) > instant(newest))
        return store.write_version(build(new, history if applied else None), "silver", name, loads=sorted(loads | applied))
    if applied - loads:
        raise RuntimeError("an account snapshot came late, and the earlier snapshots it must be worked into are gone")
    load = micros(INGESTED_AT)
    touched = bronze_accounts.where(load.isin(late)).select(hist.KEY).distinct()
    others = bronze_accounts.where(load.isin(list(pending))).join(touched, hist.KEY, "left_anti")
    updated = build(others, history.join(touched, hist.KEY, "left_anti")).unionByName(
        build(bronze_accounts.join(touched, hist.KEY, "left_semi")))
    return store.write_version(updated, "silver", name, loads=sorted(loads))


def silver_refresh(store: TableStore, bronze: dict[str, DataFrame]) -> DataFrame:
    """Write silver customers, merchants and transactions (replaced whole) and
    extend the account history; then gate on every table holding rows.

    Returns the row count of each silver table.
    """
    tables = {
        "customers": store.overwrite(std.silver_customers(bronze["customers"]), "silver", "customers"),
        "accounts": extend_account_history(store, bronze["accounts"]),
        "merchants": store.overwrite(std.silver_merchants(bronze["merchants"]), "silver", "merchants"),
        "transactions": store.overwrite(std.silver_transactions(bronze["transactions"]), "silver", "transactions"),
    }
    enforce_non_empty(non_empty_report(tables).collect())
    Catalog(store.spark, store.root).publish(
        "silver", {name: VERSIONS if name == HISTORY_TABLE else FOLDER for name in tables})
    return store.overwrite(row_counts(tables), "silver", "_row_counts")


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    return {
        "customers": store.read("silver", "customers"),
        "accounts": store.read_version("silver", HISTORY_TABLE),
        "merchants": store.read("silver", "merchants"),
        "transactions": store.read("silver", "transactions"),
    }
