"""Silver and gold DataFrames, derived lazily from the four bronze tables or read from a lake.

Nothing here stores rows: each property is a logical plan that Spark optimizes
as a whole when an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerlake.operators import history as hist
from ledgerlake.operators import marts
from ledgerlake.operators import standardize as std
from ledgerlake.plans.gold import fact_table
from ledgerlake.plans.silver import read_silver
from ledgerlake.schemas import ENTITIES
from ledgerlake.sources.tables import TableStore, path_exists, read_bronze


class Layers:
    """The layered data model over bronze tables, optionally restricted by a
    filter on the bronze rows (for example ``_ingested_at`` before a cut-off)."""

    def __init__(self, bronze: dict[str, DataFrame], spark: SparkSession | None = None):
        self.bronze = bronze
        self.spark = spark

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "Layers":
        """``base_dir`` holds the bronze tables as Parquet, or is a lake that the layer jobs wrote."""
        store = TableStore(spark, base_dir)
        if path_exists(spark, store.path("gold", "fraud_summary")):
            return StoredLayers(store)
        return cls({e: read_bronze(spark, base_dir, e) for e in ENTITIES}, spark)

    def where(self, condition: Column, entities=("customers", "accounts", "merchants", "transactions")) -> "Layers":
        """The same model over only the bronze rows meeting ``condition``."""
        tables = {
            name: (df.where(condition) if name in entities else df)
            for name, df in self.bronze.items()
        }
        return Layers(tables, self.spark)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return std.silver_transactions(self.bronze["transactions"])

    @cached_property
    def silver_customers(self) -> DataFrame:
        return std.silver_customers(self.bronze["customers"])

    @cached_property
    def silver_merchants(self) -> DataFrame:
        return std.silver_merchants(self.bronze["merchants"])

    @cached_property
    def silver_accounts_latest(self) -> DataFrame:
        return std.silver_accounts_latest(self.bronze["accounts"])

    @cached_property
    def prepared_snapshots(self) -> DataFrame:
        return hist.prepare_snapshots(self.bronze["accounts"])

    @cached_property
    def account_history(self) -> DataFrame:
        return hist.build_history(self.prepared_snapshots)

    @cached_property
    def staging_transactions(self) -> DataFrame:
        return marts.staging_transactions(self.silver_transactions)

    @cached_property
    def transactions_enriched(self) -> DataFrame:
        return marts.transactions_enriched(self.staging_transactions, self.silver_merchants)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_transactions(self.transactions_enriched)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.silver_customers)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return marts.dim_merchant(self.silver_merchants)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return marts.dim_accounts(self.account_history)

    @cached_property
    def fraud_summary(self) -> DataFrame:
        return marts.fraud_summary(self.fact)


class StoredLayers(Layers):
    """The same model, read from the silver and gold tables of a lake instead of rebuilt from bronze."""

    def __init__(self, store: TableStore):
        super().__init__({e: store.read("bronze", e) for e in ENTITIES}, store.spark)
        silver = read_silver(store)
        self.silver_transactions = silver["transactions"]
        self.silver_customers = silver["customers"]
        self.silver_merchants = silver["merchants"]
        self.account_history = silver["accounts"]
        self.fact = fact_table(store).read()
        self.dim_customers = store.read("gold", "dim_customers")
        self.dim_merchant = store.read("gold", "dim_merchant")
        self.dim_accounts = store.read("gold", "dim_accounts")
        self.fraud_summary = store.read("gold", "fraud_summary")
