"""Where tables live: the given bronze tables, and a store for the tables a
job writes.

A :class:`TableStore` keeps every layer as Parquet folders under one root
folder. Tables a job both reads and rewrites (account history) are written as
numbered versions, so a job never overwrites the files it is reading and a
failed write leaves the previous version live. The live version is the
newest entry of a small Parquet log next to the versions. Every write has a folder of its own, so
what a stopped run left behind is never read and never in the way.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BRONZE_FILE = "bronze_{entity}.parquet"
# Tables that grow by micro-batches have a folder for each, named by this column, which is not one of theirs.
BATCH_FOLDER = "_batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists: a file-system check for ``file:`` paths
    (and plain paths in a local session), otherwise an attempt to read its schema."""
    local = local_path(path) if spark.sparkContext.master.startswith("local") else None
    if path.startswith("file:"):
        local = path[len("file:"):]
    if local is not None:
        return os.path.exists(local)
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_bronze(spark: SparkSession, base_dir: str, entity: str) -> DataFrame:
    """A landed bronze table (``customers``, ``accounts``, ``merchants`` or ``transactions``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{BRONZE_FILE.format(entity=entity)}")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own,
    which is also registered as its checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run, under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/ledgerlake/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the cluster's shared folder, and read it from there.

    Later steps start from the files, also when executors are lost.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_VERSION_LOG = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("folder", T.StringType()),
    T.StructField("loaded_until", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("loads", T.ArrayType(T.LongType())),
])


class TableStore:
    """Tables of the bronze, silver and gold layers under ``root``.

    With ``register=True`` every plain table written is also registered in the
    session catalog as ``<layer>.<name>`` (an external Parquet table over the
    written folder, in a schema named after the layer), so it can be queried
    by name from SQL.
    """

    def __init__(self, spark: SparkSession, root: str, register: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # Plain tables, replaced whole on each write.
    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by=None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        if self.register:
            self.register_table(layer, name)
        return self.read(layer, name)

    def register_table(self, layer: str, name: str, path: str | None = None) -> None:
        """Point the catalog table ``<layer>.<name>`` at the table's folder."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
        self.spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
        self.spark.catalog.createTable(f"{layer}.{name}", path=path or self.path(layer, name), source="parquet")

    def register_query(self, layer: str, name: str, query: str) -> None:
        """Make the catalog view ``<layer>.<name>`` show a query's rows. It lasts as long as the catalog."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name)).drop(BATCH_FOLDER)

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    # Versioned tables, for tables a job reads and rewrites.
    def _log(self, layer: str, name: str) -> str:
        return f"{self.path(layer, name)}/_versions"

    def live_version(self, layer: str, name: str):
        """The newest log entry (version, folder, loaded_until, written_at, loads), or None."""
        if not path_exists(self.spark, self._log(layer, name)):
            return None
        log = self.spark.read.schema(_VERSION_LOG).parquet(self._log(layer, name))
        return log.orderBy(F.desc("version"), F.desc("written_at")).first()

    def write_version(self, df: DataFrame, layer: str, name: str, loads: list[int] | None = None) -> DataFrame:
        """Write ``df`` as the next version, then make it live.

        ``loads`` notes which loads of its source the version has taken in. As it is part of the entry
        that makes the version live, a stopped run never applies anything twice.
        """
        live = self.live_version(layer, name)
        version = (live["version"] if live else 0) + 1
        folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.path(layer, name)}/{folder}")
        entry = self.spark.createDataFrame(
            [(version, folder, max(loads, default=None) if loads else None, datetime.now(timezone.utc), loads)], _VERSION_LOG
        )
        entry.coalesce(1).write.mode("append").parquet(self._log(layer, name))
        if self.register:
            self.register_table(layer, name, f"{self.path(layer, name)}/{folder}")
        return self.read_version(layer, name)

    def read_version(self, layer: str, name: str) -> DataFrame | None:
        live = self.live_version(layer, name)
        if live is None:
            return None
        return self.spark.read.parquet(f"{self.path(layer, name)}/{live['folder']}")

    def publish_view(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Publish a query under ``<layer>_<name>`` without storing rows."""
        df.createOrReplaceTempView(f"{layer}_{name}")
        return self.spark.table(f"{layer}_{name}")


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
