"""Command line for the layer jobs and reports.

    python -m ledgerlake refresh --lake s3://bucket/lake --landing s3://bucket/landing
    python -m ledgerlake bronze  --lake ... --landing ...
    python -m ledgerlake silver  --lake ...
    python -m ledgerlake gold    --lake ...
    python -m ledgerlake tables  --lake ...
    python -m ledgerlake report fraud_by_risk_segment --lake s3://bucket/lake --out /data/reports/segments
    python -m ledgerlake report fraud_by_risk_segment --bronze /data/bronze --out /data/reports/segments

The landing folder holds one sub-folder per entity (``customers``,
``accounts``, ``merchants``, ``transactions``) of headed CSV files. A file's
modification time counts as its load time, so snapshots landed together apply
in their order. ``tables`` lists what the lake publishes, with row counts. Each layer command reads only what the layer before it wrote under ``--lake``, so
the commands can run as separate scheduled steps.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlake import jobs
from ledgerlake.plans import bronze, gold, silver
from ledgerlake.plans.catalog import Catalog
from ledgerlake.schemas import ENTITIES
from ledgerlake.sources.csv import file_times
from ledgerlake.sources.tables import TableStore

REPORTS = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
)


def _landing(folder: str) -> dict[str, str]:
    return {e: f"{folder.rstrip('/')}/{e}" for e in ENTITIES}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "bronze"):
        p = sub.add_parser(name)
        p.add_argument("--lake", required=True)
        p.add_argument("--landing", required=True)
    for name in ("silver", "gold", "tables"):
        sub.add_parser(name).add_argument("--lake", required=True)
    report = sub.add_parser("report")
    report.add_argument("name", choices=REPORTS)
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--bronze", help="folder holding the bronze_*.parquet tables")
    source.add_argument("--lake", help="lake whose stored silver and gold tables the report reads")
    report.add_argument("--out", required=True, help="folder to write the report to as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlake-{args.command}").getOrCreate()
    if args.command == "report":
        getattr(jobs, args.name)(spark, args.lake or args.bronze).write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "tables":
        Catalog(spark, args.lake).row_counts().show(1000, truncate=False)
        return 0
    store = TableStore(spark, args.lake, register=True)
    if args.command in ("refresh", "bronze"):
        landing = _landing(args.landing)
        job = bronze.end_to_end_refresh if args.command == "refresh" else bronze.bronze_load
        job(store, landing, file_times(spark, landing.values())).show()
    elif args.command == "silver":
        silver.silver_refresh(store, bronze.read_bronze_tables(store)).show()
    else:
        gold.gold_build(store, silver.read_silver(store)).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
