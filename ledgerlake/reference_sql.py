"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file beside the operators is named after the query it
describes and reads views named after the bronze tables
(``bronze_transactions`` and so on). The test suite runs them in DuckDB
against the same Parquet files and compares the rows with Spark's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("ledgerlake.operators").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return {name: _with_definitions(sql, out) for name, sql in out.items()}


def _with_definitions(sql: str, others: dict[str, str]) -> str:
    """Put the common tables of the query that a first line ``-- tables of NAME`` names before ``sql``."""
    first, _, rest = sql.partition("\n")
    if not first.startswith("-- tables of "):
        return sql
    tables = others[first.removeprefix("-- tables of ")].rpartition("\n)\nSELECT")[0]
    return f"{tables}\n)\n{rest}" if rest.startswith("SELECT") else f"{tables}\n),\n{rest}"
