"""Column expressions shared by the operators.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MICROS_PER_DAY = 86_400_000_000


def as_col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant (``timestamp`` type) in UTC.

    ``to_date`` on a zoned timestamp follows the session time zone; counting
    whole days since the epoch does not.
    """
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def micros(ts: ColumnOrName) -> Column:
    """An instant as whole microseconds since the epoch (bigint)."""
    return F.unix_micros(as_col(ts))


def instant(epoch_micros: int) -> Column:
    """A timestamp literal from epoch microseconds.

    Instants that pass through Python travel as integers, so no local time
    zone of the Python process can shift them; the expression is constant-
    folded, so comparisons with it still reach the Parquet scan.
    """
    return F.timestamp_micros(F.lit(epoch_micros))


def event_date(ts: ColumnOrName) -> Column:
    """Calendar date of a wall-clock (``timestamp_ntz``) event time."""
    return F.to_date(as_col(ts))


def normalize_code(c: ColumnOrName) -> Column:
    """Lower-case a code value and strip surrounding spaces."""
    return F.trim(F.lower(as_col(c)))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of each space-separated word, lower the rest, trim spaces."""
    return F.trim(F.initcap(as_col(c)))


def normalize_email(c: ColumnOrName) -> Column:
    return F.lower(F.trim(as_col(c)))


def digits_only(c: ColumnOrName) -> Column:
    """Keep only ASCII digits."""
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def domain_flag(c: ColumnOrName, allowed: Iterable[str], label: str) -> Column:
    """``label`` where a non-NULL value is not exactly one of ``allowed``, else NULL."""
    col = as_col(c)
    return F.when(col.isNotNull() & ~col.isin(list(allowed)), F.lit(label))


def cents(amount: ColumnOrName) -> Column:
    """Money as a whole number of cents (bigint), NULL stays NULL."""
    return F.round(as_col(amount) * F.lit(100)).cast("long")


def money_from_cents(total_cents: Column) -> Column:
    """Back to a double amount from a cent total."""
    return (total_cents / F.lit(100)).cast("double")


def is_true(c: ColumnOrName) -> Column:
    """True only for TRUE; NULL counts as false."""
    return F.coalesce(as_col(c), F.lit(False))


def count_true(c: ColumnOrName) -> Column:
    return F.count_if(is_true(c))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def differs(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Null-safe inequality: two NULLs are equal, NULL and a value differ."""
    return ~as_col(a).eqNullSafe(as_col(b))


def basename(path: ColumnOrName) -> Column:
    return F.element_at(F.split(as_col(path), "/"), -1)
