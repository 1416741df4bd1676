"""Secrets in text, and credentials whose parts lie in several places.

Long assigned secrets, access keys and hexadecimal strings are secrets by
themselves. A short assigned value is only a weak candidate: it may be a
password or any word. It is reported when what it would give access with is near:
an account name, an access key or the address of a service. To find these, candidates
and parts are joined on intervals: both are dealt to sections of their text as
long as the allowed distance, so every candidate meets only the parts of the
sections within that distance of its start or end.

Everything is done by Spark's built-in functions. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

REACH = 200
GROUP = 256
PAGE = 1000

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in their order of report, then parts that only support weak candidates.
PATTERNS = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)" + _VALUE,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "account": r"(?i)\b(user|username|login|account|client_?id)" + _VALUE,
    "endpoint": r"""(?i)\b(https?|ftps?|ssh|jdbc:[a-z]+|postgres(ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""",
}
REPORTED = ("assign", "access", "hex", "weak")
SUPPORT_RANK = 9
MIN_ASSIGNED = 12

SPAN = "struct<start:int, rank:int, end:int, kind:string>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used there."""
    return F.transform(F.array(value), body)[0]


def _before_each(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, of which there must be some, what those before it come to, starting from 0.

    An array that grows is copied for every element. So the values are taken in groups, and
    long arrays cost little more for each value than short ones.
    """
    def grow(found: Column, value: Column) -> Column:
        return F.array_append(found, merge(F.element_at(found, -1), value))

    def run(groups: Column) -> Column:
        totals = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), merge))
        starts = F.aggregate(totals, F.array(F.lit(0)), grow)
        return F.flatten(F.zip_with(groups, F.slice(starts, 1, F.size(groups)), lambda group, start: F.slice(
            F.aggregate(group, F.array(start), grow), 1, F.size(group))))

    return _with(values, lambda v: _with(F.transform(
        F.sequence(F.lit(0), F.size(v) - 1, F.lit(GROUP)), lambda i: F.slice(v, i + 1, GROUP)), run))


def _matches(text: Column, kind: str) -> Column:
    """All matches of one kind, from the left, as an array of spans.

    The text is split at the matches; lengths of what lies between and of the matches add up to
    the positions.
    """
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))

    def span(piece: Column, before: Column) -> Column:
        start = before + piece["gap"]
        name = F.lit(kind)
        if kind == "assign":
            size = F.length(F.regexp_extract(piece["found"], PATTERNS[kind], 2))
            name = F.when(size >= MIN_ASSIGNED, "assign").otherwise("weak")
        place = F.array_position(F.lit(list(REPORTED)), name)
        rank = F.when(place > 0, place).otherwise(SUPPORT_RANK).cast("int")
        return F.struct(start.alias("start"), rank.alias("rank"), (start + F.length(piece["found"])).alias("end"),
                        name.alias("kind"))

    def spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(matches))
        pieces = F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("found")))
        return _with(pieces, lambda p: F.zip_with(p, _before_each(
            F.transform(p, lambda x: x["gap"] + F.length(x["found"])), lambda a, b: a + b), span))

    none = F.array().cast(f"array<{SPAN}>")
    return _with(found, lambda matches: F.when(F.size(matches) > 0, spans(matches)).otherwise(none))


def secret_spans(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), reach: int = REACH) -> DataFrame:
    """The ``keep`` columns with ``spans``, the secrets of the text, for every row of ``docs``.

    A span has ``start``, ``end`` (exclusive), ``kind`` and ``rank``, the place of its kind in
    ``REPORTED``, from 1. Spans are sorted by start, then rank. Null and empty texts have none.
    Weak candidates count if an account name, access key or service address starts within
    ``reach`` characters. Repeated rows are searched each.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("_row"),
        *(F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)),
        F.concat(*(_matches(text, kind) for kind in PATTERNS)).alias("found")), "secrets")

    # Only texts with weak candidates need the join.
    parts = (scanned.where(F.exists("found", lambda s: s["kind"] == "weak"))
             .select("_row", F.explode("found").alias("part")))
    section = F.floor(F.col("part.start") / reach)
    weak = parts.where("part.kind = 'weak'").select(
        "_row", F.col("part").alias("weak"), F.explode(F.sequence(
            section - 1, F.floor(F.col("part.end") / reach) + 1)).alias("section"))
    support = parts.where("part.kind in ('access', 'account', 'endpoint')").select(
        "_row", "part", section.alias("section"))
    linked = weak.alias("w").join(support.alias("s"), (
        (F.col("w._row") == F.col("s._row")) & (F.col("w.section") == F.col("s.section"))
        & (F.col("s.part.start") - F.col("weak.end") <= reach)
        & (F.col("weak.start") - F.col("s.part.start") <= reach)), "left_semi")
    linked = linked.groupBy(F.col("_row").alias("_of")).agg(F.collect_set("weak").alias("linked"))

    sure = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    spans = F.array_sort(F.concat(sure, F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    return (scanned.join(linked, F.col("_row") == F.col("_of"), "left")
            .select(*(F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)), spans.alias("spans")))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans become one. ``spans`` are sorted by start."""
    def between(pages: Column, start: Column, end: Column) -> Column:
        # A place in a long text is only found by counting from its start, so it is looked up on its page.
        first = F.floor(start / PAGE).cast("int")
        near = F.array_join(F.slice(pages, first + 1, F.floor(end / PAGE).cast("int") - first + 1), "")
        return F.substring(near, start - first * PAGE + 1, end - start)

    def masked(pages: Column) -> Column:
        done = _before_each(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        parts = F.zip_with(spans, done, lambda span, at: F.when(
            span["start"] >= at, F.concat(between(pages, at, span["start"]), F.lit(mask))).otherwise(""))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), F.substring(text, last + 1, F.length(text)))

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _with(pages, masked)).otherwise(text)
