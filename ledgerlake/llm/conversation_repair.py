"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
alternation. Every row is kept (K), given the other role (R) or deleted (D), and turns without text can be
inserted (I). Among the cheapest ways the one whose letters come first in ASCII order is taken.

What the rest of a conversation costs from each of four states is a vector that is computed from the end
backwards. Long conversations are cut into chunks that all start at once from a guessed vector. Fix-up passes
then run a chunk again from the vector that the next chunk really starts with, until no vector differs from its
guess by more than a constant. A constant changes no decision, so vectors are kept with a smallest cost of 0.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import stored

CHUNK_ROWS = 8192
SPACE = " \t\n\x0b\x0c\r"

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# States: nothing yet, after system, after user, after assistant. The last two lists give what an inserted or
# changed turn leads to, and what a kept system, user or assistant turn leads to, where it may stand.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
ROLES = {USER: "user", ASSISTANT: "assistant"}

FAULTS = ("", "truncated", "blank", "duplicate")
TURNS = ("conv_id long, turn long, edit string, role string, text string, initial string, fault string, "
         "copies long, cost long")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _choices(state: int, code: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of every way to treat a row. ``code`` is 4 * role + fault."""
    role, fault = divmod(code, 4)
    found = [("D", DELETE, state)]
    if fault < 2:
        if state in KEPT[role]:
            found.append(("K", TRUNCATED * fault, KEPT[role][state]))
        found.append(("R", REROLE + TRUNCATED * fault, NEXT[state]))
    return found


def _with_inserts(costs: list[float]) -> list[float]:
    """Let every state first insert up to two turns. More would only lead back to a state passed before."""
    once = [min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs)]
    return [min(c, INSERT + once[NEXT[q]]) for q, c in enumerate(once)]


def _level(costs: list[float]) -> tuple[float, ...]:
    return tuple(c - min(costs) for c in costs)


END = _level(_with_inserts([0, float("inf"), float("inf"), 0]))


@cache
def _before(code: int, ahead: tuple[float, ...]) -> tuple[float, ...]:
    """The vector before a row, from the one after it."""
    return _level(_with_inserts([min(c + ahead[n] for _, c, n in _choices(q, code)) for q in range(4)]))


@cache
def _decide(state: int, code: int, ahead: tuple[float, ...]) -> tuple[str, int]:
    """The letters, first in ASCII order among the cheapest, that take a state past a row, and the state after it."""
    costs = _with_inserts([min(c + ahead[n] for _, c, n in _choices(q, code)) for q in range(4)])
    fitting = [(letter, n) for letter, c, n in _choices(state, code) if c + ahead[n] == costs[state]]
    if INSERT + costs[NEXT[state]] == costs[state] and not (fitting and fitting[0][0] == "D"):
        letters, after = _decide(NEXT[state], code, ahead)
        return "I" + letters, after
    return fitting[0]


def ordered_rows(rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(conv_id, turn, role, text, copies, fault, chunk, at): the distinct rows of every conversation in order.

    Rows are ordered by turn, nulls first, then by role and text. The whole table is sorted at once, so a long
    conversation spreads over many tasks. ``copies`` counts equal rows.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    distinct = (rows.where("conv_id is not null")
                .groupBy(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         role.alias("role"), text.alias("text")).agg(F.count("*").alias("copies"))
                .withColumn("digest", F.sha2(F.concat_ws("\n", "role", "text"), 256)))
    repeated = (distinct.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    words = F.rtrim("text", F.lit(SPACE))
    later = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(64)), F.col("digest")]
    placed = (
        distinct.join(repeated, ["conv_id", "digest"], "left")
        .withColumn("fault", F.when(words == "", "blank").when(later, "duplicate")
                    .when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
        .withColumn("chunk", F.expr(f"at div {chunk_rows}"))
    )
    return stored(placed.select("conv_id", "turn", "role", "text", "copies", "fault", "chunk", "at"), "turns")


def _walk_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run chunks from ``next``, the vector that the next chunk starts with, or from the guess where there is none.

    A chunk that ran before stops as soon as the new vector meets the old one.
    """
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            new = tuple(row["next"] or END)
            old = tuple(row["ahead"] or ())
            row["ahead"] = new
            for code in reversed(row["codes"]):
                if new == old:
                    break
                new, old = _before(code, new), old and _before(code, old)
            if new != old:
                row["start"] = new
            found.append(row)
        yield pa.RecordBatch.from_pylist(found, batch.schema)


def chunk_costs(turns: DataFrame) -> DataFrame:
    """(conv_id, chunk, codes, ahead): the rows of each chunk in short, and the cost vector at its end."""
    initial = F.substring("role", 1, 1)
    code = (4 * F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
            + F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")).cast("int") - 1)
    chunks = (turns.groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list(F.struct("at", code.alias("code")))).alias("c"))
              .select("conv_id", "chunk", F.col("c.code").alias("codes"),
                      *(F.lit(None).cast("array<double>").alias(c) for c in ("ahead", "start", "next"))))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    while True:
        chunks = stored(chunks.mapInArrow(_walk_back, chunks.schema), "chunks")
        chunks = chunks.withColumn("next", F.lead("start").over(order))
        if chunks.where("next <> ahead").isEmpty():
            return chunks.select("conv_id", "chunk", "codes", "ahead")


def repaired_turns(turns: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per edit, those of a conversation in order within one partition.

    ``role`` and ``text`` are those after the edit. ``initial`` and ``fault`` describe the row before it, and are null
    for inserted turns. Where ``copies`` is over 1, the copies after the first are deleted.
    """
    both = turns.unionByName(costs, allowMissingColumns=True)
    ready = (both.withColumn("initial", F.substring("role", 1, 1)).repartition("conv_id")
             .sortWithinPartitions("conv_id", "chunk", F.col("at").asc_nulls_first()))

    def trace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, ahead = None, START, []
        kinds = None

        def inserted(times: int) -> Iterator[tuple]:
            nonlocal state
            for _ in range(times):
                state = NEXT[state]
                yield None, conversation, None, "I", ROLES[state], None, None, 1, INSERT

        def closing() -> Iterator[tuple]:
            return inserted({SYSTEM: 2, USER: 1}.get(state, 0))

        def batch_of(found: list[tuple], texts: pa.Array) -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 9
            text = texts.take(pa.array(columns[0], pa.int64())).fill_null("")
            rest = [pa.array(c, t) for c, t in zip(columns[1:], kinds)]
            return pa.RecordBatch.from_arrays(rest[:4] + [text] + rest[4:], [c.split()[0] for c in TURNS.split(", ")])

        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        texts = pa.array([], pa.string())
        for batch in batches:
            found = []
            texts = batch.column("text")
            small = batch.drop_columns(["text"]).to_pylist()
            for i, row in enumerate(small):
                if row["conv_id"] != conversation:
                    found += closing()
                    conversation, state = row["conv_id"], START
                if row["codes"] is not None:
                    # Vectors after each row of the chunk, the first row's on top.
                    ahead = [(code, vector) for code, vector in _after_each(row["codes"], tuple(row["ahead"]))]
                    continue
                code, vector = ahead.pop()
                letters, after = _decide(state, code, vector)
                found += inserted(len(letters) - 1)
                edit, copies = letters[-1], row["copies"]
                cost = next(c for letter, c, _ in _choices(state, code) if letter == edit) + DELETE * (copies - 1)
                state = after
                found.append((i, conversation, row["turn"], edit, ROLES[state] if edit == "R" else row["role"],
                              row["initial"], row["fault"], copies, cost))
            yield batch_of(found, texts)
        yield batch_of(list(closing()), texts)

    return ready.mapInArrow(trace, TURNS)


def _after_each(codes: list[int], ahead: tuple[float, ...]) -> Iterator[tuple[int, tuple[float, ...]]]:
    for code in reversed(codes):
        yield code, ahead
        ahead = _before(code, ahead)


class _Report:
    """What is counted while the edits of one conversation pass by."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.cost, self.illegal = conv_id, [], 0, 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.initial, self.audit, self.sha, self.lines = None, [], hashlib.sha256(), 0

    def add(self, row: dict, text: pa.StringScalar) -> None:
        edit, copies = row["edit"], row["copies"]
        self.cost += row["cost"]
        self.audit.append(edit + "D" * (copies - 1))
        if edit != "D":
            self.sha.update(("\n" if self.lines else "").encode() + f"{row['role']}:".encode() + text.as_buffer())
            self.lines += 1
        if edit == "I":
            return
        self.faults[row["fault"]] += 1
        self.faults["blank" if row["fault"] == "blank" else "duplicate"] += copies - 1
        self.illegal += copies - 1
        if self.initial is not None:
            self.illegal += self.initial + row["initial"] not in ("su", "ua", "au")
        self.initial = row["initial"]
        if row["turn"] is not None:
            first, last, n = self.turns or (row["turn"], None, 0)
            self.turns = first, row["turn"], n + (row["turn"] != last)

    def result(self) -> dict:
        first, last, n = self.turns or (0, -1, 0)
        return {"conv_id": self.conv_id, "gaps": last - first + 1 - n, **{f: self.faults[f] for f in FAULTS[1:]},
                "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit),
                "repaired_sha256": self.sha.hexdigest()}


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_turns``: its faults, the cost, the edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring rows whose roles
    may not follow each other, ``audit`` holds the letters of all edits, and the digest is that of
    the lines ``role:text``. Edits are read as they pass by, so no conversation has to fit in memory.
    """
    names = [c.split()[0] for c in REPORT.split(", ")]
    schema = pa.schema([(c, pa.string() if c in ("audit", "repaired_sha256") else pa.int64()) for c in names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done, texts = [], batch.column("text")
            for i, row in enumerate(batch.drop_columns(["text"]).to_pylist()):
                if report is None or report.conv_id != row["conv_id"]:
                    done += [report.result()] if report else []
                    report = _Report(row["conv_id"])
                report.add(row, texts[i])
            yield pa.RecordBatch.from_pylist(done, schema)
        if report:
            yield pa.RecordBatch.from_pylist([report.result()], schema)

    return edits.mapInArrow(run, REPORT)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None,
                         chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repair ``rows`` (conv_id, turn, role, text) and report on every conversation, as ``repair_report`` does.

    A null role or text counts as empty; rows without a conversation are left out. ``conversations``
    may name (conv_id) more of them, which then count as empty ones.
    """
    turns = ordered_rows(rows, chunk_rows)
    report = repair_report(repaired_turns(turns, chunk_costs(turns)))
    if conversations is None:
        return report
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
            .join(report, "conv_id", "left").fillna(empty).fillna(0))
