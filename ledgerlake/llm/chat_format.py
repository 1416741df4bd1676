"""Chat records of any known layout, as turns and as training text with a loss mask.

Each record's filled fields are written as nested paths, such as ``messages[].role``. A
hash of these paths, the record's fingerprint, selects one of the declared mappings to
turns of ``role`` and ``text``. One table may thus mix layouts.

The template marks where a turn, its text and its end are. Inside texts and
roles, control strings of this and of other common templates get one more backslash after their first
character. Taking one away again restores every text, also one that had
backslashes there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
TURNS = "array<struct<role:string, text:string>>"

# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _turn(role: str, text: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(text).cast("string").alias("text"))


def _renamed(turns: str, role: str, text: str) -> Column:
    """Turns of other field names; common names of the two speakers are made equal."""
    def one(turn: Column) -> Column:
        name = F.coalesce(turn[role], F.lit(""))
        known = F.when(name == "human", "user").when(name.isin("gpt", "model", "bot"), "assistant")
        return F.struct(F.coalesce(known, name).alias("role"), F.coalesce(turn[text], F.lit("")).alias("text"))
    return F.transform(turns, one)


def _instruction(*fields: str) -> Column:
    """One user turn of all fields that are not empty."""
    text = F.concat_ws("\n\n", *(F.nullif(F.col(f).cast("string"), F.lit("")) for f in fields))
    return F.struct(F.lit("user").alias("role"), text.alias("text"))


def _led(role: str, field: str, turns: Column) -> Column:
    """The turns, after one with the text of ``field`` unless that is one of them."""
    text = F.col(field).cast("string")
    return F.when(F.exists(turns, lambda t: t["text"] == text), turns).otherwise(F.concat(F.array(_turn(role, field)), turns))


def _after_system(turns: Column) -> Column:
    return F.when(F.col("system").cast("string") == "", turns).otherwise(_led("system", "system", turns))


def _asked(question: str, answer: str) -> Column:
    return F.array(_turn("user", question), _turn("assistant", answer))


_PLAIN = {
    ("turns[].role", "turns[].text"): lambda: _renamed("turns", "role", "text"),
    ("messages[].content", "messages[].role"): lambda: _renamed("messages", "role", "content"),
    ("messages[].content", "messages[].role", "prompt"): lambda: _led(
        "user", "prompt", _renamed("messages", "role", "content")),
    ("conversations[].from", "conversations[].value"): lambda: _renamed("conversations", "from", "value"),
    ("prompt",): lambda: F.array(_turn("user", "prompt")),
    ("prompt", "response"): lambda: _asked("prompt", "response"),
    ("completion", "prompt"): lambda: _asked("prompt", "completion"),
    ("answer", "question"): lambda: _asked("question", "answer"),
    ("instruction", "output"): lambda: F.array(_instruction("instruction"), _turn("assistant", "output")),
    ("input", "instruction", "output"): lambda: F.array(
        _instruction("instruction", "input"), _turn("assistant", "output")),
}

# Filled paths of a record, and its turns. Each layout can come with a system text besides.
LAYOUTS = _PLAIN | {
    tuple(sorted((*layout, "system"))): lambda turns=turns: _after_system(turns()) for layout, turns in _PLAIN.items()}
_KNOWN = {path for layout in LAYOUTS for path in layout}


def field_paths(schema: T.StructType) -> dict[str, str]:
    """Every nested field that a layout may use, as path and top-level column."""
    def walk(kind: T.DataType, path: str):
        if isinstance(kind, T.ArrayType):
            yield from walk(kind.elementType, path + "[]")
        elif isinstance(kind, T.StructType):
            for field in kind:
                yield from walk(field.dataType, f"{path}.{field.name}")
        else:
            yield path
    found = {path: f.name for f in schema for path in walk(f.dataType, f.name)}
    return {path: found[path] for path in sorted(found) if path in _KNOWN}


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def _filled(paths: dict[str, str]) -> Column:
    return F.concat_ws("\n", *(F.when(F.col(c).isNotNull(), F.lit(p)) for p, c in paths.items()))


def unmapped_records(records: DataFrame) -> DataFrame:
    """The records that hold text but fit no layout, so that ``canonical_turns`` finds no turns in them.

    Text in columns that no layout names counts as well, as it may be a conversation in a layout not known yet.
    """
    def texts(kind: T.DataType) -> bool:
        if isinstance(kind, T.ArrayType):
            return texts(kind.elementType)
        return any(texts(f.dataType) for f in kind) if isinstance(kind, T.StructType) else isinstance(kind, T.StringType)

    filled = F.coalesce(*(F.when(F.col(f"`{f.name}`").isNotNull(), True) for f in records.schema if texts(f.dataType)),
                        F.lit(False))
    known = _filled(field_paths(records.schema)).isin(["\n".join(layout) for layout in LAYOUTS])
    return records.where(filled & ~known)


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with its column ``turns`` made or replaced: an array of ``role`` and ``text``.

    Columns that no layout names play no part. Records whose fields fit no layout, or are all
    null, get an empty array; ``unmapped_records`` lists the former. Null texts and roles become empty, an empty
    ``system`` makes no turn, and an empty ``input`` adds nothing to the instruction.
    """
    paths = field_paths(records.schema)
    filled = _filled(paths)
    turns = F.array().cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        if set(layout) <= set(paths):
            turns = F.when(F.sha2(filled, 256) == fingerprint(layout), mapping().cast(TURNS)).otherwise(turns)
    return records.withColumn("turns", turns)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record (conv_id, turns) per conversation of a table with a row per turn.

    Turns are in order of ``turn``, equal ones by role and text. Repeated rows are repeated turns.
    A null ``conv_id`` is a conversation of its own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
            .select("conv_id", F.transform("rows", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def format_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted``, the training text, and ``loss_spans``.

    The spans (``start``, ``end``, in code points, end exclusive) hold the texts of the
    assistant, escaped as they stand in ``formatted``.
    """
    marked = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        spans = F.when(turn["learn"], F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start:int, end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return (records.withColumn("_marked", marked)
            .withColumn("formatted", F.array_join(F.transform(
                "_marked", lambda t: F.concat(t["head"], t["text"], F.lit(END))), ""))
            .withColumn("loss_spans", F.aggregate("_marked", start, add)["spans"])
            .drop("_marked"))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, as they were before formatting."""
    parts = F.split(formatted, START.replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
