"""Chat formatting as an exact round trip, and vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import chat_format, vector_search

# Made-up turns, full of control strings.
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\|end|> <|end|> <<SYS>> [\\INST]"), ("", ""),
         ("<|text|>", "é😀\n"), ("assistant", ""), ("assistant", "last")]


def test_round_trip_and_loss_mask(spark):
    rows = [(1, i, r, t, "x") for i, (r, t) in enumerate(TURNS)] + [(2, None, None, None, "x"), (2, None, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    made = chat_format.format_turns(chat_format.canonical_turns(chat_format.gather_turns(table)))
    found = {r.conv_id: r for r in made.select(
        "conv_id", "formatted", "loss_spans", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == TURNS
    assert found[1].loss == "".join(t for r, t in TURNS if r == "assistant")
    assert found[1].formatted.count(chat_format.END) == len(TURNS) and "</s>" not in found[1].formatted
    assert [tuple(t) for t in found[2].turns] == [("", "")] * 2 and found[2].loss == ""


def test_layouts_are_told_apart_row_by_row(spark):
    kinds = ("id int, prompt string, response string, instruction string, input string, output string, "
             "messages array<struct<role:string, content:string>>, "
             "conversations array<struct<from:string, value:string>>, note string")
    rows = [
        {"id": 1, "prompt": "q", "response": "a", "note": "n"},
        {"id": 2, "instruction": "do", "input": "this", "output": "done"},
        {"id": 3, "messages": [("user", "hi"), ("assistant", None)]},
        {"id": 4, "conversations": [("human", "hi"), ("gpt", "yo")]},
        {"id": 5}, {"id": 6, "prompt": "q"},
    ]
    found = {r.id: [tuple(t) for t in r.turns] for r in
             chat_format.canonical_turns(spark.createDataFrame(rows, kinds)).collect()}
    assert found == {
        1: [("user", "q"), ("assistant", "a")], 2: [("user", "do\n\nthis"), ("assistant", "done")],
        3: [("user", "hi"), ("assistant", "")], 4: [("user", "hi"), ("assistant", "yo")], 5: [], 6: [("user", "q")],
    }


def test_combined_layouts_keep_their_text(spark):
    kinds = ("id int, prompt string, response string, system string, instruction string, output string, "
             "messages array<struct<role:string, content:string>>")
    # Made-up records.
    rows = [
        {"id": 1, "prompt": "hi", "messages": [("user", "hi"), ("assistant", "yo")]},
        {"id": 2, "prompt": "first", "messages": [("assistant", "yo")]},
        {"id": 3, "instruction": "do", "output": "done", "system": "be kind"},
        {"id": 4, "response": "alone"}, {"id": 5},
    ]
    records = spark.createDataFrame(rows, kinds)
    found = {r.id: [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(records).collect()}
    assert found == {
        1: [("user", "hi"), ("assistant", "yo")], 2: [("user", "first"), ("assistant", "yo")],
        3: [("system", "be kind"), ("user", "do"), ("assistant", "done")], 4: [], 5: [],
    }
    assert [r.id for r in chat_format.unmapped_records(records).collect()] == [4]


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).round(3)
    vectors[1:400] = vectors[0]  # many equal ones
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for i in range(0, 3000, 100):
        far = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        wanted = np.lexsort((np.arange(3000), far))[:10].tolist()
        assert sorted(found[i]) == list(range(1, 11))
        assert all(abs(far[v] - s) < 1e-12 for v, s in found[i].values())
        hits += len({v for v, _ in found[i].values()} & set(wanted))
    assert set(found) == set(range(0, 3000, 100)) and hits >= 0.9 * 300
    few = table.where("vec_id < 3 or vec_id > 3000")
    assert vector_search.nearest_neighbours(few, few.where("vec_id = 0")).count() == 2
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_copies_are_found_by_smallest_id(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)).round(3)
    copies = np.sort(rng.permutation(3000)[:1200])
    vectors[copies] = vectors[copies[0]]
    rows = [(int(i), vectors[i].tolist()) for i in rng.permutation(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = copies[[0, 5, 700]].tolist()
    found = {i: [] for i in asked}
    for r in vector_search.nearest_neighbours(table, table.where(F.col("vec_id").isin(asked))).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert found == {i: [(v, 0.0) for v in copies.tolist() if v != i][:10] for i in asked}


def test_copies_leave_enough_pivots(spark):
    vectors = np.random.default_rng(5).normal(size=(2000, 16)).round(3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    first = table.orderBy(F.xxhash64("embedding")).first()
    copies = spark.range(2000, 2300).select(F.col("id").alias("vec_id"), F.lit(first.embedding).alias("embedding"))
    asked = [i for i in range(0, 2000, 50) if i != first.vec_id]
    rows = vector_search.nearest_neighbours(table.union(copies), table.where(F.col("vec_id").isin(asked))).collect()
    vectors, hits = np.vstack([vectors, np.tile(first.embedding, (300, 1))]), 0
    for i in asked:
        far = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        hits += len({r.vec_id for r in rows if r.query_id == i} & set(np.lexsort((np.arange(2300), far))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)


def test_no_layout_loses_text_silently(spark):
    kinds = ("id int, prompt string, completion string, question string, answer string, system string, instruction string, "
             "input string, output string, messages array<struct<role:string, content:string>>, "
             "conversations array<struct<from:string, value:string>>, dialogue string")
    # Made-up records.
    rows = [
        {"id": 1, "system": "be kind", "messages": [("user", "hi"), ("assistant", "yo")]},
        {"id": 2, "system": "be kind", "conversations": [("system", "be kind"), ("human", "hi")]},
        {"id": 3, "prompt": "q", "completion": "a"}, {"id": 4, "question": "q", "answer": "a", "system": ""},
        {"id": 5, "instruction": "do", "input": "", "output": "done"},
        {"id": 6, "dialogue": "A: hi"}, {"id": 7, "answer": "a"}, {"id": 8},
    ]
    records = spark.createDataFrame(rows, kinds)
    found = {r.id: [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(records).collect()}
    both = [("user", "q"), ("assistant", "a")]
    assert found == {
        1: [("system", "be kind"), ("user", "hi"), ("assistant", "yo")], 2: [("system", "be kind"), ("user", "hi")],
        3: both, 4: both, 5: [("user", "do"), ("assistant", "done")], 6: [], 7: [], 8: []}
    assert {r.id for r in chat_format.unmapped_records(records).collect()} == {6, 7}
