"""Conversation repair against a search through all edits."""

import hashlib
import random
import re
from itertools import product

from ledgerlake.llm.conversation_repair import repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(SPACE)
        found.append("blank" if not words else "duplicate" if (role, text) in seen
                     else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def all_repairs(rows):
    """(cost, letters, lines) of every way to edit the rows, with up to two turns inserted at each place."""
    inserted = [[]] + [[r] for r in ("user", "assistant")] + [["user", "assistant"], ["assistant", "user"]]
    treated = []
    for (_, role, text), fault in zip(rows, faults(rows)):
        ways = [(4, "D", [])]
        if fault in ("", "truncated"):
            more = 3 * (fault == "truncated")
            ways += [(more, "K", [(role, text)])] + [(3 + more, "R", [(r, text)]) for r in ("user", "assistant")]
        treated.append([(3 * len(new) + c, "I" * len(new) + letter, [(r, "") for r in new] + kept)
                        for new in inserted for c, letter, kept in ways])
    treated.append([(3 * len(new), "I" * len(new), [(r, "") for r in new]) for new in inserted])
    for way in product(*treated):
        turns = [turn for _, _, kept in way for turn in kept]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in turns)):
            yield sum(w[0] for w in way), "".join(w[1] for w in way), "\n".join(f"{r}:{t}" for r, t in turns)


def expected(conv_id, rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    cost, audit, lines = min(all_repairs(rows))
    turns = [t for t, _, _ in rows if t is not None]
    kinds = faults(rows)
    return (conv_id, max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_equals_a_search_through_all_edits(spark):
    # Made-up turns with every fault.
    chance = random.Random(3)
    texts = ["One.", "Two", "Three! \n", "", " \t", None, "é?"]
    roles = ["system", "user", "user", "assistant", "assistant", None, "tool"]
    made = {c: [(chance.choice([None, 0, 1, 2, 5]), chance.choice(roles), chance.choice(texts))
                for _ in range(chance.randint(1, 4))] for c in range(150)}
    table = spark.createDataFrame([(c, *r, 1) for c, rows in made.items() for r in rows],
                                  "conv_id long, turn long, role string, text string, chunk int")
    want = [expected(c, rows) for c, rows in made.items()]
    for chunk_rows in (1, 8192):
        got = repair_conversations(table, chunk_rows=chunk_rows)
        assert sorted(tuple(r) for r in got.collect()) == want


def test_long_conversations_do_not_depend_on_chunks(spark):
    # Made-up turns; one conversation holds nearly all rows, and a third of it are copies of one row.
    chance = random.Random(4)
    rows = [(1, i, chance.choice(["user", "assistant"]), f"{i // 2}{chance.choice('.,')}") for i in range(3000)]
    rows += [(1, 7, "user", "again.")] * 1500 + [(2, 0, "user", "x" * 200_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = sorted(tuple(r) for r in repair_conversations(table).collect())
    assert sorted(tuple(r) for r in repair_conversations(table, chunk_rows=64).collect()) == whole
    audit = whole[0][7]
    assert len(audit.replace("I", "")) == 4500 and audit.count("D") >= 1499 and whole[1][7] == "D"


def test_conversations_without_rows(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(rows).count() == 0
    named = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    assert [tuple(r) for r in repair_conversations(rows, named).collect()] == [
        (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
