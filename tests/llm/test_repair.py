"""Cheapest repairs against a search over all edits.  All conversations here are made up for the tests."""

from __future__ import annotations

import random
from functools import lru_cache

from eolake.llm.repair import Repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, extra string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits) by trying every edit: turns are (role initial, must go, cut off)."""

    @lru_cache(None)
    def rest(i, last, inserted):
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            for new in set(NEXT[last]) & {"u", "a"}:
                cost, edits = rest(i, new, inserted + 1)
                options.append((cost + 2, "I" + edits))
        if i < len(turns):
            role, must_go, cut_off = turns[i]
            cost, edits = rest(i + 1, last, 0)
            options.append((cost + 3, "D" + edits))
            for new in NEXT[last] if not must_go else "":
                cost, edits = rest(i + 1, new, 0)
                if new == role:
                    options.append((cost + cut_off, "K" + edits))
                if new in "ua":
                    options.append((cost + 2 + cut_off, "R" + edits))
        return min(options, default=(10**9, ""))

    return rest(0, "", 0)


def checked(turns):
    """Faults of one conversation, taken from its definition."""
    seen, out = set(), []
    turns = [(turn, *(" " if x is None else x for x in rest)) for turn, *rest in turns]
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])):
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role[:1], fault))
    return out


def test_edits_are_the_cheapest_and_first(spark):
    random.seed(3)
    roles, texts = ["user", "assistant", "assistant", "user", "system", None, ""], ["One.", "Two!", "Three", "Four?\n", "", " \t", None, "Fünf."]
    rows = []
    for conv in range(400):
        for turn in range(random.choice([1, 2, 5, 9, 14])):
            text = random.choice(texts) if random.random() < 0.4 else f"Text {random.random()}."
            rows.append((conv or None, random.choice([turn, turn, turn, None]), random.choice(roles), text, "x"))
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7)).cache()
    assert edits.where("edit != 'I'").count() == len(rows)
    found = {r["conv_id"]: r for r in repair_report(edits).collect()}
    assert len(found) == len({r[0] for r in rows})
    for conv, row in found.items():
        turns = checked([r[1:4] for r in rows if r[0] == conv])
        want = cheapest(tuple((role, fault in ("blank", "duplicate"), fault == "truncated") for role, fault in turns))
        assert (row["cost"], row["audit"]) == want, turns
        for kind in ("blank", "duplicate", "truncated"):
            assert row[kind] == sum(fault == kind for _, fault in turns)
        pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        known = {r[1] for r in rows if r[0] == conv and r[1] is not None}
        assert row["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)
        initials = "".join(t["role"][0] for t in row["repaired"])
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2)


def test_texts_and_roles_of_a_repair(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi?", ""), (1, 1, "user", "Hi?", ""), (1, 2, "user", "Hello.", "")]
    report = repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    assert report["audit"] == "KKDR"
    assert [tuple(t) for t in report["repaired"]] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")]


def test_memory_holds_only_open_turns():
    given, open_turns = [], 0
    repair = Repair(lambda turn, edits, roles: given.append(edits))
    for number in range(20000):
        repair.add((number,), "ua"[number % 2], number % 7 == 0)
        open_turns = max(open_turns, number + 1 - len(given))
    repair.finish()
    assert "".join(given) == "K" * 20000
    assert open_turns < 10


def test_long_conversation_that_stays_open():
    # Without roles it is open until the end whether a turn is one too many.
    given = []
    repair = Repair(lambda turn, edits, roles: given.append(edits))
    for number in range(50001):
        repair.add((number,), "", False)
    repair.finish()
    assert "".join(given) == "D" + "R" * 50000


def test_empty_table(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
