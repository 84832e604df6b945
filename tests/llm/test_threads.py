"""Conversations from quoting messages.  All messages are made up for the tests."""

from __future__ import annotations

from eolake.llm.threads import build_threads

MESSAGES = [
    (1, "Shall we meet on Tuesday morning?\nThe room is free."),
    (2, "> Shall we  meet on Tuesday MORNING?\nTuesday suits me very well."),
    (3, "> > Shall we meet on Tuesday morning?\n> Tuesday suits me very well.\nThen it is settled, thank you."),
    (4, ">> Tuesday suits me very well.\n>Then it is settled, thank you.\nSee you there"),
    (5, "> a line that nobody ever wrote\nHello"),
    (6, None),
    (7, ""),
    (8, "Shall we meet on Tuesday morning?"),
    (9, "> Shall we meet on Tuesday morning?\n" + "> The room is free.\n" * 2000 + "no"),
    (9, "> Shall we meet on Tuesday morning?\n" + "> The room is free.\n" * 2000 + "no"),
]


def test_threads_follow_quotations(spark):
    frame = spark.createDataFrame([(*m, 0) for m in MESSAGES], "message_id long, text string, depth int")
    got = sorted(tuple(r) for r in build_threads(frame).collect())
    assert got[:4] == [
        (1, None, 1, 0, MESSAGES[0][1]),
        (2, 1, 1, 1, "Tuesday suits me very well."),
        (3, 2, 1, 2, "Then it is settled, thank you."),
        (4, 3, 1, 3, "See you there"),
    ]
    assert [r[:4] for r in got[4:]] == [(5, None, 5, 0), (6, None, 6, 0), (7, None, 7, 0), (8, None, 8, 0), (9, 1, 1, 1), (9, 1, 1, 1)]
    assert build_threads(frame.limit(0)).count() == 0


def test_long_chain(spark):
    lines = [f"this is message number {i}" for i in range(40)]
    rows = [(i, lines[i] + (f"\n> {lines[i - 1]}" if i else "")) for i in range(40)]
    got = build_threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r["thread_id"], r["depth"] - r["message_id"]) for r in got} == {(0, 0)}


def test_copies_of_a_conversation_stay_apart(spark):
    talk = ["Good morning, who has the keys?", "> Good morning, who has the keys?\nI do", "> I do\nThank you, I am on my way."]
    rows = [(10 * copy + i, text) for copy in range(100) for i, text in enumerate(talk)]
    got = build_threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: (r["thread_id"], r["depth"]) for r in got} == {n: (n - n % 10, n % 10) for n, _ in rows}


def test_reply_finds_the_message_with_all_quoted_lines(spark):
    first, second = "Please bring a warm coat.", "Dinner will be at seven."
    rows = [(1, first), (2, second), (3, f"Hello\n{first}\n{second}\nBye"), (4, first), (5, second), (6, f"> {first}\n> {second}\nFine")]
    got = build_threads(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == {1: None, 2: None, 3: None, 4: None, 5: None, 6: 3}
