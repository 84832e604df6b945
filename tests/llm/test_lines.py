"""Line deduplication against a direct comparison of all lines of small made-up documents."""

from __future__ import annotations

import random

import pytest

from eolake.llm.lines import drop_repeated_lines, find_repeated_lines, within


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at, kind = rng.randrange(len(line)), rng.randrange(3)
        line[at : at + (kind != 1)] = [] if kind == 0 else [rng.choice("abxyz ")]
    return "".join(line)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_bounded_distance_equals_full_table(limit):
    rng = random.Random(limit)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(1 + rng.randrange(9)))
        b = edited(rng, a + "a", rng.randrange(5)) if len(a) > 4 else "ab" * rng.randrange(4)
        assert within(a.encode(), b.encode(), limit) == (distance(a, b) <= limit)


def expected(docs, edits=2, least=24):
    lines = []
    for i, text in sorted({d[:2] for d in docs}, key=lambda d: (d[0] is not None, d[0] or 0)):
        lines += [(i, n, s) for n, s in enumerate((text or "").split("\n")) if s.strip()]
    first = {}
    for i, n, s in lines:
        first.setdefault(s, (i, n))
    order = list(first)
    long = [s.encode() for s in order if len(s.encode()) >= least]
    near = {s.decode() for k, s in enumerate(long) if any(distance(s, t) <= edits for t in long[:k])}
    gone = {}
    for i, n, s in lines:
        if s in near or first[s] != (i, n):
            gone.setdefault(i, []).append(n)
    return gone


def test_removed_lines_equal_direct_comparison(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(20, 60))) for _ in range(12)]
    docs = [(None, base[0]), (0, None), (1, ""), (2, "\n\n"), (3, "é" * 30 + "\n" + "é" * 29 + "e\nshort\nshort")]
    for i in range(4, 60):
        picked = [edited(rng, rng.choice(base), rng.randrange(5)) for _ in range(rng.randrange(1, 5))]
        docs.append((i, "\n".join(picked)))
    docs.append(docs[-1])
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["id"]: r["removed"] for r in find_repeated_lines(frame).collect()}
    assert got == expected(docs)


def test_documents_without_their_repeated_lines(spark):
    line = "a line that is long enough to count"
    docs = [(1, f"{line}\nx", 7), (2, f"top\n{line}!\nend", 8), (3, None, 9), (4, "y " * 40000, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, removed int")
    got = sorted(tuple(r) for r in drop_repeated_lines(frame).collect())
    assert got == [docs[0], (2, "top\nend", 8), docs[2], docs[3]]
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_short_lines_go_when_equal(spark):
    docs = [(1, "x\nAll rights reserved.\n \n\ny"), (2, " \n\nAll rights reserved.\nAll rights reserved!\nx"), (3, "y\nx\n\t")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r["id"]: r["removed"] for r in find_repeated_lines(frame).collect()} == {2: [2, 4], 3: [0, 1]}
