"""Removed byte strings against a direct search over small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eolake.llm.substrings import match_lengths, remove_repeated_strings


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    times = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if times[r[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), runs, bytes(b for b, g in zip(r, gone) if not g)))
    return out


def test_match_lengths_equal_direct_search():
    rng = random.Random(1)
    for _ in range(30):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 12))) for _ in range(6)]
        got = iter(match_lengths(texts).tolist())
        starts = [(t, i) for t in range(6) for i in range(len(texts[t]))]
        for t, text in enumerate(texts):
            for i in range(len(text)):
                best = 0
                for u, j in starts:
                    n = 0
                    while (u, j) != (t, i) and text[i : i + n + 1] == texts[u][j : j + n + 1] and i + n < len(text) and j + n < len(texts[u]):
                        n += 1
                    best = max(best, n)
                assert next(got) == best
            next(got)


@pytest.mark.parametrize("length", [60, 200])
def test_removed_bytes_equal_direct_search(spark, length):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("abcdefgé ") for _ in range(n))
    passages = [noise(n) for n in (150, 250, 400, 900)]
    texts = [None, "", "a" * 1000, "ab" * 150, noise(length - 1), passages[3], passages[3]]
    for _ in range(50):
        texts.append("".join(rng.choice([noise(rng.randrange(90)), rng.choice(passages)[rng.randrange(60) :]]) for _ in range(5)))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(tuple(r) for r in remove_repeated_strings(frame, length=length).collect())
    assert [(*r[1:4], bytes(r[4])) for r in got] == expected(texts, length)
    assert remove_repeated_strings(frame.limit(0)).count() == 0


def test_null_and_repeated_ids(spark):
    # Made-up texts: a passage in rows without an id, and two different texts under one id.
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared, alone = noise(400), noise(400)
    rows = [(None, shared), (None, shared), (5, noise(50) + shared), (5, alone), (6, None)]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"]) for r in found) == [
        ("5", 400, 0), ("5", 450, 400), ("6", 0, 0), ("None", 400, 400), ("None", 400, 400)
    ]
