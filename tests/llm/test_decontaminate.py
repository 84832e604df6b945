"""Benchmark hits against a direct search over small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from eolake.llm import decontaminate
from eolake.llm.decontaminate import cut_hits, drop_contaminated, find_benchmark_hits, hit_words

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, n):
    out = []
    for _, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            size = min(n, len(w))
            for i in range(len(w) - size + 1) if w else ():
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == w[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item))
        out.append((len(own), len(hit), sorted(found)))
    return out


# Invented sentences; the items stand in for a benchmark.
ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog"),
    (2, "one two three"),
    (3, None),
    (4, "..."),
    (5, "ONE, two; three!"),
    (10, "Élan vital à la carte 日本 x"),
]
DOCS = [
    (1, "He said: the QUICK brown fox jumps over the lazy dog and left. One two three one two three."),
    (2, None),
    (3, ""),
    (4, "one two"),
    (5, "the quick brown fox"),
    (5, "the quick brown fox"),
    (6, "prefix élan vital à la carte 日本 x suffix"),
    (7, "one two"),
    (8, "three one two three " * 3000),
    (9, " \n\t"),
]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 40])
def test_hits_equal_direct_search(spark, shard_bytes):
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in DOCS], "doc_id long, text string, x string, n_words int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = find_benchmark_hits(docs, items, window=4, shard_bytes=shard_bytes)
    rows = got.select("doc_id", "x", "n_words", hit_words().alias("n"), "hit_items").collect()
    want = sorted((d[0], "kept", *e) for d, e in zip(DOCS, expected(DOCS, ITEMS, 4)))
    assert sorted((r[0], r[1], r[2], r[3], list(r[4])) for r in rows) == want


def test_removal_of_documents_and_spans(spark):
    docs = spark.createDataFrame([(1, "so one TWO three, ok"), (2, "fine"), (3, None)], "doc_id long, text string")
    hits = find_benchmark_hits(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert sorted(r[0] for r in drop_contaminated(hits).collect()) == [2, 3]
    assert dict(cut_hits(hits).collect()) == {1: "so , ok", 2: "fine", 3: None}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_hits(none, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmark_hits(one, items).first()["hit_items"] == []


def test_items_without_an_identifier(spark):
    # Made-up items, two of them without an identifier.
    items = spark.createDataFrame([("b", "one two"), (None, "two three"), (None, "three four")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "one two three four five")], "doc_id long, text string")
    row = find_benchmark_hits(docs, items).first()
    assert row["hit_items"] == [None, "b"] and row["hit_runs"] == [0, 4]


def test_windows_with_equal_hashes_stay_apart(monkeypatch):
    whole = decontaminate.hash_windows
    monkeypatch.setattr(decontaminate, "hash_windows", lambda hashes, length: whole(hashes, length) & np.uint64(1))
    items = [*ITEMS, (11, "one two three four one two three four"), (12, "two three four five")]
    windows = decontaminate.WindowSet([(str(i), text) for i, text in items], 4)
    texts = [text for _, text in DOCS]
    runs, found, counts = [[] for _ in texts], [[] for _ in texts], []
    for piece in decontaminate.text_slices(pa.array(texts, pa.string())):
        counts += decontaminate._hits(piece, windows, windows.filters(), runs, found).tolist()
    hits = [sum(run[1::2]) - sum(run[0::2]) for run in runs]
    assert list(zip(counts, hits, found)) == [(n, h, sorted(f)) for n, h, f in expected(DOCS, items, 4)]
