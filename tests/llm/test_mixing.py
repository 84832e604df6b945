"""Targets, tilts and copies of source mixing on small made-up corpora."""

from __future__ import annotations

import math
import random

import pytest

from eolake.llm.mixing import mix_sources, plan_copies

SCHEMA = "doc_id long, text string, source string, n int"


def targets(sizes):
    """Shares by weight, with what exceeds three times a source's size shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > 3 * sizes[s] * (1 + 1e-12)]
        if not above:
            return {**full, **share}
        full |= {s: 3 * sizes[s] for s in above}


def corpus(seed, sources, docs):
    rng = random.Random(seed)
    return [
        (i, "w " * int(rng.lognormvariate(4, 1)), rng.choices(sources, [2.0**-k for k in range(len(sources))])[0], 0)
        for i in range(docs)
    ]


def test_taken_words_come_near_their_targets(spark):
    docs = corpus(1, ["b", "a", None, "ä", "𝄞", "c"], 3000)
    plan = plan_copies(spark.createDataFrame(docs, SCHEMA)).collect()
    sizes, taken = {}, {}
    for r in plan:
        assert 0 <= r["copies"] <= 3 and r["rows"] == 1
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    want = targets(sizes)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]]
        assert math.isclose(r["target"], want[r["source"]], rel_tol=1e-9)
    for s, words in taken.items():
        assert abs(words - want[s]) <= 0.01 * want[s] + 20
    again = plan_copies(spark.createDataFrame(docs[::-1], SCHEMA).repartition(5)).collect()
    assert sorted(again, key=lambda r: r["doc_id"]) == sorted(plan, key=lambda r: r["doc_id"])


def test_odd_rows_and_repeats(spark):
    docs = [(1, None, None, 1), (1, "a b", "x", 1), (1, "a b", "x", 1), (None, "a\tb c", None, 2), (3, "", "y", 3), (4, "a " * 9999, "x", 0)]
    frame = spark.createDataFrame(docs, SCHEMA)
    plan = plan_copies(frame).collect()
    assert sum(r["rows"] for r in plan) == len(docs)
    mixed = mix_sources(frame)
    assert mixed.columns == ["doc_id", "text", "source", "n", "copy"]
    assert mixed.count() == sum(r["rows"] * r["copies"] + r["extra"] for r in plan)


def test_copies_of_a_repeated_document_are_spread(spark):
    # One source is a single document in 2,000 rows; all together come near the target.
    docs = [(1, "w " * 50, "a", 0)] * 2000 + [(i, "w " * 50, "b", 0) for i in range(2, 2002)]
    frame = spark.createDataFrame(docs, SCHEMA)
    plan = {r["source"]: r for r in plan_copies(frame).collect()}
    one = plan["a"]
    assert one["rows"] == 2000 and abs(50 * (2000 * one["copies"] + one["extra"]) - one["target"]) <= 50
    mixed = mix_sources(frame)
    assert mixed.where("source = 'a'").count() == 2000 * one["copies"] + one["extra"]


@pytest.mark.parametrize("docs", [[], [(1, None, "a", 0)]])
def test_tables_without_words(spark, docs):
    plan = plan_copies(spark.createDataFrame(docs, SCHEMA)).collect()
    assert [(r["target"], r["copies"]) for r in plan] == [(0.0, 1)] * len(docs)
