"""Katz backoff against a direct calculation, and its probabilities summed over all words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eolake.llm import katz
from eolake.llm.katz import discounts, score_texts


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lower), None]


@pytest.mark.parametrize("size", [katz.BLOCK_TOKENS, 50])
def test_scores_equal_direct_calculation(spark, monkeypatch, size):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", size)
    monkeypatch.setattr(katz, "RANGE_KEYS", size)
    rng = random.Random(6)
    words = [f"W{i}" for i in range(30)]
    docs = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(30)], k=rng.randrange(60)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "never seen \n"), (83, "w1 " * 5000), (0, docs[0][1])]
    train = [tokens(t) for i, t in docs if i % 7 != 2]
    single = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["^", *t], t))
    n, v = sum(single.values()), len(single)
    factor = [0, *discounts(Counter(pairs.values()))]
    cut = lambda c: c * (factor[c] if c <= 5 else 1)
    one = lambda w: (single[w] + 1) / (n + v + 1)

    def chance(context, word):
        own = {w: c for (h, w), c in pairs.items() if h == context}
        if not own:
            return one(word)
        size = sum(own.values()) + 1
        if word in own:
            return cut(own[word]) / size
        return one(word) * (1 - sum(map(cut, own.values())) / size) / (1 - sum(map(one, own)))

    for context in ["^", "w0", "w7", "w29"]:
        assert math.isclose(sum(chance(context, w) for w in [*single, "unknown"]), 1)
    memo = {}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = score_texts(frame, F.col("doc_id") % 7 != 2).collect()
    assert len(got) == len(docs)
    texts = dict(docs)
    for r in got:
        own = tokens(texts[r["doc_id"]])
        logs = [memo.setdefault(p, math.log10(chance(*p))) for p in zip(["^", *own], own)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(single[w] > 0 for w in own), n)
        assert math.isclose(r["base_score"], sum(math.log10(one(w)) for w in own), rel_tol=1e-9)
        assert math.isclose(r["score"], sum(logs), rel_tol=1e-9)
    assert score_texts(frame.limit(0), F.lit(True)).count() == 0
