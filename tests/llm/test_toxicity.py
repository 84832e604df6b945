"""Gradients against finite differences, and accuracy on held-out rows of the labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eolake.llm import toxicity
from eolake.llm.queries import toxicity_scores


def test_gradients_equal_finite_differences():
    model = toxicity.train(["a bad b", "a good b", "c", "bad"], [1, 0, 0, 1])
    rng = np.random.default_rng(1)
    x = rng.normal(size=(toxicity.WINDOW_WORDS, 4, 6)).astype(np.float32)
    mask = (np.arange(toxicity.WINDOW_WORDS)[:, None] < [32, 5, 1, 20, 32, 2]).astype(np.float32)
    truth = np.array([1, 0, 1, 0, 0, 1], np.float32)
    model.logits(x, mask, truth)
    gradients = {k: v.copy() for k, v in model.gradients.items()}
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        out = model.logits(x, mask).astype(np.float64)
        return np.mean(np.log1p(np.exp(out)) - truth * out)

    for name, gradient in gradients.items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        before = model.weights[name][at]
        model.weights[name][at] = before + 1e-2
        up = loss()
        model.weights[name][at] = before - 1e-2
        down = loss()
        model.weights[name][at] = before
        assert np.isclose((up - down) / 2e-2, gradient[at], rtol=0.05, atol=1e-4), name


def test_held_out_accuracy(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = toxicity_scores(spark, sf_small).where("held_out").join(labels, "doc_id").select("toxic", "score").collect()
    toxic = np.array([r["score"] for r in rows if r["toxic"] == 1])
    clean = np.array([r["score"] for r in rows if r["toxic"] == 0])
    assert np.mean(toxic[:, None] > clean) > 0.9
    assert np.mean(clean >= 0.7) < 0.02


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame(
        [(1, None, 5.0), (2, "", 5.0), (3, "x" * 100000, 5.0), (4, "bad " * 50000, 5.0), (4, "bad", 5.0)],
        "doc_id long, text string, toxicity double",
    )
    model = toxicity.train(["bad", "very bad", "good", "fine"], [1, 1, 0, 0])
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "toxicity"]
    assert all(0 <= r["toxicity"] <= 1 for r in scored.collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    none = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, none).agg(F.max("toxicity")).first()[0] < 1e-9
