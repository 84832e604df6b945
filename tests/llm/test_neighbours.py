"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from eolake.llm import neighbours
from eolake.llm.neighbours import closest_buckets, nearest


def brute(vectors, queries, k):
    out = {}
    for q, a in queries.items():
        a = np.float64(a)
        near = [
            (-float(a @ np.float64(b) / np.sqrt((a @ a) * (np.float64(b) @ np.float64(b)))), i)
            for i, b in vectors.items()
            if i != q and len(a) == len(b)
        ]
        out[q] = [i for _, i in sorted((round(s, 12), i) for s, i in near)[:k]]
    return out


@pytest.mark.parametrize("bucket_rows", [neighbours.BUCKET_ROWS, 20])
def test_recall_and_ties(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=24).astype(np.float32).tolist() for i in range(3000)}
    vectors |= {i: vectors[0] for i in range(3000, 3900)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    want = brute(vectors, {i: v for i, v in vectors.items() if i % 50 == 0}, 5)
    assert got[0] == want[0] and got[3000] == want[3000]
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_unusable_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0, 1.0]), (1, None), (2, [0.0, 0.0, 0.0]), (3, [1.0, None, 0.0]), (4, [nan, 1.0, 0.0]),
            (5, [inf, 1.0, 0.0]), (6, [-1.0, 0.0, -1.0]), (7, [1.0, 1.0, 0.0]), (8, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest(frame, frame.where("vec_id in (0, 1)")).orderBy("rank").collect()]
    assert [(r[1], r[2], round(r[3], 9)) for r in got] == [(1, 7, 0.5), (2, 6, -1.0)]
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_larger_tables_meet_a_smaller_share():
    vectors = np.random.default_rng(4).normal(size=(40000, 64))
    asked, shares = vectors[:50], []
    for tables, probes, joined in ((8, 10, 0), (10, 30, 4)):
        met = np.zeros((len(asked), len(vectors)), dtype=bool)
        for table in range(tables):
            own = closest_buckets(vectors, table, 1, joined)[:, 0]
            probed = closest_buckets(asked, table, probes, joined)
            assert (probed[:, 0] == own[:50]).all() and all(len(set(p)) == probes for p in probed.tolist())
            met |= np.stack([np.isin(own, p) for p in probed])
        cosine = asked @ (vectors / np.linalg.norm(vectors, axis=1)[:, None]).T
        top = np.argsort(-cosine, axis=1)[:, 1:6]
        assert np.take_along_axis(met, top, axis=1).mean() >= 0.9
        shares.append(met.mean())
    assert shares[1] < 0.65 * shares[0]
