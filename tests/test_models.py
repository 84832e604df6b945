"""Quality laws of the learning jobs, checked against NumPy brute force on the small tables."""

from __future__ import annotations

import numpy as np
import pytest

from eolake.plans import models


@pytest.fixture(scope="module")
def scaled(spark, sf_small):
    rows = models.standardise_features(spark, sf_small).collect()
    ids = np.array([r.sample_id for r in rows])
    parts = np.array([r.part for r in rows])
    x = np.array([r.scaled for r in rows])
    return ids, parts, x


@pytest.fixture(scope="module")
def labels(spark, sf_small):
    s = models.samples(spark, sf_small).select("sample_id", "class_label", "binary_label").collect()
    return {r.sample_id: (r.class_label, r.binary_label) for r in s}


def test_split_is_disjoint_and_complete(spark, sf_small):
    rows = models.split_train_test(spark, sf_small).collect()
    ids = [r.sample_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.part for r in rows} <= {"train", "test"}
    again = {r.sample_id: r.part for r in models.split_train_test(spark, sf_small).repartition(3).collect()}
    assert again == {r.sample_id: r.part for r in rows}


def test_standardised_train_has_zero_mean_unit_variance(scaled):
    ids, parts, x = scaled
    train = x[parts == "train"]
    assert np.allclose(train.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(train.var(axis=0), 1, atol=1e-9)


def test_knn_matches_brute_force(spark, sf_small, scaled, labels):
    ids, parts, x = scaled
    train = (parts == "train") & np.array([labels[i][0] is not None for i in ids])
    test = parts == "test"
    tr_ids, tr_x = ids[train], x[train]
    tr_lab = np.array([labels[i][0] for i in tr_ids])
    expected = {}
    for qid, qx in zip(ids[test], x[test]):
        d = ((tr_x - qx) ** 2).sum(axis=1)
        order = np.lexsort((tr_ids, d))[:15]
        votes = np.bincount(tr_lab[order], minlength=3)
        expected[qid] = int(np.argmax(votes))
    got = {r.sample_id: r.predicted for r in models.knn_classify(spark, sf_small).collect()}
    assert got == expected
    approx = {r.sample_id: r.predicted for r in models.knn_classify_approx(spark, sf_small).collect()}
    agree = np.mean([approx[k] == v for k, v in expected.items()])
    assert agree >= 0.95


def test_random_forest_beats_majority(spark, sf_small, labels):
    pred = models.random_forest_classify(spark, sf_small).collect()
    train_labels = [v[0] for k, v in labels.items() if k % 5 != 0 and v[0] is not None]
    majority = np.bincount(train_labels).max() / len(train_labels)
    scored = [(r.predicted, labels[r.sample_id][0]) for r in pred if labels[r.sample_id][0] is not None]
    acc = np.mean([p == y for p, y in scored])
    assert acc >= majority + 0.15


def test_kmeans_assigns_each_sample_to_nearest_mean(spark, sf_small, scaled):
    ids, _, x = scaled
    assign = {r.sample_id: r.cluster for r in models.kmeans_clusters(spark, sf_small).collect()}
    c = np.array([assign[i] for i in ids])
    means = np.array([x[c == k].mean(axis=0) for k in range(8)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(ids)), c]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_pca_matches_eigenvectors(spark, sf_small, scaled):
    ids, _, x = scaled
    xc = x - x.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(xc, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        if top[np.abs(top[:, j]).argmax(), j] < 0:
            top[:, j] *= -1
    proj = xc @ top
    got = {r.sample_id: (r.pc1, r.pc2) for r in models.pca_2d(spark, sf_small).collect()}
    g = np.array([got[i] for i in ids])
    assert np.allclose(g, proj, atol=1e-6)


def test_mlp_accuracy(spark, sf_small, labels):
    pred = models.mlp_classify(spark, sf_small).collect()
    acc = np.mean([r.predicted == labels[r.sample_id][1] for r in pred])
    assert acc >= 0.65


def test_gbt_auc_and_importances(spark, sf_small, labels):
    pred = models.gbt_binary(spark, sf_small).collect()
    y = np.array([labels[r.sample_id][1] for r in pred])
    p = np.array([r.probability for r in pred])
    pos, neg = p[y == 1], p[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.75
    assert all(0 <= q <= 1 for q in p)
    top = models.feature_importance_top15(spark, sf_small).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 16))
    assert {0, 1} <= {r.feature for r in top[:5]}


def _brute_force_top_k(q_ids, q, r_ids, r, k):
    out = {}
    for qid, qx in zip(q_ids, q):
        d = ((r - qx) ** 2).sum(axis=1)
        order = np.lexsort((r_ids, d))[:k]
        out[int(qid)] = [int(r_ids[j]) for j in order]
    return out


@pytest.mark.parametrize("blocks", [1, 3, 5])
def test_knn_candidates_with_ties_and_copies(spark, blocks):
    from eolake.operators.ml import knn_candidates

    rng = np.random.default_rng(7)
    # Integer coordinates make many distances tie exactly; repeated vectors sit at distance 0.
    r = rng.integers(-2, 3, size=(60, 3)).astype(float)
    r[10] = r[11] = r[12]
    q = np.vstack([rng.integers(-2, 3, size=(12, 3)).astype(float), r[10:11]])
    r_ids = np.arange(100, 160)
    q_ids = np.arange(1, 14)
    refs = spark.createDataFrame(
        [(int(i), [float(v) for v in x], int(i % 3)) for i, x in zip(r_ids, r)], "id bigint, x array<double>, label int"
    )
    queries = spark.createDataFrame([(int(i), [float(v) for v in x]) for i, x in zip(q_ids, q)], "id bigint, x array<double>")
    got = {}
    for row in knn_candidates(queries, refs, 5, blocks).collect():
        got.setdefault(row.query_id, []).append((row.dist, row.ref_id))
    got = {k: [rid for _, rid in sorted(v)] for k, v in got.items()}
    assert got == _brute_force_top_k(q_ids, q, r_ids, r, 5)


def test_knn_matches_brute_force_on_larger_table(spark):
    from conftest import data_root
    import os

    sf = os.path.join(data_root(), "sf0.1")
    rows = models.standardise_features(spark, sf).collect()
    lab = {r.sample_id: r.class_label for r in models.samples(spark, sf).select("sample_id", "class_label").collect()}
    ids = np.array([r.sample_id for r in rows])
    parts = np.array([r.part for r in rows])
    x = np.array([r.scaled for r in rows])
    train = (parts == "train") & np.array([lab[i] is not None for i in ids])
    test = parts == "test"
    tr_lab = np.array([lab[i] for i in ids[train]])
    nearest = _brute_force_top_k(ids[test], x[test], ids[train], x[train], 15)
    pos = {int(i): j for j, i in enumerate(ids[train])}
    expected = {q: int(np.argmax(np.bincount(tr_lab[[pos[i] for i in nn]], minlength=3))) for q, nn in nearest.items()}
    got = {r.sample_id: r.predicted for r in models.knn_classify(spark, sf).collect()}
    assert got == expected
    approx = {r.sample_id: r.predicted for r in models.knn_classify_approx(spark, sf).collect()}
    assert set(approx) == set(expected)
    assert np.mean([approx[k] == v for k, v in expected.items()]) >= 0.95


def test_approximate_search_of_all_cells_is_exact_in_any_number_of_parts(spark):
    from eolake.operators.ml import ivf_candidates

    rng = np.random.default_rng(5)
    r, q = rng.normal(size=(900, 4)) + 50, rng.normal(size=(40, 4)) + 50
    refs = spark.createDataFrame([(i, [float(v) for v in x], i % 3) for i, x in enumerate(r)], "id bigint, x array<double>, label int")
    queries = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(q)], "id bigint, x array<double>")
    expected = _brute_force_top_k(range(40), q, np.arange(900), r, 7)
    for parts in (1, 3):
        rows = ivf_candidates(queries, refs, 7, r[:5], 5, parts).orderBy("query_id", "dist", "ref_id").collect()
        assert {i: [row.ref_id for row in rows if row.query_id == i] for i in range(40)} == expected
