"""Fitting in passes over packed samples, checked against plain NumPy and against MLlib's own network."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from eolake.operators.training import fit_network, network_loss, pack, settle_centres, summed


@pytest.fixture(scope="module")
def points(spark):
    x = np.random.default_rng(3).normal(size=(4000, 6))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    rows = [([float(v) for v in p], int(label)) for p, label in zip(x, y)]
    return x, y, spark.createDataFrame(rows, "x array<double>, y int").repartition(4)


def test_settled_centres_equal_plain_iterations_in_fewer_jobs(spark, points):
    x, _, table = points
    starts = [x[:5], x[5:10]]
    expected, steps = [], 0
    for c in starts:
        while True:
            near = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([x[near == k].mean(axis=0) for k in range(5)])
            steps += 1
            if np.abs(means - c).max() < 1e-12:
                break
            c = means
        expected.append((((x - c[near]) ** 2).sum(), c))
    blocks = pack(table, "x")
    blocks.count()
    spark.sparkContext.setJobGroup("settle", "k-means passes")
    found = settle_centres(blocks, starts)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("settle"))
    spark.sparkContext.setJobGroup("tests", "other tests")
    blocks.unpersist()
    for (cost, centres), (least, means) in zip(found, expected):
        assert cost == pytest.approx(least)
        assert np.allclose(centres, means, atol=1e-9)
    assert 0 < jobs < steps / 2


def test_settled_centres_of_few_different_points(spark):
    table = spark.createDataFrame([([0.0, 0.0],)] * 5 + [([4.0, 0.0],)] * 3, "x array<double>")
    blocks = pack(table, "x")
    (one, mean), (two, apart) = settle_centres(blocks, [np.array([[9.0, 9.0]]), np.array([[1.0, 0.0], [3.0, 0.0]])])
    blocks.unpersist()
    assert one == pytest.approx(30.0) and np.allclose(mean, [[1.5, 0.0]])
    assert two == pytest.approx(0.0) and np.allclose(apart, [[0.0, 0.0], [4.0, 0.0]])


def test_network_loss_equals_that_of_mllib_and_falls_with_its_slope(spark, points):
    x, y, table = points
    layers = [6, 8, 8, 2]
    rng = np.random.default_rng(1)
    weights = rng.normal(size=sum((a + 1) * b for a, b in zip(layers, layers[1:])))
    block = np.column_stack([x, y])[:300]
    total = network_loss(block, weights, layers, rows=128)
    frame = spark.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1])) for r in block], ["features", "label"])
    model = MultilayerPerceptronClassifier(layers=layers, maxIter=0, initialWeights=Vectors.dense(weights)).fit(frame)
    rows = model.transform(frame).select("label", vector_to_array("probability").alias("p")).collect()
    assert total[0] == 300
    assert total[1] == pytest.approx(-sum(np.log(r.p[int(r.label)]) for r in rows))
    way = rng.normal(size=len(weights))
    up, down = (network_loss(block, weights + h * way, layers)[1] for h in (1e-6, -1e-6))
    assert total[2:] @ way == pytest.approx((up - down) / 2e-6, rel=1e-5)


def test_network_learns_a_product_of_signs(points):
    x, y, table = points
    layers = [6, 8, 8, 2]
    first = np.random.default_rng(2).normal(size=sum((a + 1) * b for a, b in zip(layers, layers[1:])))
    blocks = pack(table, "x", "y")
    weights = fit_network(blocks, first, layers, 100)
    total = summed(blocks, lambda b: network_loss(b, weights, layers))
    blocks.unpersist()
    assert total[0] == len(x)
    assert total[1] / total[0] < 0.2
