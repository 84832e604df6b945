"""Boosted trees grown in passes, checked against MLlib's own."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from eolake.operators.boosting import BINS, bin_borders, fit_boosted_trees, to_bins

ROUNDS, DEPTH = 17, 3


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 5))
    x[:, 4] = rng.integers(0, 3, size=3000)
    y = (x[:, 0] * x[:, 1] + x[:, 4] + rng.normal(size=3000) > 1).astype(int)
    rows = [(i, [float(v) for v in p], int(label)) for i, (p, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, x array<double>, y int").repartition(4).cache()


def test_trees_equal_those_of_mllib_in_one_task_and_in_one_job_a_level(spark, table):
    vectors = table.select("id", array_to_vector("x").alias("vec"), F.col("y").cast("double").alias("y"))
    model = GBTClassifier(
        featuresCol="vec", labelCol="y", maxDepth=DEPTH, stepSize=0.1, maxIter=ROUNDS, minInstancesPerNode=10
    ).fit(vectors)
    scored = model.transform(vectors).select("id", vector_to_array("probability")[1].alias("p"))
    expected = [r.p for r in scored.orderBy("id").collect()]
    for rows_per_task, most_jobs in ((3000, 10), (100, ROUNDS * DEPTH + 10)):
        group = f"boosting-{rows_per_task}"
        spark.sparkContext.setJobGroup(group, "boosted trees")
        trees = fit_boosted_trees(table, 3000, "x", "y", ROUNDS, DEPTH, 0.1, 10, rows_per_task)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setJobGroup("tests", "other tests")
        found = [r.p for r in table.select("id", trees.probability("x").alias("p")).orderBy("id").collect()]
        assert np.allclose(found, expected, atol=1e-9)
        assert np.allclose(trees.importances(), model.featureImportances.toArray(), atol=1e-9)
        assert 0 < jobs <= most_jobs


def test_borders_of_few_values_lie_between_them():
    borders = bin_borders(np.array([3.0, 1.0, 1.0, 2.0]))
    assert borders[:2].tolist() == [1.5, 2.5] and np.isinf(borders[2:]).all() and len(borders) == BINS - 1
    assert to_bins(np.array([[0.0], [1.5], [2.0], [9.0], [np.inf]]), borders[None]).tolist() == [[0, 0, 1, 2, 2]]


def test_labels_of_one_kind_make_trees_without_splits(spark):
    table = spark.createDataFrame([([float(i)], 1) for i in range(40)], "x array<double>, y int")
    trees = fit_boosted_trees(table, 40, "x", "y", 2, 2, 0.1, 10)
    assert trees.importances().tolist() == [0.0]
    assert table.select(F.min(trees.probability("x"))).first()[0] > 0.8
