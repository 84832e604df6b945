"""Machine-learning jobs over `training_samples`: split, scaling, classifiers, clustering, projection.

Samples are the distinct complete feature vectors; the fixed split puts sample_id % 5 = 0 in test.
Most estimators are MLlib's; nearest-neighbour votes run as block tasks (see `eolake.operators.ml`), boosted trees
in passes over packed samples (see `eolake.operators.boosting`).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType
from pyspark.sql.utils import AnalysisException

from eolake.operators.boosting import BoostedTrees, fit_boosted_trees
from eolake.operators.ml import (
    as_vector,
    centre,
    fit_standardiser,
    ivf_candidates,
    knn_blocks,
    knn_candidates,
    majority_vote,
    nearest_cells,
    random_split,
    standardise,
    valid_samples,
)
from eolake.operators.training import fit_network, pack, settle_centres
from eolake.session import work_dir
from eolake.sources import read_table

SEED = 42
K_NEIGHBOURS = 15
GBT_MIN_LEAF = 10
MODEL_SCHEMA = (
    "borders array<array<double>>, feature array<array<int>>, split array<array<int>>, gain array<array<double>>, "
    "value array<array<double>>"
)


def samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return valid_samples(read_table(spark, sf_dir, "training_samples"))


def scaled_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = samples(spark, sf_dir)
    stats = fit_standardiser(s.filter(F.col("part") == "train"))
    return standardise(s, stats)


def split_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproducible random 80/20 split (seed 42) of every distinct sample."""
    return random_split(read_table(spark, sf_dir, "training_samples"), 0.2, SEED)


def standardise_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Features scaled to zero mean and unit population variance fitted on the training part."""
    return scaled_samples(spark, sf_dir).select("sample_id", "part", "scaled")


def random_forest_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three-class random forest of 100 trees trained on train samples, predicting test samples."""
    s = as_vector(samples(spark, sf_dir), "features")
    train = s.filter((F.col("part") == "train") & F.col("class_label").isNotNull())
    model = RandomForestClassifier(
        featuresCol="vec", labelCol="class_label", numTrees=100, seed=SEED
    ).fit(train.withColumn("class_label", F.col("class_label").cast("double")))
    test = s.filter(F.col("part") == "test")
    return model.transform(test).select("sample_id", F.col("prediction").cast("int").alias("predicted"))


def _knn_inputs(spark: SparkSession, sf_dir: str):
    s = scaled_samples(spark, sf_dir)
    refs = s.filter((F.col("part") == "train") & F.col("class_label").isNotNull()).select(
        F.col("sample_id").alias("id"), F.col("scaled").alias("x"), F.col("class_label").alias("label")
    )
    queries = s.filter(F.col("part") == "test").select(F.col("sample_id").alias("id"), F.col("scaled").alias("x"))
    return queries, refs


def knn_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact 15-nearest-neighbour majority vote in standardised space (ties to the smallest class)."""
    queries, refs = _knn_inputs(spark, sf_dir)
    blocks = knn_blocks(refs.count(), spark.sparkContext.defaultParallelism)
    neighbours = knn_candidates(queries, refs, K_NEIGHBOURS, blocks)
    return majority_vote(neighbours).select(F.col("query_id").alias("sample_id"), "predicted")


# Cells of the approximate search: about REFS_PER_CELL references each, at most MAX_CELLS centres
# (a query is sent to each cell it searches, so their number is capped and larger tables get larger
# cells; the queries are cut into parts, one for every REFS_PER_PART references).  Each query
# searches the PROBE_SHARE of cells nearest to it: on clustered features a small share finds the
# true neighbours, while near-isotropic features need a large one for the vote to agree.
REFS_PER_CELL = 500
MAX_CELLS = 64
REFS_PER_PART = 400_000
PROBE_SHARE = 0.7


def knn_classify_approx(
    spark: SparkSession, sf_dir: str, probe_share: float = PROBE_SHARE, refs_per_cell: int = REFS_PER_CELL
) -> DataFrame:
    """Approximate 15-nearest-neighbour vote: each test sample searches only its nearest k-means cells.

    References are grouped into k-means cells; a query is compared only with the references of the
    `probe_share` of cells whose centres are nearest to it, one task per cell.
    """
    queries, refs = _knn_inputs(spark, sf_dir)
    n_refs = refs.count()
    cells = min(MAX_CELLS, max(2, n_refs // refs_per_cell))
    model = KMeans(k=cells, seed=SEED, featuresCol="vec").fit(as_vector(refs, "x"))
    centres = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    probes = max(1, min(len(centres), math.ceil(probe_share * len(centres))))
    neighbours = ivf_candidates(queries, refs, K_NEIGHBOURS, centres, probes, 1 + n_refs // REFS_PER_PART)
    return majority_vote(neighbours).select(F.col("query_id").alias("sample_id"), "predicted")


def kmeans_clusters(spark: SparkSession, sf_dir: str, k: int = 8, starts: int = 3) -> DataFrame:
    """Eight clusters of standardised samples; the start with the lowest within-cluster cost is kept.

    MLlib picks the first centres of each start; all starts then settle in shared passes over every sample.
    """
    data = scaled_samples(spark, sf_dir).select("sample_id", "scaled")
    vectors = as_vector(data, "scaled").select("vec").cache()
    first = [
        np.array(KMeans(k=k, seed=SEED + start, featuresCol="vec", maxIter=0).fit(vectors).clusterCenters())
        for start in range(starts)
    ]
    vectors.unpersist()
    blocks = pack(data, "scaled")
    _, centres = min(settle_centres(blocks, first), key=lambda found: found[0])
    blocks.unpersist()
    return nearest_cells(data, centres, 1, "scaled").select("sample_id", F.col("_cell").alias("cluster"))


def pca_2d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Projection of standardised, centred samples onto their first two principal components."""
    data = as_vector(centre(scaled_samples(spark, sf_dir), "scaled"), "scaled")
    model = PCA(k=2, inputCol="vec", outputCol="pc").fit(data)
    components = model.pc.toArray()
    # Sign convention: the largest-magnitude element of each component is positive.
    signs = [1.0 if components[abs(components[:, j]).argmax(), j] >= 0 else -1.0 for j in range(2)]
    pcs = vector_to_array("pc")
    return model.transform(data).select(
        "sample_id", (pcs[0] * signs[0]).alias("pc1"), (pcs[1] * signs[1]).alias("pc2")
    )


def _gbt_model(spark: SparkSession, sf_dir: str) -> tuple[BoostedTrees, DataFrame]:
    """The boosted binary model, fitted once per input and kept in the shared work folder.

    The stored model is keyed by the parameters and by a fingerprint of the training rows (their
    count and the sum of their row hashes, one distributed pass), so changed data is refitted.
    """
    s = samples(spark, sf_dir)
    label = F.col("binary_label")
    known = F.when(label.isin(0, 1), label).otherwise(F.raise_error(F.lit("binary_label must be 0 or 1")))
    train = s.filter(F.col("part") == "train").select("sample_id", "features", known.cast("int").alias("binary_label"))
    fp = train.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("sample_id", "features", "binary_label").cast("decimal(38,0)")).alias("h")
    ).first()
    params = f"depth8-rate0.1-rounds200-leaf{GBT_MIN_LEAF}"
    path = work_dir(spark, "models/boosted_trees", sf_dir, params, f"{fp['n']}:{fp['h']}")
    # A row is a whole model.  Fits that ran at the same time leave several, any of which will do.
    try:
        stored = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored:
        return BoostedTrees(*map(np.array, stored)), s
    # At least GBT_MIN_LEAF rows per leaf: the leaf-size floor that common boosting libraries apply by
    # default (a minimum hessian weight per child); without it depth-8 trees memorise small sets.
    model = fit_boosted_trees(
        train, fp["n"], "features", "binary_label", rounds=200, depth=8, rate=0.1, min_leaf=GBT_MIN_LEAF
    )
    spark.createDataFrame([tuple(part.tolist() for part in model)], MODEL_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return model, s


def gbt_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted trees (depth 8, rate 0.1, 200 rounds, logistic) for the binary label on test samples."""
    model, s = _gbt_model(spark, sf_dir)
    scored = s.filter(F.col("part") == "test").select("sample_id", model.probability("features").alias("probability"))
    return scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))


def feature_importance_top15(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 15 most important features of the boosted binary model, ranked."""
    model, _ = _gbt_model(spark, sf_dir)
    importances = model.importances()
    ranked = sorted(range(len(importances)), key=lambda j: (-importances[j], j))[:15]
    rows = [(r + 1, j, float(importances[j])) for r, j in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature int, importance double")


def mlp_classify(spark: SparkSession, sf_dir: str, max_iter: int = 300) -> DataFrame:
    """Dense network 30-64-64-2 on standardised features for the binary label.

    MLlib's network gives the first weights and the predictions; `fit_network` trains it on every train sample.
    """
    layers = [30, 64, 64, 2]
    s = scaled_samples(spark, sf_dir)
    blocks = pack(s.filter(F.col("part") == "train"), "scaled", "binary_label")
    # Fitting for no iterations makes a model of the weights at hand, for which one sample is enough.
    sample = blocks.map(lambda x: x[0].tolist()).first()
    one = spark.createDataFrame([(Vectors.dense(sample[:-1]), sample[-1])], ["vec", "binary_label"])
    network = MultilayerPerceptronClassifier(
        featuresCol="vec", labelCol="binary_label", layers=layers, maxIter=0, seed=SEED
    )
    weights = fit_network(blocks, network.fit(one).weights.toArray(), layers, max_iter)
    blocks.unpersist()
    model = network.setInitialWeights(Vectors.dense(weights)).fit(one)
    return model.transform(as_vector(s.filter(F.col("part") == "test"), "scaled")).select(
        "sample_id", F.col("prediction").cast("int").alias("predicted")
    )


@pandas_udf(DoubleType())
def _increment_then_double(x: pd.Series) -> pd.Series:
    return (x + 1.0) * 2.0


def custom_function_map(spark: SparkSession, sf_dir: str, fn=_increment_then_double) -> DataFrame:
    """Apply a user function (an Arrow-batched pandas UDF) to every feature element and sum per group.

    The default function adds one and doubles.  Elements are every feature value of every distinct
    sample; NaN elements stay NaN through the function and are skipped by the sum.
    """
    s = read_table(spark, sf_dir, "training_samples").distinct()
    elements = s.select("grp", F.explode("features").alias("x")).withColumn("y", fn(F.col("x").cast("double")))
    return elements.groupBy("grp").agg(
        F.count("*").alias("n_elements"), F.sum(F.when(~F.isnan("y"), F.col("y"))).alias("total")
    )
