"""Jobs over model predictions (`eval_scores`), training logs (`training_log`) and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eolake.functions.values import nan_to_null
from eolake.operators.metrics import accuracy, binary_log_loss, confusion_counts, roc_auc, weighted_mean
from eolake.sources import read_table

# Number of classes each evaluated model predicts.
MODEL_CLASSES = {"rf3": 3, "knn3": 3, "gbt_bin": 2, "mlp_bin": 2, "cnn10": 10}


def predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct prediction rows that carry a true label."""
    return read_table(spark, sf_dir, "eval_scores").distinct().filter(F.col("label").isNotNull())


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each (true, predicted) class pair per model, zero pairs included."""
    return confusion_counts(predictions(spark, sf_dir), MODEL_CLASSES)


def per_class_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of correct predictions per model and true class."""
    return accuracy(predictions(spark, sf_dir), ["model", "label"])


def model_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overall share of correct predictions per model."""
    return accuracy(predictions(spark, sf_dir), ["model"])


def log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binary log loss of every model that reports probabilities."""
    return binary_log_loss(predictions(spark, sf_dir))


def roc_auc_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Area under the ROC curve of every model that reports probabilities."""
    return roc_auc(predictions(spark, sf_dir))


def weighted_epoch_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean loss per run, epoch and phase weighted by batch size; NaN losses skipped."""
    log = read_table(spark, sf_dir, "training_log").distinct().filter(nan_to_null("loss").isNotNull())
    return weighted_mean(log, "loss", "batch_size", ["run_id", "epoch", "phase"])


def first_sample_per_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The smallest sample id of each class and how many samples carry it."""
    s = read_table(spark, sf_dir, "training_samples").filter(F.col("class_label").isNotNull())
    return s.groupBy("class_label").agg(
        F.min("sample_id").alias("sample_id"), F.count_distinct("sample_id").alias("n")
    )


def group_feature_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of the first two features per group (NaN skipped) and the group's row count."""
    s = read_table(spark, sf_dir, "training_samples").distinct()
    x = nan_to_null(F.get("features", 0).cast("double"))
    y = nan_to_null(F.get("features", 1).cast("double"))
    return s.groupBy("grp").agg(F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"), F.count("*").alias("n"))
