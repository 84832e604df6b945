"""Model evaluation metrics as aggregates over prediction tables.

Every metric is a grouped aggregate (partial aggregation before the shuffle).  The area under the
ROC curve needs, for each positive, the number of negatives with a lower score; that prefix count
is computed over score buckets so that no model's predictions ever have to sit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of score buckets for the distributed rank computation of the AUC.
AUC_BUCKETS = 4096


def confusion_counts(preds: DataFrame, classes: dict[str, int], by: str = "model") -> DataFrame:
    """Counts of every (label, predicted) pair of each model over its K x K class grid, zeros included.

    The grid is generated from the models present and their class counts (K x K rows per model,
    bounded by the class count), then left-joined with the observed counts.  A model without a known
    class count has the classes up to the greatest one seen.
    """
    k_map = F.create_map(*[x for m, k in classes.items() for x in (F.lit(m), F.lit(k))])
    counts = preds.groupBy(by, "label", "predicted").agg(F.count("*").alias("n"))
    seen = preds.groupBy(by).agg((F.greatest(F.max("label"), F.max("predicted")) + 1).alias("_seen"))
    models = seen.select(by, F.coalesce(F.element_at(k_map, F.col(by)), "_seen").alias("_k"))
    grid = models.select(
        by, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("label"), "_k"
    ).select(by, "label", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("predicted"))
    return grid.join(counts, on=[by, "label", "predicted"], how="left").select(
        by, F.col("label").cast("int").alias("label"), F.col("predicted").cast("int").alias("predicted"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def accuracy(preds: DataFrame, by: Sequence[str]) -> DataFrame:
    hit = (F.col("predicted") == F.col("label")).cast("double")
    return preds.groupBy(*by).agg(F.count("*").alias("n"), F.avg(hit).alias("accuracy"))


def binary_log_loss(preds: DataFrame, by: str = "model", eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("label").cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return preds.filter(F.col("score").isNotNull()).groupBy(by).agg(
        F.count("*").alias("n"), F.avg(loss).alias("log_loss")
    )


def roc_auc(preds: DataFrame, by: str = "model", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Probability that a random positive outscores a random negative (ties count one half).

    1. Count positives and negatives per distinct (model, score) -- equal scores collapse map-side.
    2. Cut scores into `buckets` equal-width buckets over [0, 1]; sum negatives per bucket and take a
       prefix over the (small) bucket table.
    3. Within a bucket, order its distinct scores and add the negatives below each score.
    Each positive contributes the negatives strictly below plus half of those tied.
    """
    scored = preds.filter(F.col("score").isNotNull() & F.col("label").isin(0, 1))
    per_score = scored.groupBy(by, "score").agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"),
        F.sum((F.col("label") == 0).cast("long")).alias("neg"),
    )
    bucket = F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    per_score = per_score.withColumn("_b", bucket)
    per_bucket = per_score.groupBy(by, "_b").agg(F.sum("neg").alias("_bneg"))
    before = per_bucket.withColumn(
        "_neg_before_bucket",
        F.coalesce(
            F.sum("_bneg").over(Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_bneg")
    inner = Window.partitionBy(by, "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(before, on=[by, "_b"]).withColumn(
        "_neg_below", F.col("_neg_before_bucket") + F.coalesce(F.sum("neg").over(inner), F.lit(0))
    )
    wins = F.col("pos") * (F.col("_neg_below") + F.col("neg") * 0.5)
    out = ranked.groupBy(by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(wins).alias("_wins")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    return out.select(by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def weighted_mean(df: DataFrame, value: str, weight: str, by: Sequence[str]) -> DataFrame:
    """sum(value * weight) / sum(weight) per group, and the number of rows used."""
    return df.groupBy(*by).agg(
        (F.sum(F.col(value) * F.col(weight)) / F.sum(F.col(weight))).alias(value),
        F.count("*").alias("n_batches"),
    )
