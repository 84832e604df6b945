"""Table-scale machine learning on labelled feature vectors.

Features arrive as `array<float>`; statistics are computed with one Spark aggregate, model fitting
uses MLlib estimators, and the nearest-neighbour search runs as block-against-block tasks whose
per-task candidate lists are merged with a shuffle -- no pair table is ever materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

N_FEATURES = 30


def valid_samples(samples: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Distinct samples whose feature vector is complete (right length, no NaN), with the fixed split.

    Train is sample_id % 5 <> 0, test is sample_id % 5 = 0.
    """
    ok = (F.size("features") == n_features) & ~F.exists("features", lambda x: F.isnan(x))
    return (
        samples.distinct()
        .filter(ok)
        .withColumn("part", F.when(F.col("sample_id") % 5 == 0, F.lit("test")).otherwise(F.lit("train")))
        .withColumn("features", F.col("features").cast("array<double>"))
    )


def random_split(samples: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Reproducible random train/test split by a seeded hash of sample_id (independent of partitioning)."""
    bucket = F.pmod(F.xxhash64(F.col("sample_id"), F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    return samples.select("sample_id").distinct().withColumn(
        "part", F.when(bucket < test_share, F.lit("test")).otherwise(F.lit("train"))
    )


def fit_standardiser(train: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """One-row table of per-feature means and population standard deviations over `train`."""
    means = [F.avg(F.col("features")[j]) for j in range(n_features)]
    sds = [F.stddev_pop(F.col("features")[j]) for j in range(n_features)]
    return train.agg(F.array(*means).alias("_mean"), F.array(*sds).alias("_sd"))


def standardise(df: DataFrame, stats: DataFrame, column: str = "features", out: str = "scaled") -> DataFrame:
    """(x - mean) / sd per feature (0 where sd is 0), using a fitted one-row stats table (broadcast)."""
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), on="_k")
    scaled = F.transform(
        F.col(column),
        lambda x, i: F.when(F.col("_sd")[i] == 0, F.lit(0.0)).otherwise((x - F.col("_mean")[i]) / F.col("_sd")[i]),
    )
    return joined.withColumn(out, scaled).drop("_k", "_mean", "_sd")


def centre(df: DataFrame, column: str, n_features: int = N_FEATURES) -> DataFrame:
    """Subtract the per-feature mean over all rows."""
    stats = df.agg(F.array(*[F.avg(F.col(column)[j]) for j in range(n_features)]).alias("_mean"))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), on="_k")
    return joined.withColumn(column, F.transform(column, lambda x, i: x - F.col("_mean")[i])).drop("_k", "_mean")


def as_vector(df: DataFrame, column: str, out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(column)))


# ---- nearest neighbours ---------------------------------------------------------------------------

CANDIDATE_SCHEMA = StructType([
    StructField("query_id", LongType()), StructField("ref_id", LongType()),
    StructField("dist", DoubleType()), StructField("label", IntegerType()),
])


def _local_top_k(k: int, chunk: int = 512, width: int = 4096):
    """Pandas function: for every query row of the group, its k nearest reference rows.

    References are screened in single precision with |r|^2 - 2 q.r, one matrix product for `chunk` queries and up
    to `width` references.  Those that may be nearer than the k nearest so far, rounding allowed for, are measured
    again as a sum of squared differences, so the order (distance, then reference id) equals a direct
    brute-force search.  The function is self-contained so executors need only NumPy and pandas.
    """
    slack = 1e-5

    def best(rows, refs, dist, r_ids):
        """The k nearest of each row, in order."""
        order = np.lexsort((r_ids[refs], dist, rows))
        rows, refs, dist = rows[order], refs[order], dist[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        return rows[rank < k], refs[rank < k], dist[rank < k], rank[rank < k]

    def nearest_rows(q, r, r_ids):
        screen = np.vstack([r.T, (1 - slack) * (r * r).sum(axis=1)]).astype(np.float32)
        for s in range(0, len(q), chunk):
            block = q[s:s + chunk]
            q_sq = (block * block).sum(axis=1)
            left = np.hstack([-2.0 * block, np.ones((len(block), 1))]).astype(np.float32)
            limit = np.full(len(block), np.inf, dtype=np.float32)
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            waiting, at = 0, 0
            while at < len(r):
                # Few references first, so that the limits are near before many are screened.
                end = min(len(r), at + min(width, max(64, at)))
                rows, refs = np.divmod(np.flatnonzero(left @ screen[:, at:end] <= limit[:, None]), end - at)
                refs += at
                found.append((rows, refs, ((r[refs] - block[rows]) ** 2).sum(axis=1)))
                waiting, at = waiting + len(rows), end
                if waiting > 4 * k * len(block) or end <= width or end == len(r):
                    rows, refs, dist, rank = best(*(np.concatenate(part) for part in zip(*found)), r_ids)
                    found, waiting = [(rows, refs, dist)], 0
                    last = rank == k - 1
                    far = dist[last]
                    limit[rows[last]] = far - q_sq[rows[last]] + slack * (1 + far + q_sq[rows[last]])
            yield rows + s, refs, dist

    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame({
                "query_id": pd.Series(dtype="int64"), "ref_id": pd.Series(dtype="int64"),
                "dist": pd.Series(dtype="float64"), "label": pd.Series(dtype="int32"),
            })
        q = np.stack(queries["x"].to_numpy()).astype(np.float64)
        r = np.stack(refs["x"].to_numpy()).astype(np.float64)
        r_ids = refs["id"].to_numpy(np.int64)
        r_lab = refs["label"].to_numpy(np.int32)
        q_ids = queries["id"].to_numpy(np.int64)
        out = [
            pd.DataFrame({"query_id": q_ids[rows], "ref_id": r_ids[sel], "dist": dist, "label": r_lab[sel]})
            for rows, sel, dist in nearest_rows(q, r, r_ids)
        ]
        return pd.concat(out, ignore_index=True)

    return run


# Rows of each side per block of the exact search: a task compares one query block with one
# reference block, so its memory is bounded by this, not by the table size.
ROWS_PER_BLOCK = 100_000


def knn_blocks(n_rows: int, parallelism: int, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Blocks per side: enough to keep each block under `rows_per_block` rows and to give every
    core a (query block, reference block) task."""
    return max(1, math.isqrt(max(1, parallelism)), -(-n_rows // rows_per_block))


def knn_candidates(queries: DataFrame, refs: DataFrame, k: int, blocks: int) -> DataFrame:
    """Exact k nearest references of every query (Euclidean), as (query_id, ref_id, dist, label) rows.

    Queries and references are cut into `blocks` hash blocks each; every (query block, reference
    block) pair is one task that keeps only the k best references per query, and a final top-k per
    query over those candidates gives the exact answer.  Ties are ordered by reference id.
    """
    # Both block keys are int on both sides: cogroup co-partitions by key hash, so equal keys of
    # different types would land in different partitions and never meet.
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    q = queries.select(F.col("id"), F.col("x")).withColumn("_qb", block)
    r = refs.select(F.col("id"), F.col("x"), F.col("label")).withColumn("_rb", block)
    grid = F.sequence(F.lit(0), F.lit(blocks - 1))
    q = q.select("id", "x", "_qb", F.explode(grid).alias("_rb"))
    r = r.select("id", "x", "label", "_rb", F.explode(grid).alias("_qb"))
    local = q.groupBy("_qb", "_rb").cogroup(r.groupBy("_qb", "_rb")).applyInPandas(_local_top_k(k), CANDIDATE_SCHEMA)
    return top_k_candidates(local, k)


def top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy("dist", "ref_id")
    return candidates.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def nearest_cells(df: DataFrame, centres: np.ndarray, probes: int, column: str = "x") -> DataFrame:
    """Add `_cell`: one row per each of the `probes` centres nearest to the row's vector.

    Centres travel with the function (their count is capped by the caller), and the distances run
    as Arrow batches through NumPy, one matrix product per batch.
    """
    cent = np.asarray(centres, dtype=np.float64)
    c_sq = (cent * cent).sum(axis=1)
    schema = StructType([*df.schema.fields, StructField("_cells", ArrayType(IntegerType()))])

    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[column].to_numpy()).astype(np.float64)
            d = c_sq[None, :] - 2.0 * (x @ cent.T)
            near = np.argsort(d, axis=1, kind="stable")[:, :probes]
            yield pdf.assign(_cells=list(near.astype(np.int32)))

    return df.mapInPandas(assign, schema).withColumn("_cell", F.explode("_cells")).drop("_cells")


def ivf_candidates(
    queries: DataFrame, refs: DataFrame, k: int, centres: np.ndarray, probes: int, parts: int = 1
) -> DataFrame:
    """Approximate k nearest references (inverted-file search).

    References sit in the cell of their nearest centre; each query searches only its `probes`
    nearest cells, and the per-cell candidates are merged to a top-k per query.  A task compares the
    references of one cell with one of `parts` parts of the queries.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    q = nearest_cells(queries.select("id", "x"), centres, probes).withColumn("_part", part)
    r = nearest_cells(refs.select("id", "x", "label"), centres, 1)
    r = r.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    local = q.groupBy("_cell", "_part").cogroup(r.groupBy("_cell", "_part")).applyInPandas(_local_top_k(k), CANDIDATE_SCHEMA)
    return top_k_candidates(local, k)


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Most frequent label among each query's neighbours; ties go to the smallest label."""
    votes = neighbours.groupBy("query_id", "label").agg(F.count("*").alias("_n"))
    best = F.min_by(F.col("label"), F.struct((-F.col("_n")).alias("n"), F.col("label")))
    return votes.groupBy("query_id").agg(best.cast("int").alias("predicted"))
