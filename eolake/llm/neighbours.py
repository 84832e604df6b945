"""Nearest neighbours by cosine with cross-polytope hashing.

A few rounds of random signs and Hadamard transforms rotate every vector; its bucket is the signed axis
it then lies closest to.  Each of several tables has its own rotation.  A query looks into the buckets
of its closest axes in every table, and what it finds there is ranked by the exact cosine.

Where buckets would outgrow one task, a second rotation is joined to them, of which ever more coordinates count, so
that a query meets an ever smaller share of the vectors; more tables and probes make up for the neighbours that this
parts.  Smaller tables do without, because more probes would cost them more than comparing does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eolake.llm.packed import mix

TABLES = 8
PROBES = 10
ROUNDS = 3
BUCKET_ROWS = 1 << 13
QUERY_ROWS = 1 << 16
SEED = 11


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform, once per row of `signs`; vectors are padded with zeros to its width."""
    out = np.zeros((len(vectors), signs.shape[1]))
    out[:, : vectors.shape[1]] = vectors
    for row in signs:
        out *= row
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(out.shape)
            half *= 2
    return out


def _axes(vectors: np.ndarray, seed: tuple[int, ...], joined: int | None = None) -> np.ndarray:
    """How far each vector reaches along the signed axes of a rotation, or of its first `joined` coordinates."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (ROUNDS, width))
    turned = _rotate(vectors, signs)[:, :joined]
    return np.concatenate((turned, -turned), axis=1)


def closest_buckets(vectors: np.ndarray, table: int, count: int, joined: int = 0) -> np.ndarray:
    """The `count` buckets (fewer, if there are fewer) of one table that lie closest to each vector.

    A bucket is a signed axis of one rotation and, with `joined`, one of that many coordinates of a second.
    """
    axes = _axes(vectors, (SEED, table))
    if not joined:
        if count == 1:
            return axes.argmax(axis=1)[:, None]
        return np.argsort(-axes, axis=1, kind="stable")[:, :count]
    others = _axes(vectors, (SEED, table, 1), joined)
    if count == 1:
        return (axes.argmax(axis=1) * others.shape[1] + others.argmax(axis=1))[:, None]
    found = []
    for lo in range(0, len(vectors), 256):
        # A bucket is as far as its axes fall short of the closest ones.
        short = [(x.max(axis=1)[:, None] - x) ** 2 for x in (axes[lo : lo + 256], others[lo : lo + 256])]
        near = [np.argsort(x, axis=1, kind="stable")[:, :count] for x in short]
        first, second = (np.take_along_axis(x, at, axis=1) for x, at in zip(short, near))
        both = (first[:, :, None] + second[:, None, :]).reshape(len(first), -1)
        names = (near[0][:, :, None] * others.shape[1] + near[1][:, None, :]).reshape(len(first), -1)
        found.append(np.take_along_axis(names, np.argsort(both, axis=1, kind="stable")[:, :count], axis=1))
    return np.concatenate(found)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _few_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows to keep so that of equal vectors only the `count` smallest ids are left."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    group = group.ravel()[order]
    place = np.arange(len(order)) - np.searchsorted(group, group)
    return order[place < count]


def _rank(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """(query id, id, cosine) of the `k` nearest vectors of each query, ties to the smaller id."""
    kept = _few_copies(ids, vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    norms, query_norms = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for lo in range(0, len(queries), 1024):
        some = slice(lo, lo + 1024)
        rough = (queries[some] / query_norms[some, None]) @ (vectors / norms[:, None]).T
        rough[query_ids[some, None] == ids] = -np.inf
        least = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        row, at = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -np.inf))
        # Products of whole matrices may round equal pairs differently; single rows do not.
        exact = (queries[lo + row] * vectors[at]).sum(axis=1) / (query_norms[lo + row] * norms[at])
        order = np.lexsort((ids[at], -exact, row))
        order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
        part = (query_ids[lo + row[order]], ids[at[order]], exact[order])
        found = [np.concatenate(pair) for pair in zip(found, part)]
    return found


def usable(vector: str):
    """Whether a vector is neither null nor zero and has finite components only."""
    size = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    return F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    tables: int = TABLES, probes: int = PROBES,
) -> DataFrame:
    """The `k` nearest vectors found for each query: (query_id, rank from 1, vec_id, score).

    Both frames hold a unique long id and an array of numbers; a query never finds the row of its own
    id.  Vectors that are null, zero or hold null or non-finite components take no part, nor do pairs of
    different length.  A query for which the probed buckets hold fewer than `k` others is compared with
    all vectors.  From BUCKET_ROWS vectors for each axis on (about a million of length 64), each
    doubling doubles the joined coordinates, up to their length, and adds one table and `probes` probes.
    """
    rows = vectors.where(usable(vector)).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    asked = queries.where(usable(vector)).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    item = rows.schema["vector"].dataType.simpleString()
    schema = f"bucket long, part int, slice int, query boolean, id long, vector {item}"

    def place(frame: DataFrame, asks: bool, tables: int, count: int, joined: int, parts: dict, slices: dict) -> DataFrame:
        """Rows with their `count` closest buckets of each table; `parts` and `slices` split large buckets."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_numpy()
                sizes = batch.column(1).value_lengths().to_numpy()
                for size in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == size)
                    matrix = _matrix(batch.column(1).take(pa.array(own)))
                    for table in range(tables):
                        for buckets in closest_buckets(matrix, table, count, min(joined, size)).T:
                            yield from spread(batch, ids, own, buckets + (table << 40))

        def spread(batch: pa.RecordBatch, ids: np.ndarray, own: np.ndarray, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
            # A vector goes to its own part for every slice of queries, a query to its slice of every part.
            many, single = (parts, slices) if asks else (slices, parts)
            copies = np.array([many.get(b, 1) for b in buckets.tolist()], dtype=np.int64)
            split = np.array([single.get(b, 1) for b in buckets.tolist()], dtype=np.uint64)
            at = np.repeat(np.arange(len(own)), copies)
            every = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            fixed = (mix(ids[own].view(np.uint64) + np.uint64(1)) % split)[at]
            part, piece = (every, fixed) if asks else (fixed, every)
            columns = [pa.array(buckets[at]), *(pa.array(x.astype(np.int32)) for x in (part, piece))]
            taken = pa.array(own[at])
            columns += [pa.array(np.full(len(at), asks)), batch.column(0).take(taken), batch.column(1).take(taken)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "part", "slice", "query", "id", "vector"])

        return frame.mapInArrow(scan, schema)

    def rank(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]]
        is_query = table["query"].to_numpy()
        sizes = np.array([len(v) for v in table["vector"]])
        for size in np.unique(sizes):
            own, other = (np.flatnonzero((sizes == size) & side) for side in (~is_query, is_query))
            if len(own) and len(other):
                pick = lambda at: (table["id"].to_numpy()[at], _matrix(table["vector"].combine_chunks().take(pa.array(at))))
                found.append(_rank(*pick(own), *pick(other), k))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    def search(asked: DataFrame, tables: int, count: int, joined: int) -> DataFrame:
        def pieces(frame: DataFrame, asks: bool, most: int, count: int) -> dict:
            """Into how many pieces the buckets with more than `most` rows are split."""
            sizes = place(frame, asks, tables, count, joined, {}, {}).groupBy("bucket").count().where(F.col("count") > most)
            return {r["bucket"]: -(-r["count"] // most) for r in sizes.collect()}

        split = pieces(rows, False, BUCKET_ROWS, 1), pieces(asked, True, QUERY_ROWS, count)
        met = place(rows, False, tables, 1, joined, *split).union(place(asked, True, tables, count, joined, *split))
        return met.groupBy("bucket", "part", "slice").applyInArrow(rank, "query_id long, vec_id long, score double").distinct()

    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    axes = 2 << ((width or 1) - 1).bit_length()
    doublings = min((total // (BUCKET_ROWS * axes)).bit_length(), axes.bit_length() - 2)
    found = search(asked, tables + doublings, probes * (1 + doublings), 1 << doublings if doublings else 0).checkpoint()
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    few = asked.join(full, asked["id"] == full["query_id"], "left_anti").checkpoint()
    if not few.isEmpty():
        # All buckets of one table hold every vector.
        found = found.union(search(few, 1, axes, 0)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
