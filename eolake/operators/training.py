"""Fitting by many passes over the same samples, each pass one short Spark job.

The samples are packed once into NumPy blocks that stay with the executors.  In a pass every partition adds up
its blocks and returns sums as large as the model, whatever the number of samples; the driver adds these up
and takes the next step.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame


def pack(samples: DataFrame, vector: str, label: str | None = None) -> RDD:
    """Blocks of samples as matrices, one row per sample: the vector's elements, then the label if one is named.

    The blocks are persisted; the caller unpersists them.
    """

    def blocks(batches):
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                x = np.column_stack([x, *(c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])])
                yield pa.record_batch([pa.array([x.astype(np.float64).tobytes()]), pa.array([x.shape[1]])], ["x", "width"])

    packed = samples.select(vector, *([label] if label else [])).mapInArrow(blocks, "x binary, width bigint")
    matrices = packed.rdd.map(lambda row: np.frombuffer(row.x).reshape(-1, row.width))
    return matrices.persist(StorageLevel.MEMORY_AND_DISK)


def summed(blocks: RDD, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of `sums(block)` over all blocks, added up within each partition first; None without blocks."""

    def partial(part: Iterable[np.ndarray]):
        # Workers collect garbage after every task, which takes longer than a short pass if all modules are gone through.
        if not gc.get_freeze_count():
            gc.freeze()
        total = None
        for block in part:
            total = sums(block) if total is None else total + sums(block)
        return [] if total is None else [total]

    found = blocks.mapPartitions(partial).collect()
    return np.sum(found, axis=0) if found else None


# Samples near a border between clusters that are brought together for one start, and their largest share of all.
MOST_UNDECIDED = 50_000
UNDECIDED_SHARE = 0.5
# Leads of the nearest centre over the second nearest, from which the widest that keeps to those bounds is chosen.
LEADS = 8.0 * 0.8 ** np.arange(80)


def _nearest(x: np.ndarray, centres: np.ndarray):
    """Of every sample: its nearest centre (the first of equals), the squared distance, and that of the second nearest."""
    d = (centres * centres).sum(axis=1)[:, None] - 2.0 * (centres @ x.T)
    near, first, second = np.zeros(len(x), dtype=np.int64), d[0].copy(), np.full(len(x), np.inf)
    for j in range(1, len(centres)):
        second = np.minimum(second, np.maximum(first, d[j]))
        near[d[j] < first] = j
        first = np.minimum(first, d[j])
    x_sq = np.einsum("ij,ij->i", x, x)
    return near, np.maximum(first + x_sq, 0.0), np.maximum(second + x_sq, 0.0)


def _lead(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How much farther from each sample the second nearest centre is than the nearest."""
    _, first, second = _nearest(x, centres)
    return np.sqrt(second) - np.sqrt(first)


def _members(x: np.ndarray, near: np.ndarray, k: int) -> np.ndarray:
    """Per cluster: the sums of its samples' elements, then their number."""
    member = (near == np.arange(k)[:, None]).astype(np.float64)
    return np.column_stack([member @ x, member.sum(axis=1)])


def _means(members: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The clusters' means; a cluster without samples keeps its centre."""
    n = members[:, -1:]
    return np.where(n > 0, members[:, :-1] / np.maximum(n, 1), centres)


def _moved(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.sqrt(((a - b) ** 2).sum(axis=1)).max())


def settle_centres(
    blocks: RDD, starts: list[np.ndarray], max_passes: int = 300, tol: float = 1e-12
) -> list[tuple[float, np.ndarray]]:
    """Lloyd's iterations over all samples until no centre moves or the passes are used up: (cost, centres) of each start.

    One pass serves every start.  While the centres stay within half a lead of where a pass saw them, samples with a
    larger lead keep their cluster.  Their sums then stand for them, and the steps need only the samples with a smaller
    lead, a bounded number.  So a pass takes the centres many steps on, and every step is the one that all samples
    would give.  `tol` is less than one sample does to a mean and more than rounding does.
    """
    centres = [np.asarray(c, dtype=np.float64) for c in starts]
    costs = [0.0] * len(centres)
    moving = list(range(len(centres)))
    for _ in range(max_passes):
        now = {i: centres[i] for i in moving}

        def seen(x):
            out = []
            for c in now.values():
                near, dist, second = _nearest(x, c)
                within = np.searchsorted(np.sort(np.sqrt(second) - np.sqrt(dist)), LEADS, side="right")
                out.append(np.concatenate([_members(x, near, len(c)).ravel(), within, [dist.sum()]]))
            return np.concatenate(out)

        total, at, reach, members = summed(blocks, seen), 0, {}, {}
        for i, c in now.items():
            size = len(c) * (c.shape[1] + 1)
            members[i] = total[at:at + size].reshape(len(c), -1)
            within, costs[i] = total[at + size:at + size + len(LEADS)], float(total[at + size + len(LEADS)])
            at += size + len(LEADS) + 1
            centres[i] = _means(members[i], c)
            few = within <= min(MOST_UNDECIDED, UNDECIDED_SHARE * members[i][:, -1].sum())
            lead = LEADS[few.argmax()] if few.any() else 0.0
            if tol < _moved(centres[i], c) < 0.2 * lead:  # else too few steps to be worth fetching samples
                reach[i] = lead
        moving = [i for i, c in now.items() if _moved(centres[i], c) > tol]
        if not moving:
            break
        if reach:
            def undecided(x):
                return [(i, x[_lead(x, now[i]) <= lead]) for i, lead in reach.items()]

            near_border = blocks.flatMap(undecided).filter(lambda found: len(found[1])).collect()
            for i, lead in reach.items():
                x = np.concatenate([np.empty((0, now[i].shape[1])), *(rows for j, rows in near_border if j == i)])
                settled = members[i] - _members(x, _nearest(x, now[i])[0], len(now[i]))
                while _moved(centres[i], now[i]) < 0.49 * lead:
                    c = centres[i]
                    centres[i] = _means(settled + _members(x, _nearest(x, c)[0], len(c)), c)
                    if not _moved(centres[i], c) > tol:
                        break
    return list(zip(costs, centres))


def _unpacked(weights: np.ndarray, layers: list[int]):
    """Matrix and offsets of each layer, in the order in which MLlib's multilayer perceptron keeps its weights."""
    at = 0
    for n_in, n_out in zip(layers, layers[1:]):
        yield weights[at:at + n_in * n_out].reshape(n_in, n_out), weights[at + n_in * n_out:at + (n_in + 1) * n_out]
        at += (n_in + 1) * n_out


def network_loss(x: np.ndarray, weights: np.ndarray, layers: list[int], rows: int = 2048) -> np.ndarray:
    """Of a block with labels in its last column: the number of samples, their log loss and its gradient, summed.

    The block's own precision is used for `rows` samples at a time, double precision for the sums.
    """
    parts = list(_unpacked(weights.astype(x.dtype), layers))
    out = np.zeros(2 + len(weights))
    slopes = list(_unpacked(out[2:], layers))
    for s in range(0, len(x), rows):
        seen, label = [x[s:s + rows, :-1]], x[s:s + rows, -1].astype(np.int64)
        for w, b in parts[:-1]:
            seen.append(0.5 + 0.5 * np.tanh(0.5 * (seen[-1] @ w + b)))
        z = seen[-1] @ parts[-1][0] + parts[-1][1]
        z -= z.max(axis=1, keepdims=True)
        p, each = np.exp(z), np.arange(len(z))
        out[0] += len(z)
        out[1] += (np.log(p.sum(axis=1)) - z[each, label]).sum()
        back = p / p.sum(axis=1, keepdims=True)
        back[each, label] -= 1.0
        for (w, _), (dw, db), a in zip(parts[::-1], slopes[::-1], seen[::-1]):
            dw += a.T @ back
            db += back.sum(axis=0)
            if a is not seen[0]:
                back = (back @ w.T) * a * (1.0 - a)
    return out


def fit_network(
    blocks: RDD, weights: np.ndarray, layers: list[int], max_iter: int, tol: float = 1e-6, kept: int = 10
) -> np.ndarray:
    """Weights after up to `max_iter` L-BFGS steps on the mean log loss of all samples, one pass for each try of a step.

    The blocks go through the network in single precision, as is usual in training.
    """

    def loss(w):
        total = summed(blocks, lambda x: network_loss(x.astype(np.float32), w, layers))
        return total[1] / total[0], total[2:] / total[0]

    value, slope = loss(weights)
    values, steps = [value], []
    for _ in range(max_iter):
        way, used = -slope, []
        for s, y in reversed(steps):
            used.append((s @ way) / (s @ y))
            way = way - used[-1] * y
        if steps:
            s, y = steps[-1]
            way = way * (s @ y) / (y @ y)
        for s, y in steps:
            way = way + (used.pop() - (y @ way) / (s @ y)) * s
        size, fall = 1.0 if steps else 1.0 / max(1.0, float(np.linalg.norm(slope))), float(slope @ way)
        new_value, new_slope = loss(weights + size * way)
        while not new_value <= value + 1e-4 * size * fall and size > 1e-10:
            size *= 0.3
            new_value, new_slope = loss(weights + size * way)
        if not new_value < value:
            break
        s, y = size * way, new_slope - slope
        if s @ y > 1e-12 * (y @ y):
            steps = [*steps, (s, y)][-kept:]
        weights, value, slope = weights + s, new_value, new_slope
        if max(values[-20:]) - value <= tol * values[0]:
            break
        values.append(value)
    return weights
