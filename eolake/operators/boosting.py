"""Boosted trees for a binary label, each level of a tree grown in one pass over all samples.

The trees are those of MLlib's GBTClassifier with log loss: the first is fitted to the labels (-1 and 1), every later
one to the slope of the loss, by variance.  Samples stay with the executors as bin numbers, one byte for a feature; a
pass returns counts and sums for each bin of each node, whatever the number of samples.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eolake.operators.training import pack, summed

BINS = 32
# Samples from which the borders between bins are taken, where there are more (MLlib takes them from 10,000).
BORDER_SAMPLES = 100_000
# Samples whose trees one task grows; more are spread over all cores, at most MOST_ROWS or so in a partition.
ROWS_PER_TASK = 50_000
MOST_ROWS = 10_000_000
# After so many trees the samples' scores are worked out from those before these trees, which keeps lineages short.
STRIDE = 15


class BoostedTrees(NamedTuple):
    """Trees of one depth.  A node sends samples up to bin `split` of `feature` left; with the last bin, it sends all left.

    `borders` has a row for each feature, the other arrays have one for each tree: `feature`, `split` and `gain` in the
    order of the nodes, level by level, and `value` for the nodes below the last split.
    """

    borders: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def importances(self) -> np.ndarray:
        """Share of each feature in the variance that all splits take away."""
        gains = np.bincount(self.feature.ravel(), self.gain.ravel(), len(self.borders))
        return gains / max(gains.sum(), np.finfo(float).tiny)

    def probability(self, features: str) -> Column:
        """Probability of label 1 for the vectors in column `features`."""

        @pandas_udf("double")
        def score(vectors: pd.Series) -> pd.Series:
            if vectors.empty:
                return pd.Series(dtype="float64")
            bins = to_bins(np.stack(vectors.to_numpy()), self.borders)
            total = sum(_tree_values(bins, *tree) for tree in zip(self.feature, self.split, self.value))
            return pd.Series(1.0 / (1.0 + np.exp(-2.0 * total)))

        return score(features)


def bin_borders(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Borders that cut the values into bins of about equal size, halfway between neighbouring values; the rest infinite."""
    found, counts = np.unique(values, return_counts=True)
    middles = (found[:-1] + found[1:]) / 2.0
    if len(middles) >= bins:
        upto, chosen = np.cumsum(counts).tolist(), []
        target = size = len(values) / bins
        for i in range(len(middles)):
            if abs(upto[i] - target) < abs(upto[i + 1] - target):
                chosen.append(i)
                target += size
        middles = middles[chosen]
    return np.concatenate([middles, np.full(bins - 1 - len(middles), np.inf)])


def to_bins(x: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Bin numbers of the samples, one row for each feature; a value on a border belongs to the bin below."""
    return np.array([np.searchsorted(b, column) for b, column in zip(borders, x.T)], dtype=np.uint8)


def _reached(bins: np.ndarray, feature: np.ndarray, split: np.ndarray, level: int) -> np.ndarray:
    """The node of `level` that each sample reaches, counted from the left."""
    n = bins.shape[1]
    flat, each, start = bins.ravel(), np.arange(n), feature * n
    node = np.zeros(n, dtype=np.int64)
    for above in range(level):
        first = 2**above - 1
        right = flat.take(start[first:].take(node) + each) > split[first:].take(node)
        node += node
        node += right
    return node


def _tree_values(bins: np.ndarray, feature: np.ndarray, split: np.ndarray, value: np.ndarray) -> np.ndarray:
    """What one tree gives each sample."""
    return value.take(_reached(bins, feature, split, len(value).bit_length() - 1))


def _node_sums(bins: np.ndarray, target: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
    """Number of samples and sum of their targets for each feature, node and bin."""
    out = np.empty((2, len(bins), nodes * BINS))
    first = node * BINS
    for f, column in enumerate(bins):
        cell = first + column
        out[0, f] = np.bincount(cell, minlength=nodes * BINS)
        out[1, f] = np.bincount(cell, target, nodes * BINS)
    return out.reshape(2, len(bins), nodes, BINS)


def _best_splits(sums: np.ndarray, min_leaf: int):
    """Of every node: feature, bin and gain of its best split; number and mean target of the samples left and right of it."""
    n, s = np.cumsum(sums.transpose(0, 2, 1, 3), axis=3)
    n_right, s_right = n[..., -1:] - n, s[..., -1:] - s
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s * s / n + s_right * s_right / n_right - s[..., -1:] ** 2 / n[..., -1:]
    allowed = (n >= min_leaf) & (n_right >= min_leaf) & (gain > 1e-12 * n[..., -1:])
    gain = np.where(allowed, gain, 0.0).reshape(len(n), -1)
    # In single precision, so that of equal gains the first wins, whatever the order in which samples were added up.
    best, each = gain.astype(np.float32).argmax(axis=1), np.arange(len(n))
    gain = gain[each, best]
    feature, split = np.where(gain > 0, np.divmod(best, BINS), [[0], [BINS - 1]])
    at = each, feature, split
    sizes = np.stack([n[at], n_right[at]], axis=1)
    return feature, split, gain, sizes, np.stack([s[at], s_right[at]], axis=1) / np.maximum(sizes, 1)


def _both_sides(above: np.ndarray, smaller: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level from those of the nodes above and of the smaller node below each of them."""
    larger = above - smaller
    larger[1][larger[0] == 0] = 0.0
    right = (side == 1)[:, None]
    both = np.stack([np.where(right, larger, smaller), np.where(right, smaller, larger)], axis=3)
    return both.reshape(*above.shape[:2], -1, BINS)


def _grow(total: Callable, depth: int, min_leaf: int, rate: float):
    """One tree on the blocks' targets: feature, split and gain of its nodes, and `rate` times the means below them.

    `total` adds up a function of a block over all blocks.
    """
    feature, split = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, BINS - 1)
    gain = np.zeros(2**depth - 1)
    above = side = None
    for level in range(depth):

        def sums(block):
            bins, _, _, target = block
            node = _reached(bins, feature, split, level)
            if level:
                rows = np.flatnonzero((node & 1) == side.take(node >> 1))
                bins, target, node = bins.take(rows, axis=1), target.take(rows), node.take(rows) >> 1
            return _node_sums(bins, target, node, 2 ** max(0, level - 1))

        found = total(sums)
        above = _both_sides(above, found, side) if level else found
        here = slice(2**level - 1, 2 ** (level + 1) - 1)
        feature[here], split[here], gain[here], sizes, means = _best_splits(above, min_leaf)
        side = sizes.argmin(axis=1)
        if not gain[here].any():
            break
    # Below a level without splits, all samples go left.
    value = np.zeros(2**depth)
    value[:: 2 ** (depth - 1 - level)] = rate * means.ravel()
    return feature, split, gain, value


def _add(trees: list) -> Callable:
    """Function that adds trees to a block's scores and sets its targets to the slope of the loss there."""

    def add(block):
        bins, sign, score, _ = block
        for feature, split, _, value in trees:
            score = score + _tree_values(bins, feature, split, value)
        return bins, sign, score, 4.0 * sign / (1.0 + np.exp(2.0 * sign * score))

    return add


def _fit_in_one_task(blocks: RDD, rounds: int, depth: int, min_leaf: int, rate: float) -> list:
    """The trees for blocks of a single partition, which has nothing to exchange with others."""

    def fit(part):
        held, trees = list(part), []
        while len(trees) < rounds:
            trees.append(_grow(lambda sums: sum(map(sums, held)), depth, min_leaf, rate if trees else 1.0))
            held = list(map(_add(trees[-1:]), held))
        return trees

    return blocks.mapPartitions(fit).collect()


def _fit_in_passes(blocks: RDD, rounds: int, depth: int, min_leaf: int, rate: float) -> list:
    """The trees for blocks of any number of partitions, one pass over them for each level."""
    base = blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    kept, trees = [], []
    while len(trees) < rounds:
        trees.append(_grow(partial(summed, blocks), depth, min_leaf, rate if trees else 1.0))
        for old in kept:
            if old not in (base, blocks):
                old.unpersist()
        kept = [base, blocks]
        if len(trees) % STRIDE:
            blocks = blocks.map(_add(trees[-1:])).persist(StorageLevel.MEMORY_AND_DISK)
        else:
            base = blocks = base.map(_add(trees[-STRIDE:])).persist(StorageLevel.MEMORY_AND_DISK)
    for old in [*kept, blocks]:
        old.unpersist()
    return trees


def fit_boosted_trees(
    samples: DataFrame, n: int, vector: str, label: str, rounds: int, depth: int, rate: float, min_leaf: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> BoostedTrees:
    """Trees fitted to all `n` samples, whose labels are 0 and 1, with at least `min_leaf` of them on each side of a split.

    Up to `rows_per_task` samples are one task's work; more are spread over all cores.
    """
    chosen = pack(samples.filter(F.pmod(F.xxhash64(vector), F.lit(n)) < BORDER_SAMPLES), vector).unpersist()
    borders = np.array([bin_borders(values) for values in np.concatenate(chosen.collect()).T])

    def binned(part):
        for group in batched(part, 8):
            x = np.concatenate(group)
            sign = np.where(x[:, -1] == 1, 1.0, -1.0)
            yield to_bins(x[:, :-1], borders), sign, np.zeros(len(x)), sign

    cores = samples.sparkSession.sparkContext.defaultParallelism
    parts = 1 if n <= rows_per_task else max(2, cores, n // MOST_ROWS)
    # Only the bins are kept, not the vectors.
    blocks = pack(samples.repartition(parts), vector, label).unpersist().mapPartitions(binned)
    fit = _fit_in_one_task if parts == 1 else _fit_in_passes
    return BoostedTrees(borders, *map(np.array, zip(*fit(blocks, rounds, depth, min_leaf, rate))))
