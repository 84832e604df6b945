"""Bracketing of target values on a grid axis: binned equi-join lookup against brute force."""

from __future__ import annotations

import numpy as np

from eolake.operators.fields import bracket_by_bins


def test_bracket_by_bins_matches_brute_force(spark):
    # An irregular axis with a repeated value, and targets on values, on midpoints, between and outside.
    axis = [-3.0, -2.75, -2.5, -1.0, 0.0, 0.0, 0.5, 4.0, 4.25]
    targets = [-3.5, -3.0, -2.875, -2.6, -1.75, -0.5, 0.0, 0.25, 2.25, 3.99, 4.25, 4.3, 10.0]
    src = spark.createDataFrame([(v,) for v in axis], "lat double")
    tgt = spark.createDataFrame([(i, t) for i, t in enumerate(targets)], "id int, t double")
    got = {r.id: (r.lo, r.hi) for r in bracket_by_bins(src, "lat", tgt, "t", "lo", "hi").collect()}
    values = np.unique(axis)
    expected = {}
    for i, t in enumerate(targets):
        lo = values[values <= t]
        hi = values[values >= t]
        if len(lo) and len(hi):
            expected[i] = (float(lo.max()), float(hi.min()))
    assert got == expected
