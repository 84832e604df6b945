"""Nearest-pixel swath resampling against NumPy brute force, across the date line and near a pole."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eolake.operators.swath import deal_pixels, nearest_resample


def _brute_force(pixels, step=0.1, radius=20.0):
    """Every grid node of each pass against every pixel of the pass (haversine, R = 6371 km)."""
    out = {}
    for pid in sorted({p[0] for p in pixels}):
        px = [p for p in pixels if p[0] == pid and p[2] is not None]
        lat = np.array([p[2] for p in px])
        lon = np.array([p[3] for p in px])
        ids = np.array([p[1] for p in px])
        vals = [p[4] for p in px]
        for i in range(math.ceil(lat.min() * 10), math.floor(lat.max() * 10) + 1):
            for j in range(math.ceil(lon.min() * 10), math.floor(lon.max() * 10) + 1):
                tl, tn = i / 10.0, j / 10.0
                p1, p2 = np.radians(lat), math.radians(tl)
                a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * math.cos(p2) * np.sin((math.radians(tn) - np.radians(lon)) / 2) ** 2
                d = 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1.0, a)))
                ok = np.nonzero(d <= radius)[0]
                if len(ok) == 0:
                    out[(pid, i, j)] = (None, None)
                else:
                    best = ok[np.lexsort((ids[ok], d[ok]))[0]]
                    out[(pid, i, j)] = (int(ids[best]), vals[best])
    return out


def _pixels():
    rng = np.random.default_rng(3)
    rows = []
    pix = 0
    # Made-up passes: one straddling the date line, one touching the north pole region, one ordinary.
    for pid, lat0, lat1, lons in [
        ("dateline", 10.0, 10.35, (179.7, 180.0, -180.0, -179.7)),
        ("polar", 89.62, 89.95, None),
        ("plain", -5.3, -5.0, (20.0, 20.4)),
    ]:
        for _ in range(40):
            lat = float(rng.uniform(lat0, lat1))
            if pid == "dateline":
                lon = float(rng.uniform(179.7, 180.0) if rng.random() < 0.5 else rng.uniform(-180.0, -179.7))
            elif pid == "polar":
                lon = float(rng.uniform(-180.0, 180.0))
            else:
                lon = float(rng.uniform(*lons))
            rows.append((pid, pix, lat, lon, float(rng.uniform(200, 300))))
            pix += 1
    # A pixel without location and a pixel repeated at the same place (tie broken by the smaller id).
    rows.append(("plain", pix, None, None, 250.0))
    rows.append(("plain", pix + 1, rows[-2][2], rows[-2][3], 111.0))
    return rows


@pytest.mark.parametrize("name", ["dateline", "polar", "plain"])
def test_nearest_resample_matches_brute_force(spark, name):
    rows = [r for r in _pixels() if r[0] == name]
    df = spark.createDataFrame(rows, "pass_id string, pix_id bigint, lat double, lon double, value double")
    got = {
        (r.pass_id, round(r.lat * 10), round(r.lon * 10)): (r.pix_id, r.value)
        for r in nearest_resample(df, ("pass_id",), 0.1, 20.0).collect()
    }
    expected = _brute_force(rows)
    assert set(got) == set(expected)
    assert got == expected


def test_one_large_file_is_dealt_to_many_tasks(spark):
    place = "'p' as pass_id, id as pix_id, id % 40 / 1.0 as lat, id % 50 / 1.0 as lon"
    pixels = spark.range(4000, numPartitions=1).selectExpr(*place.split(", "))
    sizes = deal_pixels(pixels, ["pass_id"], per_task=100).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 4000 and len(sizes) == 40 and max(sizes) < 400
