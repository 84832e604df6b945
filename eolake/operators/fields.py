"""Operators on gridded forecast fields held in long form.

A field table has one row per (variable, level, valid_time, lat, lon) with a `value`.  Grid axes are
never materialised as arrays: positional operations (k-th time step, every n-th row, blocks, mirror
images, interpolation stencils) number the *distinct* axis values in a small side table and join it
back.  Axis tables are bounded by the grid resolution (a 0.25 degree grid has at most 721 latitudes
and 1440 longitudes; a time axis has one entry per step), never by the data volume, so they are
broadcast.  Numbering them with a window over that small table avoids a single-partition window
over every cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eolake.functions.geometry import point_in_ring, ring_bounds
from eolake.functions.values import nan_to_null, ts

FIELD_KEY = ["variable", "level", "valid_time", "lat", "lon"]
FIELD_COLUMNS = [
    "variable", "level_type", "level", "valid_time", "lat", "lon", "step_h", "base_time", "value", "units",
    "ingested_at",
]


def clean_fields(raw: DataFrame) -> DataFrame:
    """One current value per (variable, level, valid_time, lat, lon).

    Exact re-deliveries collapse, and a correction (same key, later `ingested_at`) replaces the
    earlier value.  NaN becomes NULL.  A top-1 per key by `row_number` lets Spark insert a partial
    group limit before the shuffle, so duplicates are dropped map-side.
    """
    # Equal ingested_at should only join exact copies; should a delivery break that, a present value
    # wins over a missing one, then the greater value, so the result never depends on row order.
    w = Window.partitionBy(*FIELD_KEY).orderBy(F.col("ingested_at").desc(), nan_to_null("value").desc_nulls_last())
    return (
        raw.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*[nan_to_null("value").alias("value") if c == "value" else F.col(c) for c in FIELD_COLUMNS])
    )


def select_variables(raw: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Rows of the named variables (pushed to the Parquet scan)."""
    return raw.filter(F.col("variable").isin(list(variables)))


def select_box(df: DataFrame, west: float, south: float, east: float, north: float) -> DataFrame:
    """Cells with west <= lon <= east and south <= lat <= north, ends included."""
    return df.filter(F.col("lon").between(float(west), float(east)) & F.col("lat").between(float(south), float(north)))


def select_period(df: DataFrame, start: str, end: str, column: str = "valid_time") -> DataFrame:
    """Rows with start <= time <= end, ends included."""
    return df.filter(F.col(column).between(ts(start), ts(end)))


def mean_over_time(df: DataFrame, value: Column | str = "value") -> DataFrame:
    """Mean and count of non-NULL values per grid point."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy("lat", "lon").agg(F.avg(v).alias("mean"), F.count(v).alias("n"))


def axis_index(df: DataFrame, axis: str, by: Sequence[str] = ("variable",), name: str | None = None) -> DataFrame:
    """Distinct values of `axis` per `by` group numbered ascending from 0 (small side table)."""
    name = name or f"i_{axis}"
    distinct = df.select(*by, axis).distinct()
    w = Window.partitionBy(*by).orderBy(axis)
    return distinct.select(*by, axis, (F.row_number().over(w) - 1).cast("int").alias(name))


def with_axis_index(df: DataFrame, axis: str, by: Sequence[str] = ("variable",), name: str | None = None) -> DataFrame:
    """Attach the 0-based position of each row's `axis` value among the distinct values of its group."""
    idx = axis_index(df, axis, by, name)
    return df.join(F.broadcast(idx), on=[*by, axis])


def nearest_axis_value(axis: str, target: float) -> Column:
    """Aggregate: the `axis` value closest to `target`, the smaller value on a tie."""
    d = F.abs(F.col(axis) - F.lit(float(target)))
    return F.min_by(F.col(axis), F.struct(d, F.col(axis)))


def time_step(df: DataFrame, index: int, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Rows at the `index`-th distinct valid_time of their group, 0-based; negative counts from the end."""
    times = df.select(*by, "valid_time").distinct()
    order = F.col("valid_time").asc() if index >= 0 else F.col("valid_time").desc()
    w = Window.partitionBy(*by).orderBy(order)
    position = index if index >= 0 else -index - 1
    picked = times.withColumn("_pos", F.row_number().over(w) - 1).filter(F.col("_pos") == position).drop("_pos")
    return df.join(F.broadcast(picked), on=[*by, "valid_time"]).withColumn("idx", F.lit(index).cast("int"))


def stride(df: DataFrame, n: int, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Every n-th distinct latitude and longitude of each group (positions divisible by n)."""
    lat_idx = axis_index(df, "lat", by, "iy").filter(F.col("iy") % n == 0).drop("iy")
    lon_idx = axis_index(df, "lon", by, "ix").filter(F.col("ix") % n == 0).drop("ix")
    return df.join(F.broadcast(lat_idx), on=[*by, "lat"]).join(F.broadcast(lon_idx), on=[*by, "lon"])


def coarsen(df: DataFrame, n: int, method: str, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Block-reduce n x n cells; partial edge blocks are trimmed.

    Cells are indexed by the position of their lat/lon among the distinct axis values; blocks beyond
    floor(count / n) * n are dropped.  `method` is 'mean', 'max', 'min' or 'median'.  The block
    coordinates are the mean of the block's axis values.
    """
    reducers = {"mean": F.avg, "max": F.max, "min": F.min, "median": F.median}
    if method not in reducers:
        raise ValueError(f"unknown coarsening method {method!r}; expected one of {sorted(reducers)}")
    lat_idx = _trimmed_axis(df, "lat", "iy", n, by)
    lon_idx = _trimmed_axis(df, "lon", "ix", n, by)
    blocks = (
        df.join(F.broadcast(lat_idx), on=[*by, "lat"])
        .join(F.broadcast(lon_idx), on=[*by, "lon"])
        .withColumn("by", (F.col("iy") / n).cast("int"))
        .withColumn("bx", (F.col("ix") / n).cast("int"))
    )
    values = blocks.groupBy(*by, "valid_time", "by", "bx").agg(reducers[method]("value").alias("value"))
    lat_centre = lat_idx.groupBy(*by, (F.col("iy") / n).cast("int").alias("by")).agg(F.avg("lat").alias("lat"))
    lon_centre = lon_idx.groupBy(*by, (F.col("ix") / n).cast("int").alias("bx")).agg(F.avg("lon").alias("lon"))
    return (
        values.join(F.broadcast(lat_centre), on=[*by, "by"])
        .join(F.broadcast(lon_centre), on=[*by, "bx"])
        .withColumn("method", F.lit(method))
    )


def _trimmed_axis(df: DataFrame, axis: str, name: str, n: int, by: Sequence[str]) -> DataFrame:
    idx = axis_index(df, axis, by, name)
    size = idx.groupBy(*by).agg(F.count("*").alias("_count"))
    return (
        idx.join(size, on=list(by))
        .filter(F.col(name) < (F.floor(F.col("_count") / n) * n))
        .drop("_count")
    )


def mirrored_product(df: DataFrame, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Mean of value x value at the cell mirrored on both axes, per time.

    The mirror partner of (iy, ix) is (ny-1-iy, nx-1-ix); an equi-join on the mirrored indices pairs
    every cell with its partner in one shuffle.
    """
    lat_idx = axis_index(df, "lat", by, "iy")
    lon_idx = axis_index(df, "lon", by, "ix")
    ny = lat_idx.groupBy(*by).agg(F.count("*").alias("ny"))
    nx = lon_idx.groupBy(*by).agg(F.count("*").alias("nx"))
    cells = (
        df.filter(F.col("value").isNotNull())
        .join(F.broadcast(lat_idx.join(ny, on=list(by))), on=[*by, "lat"])
        .join(F.broadcast(lon_idx.join(nx, on=list(by))), on=[*by, "lon"])
        .select(*by, "valid_time", "iy", "ix", "ny", "nx", "value")
    )
    mirror = cells.select(
        *by, "valid_time",
        (F.col("ny") - 1 - F.col("iy")).alias("iy"), (F.col("nx") - 1 - F.col("ix")).alias("ix"),
        F.col("value").alias("mirror_value"),
    )
    return (
        cells.join(mirror, on=[*by, "valid_time", "iy", "ix"])
        .groupBy(*by, "valid_time")
        .agg(F.avg(F.col("value") * F.col("mirror_value")).alias("mean_product"), F.count("*").alias("n_pairs"))
    )


def hourly_increments(df: DataFrame) -> DataFrame:
    """Turn a field accumulated since its run start into increments per step.

    inc = value - the value one hour earlier at the same point when that earlier value belongs to
    the same run (base_time); at a run's first step, or with the earlier value missing, it counts
    as 0; a NULL value gives 0.  The earlier value is found by key (valid_time - 1 h), which is
    unique in a cleaned field table.
    """
    prev = df.select(
        F.col("variable").alias("_pv"), F.col("level").alias("_pl"), F.col("lat").alias("_py"),
        F.col("lon").alias("_px"), (F.col("valid_time") + F.expr("INTERVAL 1 HOUR")).alias("_pt"),
        F.col("base_time").alias("_pb"), F.col("value").alias("prev_value"),
    )
    same = (
        (df["variable"] == prev["_pv"]) & df["level"].eqNullSafe(prev["_pl"]) & (df["lat"] == prev["_py"])
        & (df["lon"] == prev["_px"]) & (df["valid_time"] == prev["_pt"]) & (df["base_time"] == prev["_pb"])
    )
    joined = df.join(prev, on=same, how="left").drop("_pv", "_pl", "_py", "_px", "_pt", "_pb")
    inc = F.when(F.col("value").isNull(), F.lit(0.0)).otherwise(F.col("value") - F.coalesce("prev_value", F.lit(0.0)))
    return joined.withColumn("inc", inc).drop("prev_value")


def running_total(df: DataFrame, value: str, by: Sequence[str], order: str = "valid_time") -> DataFrame:
    """Running sum of `value` per group in `order`, missing values counting as 0."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("running_total", F.sum(F.coalesce(F.col(value), F.lit(0.0))).over(w))


def step_difference(df: DataFrame, by: Sequence[str] = ("variable", "level", "lat", "lon")) -> DataFrame:
    """value minus the previous present value per grid point by time; the first time is dropped."""
    w = Window.partitionBy(*by).orderBy("valid_time")
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("diff", F.col("value") - F.lag("value").over(w))
        .filter(F.col("_rn") > 1)
        .drop("_rn")
    )


def inside_polygon(df: DataFrame, ring: Sequence[tuple[float, float]]) -> DataFrame:
    """Cells inside a (lon, lat) ring or on its edge; the ring's bounding box prefilters the scan."""
    west, south, east, north = ring_bounds(ring)
    return select_box(df, west, south, east, north).filter(point_in_ring(F.col("lon"), F.col("lat"), ring))


def pair_components(df: DataFrame, u: str, v: str) -> DataFrame:
    """u and v of one vector field side by side at equal (valid_time, lat, lon); only complete pairs."""
    us = df.filter(F.col("variable") == u).select("valid_time", "lat", "lon", F.col("value").alias("u"))
    vs = df.filter(F.col("variable") == v).select("valid_time", "lat", "lon", F.col("value").alias("v"))
    return us.join(vs, on=["valid_time", "lat", "lon"])


def bilinear_regrid(df: DataFrame, step: float = 1.0, by: Sequence[str] = ("variable",)) -> DataFrame:
    """Bilinear interpolation onto a regular grid of `step` degrees inside the source span.

    Each target takes the nearest source latitude at/below and at/above it and likewise longitudes
    (the same value when the target lies on a source line).  Targets are generated from the small
    axis tables; the four corners are fetched with equi-joins on (time, lat, lon).  A missing or
    NULL corner makes the target NULL.
    """
    lats = df.select(*by, "lat").distinct()
    lons = df.select(*by, "lon").distinct()
    lat_t = _targets_with_brackets(lats, "lat", step, by)
    lon_t = _targets_with_brackets(lons, "lon", step, by)
    times = df.select(*by, "valid_time").distinct()
    stencil = times.join(F.broadcast(lat_t), on=list(by)).join(F.broadcast(lon_t), on=list(by))
    src = df.select(*by, "valid_time", "lat", "lon", "value")
    out = stencil
    for corner, (la, lo) in {"ll": ("lat0", "lon0"), "lh": ("lat0", "lon1"), "hl": ("lat1", "lon0"), "hh": ("lat1", "lon1")}.items():
        c = src.select(
            *by, "valid_time", F.col("lat").alias(la), F.col("lon").alias(lo), F.col("value").alias(f"v_{corner}")
        )
        out = out.join(c, on=[*by, "valid_time", la, lo], how="left")
    wy = F.when(F.col("lat1") == F.col("lat0"), F.lit(0.0)).otherwise(
        (F.col("t_lat") - F.col("lat0")) / (F.col("lat1") - F.col("lat0"))
    )
    wx = F.when(F.col("lon1") == F.col("lon0"), F.lit(0.0)).otherwise(
        (F.col("t_lon") - F.col("lon0")) / (F.col("lon1") - F.col("lon0"))
    )
    value = (
        F.col("v_ll") * (1 - wy) * (1 - wx) + F.col("v_lh") * (1 - wy) * wx
        + F.col("v_hl") * wy * (1 - wx) + F.col("v_hh") * wy * wx
    )
    return out.select(*by, "valid_time", F.col("t_lat").alias("lat"), F.col("t_lon").alias("lon"), value.alias("value"))


def _targets_with_brackets(axis_values: DataFrame, axis: str, step: float, by: Sequence[str]) -> DataFrame:
    """Regular targets k*step inside the axis span, with the bracketing source values below/above."""
    span = axis_values.groupBy(*by).agg(F.min(axis).alias("_lo"), F.max(axis).alias("_hi"))
    targets = span.select(
        *by,
        F.explode(
            F.sequence(F.ceil(F.col("_lo") / step).cast("long"), F.floor(F.col("_hi") / step).cast("long"))
        ).alias("_k"),
    ).select(*by, (F.col("_k") * F.lit(float(step))).alias(f"t_{axis}"))
    return bracket(axis_values, axis, targets, f"t_{axis}", by, f"{axis}0", f"{axis}1")


def bracket(
    sources: DataFrame, axis: str, targets: DataFrame, target: str, by: Sequence[str], below: str, above: str
) -> DataFrame:
    """For each target row, the greatest source `axis` value <= target and the least >= target.

    Targets and source values are merged into one sorted axis per `by` group; the value below is the
    last source seen going up, the value above the first source seen going down.  Two window passes,
    no pairing of targets with sources (an as-of lookup in both directions).
    """
    src = sources.select(*by, F.col(axis).alias("_v")).distinct().withColumn("_is_target", F.lit(0))
    extra = [c for c in targets.columns if c not in set(by)]
    tgt = targets.select(*by, *extra, F.col(target).alias("_v"), F.lit(1).alias("_is_target"))
    marks = tgt.unionByName(src, allowMissingColumns=True).withColumn(
        "_src", F.when(F.col("_is_target") == 0, F.col("_v"))
    )
    up = Window.partitionBy(*by).orderBy("_v", "_is_target").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*by).orderBy("_v", F.col("_is_target").desc()).rowsBetween(0, Window.unboundedFollowing)
    return (
        marks.withColumn(below, F.last("_src", ignorenulls=True).over(up))
        .withColumn(above, F.first("_src", ignorenulls=True).over(down))
        .filter(F.col("_is_target") == 1)
        .select(*by, *extra, below, above)
    )


def bracket_by_bins(
    sources: DataFrame, axis: str, targets: DataFrame, target: str, below: str, above: str
) -> DataFrame:
    """For each target row, the greatest source `axis` value <= target and the least >= target.

    The distinct axis values (bounded by the grid, not by the data) become exact-value rows and
    open between-value segments; each is listed under every bin of width `g` (the smallest gap
    between axis values) it touches, so a segment spans at most gap/g + 1 bins.  Targets look up
    their own bin with an equi-join against that broadcast table -- no window over all targets and
    no pairing of targets with every axis value.  Targets outside the axis span get no row.
    """
    values = sources.select(F.col(axis).alias("_v")).distinct()
    # One window over the distinct axis values only (a few thousand rows at most for any grid).
    steps = values.withColumn("_next", F.lead("_v").over(Window.orderBy("_v"))).cache()
    g = steps.agg(F.min(F.col("_next") - F.col("_v"))).first()[0] or 1.0

    def bin_of(c: Column) -> Column:
        return F.floor(c / F.lit(float(g))).cast("long")

    exact = steps.select(F.col("_v").alias("_lo"), F.col("_v").alias("_hi"), F.lit(True).alias("_exact"))
    between = steps.filter(F.col("_next").isNotNull()).select(
        F.col("_v").alias("_lo"), F.col("_next").alias("_hi"), F.lit(False).alias("_exact")
    )
    segments = exact.unionByName(between).withColumn(
        "_bin", F.explode(F.sequence(bin_of(F.col("_lo")), bin_of(F.col("_hi"))))
    )
    t = F.col(target)
    hit = F.when(F.col("_exact"), t == F.col("_lo")).otherwise((t > F.col("_lo")) & (t < F.col("_hi")))
    return (
        targets.withColumn("_bin", bin_of(t))
        .join(F.broadcast(segments), on="_bin")
        .filter(hit)
        .select(*targets.columns, F.col("_lo").alias(below), F.col("_hi").alias(above))
    )
