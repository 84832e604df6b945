"""Resampling of irregular satellite swath pixels onto a regular latitude/longitude grid.

A pixel can only be the nearest pixel of targets inside its search radius, so each pixel emits the
grid targets of its own spherical bounding box (a handful of rows per pixel, independent of the
swath size).  The candidates meet the real targets in an equi-join on (group, lat index, lon
index) and one grouped `min_by` keeps the nearest pixel per target.  No pixel-by-target pair table
of a whole swath is ever built, and the work grows linearly with the pixels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
PIXELS_PER_TASK = 50_000


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def grid_targets(points: DataFrame, by: Sequence[str], step: float) -> DataFrame:
    """All grid nodes (multiples of `step` degrees) inside each group's lat/lon span, ends included.

    Returns (*by, lat_i, lon_i): integer node indices, node = index * step.  Latitude rows are
    exploded first and spread before the longitude explode, so one wide group does not generate all
    its nodes in a single task.
    """
    scale = 1.0 / step
    spans = points.groupBy(*by).agg(
        F.ceil(F.min("lat") * scale).alias("_lat0"),
        F.floor(F.max("lat") * scale).alias("_lat1"),
        F.ceil(F.min("lon") * scale).alias("_lon0"),
        F.floor(F.max("lon") * scale).alias("_lon1"),
    )
    rows = spans.select(
        *by, F.explode(F.sequence("_lat0", "_lat1")).alias("lat_i"), "_lon0", "_lon1"
    ).repartition(*by, "lat_i")
    return rows.select(*by, "lat_i", F.explode(F.sequence("_lon0", "_lon1")).alias("lon_i"))


def deal_pixels(pixels: DataFrame, by: Sequence[str], per_task: int = PIXELS_PER_TASK) -> DataFrame:
    """The same pixels in tasks of about `per_task`, however large the files are, those of one place together.

    Every pixel becomes many candidates within its task.
    """
    tasks = max(int(pixels.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pixels.count() // per_task))
    return pixels.repartition(tasks, *by, F.floor("lat"), F.floor("lon"))


def pixel_candidates(pixels: DataFrame, by: Sequence[str], step: float, radius_km: float) -> DataFrame:
    """(pixel, grid node) pairs for every node within `radius_km` of the pixel.

    Latitude nodes come from lat ± radius; longitude nodes from the spherical cap's longitude
    half-width asin(sin(d) / cos(lat)) (all longitudes when the cap reaches a pole), with the nodes
    across the date line also emitted so wrapped neighbours are found.
    """
    scale = 1.0 / step
    d = radius_km / EARTH_RADIUS_KM
    dlat = math.degrees(d) * (1 + 1e-9)
    cos_lat = F.cos(F.radians("lat"))
    half_width = F.when(
        cos_lat > math.sin(d), F.degrees(F.asin(F.lit(math.sin(d)) / cos_lat)) * (1 + 1e-9)
    ).otherwise(F.lit(180.0))
    lat_nodes = F.sequence(F.ceil((F.col("lat") - dlat) * scale), F.floor((F.col("lat") + dlat) * scale))
    lon_nodes = F.sequence(
        F.ceil((F.col("lon") - F.col("_hw")) * scale), F.floor((F.col("lon") + F.col("_hw")) * scale)
    )
    full_turn = int(round(360 * scale))
    wrap = F.array(F.lit(0), F.lit(full_turn), F.lit(-full_turn))
    half_turn = full_turn // 2
    c = (
        pixels.withColumn("_hw", F.least(half_width, F.lit(180.0)))
        .withColumn("lat_i", F.explode(lat_nodes))
        .withColumn("_lon_raw", F.explode(lon_nodes))
        .withColumn("lon_i", F.explode(F.transform(wrap, lambda w: F.col("_lon_raw") + w)))
        .filter(F.col("lon_i").between(-half_turn, half_turn))
        .drop("_hw", "_lon_raw")
    )
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("lat_i") / scale, F.col("lon_i") / scale)
    # A cap reaching a pole can emit a node twice; repeats carry equal distances and leave the
    # nearest-pixel choice unchanged, so they are not removed (that would cost a shuffle).
    return c.withColumn("dist_km", dist).filter(F.col("dist_km") <= radius_km)


def nearest_resample(
    pixels: DataFrame,
    by: Sequence[str] = ("pass_id",),
    step: float = 0.1,
    radius_km: float = 20.0,
    id_col: str = "pix_id",
    value_col: str = "value",
) -> DataFrame:
    """Nearest-pixel resampling of located pixels (`lat`, `lon`, id, value) onto a `step`-degree grid.

    Each grid node inside its group's pixel span takes the value of the nearest pixel within
    `radius_km` (ties to the smaller id); nodes with no pixel in range keep a row with NULL id,
    value and distance.  Output: (*by, lat, lon, id, value, dist_km).
    """
    by = list(by)
    located = pixels.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *by, F.col(id_col).alias("pix_id"), "lat", "lon", F.col(value_col).alias("value")
    )
    targets = grid_targets(located, by, step)
    candidates = pixel_candidates(deal_pixels(located, by), by, step, radius_km)
    best = candidates.groupBy(*by, "lat_i", "lon_i").agg(
        F.min_by(F.struct("pix_id", "value", "dist_km"), F.struct("dist_km", "pix_id")).alias("_best")
    )
    scale = 1.0 / step
    return targets.join(best, [*by, "lat_i", "lon_i"], "left").select(
        *by,
        (F.col("lat_i") / scale).alias("lat"),
        (F.col("lon_i") / scale).alias("lon"),
        F.col("_best.pix_id").alias(id_col),
        F.col("_best.value").alias(value_col),
        F.col("_best.dist_km").alias("dist_km"),
    )
