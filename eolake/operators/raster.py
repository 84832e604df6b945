"""Operators on raster scenes held as one row per (scene, band, row, col)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolake.functions.values import normalised_difference


def pixel_bands(pixels: DataFrame, bands: dict[str, str], nodata: int = 0) -> DataFrame:
    """Pivot band rows to one row per (scene_id, row, col) with one double column per band.

    `bands` maps band code to column name.  A missing band, a NULL or a no-data value gives NULL.
    The pivot is a conditional aggregation, so the partial aggregate runs before the shuffle.
    Scene attributes (pixel size) ride along.
    """
    dn = F.when(F.col("dn") != F.lit(nodata), F.col("dn").cast("double"))
    aggs = [F.max(F.when(F.col("band") == code, dn)).alias(name) for code, name in bands.items()]
    return pixels.groupBy("scene_id", "row", "col").agg(*aggs, F.max("pixel_m").alias("pixel_m"))


def with_index(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """(a - b) / (a + b) as `name`; NULL when a band is missing or the sum is 0."""
    return df.withColumn(name, normalised_difference(a, b))


def majority_blocks(df: DataFrame, mask: str, block: str = "n") -> DataFrame:
    """Coarsen a 0/1 mask to blocks of n x n pixels by median, trimming partial edge blocks.

    `block` names the per-scene block size column.  The scene extent is 1 + the greatest row and
    column present.  The median of 0/1 values is > 0 exactly when at least half of them (rounded
    up) are 1, so the reduction is a count, not a sort.  Pixels are reduced to blocks first (partial
    aggregation before the shuffle); only the n*n times smaller block table meets the per-scene
    extents, and a block is kept when it ends inside the trimmed extent.  Pixels wider than a block
    (a block size of 0) make none.
    """
    n = F.col(block)
    df = df.where(n >= 1)
    blocks = (
        df.withColumn("by", F.floor(F.col("row") / n).cast("int"))
        .withColumn("bx", F.floor(F.col("col") / n).cast("int"))
        .groupBy("scene_id", "by", "bx", block)
        .agg(F.sum(F.col(mask)).alias("_ones"), F.count("*").alias("n_pixels"))
    )
    extent = df.groupBy("scene_id").agg((F.max("row") + 1).alias("_rows"), (F.max("col") + 1).alias("_cols"))
    whole = blocks.join(extent, on="scene_id").filter(
        (F.col("by") < F.floor(F.col("_rows") / n)) & (F.col("bx") < F.floor(F.col("_cols") / n))
    )
    flood = (F.col("_ones") >= F.ceil(F.col("n_pixels") / 2)).cast("int")
    return whole.select("scene_id", "by", "bx", flood.alias("flood"), "n_pixels")


def area_sum(df: DataFrame, mask: str, by: Sequence[str] = ("scene_id",), unit_m2: float = 1e6) -> DataFrame:
    """Pixels flagged by `mask` and the area they cover (pixel_m squared each) in units of `unit_m2`."""
    return df.groupBy(*by).agg(
        F.sum(F.col(mask)).cast("long").alias("flooded_pixels"),
        (F.sum(F.col(mask) * F.col("pixel_m") * F.col("pixel_m")) / F.lit(unit_m2)).alias("area_km2"),
    )

