"""Jobs over imagery: optical scene pixels (band indices, water masks, flooded area) and swath pixels (regridding)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eolake.functions.values import nan_to_null, positive_mask, sign_mask
from eolake.operators.raster import area_sum, majority_blocks, pixel_bands, with_index
from eolake.operators.swath import nearest_resample
from eolake.sources import read_table

# Band codes of the optical scenes: green, red and near infrared.
BANDS = {"B03": "green", "B04": "red", "B08": "nir"}
# Target block edge in metres for flood-mask coarsening.
BLOCK_M = 500.0


def pixels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pixel_bands(read_table(spark, sf_dir, "scene_pixels"), BANDS)


def scene_ndwi_water(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Water index (green vs near infrared) of every pixel and its 0/1 water mask."""
    df = with_index(pixels(spark, sf_dir), "green", "nir", "ndwi")
    return df.select("scene_id", "row", "col", "ndwi", sign_mask("ndwi").alias("water"))


def scene_ndvi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vegetation index (near infrared vs red) of every pixel."""
    return with_index(pixels(spark, sf_dir), "nir", "red", "ndvi").select("scene_id", "row", "col", "ndvi")


def flooded_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flooded pixels and area in km2 per scene, flood being a positive water index."""
    df = with_index(pixels(spark, sf_dir), "green", "nir", "ndwi").withColumn("m", positive_mask("ndwi"))
    return area_sum(df, "m").select("scene_id", "flooded_pixels", "area_km2")


def scene_flood_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flood mask coarsened to blocks of floor(500 m / pixel size) pixels by majority."""
    df = with_index(pixels(spark, sf_dir), "green", "nir", "ndwi").withColumn("m", positive_mask("ndwi"))
    df = df.withColumn("n", F.floor(F.lit(BLOCK_M) / F.col("pixel_m")).cast("int"))
    return majority_blocks(df, "m", "n")


# Swath resampling: grid spacing in degrees and search radius in km.
SWATH_GRID_DEG = 0.1
SWATH_RADIUS_KM = 20.0


def swath_nearest_resample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Brightness temperature of each pass resampled to a 0.1 degree grid: nearest pixel within 20 km.

    Grid nodes cover each pass's pixel span; nodes with no pixel in range keep a row with NULLs.
    """
    pixels = read_table(spark, sf_dir, "swath_pixels").select(
        "pass_id", "pix_id", "lat", "lon", nan_to_null("bt_ch4").alias("value")
    )
    return nearest_resample(pixels, ("pass_id",), SWATH_GRID_DEG, SWATH_RADIUS_KM)
