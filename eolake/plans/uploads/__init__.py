"""Jobs that turn upload listings (`object_listing`) and collection configurations into catalogue items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from eolake.session import work_dir
from eolake.sources import read_table

CATALOGUE_ROOT = "https://catalogue.example.net/stac"


def _overlay(base, top):
    """Map union where keys of `top` replace those of `base`."""
    return F.map_concat(F.map_filter(base, lambda k, v: ~F.map_contains_key(top, k)), top)


def bucket_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Object count and bytes per bucket and top-level folder; folder markers and repeats excluded."""
    objs = read_table(spark, sf_dir, "object_listing").filter(~F.col("key").endswith("/"))
    objs = objs.dropDuplicates(["bucket", "key"])
    return objs.groupBy("bucket", F.substring_index("key", "/", 1).alias("top")).agg(
        F.count("*").alias("n_objects"), F.sum("size").alias("total_bytes")
    )


def mirror_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each listed key is mirrored: folder marker, file to fetch (configs, metadata) or empty placeholder."""
    keys = read_table(spark, sf_dir, "object_listing").select("key").distinct()
    parts = F.split("key", "/")
    action = (
        F.when(F.col("key").endswith("/"), F.lit("folder"))
        .when((F.element_at(parts, -1) == "item_config.json") | F.array_contains(parts, "metadata"), F.lit("fetch"))
        .otherwise(F.lit("placeholder"))
    )
    return keys.select("key", action.alias("action"))
