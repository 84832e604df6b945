"""Persisting cleaned field tables: merge new deliveries into a per-day table, export per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from eolake.operators.fields import FIELD_COLUMNS, clean_fields

CLEAN_SCHEMA = (
    "variable string, level_type string, level int, valid_time timestamp_ntz, lat double, lon double, "
    "step_h int, base_time timestamp_ntz, value double, units string, ingested_at timestamp_ntz, day date"
)
EXPORT_SCHEMA = "variable string, level int, valid_time timestamp_ntz, y double, x double, value double, day date"


def day_layout(df: DataFrame) -> DataFrame:
    """Rows arranged for a per-day write, each file sorted so that readers can skip other fields.

    Adaptive execution splits a large day over several tasks and lets small days share one.
    """
    return df.hint("rebalance", F.col("day")).sortWithinPartitions("day", "variable", "level", "valid_time")


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def merge_into_daily_table(spark: SparkSession, deliveries: DataFrame, path: str) -> DataFrame:
    """Merge raw deliveries into the clean table at `path`, partitioned by day of valid_time.

    Only the days touched by the deliveries are read back, merged (latest `ingested_at` wins per
    key) and overwritten in place (dynamic partition overwrite); other days are left alone.  The
    merged rows are checkpointed before the write so the write never reads the folder it replaces.
    A stopped run is simply run again: merging the same deliveries twice changes nothing.
    """
    fresh = deliveries.select(*[c for c in FIELD_COLUMNS if c != "value"], "value")
    existing = _existing(spark, path, CLEAN_SCHEMA)
    if existing is not None:
        # Days are bounded by the calendar span of one delivery batch, so the day list is small.
        days = fresh.select(F.to_date("valid_time").alias("day")).distinct()
        touched = existing.join(F.broadcast(days), on="day", how="left_semi").select(*FIELD_COLUMNS)
        fresh = fresh.unionByName(touched)
    merged = clean_fields(fresh).withColumn("day", F.to_date("valid_time")).checkpoint()
    (
        day_layout(merged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*FIELD_COLUMNS)


def export_daily(cleaned: DataFrame, path: str) -> DataFrame:
    """Write one output folder per calendar day of valid_time, axes renamed lat -> y, lon -> x.

    A re-run overwrites exactly the days it writes.  Returns the content read back from the output.
    """
    out = cleaned.select(
        "variable", "level", "valid_time", F.col("lat").alias("y"), F.col("lon").alias("x"), "value",
        F.to_date("valid_time").alias("day"),
    )
    (
        day_layout(out)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    spark = cleaned.sparkSession
    back = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    return back.select("day", "variable", "level", "valid_time", "y", "x", "value")


CATALOGUE_SHARDS = 16


def upsert_items(spark: SparkSession, records: DataFrame, path: str, shards: int = CATALOGUE_SHARDS) -> DataFrame:
    """Merge item records into the catalogue table at `path`, keeping the newest version per item_id.

    The table is split into `shards` folders by a hash of item_id; only shards touched by the batch
    are read, merged and rewritten (dynamic partition overwrite).  The merge is order-independent
    (greatest `updated` wins) and idempotent, so a stopped or repeated run leaves the same table.
    """
    from eolake.operators.catalog import latest_items

    shard = F.pmod(F.xxhash64("item_id"), F.lit(shards)).cast("int")
    batch = records.withColumn("shard", shard)
    schema = StructType([*records.schema.fields, StructField("shard", IntegerType())])
    existing = _existing(spark, path, schema)
    if existing is not None:
        touched = batch.select("shard").distinct()
        batch = batch.unionByName(existing.join(F.broadcast(touched), on="shard", how="left_semi"))
    merged = latest_items(batch).checkpoint()
    (
        merged.hint("rebalance", F.col("shard"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shard")
        .parquet(path)
    )
    return spark.read.schema(schema).parquet(path).drop("shard")
