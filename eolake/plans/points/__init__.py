"""Jobs over point time-series coverages (`point_series`): flattening and monthly climatology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eolake.functions.values import kelvin_to_celsius, nan_to_null
from eolake.sources import read_table


def series_rows(coverages: DataFrame) -> DataFrame:
    """One row per coverage and position: time parsed from ISO text (Z = UTC), value with NaN as NULL.

    Times and values pair by position; the pair list is as long as the shorter of the two lists.
    """
    n = F.least(F.size("t_values"), F.size("values"))
    pairs = F.arrays_zip(F.slice("t_values", 1, n).alias("t"), F.slice("values", 1, n).alias("v"))
    exploded = coverages.select("*", F.posexplode(pairs).alias("i", "p"))
    time = F.try_to_timestamp(F.col("p.t"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).cast("timestamp_ntz")
    return exploded.withColumn("time", time).withColumn("value_k", nan_to_null(F.col("p.v"))).drop("p")


def point_series_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coverages flattened to rows with Kelvin and (for temperatures) Celsius values, year and month."""
    rows = series_rows(read_table(spark, sf_dir, "point_series"))
    value_c = F.when(F.col("parameter") == "avg_t", kelvin_to_celsius("value_k"))
    return rows.select(
        "coverage_id", F.col("i").cast("int").alias("i"), F.trim("location").alias("location"), "parameter",
        "time", "value_k", value_c.alias("value_c"),
        F.year("time").alias("year"), F.month("time").alias("month"),
    )


def concat_point_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature series of the two most requested locations, stacked for comparison.

    Repeated requests repeat their rows; ties between locations go to the first name.
    """
    temps = read_table(spark, sf_dir, "point_series").filter(F.col("parameter") == "avg_t")
    temps = temps.withColumn("city", F.lower(F.trim("location"))).filter(F.col("city").isNotNull())
    top = temps.groupBy("city").agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), "city").limit(2)
    rows = series_rows(temps.join(F.broadcast(top.select("city")), on="city"))
    return rows.select(
        "city", "time", "value_k", kelvin_to_celsius("value_k").alias("value_c"),
        F.year("time").alias("year"), F.month("time").alias("month"),
    )


def point_climatology_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly mean temperature in Celsius per location across all years and repeated requests."""
    temps = read_table(spark, sf_dir, "point_series").filter(F.col("parameter") == "avg_t")
    rows = series_rows(temps).filter(F.col("value_k").isNotNull())
    return rows.groupBy(F.lower(F.trim("location")).alias("location"), F.month("time").alias("month")).agg(
        F.avg(kelvin_to_celsius("value_k")).alias("mean_c"), F.count("*").alias("n")
    )


def heat_waves(spark: SparkSession, sf_dir: str, hot_tenths: int = 9, min_days: int = 3) -> DataFrame:
    """Heat waves of each location: runs of at least `min_days` successive hot days.

    A day is hot when `hot_tenths` tenths of all days of the location, or more, were strictly colder.  A day takes its
    temperature from the latest request that has one.
    """
    site = ["location", "lat", "lon"]
    temps = read_table(spark, sf_dir, "point_series").filter(F.col("parameter") == "avg_t")
    rows = series_rows(temps.withColumn("location", F.lower(F.trim("location")))).filter("value_k is not null and time is not null")
    latest = F.max_by("value_k", F.struct("requested_at", "coverage_id", "value_k"))
    days = rows.groupBy(*site, F.to_date("time").alias("day")).agg(latest.alias("k"))
    colder = F.rank().over(Window.partitionBy(*site).orderBy("k")) - 1
    days = days.withColumn("colder", colder).withColumn("n", F.count("*").over(Window.partitionBy(*site)))
    hot = days.filter(F.col("colder") * 10 >= F.col("n") * hot_tenths)
    # Successive days keep the same distance to their number.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*site).orderBy("day"))).alias("run")
    waves = hot.select(*site, "day", "k", run).groupBy(*site, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("n_days"),
        F.avg(kelvin_to_celsius("k")).alias("mean_c"), F.max(kelvin_to_celsius("k")).alias("max_c"),
    )
    return waves.filter(F.col("n_days") >= min_days).drop("run")
