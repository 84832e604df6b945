"""Jobs over the forecast field table `grid_values`.

Each job reads the raw deliveries, keeps only the variables and key ranges it needs (these filters
reach the Parquet scan), cleans them to one current value per key, and computes its answer.  The
`ingest_grid_values` job persists the cleaned table per day for jobs that run repeatedly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eolake.functions.values import (
    classify,
    clamp,
    kelvin_to_celsius,
    metres_to_millimetres,
    nan_to_null,
    pascal_to_hectopascal,
    ts,
)
from eolake.operators.fields import (
    bilinear_regrid,
    bracket_by_bins,
    clean_fields,
    coarsen,
    hourly_increments,
    inside_polygon,
    mean_over_time,
    mirrored_product,
    nearest_axis_value,
    pair_components,
    running_total,
    select_box,
    select_period,
    select_variables,
    step_difference,
    stride,
    time_step,
)
from eolake.operators.ingest import export_daily, merge_into_daily_table
from eolake.session import work_dir
from eolake.sources import read_table

# Region of interest used by the polygon job: a closed (lon, lat) ring.
REGION_RING = [(2.0, -20.0), (30.0, -20.0), (30.0, -8.0), (16.0, -2.0), (2.0, -8.0), (2.0, -20.0)]
# Box [west, south, east, north] and periods of the box jobs.
BOX = (0.0, -20.0, 36.0, 0.0)
# Celsius class edges for temperature levels.
TEMPERATURE_EDGES = [-10.0, 0.0, 10.0, 20.0, 30.0, 40.0]


def fields(spark: SparkSession, sf_dir: str, variables: list[str]) -> DataFrame:
    """Cleaned rows of the named variables."""
    return clean_fields(select_variables(read_table(spark, sf_dir, "grid_values"), variables))


def ingest_grid_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw deliveries into the clean per-day field table and return its content.

    The table lives under the session's shared checkpoint folder.  Re-running over the same input
    merges into the same table and leaves it unchanged; new deliveries replace older values per key.
    """
    target = work_dir(spark, "grid_values_clean", sf_dir)
    raw = read_table(spark, sf_dir, "grid_values")
    return merge_into_daily_table(spark, raw, target)


def export_daily_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cleaned fields to one folder per day with axes named x/y; return what was written."""
    target = work_dir(spark, "daily_fields", sf_dir)
    cleaned = clean_fields(read_table(spark, sf_dir, "grid_values"))
    return export_daily(cleaned, target)


def mean_2t_celsius_box(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean 2 m temperature in Celsius per grid point over a box and three days."""
    raw = select_variables(read_table(spark, sf_dir, "grid_values"), ["2t"])
    raw = select_period(select_box(raw, *BOX), "2024-06-02 00:00:00", "2024-06-04 23:00:00")
    out = mean_over_time(clean_fields(raw), kelvin_to_celsius("value"))
    return out.select("lat", "lon", F.col("mean").alias("mean_c"), "n")


def field_value_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least and greatest 2 m temperature in Celsius over a box and three days, to set a colour range."""
    raw = select_variables(read_table(spark, sf_dir, "grid_values"), ["2t"])
    raw = select_period(select_box(raw, *BOX), "2024-06-02 00:00:00", "2024-06-04 23:00:00")
    celsius = kelvin_to_celsius("value")
    return clean_fields(raw).agg(F.min(celsius).alias("min_c"), F.max(celsius).alias("max_c"), F.count("value").alias("n"))


def wind_speed_10m(spark: SparkSession, sf_dir: str) -> DataFrame:
    """10 m wind speed where both components exist."""
    pairs = pair_components(fields(spark, sf_dir, ["10u", "10v"]), "10u", "10v")
    return pairs.select("valid_time", "lat", "lon", "u", "v", F.hypot("u", "v").alias("speed"))


def convert_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperatures in Celsius, pressures in hPa, precipitation-like depths in mm; other fields absent."""
    df = clean_fields(read_table(spark, sf_dir, "grid_values"))
    depth = F.col("variable").isin("tp", "ro", "sf") & (F.col("units") == "m")
    value = (
        F.when(F.col("units") == "K", kelvin_to_celsius("value"))
        .when(F.col("units") == "Pa", pascal_to_hectopascal("value"))
        .when(depth, metres_to_millimetres("value"))
    )
    unit = (
        F.when(F.col("units") == "K", F.lit("degC"))
        .when(F.col("units") == "Pa", F.lit("hPa"))
        .when(depth, F.lit("mm"))
    )
    return (
        df.filter((F.col("units") == "K") | (F.col("units") == "Pa") | depth)
        .select("variable", "level", "valid_time", "lat", "lon", value.alias("value"), unit.alias("unit"))
    )


def nearest_point_series(spark: SparkSession, sf_dir: str, lat: float = -10.0, lon: float = 20.0) -> DataFrame:
    """2 m temperature series at the grid point nearest to (lat, lon); each axis chosen separately."""
    raw = select_variables(read_table(spark, sf_dir, "grid_values"), ["2t"])
    point = raw.agg(nearest_axis_value("lat", lat).alias("lat"), nearest_axis_value("lon", lon).alias("lon"))
    picked = clean_fields(raw.join(F.broadcast(point), on=["lat", "lon"]))
    return picked.select("valid_time", "lat", "lon", "value")


def multi_point_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """2 m temperature series at the nearest grid point of every location of the point-series table.

    Each location's nearest latitude and longitude are chosen separately from the grid axes; the
    lookup is a binned equi-join against the (grid-bounded) axis tables, so the number of
    locations never lands in a single task.
    """
    t2m = select_variables(read_table(spark, sf_dir, "grid_values"), ["2t"])
    points = read_table(spark, sf_dir, "point_series").select(
        F.lower(F.trim("location")).alias("location"), F.col("lat").alias("point_lat"), F.col("lon").alias("point_lon")
    ).distinct()
    lat_b = bracket_by_bins(t2m, "lat", points, "point_lat", "lat_below", "lat_above")
    lon_b = bracket_by_bins(t2m, "lon", points, "point_lon", "lon_below", "lon_above")
    key = ["location", "point_lat", "point_lon"]
    chosen = lat_b.join(lon_b.select(*key, "lon_below", "lon_above"), on=key).select(
        "location", "point_lat", "point_lon",
        _closer("point_lat", "lat_below", "lat_above").alias("grid_lat"),
        _closer("point_lon", "lon_below", "lon_above").alias("grid_lon"),
    ).filter(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull())
    nodes = chosen.select(F.col("grid_lat").alias("lat"), F.col("grid_lon").alias("lon")).distinct()
    series = clean_fields(t2m.join(nodes, on=["lat", "lon"])).select(
        F.col("lat").alias("grid_lat"), F.col("lon").alias("grid_lon"), "valid_time", "value"
    )
    return chosen.join(series, on=["grid_lat", "grid_lon"]).select(
        "location", "point_lat", "point_lon", "valid_time", "grid_lat", "grid_lon", "value"
    )


def _closer(target: str, below: str, above: str):
    """The nearer of the two bracketing values (the smaller on a tie); NULL outside the span."""
    t, lo, hi = F.col(target), F.col(below), F.col(above)
    return F.when(lo.isNull() | hi.isNull(), F.lit(None)).when((t - lo) <= (hi - t), lo).otherwise(hi)


def polygon_field_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly mean 2 m temperature (Kelvin) over grid points inside the region polygon."""
    raw = select_variables(read_table(spark, sf_dir, "grid_values"), ["2t"])
    inside = clean_fields(inside_polygon(raw, REGION_RING))
    return inside.groupBy("valid_time").agg(F.avg("value").alias("mean_k"), F.count("value").alias("n_points"))


def time_step_by_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean sea-level pressure at time step 70 and at the last step, counted over times present."""
    msl = select_variables(read_table(spark, sf_dir, "grid_values"), ["msl"])

    def at(index: int) -> DataFrame:
        step = clean_fields(time_step(msl, index))
        return step.select(F.lit(index).cast("int").alias("idx"), "valid_time", "lat", "lon", "value")

    return at(70).unionByName(at(-1))


def field_time_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per field and level: distinct times, first and last time, distinct grid points."""
    # Repeated and corrected deliveries change no distinct time or point, so the raw rows serve.
    df = read_table(spark, sf_dir, "grid_values")
    return df.groupBy("variable", "level").agg(
        F.count_distinct("valid_time").alias("n_times"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
        F.count_distinct("lat", "lon").alias("n_points"),
    )


def field_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per field and level: count, missing count, sum, min, max, mean of values."""
    df = clean_fields(read_table(spark, sf_dir, "grid_values"))
    return df.groupBy("variable", "level").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.sum("value").alias("total"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.avg("value").alias("vmean"),
    )


def classify_temperature_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of 2 m temperature (Celsius) per class of fixed edges, open at both ends."""
    t = fields(spark, sf_dir, ["2t"]).select(kelvin_to_celsius("value").alias("t")).filter(F.col("t").isNotNull())
    counts = t.groupBy(classify("t", TEMPERATURE_EDGES).alias("class")).agg(F.count("*").alias("n"))
    edges = [None, *TEMPERATURE_EDGES, None]
    bounds = F.array(*[F.lit(e).cast("double") for e in edges])
    return counts.select(
        F.col("class").cast("int").alias("class"),
        F.get(bounds, F.col("class")).alias("lower"),
        F.get(bounds, F.col("class") + 1).alias("upper"),
        "n",
    )


def pick_variable(spark: SparkSession, sf_dir: str, queries: tuple[str, ...] = ("T", "10", "tp", "cc")) -> DataFrame:
    """Look fields up by free names: case-insensitive substring hits, an exact hit winning alone."""
    dictionary = read_table(spark, sf_dir, "grid_values").select("variable", "level_type", "units").distinct()
    hits = dictionary.select("*", F.explode(F.array(*[F.lit(q) for q in queries])).alias("query")).filter(
        F.lower("variable").contains(F.lower("query"))
    )
    exact = F.lower("variable") == F.lower("query")
    any_exact = F.max(exact.cast("int")).over(Window.partitionBy("query")) == 1
    flagged = hits.withColumn("exact", exact).withColumn("_any_exact", any_exact)
    return flagged.filter(~F.col("_any_exact") | F.col("exact")).select(
        "query", "variable", "level_type", "units", "exact"
    )


def clip_field_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """2 m temperature in Celsius clamped to the display range [-5, 35]."""
    t2m = fields(spark, sf_dir, ["2t"])
    return t2m.select("valid_time", "lat", "lon", clamp(kelvin_to_celsius("value"), -5, 35).alias("value_c"))


def stride_subsample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every third grid row and column of the 10 m wind components."""
    wind = select_variables(read_table(spark, sf_dir, "grid_values"), ["10u", "10v"])
    return clean_fields(stride(wind, 3)).select("variable", "valid_time", "lat", "lon", "value")


def cumulative_precipitation_mm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running total precipitation in mm per grid point over a box and three days."""
    raw = select_box(select_variables(read_table(spark, sf_dir, "grid_values"), ["tp"]), *BOX)
    raw = raw.filter(F.col("valid_time") <= ts("2024-06-03 23:00:00"))
    inc = hourly_increments(clean_fields(raw))
    kept = select_period(inc, "2024-06-01 00:00:00", "2024-06-03 23:00:00")
    out = running_total(kept, "inc", ["lat", "lon"])
    return out.select("lat", "lon", "valid_time", metres_to_millimetres("running_total").alias("cum_mm"))


def deaccumulate_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Step differences of accumulated surface solar radiation per grid point."""
    ssr = fields(spark, sf_dir, ["ssr"])
    return step_difference(ssr).select("lat", "lon", "valid_time", "value", "diff")


def temperature_vs_snow_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete pairs of 2 m temperature and snow-depth change per point and time."""
    df = fields(spark, sf_dir, ["2t", "sd"])
    d_sd = step_difference(df.filter(F.col("variable") == "sd")).select(
        "lat", "lon", "valid_time", F.col("diff").alias("d_sd")
    )
    t2m = df.filter(F.col("variable") == "2t").select("lat", "lon", "valid_time", F.col("value").alias("t2m"))
    return (
        t2m.join(d_sd, on=["lat", "lon", "valid_time"])
        .filter(F.col("t2m").isNotNull() & F.col("d_sd").isNotNull())
        .select("lat", "lon", "valid_time", "t2m", "d_sd")
    )


def coarsen_blocks(spark: SparkSession, sf_dir: str, n: int = 2) -> DataFrame:
    """2 m temperature block means and maxima on n x n blocks, partial edge blocks trimmed."""
    t2m = fields(spark, sf_dir, ["2t"])
    cols = ["method", "valid_time", "by", "bx", "lat", "lon", "value"]
    return coarsen(t2m, n, "mean").select(*cols).unionByName(coarsen(t2m, n, "max").select(*cols))


def regrid_bilinear_1deg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """2 m temperature interpolated bilinearly onto the integer-degree grid inside the source span."""
    t2m = fields(spark, sf_dir, ["2t"])
    return bilinear_regrid(t2m, 1.0).select("valid_time", "lat", "lon", "value")


def mirrored_product_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per time, mean of 2 m temperature times itself mirrored on both grid axes."""
    t2m = fields(spark, sf_dir, ["2t"])
    return mirrored_product(t2m).select("valid_time", "mean_product", "n_pairs")


def variable_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per delivered field and level type: units, levels, grid spacing and output step.

    The table form of a data cube's variable dictionary, read from what was delivered: the sorted
    distinct units and levels, the first and last valid time, the smallest latitude spacing of the
    field's grid and its smallest time step in hours.  Spacings come from the distinct axis values
    (bounded by the grid and the time axis, not by the row count), numbered with a window per field.
    """
    raw = read_table(spark, sf_dir, "grid_values").select("variable", "level_type", "level", "units", "lat", "valid_time")
    key = ["variable", "level_type"]
    base = raw.groupBy(*key).agg(
        F.array_sort(F.collect_set("units")).alias("units"),
        F.array_sort(F.collect_set("level")).alias("levels"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
    )
    lats = raw.select(*key, "lat").distinct()
    lat_gap = F.col("lat") - F.lag("lat").over(Window.partitionBy(*key).orderBy("lat"))
    lat_step = lats.select(*key, lat_gap.alias("d")).groupBy(*key).agg(F.min("d").alias("lat_step_deg"))
    times = raw.select(*key, "valid_time").distinct()
    secs = F.unix_timestamp(F.col("valid_time").cast("timestamp"))
    t_gap = secs - F.lag(secs).over(Window.partitionBy(*key).orderBy("valid_time"))
    t_step = times.select(*key, t_gap.alias("d")).groupBy(*key).agg(
        (F.min("d") / 3600.0).alias("time_step_h")
    )
    return base.join(lat_step, on=key).join(t_step, on=key).select(
        *key, "units", "levels", "first_time", "last_time", F.round("lat_step_deg", 6).alias("lat_step_deg"), "time_step_h"
    )


def daily_weather_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily weather per grid point: temperature range and mean, rain and strongest wind.

    Values are first brought together per point and time, where the two wind components meet.
    """
    clean = fields(spark, sf_dir, ["2t", "tp", "10u", "10v"])
    of = lambda name: F.when(F.col("variable") == name, F.col("value"))
    times = clean.groupBy("lat", "lon", "valid_time").agg(
        F.max(of("2t")).alias("t"), F.max(of("tp")).alias("rain"), F.max(of("10u")).alias("u"), F.max(of("10v")).alias("v")
    )
    celsius = kelvin_to_celsius("t")
    last_rain = F.max(F.when(F.col("rain").isNotNull(), F.struct("valid_time", "rain")))
    return times.groupBy(F.to_date("valid_time").alias("day"), "lat", "lon").agg(
        F.min(celsius).alias("t_min_c"), F.avg(celsius).alias("t_mean_c"), F.max(celsius).alias("t_max_c"),
        F.count("t").alias("n_temps"), (last_rain["rain"] * 1000).alias("rain_mm"), F.max(F.hypot("u", "v")).alias("wind_max"),
    )


def display_units(file: pd.DataFrame) -> pd.DataFrame:
    """The values of one delivery file in Celsius, hectopascals and millimetres; other units stay."""
    value, units = file["value"], file["units"]
    metres = (units == "m") & file["variable"].isin(["tp", "ro", "sf"])
    value = value.mask(units == "K", value - 273.15).mask(units == "Pa", value / 100).mask(metres, value * 1000)
    return file.assign(value=value)
