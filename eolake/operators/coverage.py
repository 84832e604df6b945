"""Which scenes cover which ground: mosaics of the clearest scenes, and pairs of scenes over the same place.

Footprints are put into square cells first, so only scenes near each other are ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eolake.functions.geometry import point_in_ring_column, rings_intersect
from eolake.operators.catalog import footprint, item_time

DAY_HOURS = 24


def _reach(axis: int) -> tuple[Column, Column]:
    """Least and greatest coordinate of column `ring` along an axis (0: lon, 1: lat)."""
    along = F.transform("ring", lambda p: F.get(p, F.lit(axis)))
    return F.array_min(along), F.array_max(along)


def scenes(items: DataFrame) -> DataFrame:
    """Dated items with a footprint: item_id, time, ring, cloud_cover and instrument."""
    found = items.select("item_id", item_time().alias("time"), footprint().alias("ring"), "cloud_cover", "instrument")
    return found.where(F.col("time").isNotNull() & F.col("ring").isNotNull())


def clear_mosaic(found: DataFrame, cell: float = 0.25) -> DataFrame:
    """The scene with the fewest clouds for each month and cell of `cell` degrees, and how many there are.

    A scene covers a cell whose centre lies in its footprint or on its edge.  Ties go to the latest scene,
    then to the smallest id; scenes without a cloud cover take no part.
    """
    half = cell / 2

    def centres(axis: int) -> Column:
        least, most = _reach(axis)
        first, last = F.ceil((least - half) / cell), F.floor((most - half) / cell)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    placed = found.where(~F.isnan("cloud_cover") & F.col("cloud_cover").isNotNull()).withColumn("_row", centres(1)).withColumn("_col", centres(0))
    placed = placed.withColumn("lat", F.col("_row") * cell + half).withColumn("lon", F.col("_col") * cell + half)
    covered = placed.where(point_in_ring_column(F.col("lon"), F.col("lat"), F.col("ring")))
    order = F.struct("cloud_cover", -F.unix_micros(F.col("time").cast("timestamp")), "item_id")
    best = covered.groupBy(F.trunc("time", "month").alias("month"), "lat", "lon").agg(
        F.min(order).alias("best"), F.count("*").alias("n_scenes")
    )
    return best.select("month", "lat", "lon", "best.item_id", "best.cloud_cover", "n_scenes")


def matchups(left: DataFrame, right: DataFrame, hours: int = DAY_HOURS, cell: float = 2.0) -> DataFrame:
    """Pairs of scenes whose footprints share a point and whose times differ by at most `hours`.

    Columns: left_id, right_id, hours_apart (right minus left) and cloud_cover of the right scene.  Both
    sides meet in the cells of `cell` degrees and the spans of `hours` that they touch.  A pair that meets in
    several cells counts in the one that holds the south-west corner of what their boxes share.
    """
    micros = F.unix_micros(F.col("time").cast("timestamp"))
    span = hours * 3_600_000_000

    def placed(side: DataFrame, name: str, spans: Column) -> DataFrame:
        out = side.withColumn("_span", F.explode(spans))
        for axis in (0, 1):
            first, last = (F.floor(x / cell) for x in _reach(axis))
            out = out.withColumn(f"_first{axis}", first).withColumn(f"_cell{axis}", F.explode(F.sequence(first, last)))
        own = {"item_id": "id", "ring": "ring", "cloud_cover": "cloud", "_first0": "first0", "_first1": "first1"}
        return out.select(
            "_span", "_cell0", "_cell1", micros.alias(f"{name}_us"), *(F.col(k).alias(f"{name}_{v}") for k, v in own.items())
        )

    number = F.floor(micros / span)
    pairs = placed(left, "left", F.sequence(number - 1, number + 1)).join(
        placed(right, "right", F.array(number)), ["_span", "_cell0", "_cell1"]
    )
    apart = F.col("right_us") - F.col("left_us")
    once = F.lit(True)
    for axis in (0, 1):
        once = once & (F.col(f"_cell{axis}") == F.greatest(f"left_first{axis}", f"right_first{axis}"))
    near = pairs.where(once & (F.abs(apart) <= span))
    return near.where(rings_intersect(F.col("left_ring"), F.col("right_ring"))).select(
        "left_id", "right_id", (apart / 3.6e9).alias("hours_apart"), F.col("right_cloud").alias("cloud_cover")
    )
