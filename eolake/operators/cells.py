"""A stored catalogue laid out by place, so that a box search opens only the files near the box.

The world is divided into cells, each level into four times as many as the one before.  An item lies in the
finest cell that is at least as large as its box and holds the box's centre, so it never reaches further than half a
cell beyond it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eolake.operators.catalog import bbox_matches

LEVELS = 5
SHIFT = 1e-9


def cell(bbox: Column, levels: int = LEVELS) -> Column:
    """The cell of a box [west, south, east, north] as level_column_row; NULL without a box."""
    west, south, east, north = (F.get(bbox, i) for i in range(4))
    fits = lambda level: east.between(west, west + 360 / 2**level) & north.between(south, south + 180 / 2**level)
    level = sum((F.when(fits(level), 1).otherwise(0) for level in range(1, levels + 1)), F.lit(0))
    step = F.pow(F.lit(2.0), level)
    column = F.floor(((west + east) / 2 + 180) / 360 * step)
    row = F.floor(((south + north) / 2 + 90) / 180 * step)
    # Boxes of any other kind lie in the one cell of level 0, which every search reads.
    place = F.when(level == 0, F.lit("0_0_0")).otherwise(F.concat_ws("_", level.cast("int"), column, row))
    return F.when(bbox.isNotNull(), place)


def cells_near(west: float, south: float, east: float, north: float, levels: int = LEVELS) -> list[str]:
    """All cells whose items can touch a box; their number depends on the levels only."""
    found = ["0_0_0"]
    for level in range(1, levels + 1):
        near = lambda low, high, world: range(
            math.ceil((low + world / 2) / world * 2**level - 1.5 - SHIFT),
            math.floor((high + world / 2) / world * 2**level + 0.5 + SHIFT) + 1,
        )
        found += [f"{level}_{x}_{y}" for x in near(west, east, 360) for y in near(south, north, 180)]
    return found


def store_by_cell(items: DataFrame, path: str) -> None:
    """Write items (one record each) as the search table at `path`, one folder per cell."""
    placed = items.withColumn("cell", cell(F.col("bbox"))).hint("rebalance", F.col("cell"))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("cell").parquet(path)


def search_box(spark: SparkSession, path: str, schema: StructType, box: tuple[float, float, float, float]) -> DataFrame:
    """Items of the search table at `path` whose box touches `box`; other cells' files are not opened."""
    stored = spark.read.schema(StructType([*schema.fields, StructField("cell", StringType())])).parquet(path)
    return stored.where(F.col("cell").isin(cells_near(*box)) & bbox_matches(*box)).drop("cell")
