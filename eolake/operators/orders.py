"""Operators on order status events: status normalisation, latest status, readiness, silent sessions.

The batch operators here are the twins of the streaming jobs in `eolake.streaming`: the same
aggregation expressions run over a static table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Status spellings folded onto one vocabulary.
STATUS_ALIASES = {"in_progress": "shipping", "completed": "succeeded"}
TERMINAL_STATUSES = ["succeeded", "failed"]


def normalise_status(c: Column | str = "status") -> Column:
    """Trimmed, lower-cased status with aliases folded (in_progress -> shipping, completed -> succeeded)."""
    s = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    out = s
    for alias, canonical in STATUS_ALIASES.items():
        out = F.when(s == alias, F.lit(canonical)).otherwise(out)
    return out


def latest_status_aggs() -> list[Column]:
    """Aggregates of the newest event per group: greatest event_time, then greatest event_id."""
    newest = F.max_by(
        F.struct(F.col("order_id"), F.col("status"), F.col("event_time")),
        F.struct(F.col("event_time"), F.col("event_id")),
    )
    return [newest.alias("_latest")]


def latest_status(events: DataFrame) -> DataFrame:
    """Latest normalised status of every product, with its order, time and distinct event count."""
    ev = events.withColumn("status", normalise_status("status"))
    out = ev.groupBy("product_id").agg(*latest_status_aggs(), F.count_distinct("event_id").alias("n_events"))
    return out.select(
        "product_id", F.col("_latest.order_id").alias("order_id"), F.col("_latest.status").alias("status"),
        F.col("_latest.event_time").alias("last_time"), "n_events",
    )


def order_readiness(products: DataFrame) -> DataFrame:
    """Per order: products, succeeded, failed, and whether every product has succeeded."""
    return products.groupBy("order_id").agg(
        F.count("*").alias("n_products"),
        F.count_if(F.col("status") == "succeeded").alias("n_succeeded"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
    ).withColumn("ready", F.col("n_succeeded") == F.col("n_products"))


def silent_sessions(events: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Batch twin of the timeout stream: sessions of each product closed by `gap_seconds` of silence
    that end in a non-terminal status.

    Events of a product form a session while consecutive gaps are at most the gap.  A session is
    closed when the next event of the product, or the end of the table (its greatest event_time),
    is at least the gap after the session's last event.
    """
    ev = events.dropDuplicates(["event_id"]).withColumn("status", normalise_status("status"))
    w = Window.partitionBy("product_id").orderBy("event_time", "event_id")
    gap = F.col("event_time").cast("timestamp").cast("double") - F.lag(F.col("event_time").cast("timestamp")).over(w).cast("double")
    marked = ev.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    marked = marked.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = marked.groupBy("product_id", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("last_time"),
        F.max_by(F.struct("status", "order_id"), F.struct("event_time", "event_id")).alias("_last"),
    )
    # One-row table (the global greatest time), attached by a constant key and broadcast.
    end_of_table = ev.agg(F.max("event_time").alias("_end")).withColumn("_k", F.lit(1))
    closed = sessions.withColumn("_k", F.lit(1)).join(F.broadcast(end_of_table), on="_k").filter(
        F.col("_end").cast("timestamp").cast("double") - F.col("last_time").cast("timestamp").cast("double") >= gap_seconds
    )
    return closed.filter(~F.col("_last.status").isin(TERMINAL_STATUSES)).select(
        "product_id", F.col("_last.order_id").alias("order_id"), "session_start", "last_time",
        F.col("_last.status").alias("status"),
    )


def order_value_maps(events: DataFrame, orders_per_map: int = 1000) -> DataFrame:
    """JSON maps of order id -> events recorded for it, each parsed back and totalled.

    Orders are spread over maps of about `orders_per_map` entries, so no map grows with the feed.  The
    row with `map_no` NULL has the total of all maps.
    """
    values = events.groupBy("order_id").agg(F.count_distinct("event_id").cast("double").alias("value"))
    values = values.filter(F.col("order_id").isNotNull())
    # One-row table (the number of maps), attached by a constant key and broadcast.
    maps = values.agg(F.greatest(F.ceil(F.count("*") / orders_per_map), F.lit(1)).alias("_maps")).withColumn("_k", F.lit(1))
    numbered = values.withColumn("_k", F.lit(1)).join(F.broadcast(maps), on="_k")
    numbered = numbered.groupBy(F.pmod(F.xxhash64("order_id"), "_maps").alias("map_no"))
    texts = numbered.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(F.struct("order_id", "value"))))).alias("values_json"))
    parsed = F.map_values(F.from_json("values_json", "map<string,double>"))
    totals = texts.select("map_no", "values_json", F.aggregate(parsed, F.lit(0.0), lambda acc, x: acc + x).alias("total"))
    overall = totals.agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))
    both = totals.unionByName(overall, allowMissingColumns=True)
    return both.select("map_no", "values_json", "total", F.format_number("total", 2).alias("total_text"))
