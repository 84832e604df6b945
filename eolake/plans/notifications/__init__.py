"""Jobs over data-availability notifications (`notifications`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eolake.functions.times import parse_day
from eolake.functions.values import ts
from eolake.sources import read_table
from eolake.streaming import notifications as streams
from eolake.streaming.notifications import request_matches

LISTENER_REQUEST = {"class": "d1", "expver": "0001", "stream": "oper", "type": "fc", "levtype": "sfc"}


def notification_listener(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages of one listener request dated 2024-06-10..20, handed on once each by a stream."""
    return streams.notification_listener(spark, sf_dir, LISTENER_REQUEST, "2024-06-10", "2024-06-20")


def notification_listener_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch twin of the listener stream."""
    msgs = read_table(spark, sf_dir, "notifications").withColumn("day", parse_day(F.col("date")))
    kept = msgs.filter(
        request_matches(LISTENER_REQUEST)
        & F.col("day").between(F.lit("2024-06-10").cast("date"), F.lit("2024-06-20").cast("date"))
    ).dropDuplicates(["msg_id"])
    return kept.select("msg_id", F.date_format("day", "yyyy-MM-dd").alias("date_iso"), "time", "step", "param")


def forecast_completeness_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the steps 0, 6, ... 96 of each forecast run and parameter are complete, and since when, by a stream."""
    return streams.forecast_completeness(spark, sf_dir, LISTENER_REQUEST)[0]


def latest_available_date(spark: SparkSession, sf_dir: str, now: str = "2024-07-20 12:00:00", days: int = 14) -> DataFrame:
    """Data dates announced within `days` before `now`, with message counts and the latest flagged."""
    msgs = read_table(spark, sf_dir, "notifications")
    day = parse_day(F.col("date"), ("yyyyMMdd",))
    at = day.cast("timestamp_ntz")
    kept = msgs.filter((at >= ts(now) - F.make_dt_interval(F.lit(days))) & (at <= ts(now)))
    per_day = kept.groupBy(day.alias("date")).agg(F.count_distinct("msg_id").alias("n_messages"))
    # At most `days` + 1 rows remain, so one window over them is cheap.
    latest = F.max("date").over(Window.partitionBy())
    return per_day.withColumn("is_latest", F.col("date") == latest)
