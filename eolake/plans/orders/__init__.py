"""Jobs over the order status feed (`order_events`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eolake.operators.orders import latest_status, order_readiness, order_value_maps, silent_sessions
from eolake.sources import read_table
from eolake.streaming import orders as streams


def orders_ready(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether every product of each order has succeeded, from each product's latest status."""
    return order_readiness(latest_status(read_table(spark, sf_dir, "order_events")))


def product_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch twin of the status stream: latest status per product."""
    return latest_status(read_table(spark, sf_dir, "order_events"))


def product_status_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest status per product maintained by a stream over the event table."""
    return streams.product_status_stream(spark, sf_dir)


def order_timeouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products silent for 300 s in a non-terminal status, found by a session-window stream."""
    return streams.order_timeouts(spark, sf_dir)


def order_timeouts_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch twin of the timeout stream."""
    return silent_sessions(read_table(spark, sf_dir, "order_events"))


def order_value_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """JSON maps of order id to number of events, with the total of each and of all."""
    return order_value_maps(read_table(spark, sf_dir, "order_events"))
