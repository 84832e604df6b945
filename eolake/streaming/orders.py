"""Streams over order status events: latest status per product and silent (timed-out) products."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eolake.operators.orders import TERMINAL_STATUSES, latest_status_aggs, normalise_status
from eolake.session import work_dir
from eolake.sources import stream_table
from eolake.streaming.sinks import MergedTable, run_available

STATUS = "product_id string, order_id string, status string, last_time timestamp_ntz, n_events bigint"
# One session of a product: its times in microseconds, and its last event.  States hold them as JSON text.
SESSION = (("start", "bigint"), ("end", "bigint"), ("event_id", "bigint"), ("status", "string"), ("order_id", "string"))


def product_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest status of every product from the event stream; return the current table.

    Per-product state (newest event by time then id, event count) lives in the stream's state store
    and survives restarts through the checkpoint; changed rows replace the earlier ones of their product in a
    stored table.  No watermark is set, so an event counts however late it arrives.
    """
    root = work_dir(spark, "product_status", data_dir)
    current = MergedTable(f"{root}/current", STATUS, ["product_id"])
    ev = stream_table(spark, data_dir, "order_events").withColumn("status", normalise_status("status"))
    ev = ev.dropDuplicates(["event_id"])
    agg = ev.groupBy("product_id").agg(*latest_status_aggs(), F.count("*").alias("n_events"))
    out = agg.select(
        "product_id", F.col("_latest.order_id").alias("order_id"), F.col("_latest.status").alias("status"),
        F.col("_latest.event_time").alias("last_time"), "n_events",
    )
    store = lambda batch, batch_id: current.add(batch_id, batch)
    run_available(out, "product_status", f"{root}/checkpoint", store, "update")
    return current.read(spark)


def merge_sessions(sessions: Iterable[tuple], gap: int) -> list[tuple]:
    """Join sessions (start, end, event id, status, order id) that lie at most `gap` apart; the later event stays."""
    merged: list[tuple] = []
    for session in sorted(sessions, key=lambda s: s[:3]):
        if merged and session[0] - merged[-1][1] <= gap:
            last = max(merged[-1], session, key=lambda s: s[1:3])
            merged[-1] = (merged[-1][0], *last[1:])
        else:
            merged.append(session)
    return merged


def order_timeouts(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Products whose feed went silent for `gap_seconds` while not in a terminal status.

    The stream keeps the sessions of each product as state.  An event makes a session of its own and is joined
    with those near it, so late events extend or connect sessions and copies change nothing; only products with
    new events are read.  A session is given out once the newest event of the whole feed is `gap_seconds` later.
    """
    root = work_dir(spark, "product_sessions", data_dir, str(gap_seconds))
    current = MergedTable(f"{root}/current", "product_id string, sessions string", ["product_id"])
    gap = gap_seconds * 1_000_000

    def update(key: tuple, events: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        sessions = [tuple(session) for session in json.loads(state.get[0])] if state.exists else []
        for part in events:
            new = part[["time", "time", "event_id", "status", "order_id"]].itertuples(index=False, name=None)
            sessions = merge_sessions([*sessions, *new], gap)
        text = json.dumps(sessions)
        state.update((text,))
        yield pd.DataFrame({"product_id": [key[0]], "sessions": [text]})

    events = stream_table(spark, data_dir, "order_events").where("event_time is not null").select(
        "product_id",
        F.unix_micros(F.col("event_time").cast("timestamp")).alias("time"),
        "event_id",
        normalise_status("status").alias("status"),
        "order_id",
    )
    changed = events.groupBy("product_id").applyInPandasWithState(
        update, "product_id string, sessions string", "sessions string", "update", GroupStateTimeout.NoTimeout
    )
    store = lambda batch, batch_id: current.add(batch_id, batch)
    run_available(changed, "order_timeouts", f"{root}/checkpoint", store, "update")

    # A session is a JSON array in the order of its fields.
    parts = F.from_json("sessions", "array<array<string>>")
    session = lambda p: F.struct(*(p[i].cast(kind).alias(name) for i, (name, kind) in enumerate(SESSION)))
    products = current.read(spark).select("product_id", F.transform(parts, session).alias("sessions"))
    newest = products.agg(F.max(F.array_max("sessions.end"))).first()[0]
    closed = products.select("product_id", F.inline("sessions")).where(F.col("end") <= F.lit(newest).cast("bigint") - gap)
    moment = lambda name: F.timestamp_micros(name).cast("timestamp_ntz")
    return closed.where(~F.col("status").isin(TERMINAL_STATUSES)).select(
        "product_id", "order_id", moment("start").alias("session_start"), moment("end").alias("last_time"), "status"
    )
