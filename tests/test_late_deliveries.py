"""Streams over tables that arrive in two deliveries, with a restart between them, miss and repeat nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eolake.operators.orders import latest_status, silent_sessions
from eolake.plans.notifications import notification_listener
from eolake.sources import read_table
from eolake.streaming.orders import order_timeouts, product_status_stream


def deliveries(table, key, root, name, late_first):
    """Write half of the rows, yield, then add the other half."""
    halves = [table.where(F.xxhash64(key) % 2 == 0), table.where(F.xxhash64(key) % 2 != 0)]
    for half in reversed(halves) if late_first else halves:
        half.coalesce(2).write.mode("append").parquet(f"{root}/{name}.parquet")
        yield


@pytest.mark.parametrize("late_first", [False, True])
def test_order_streams_equal_batch(spark, sf_tiny, tmp_path, late_first):
    events = read_table(spark, sf_tiny, "order_events")
    for _ in deliveries(events, "event_id", tmp_path, "order_events", late_first):
        status = product_status_stream(spark, str(tmp_path))
        silent = order_timeouts(spark, str(tmp_path))
    want = latest_status(events)
    assert sorted(status.select(want.columns).collect()) == sorted(want.collect()) != []
    assert sorted(silent.collect()) == sorted(silent_sessions(events).collect()) != []


def test_messages_are_handed_on_once(spark, sf_small, tmp_path):
    messages = read_table(spark, sf_small, "notifications")
    for _ in deliveries(messages, "received_at", tmp_path, "notifications", True):
        got = notification_listener(spark, str(tmp_path))
    assert sorted(got.collect(), key=str) == sorted(notification_listener(spark, sf_small).collect(), key=str) != []
