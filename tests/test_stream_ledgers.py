"""What streams hand on and keep: once per message, the same after a restart, and cheap to read after many batches.

Messages and events are made up for these tests.
"""

from __future__ import annotations

import os

import pytest

from eolake.plans.notifications import LISTENER_REQUEST
from eolake.sources import SCHEMAS
from eolake.streaming.notifications import forecast_completeness, notification_listener
from eolake.streaming.orders import merge_sessions
from eolake.streaming.sinks import MergedTable

RUN = "2024-06-12 12:00:00"


def messages(spark, root, rows):
    """Add a delivery of (msg_id, received_at, param, step) to the notifications under `root`."""
    given = spark.createDataFrame(rows, "msg_id bigint, received_at string, param string, step string")
    fields = {"class": "'d1'", "expver": "'0001'", "stream": "' OPER'", "type": "'fc'", "levtype": "'sfc'"}
    fields |= {"received_at": "received_at::timestamp_ntz", "date": "'20240612'", "time": "'1200'"}
    names = [field.split()[0] for field in SCHEMAS["notifications"].split(", ")]
    given.selectExpr(*(f"{fields.get(n, n)} as {n}" for n in names)).coalesce(1).write.mode("append").parquet(
        f"{root}/notifications.parquet"
    )


def calls(folder):
    return sorted(line for name in os.listdir(folder) for line in open(f"{folder}/{name}").read().split())


def recorder(folder):
    """A callback that writes each call to a file of its process and returns columns of its own."""
    os.makedirs(folder)

    def record(message):
        with open(f"{folder}/{os.getpid()}", "a") as fh:
            fh.write(f"{message.get('msg_id', message['param'])}\n")
        return {"param": message["param"], "note": "seen"}

    return record


def test_callback_runs_once_per_message(spark, tmp_path, monkeypatch):
    root, log = str(tmp_path / "hub"), str(tmp_path / "calls")
    listen = lambda: notification_listener(
        spark, root, LISTENER_REQUEST, "2024-06-10", "2024-06-20", callback, "param string, note string"
    )
    callback = recorder(log)
    messages(spark, root, [(1, RUN, "167", "0"), (1, RUN, "167", "0"), (2, RUN, "168", "6"), (3, RUN, "169", None)])
    add = MergedTable.add

    def fail_after(self, batch_id, rows):
        add(self, batch_id, rows)
        raise RuntimeError("stopped before the stream noted the batch as done")

    monkeypatch.setattr(MergedTable, "add", fail_after)
    with pytest.raises(Exception):
        listen()
    monkeypatch.setattr(MergedTable, "add", add)
    assert sorted(listen().collect()) == [("167", "seen"), ("168", "seen"), ("169", "seen")]
    messages(spark, root, [(2, RUN, "168", "6"), (4, RUN, "170", "6")])
    assert listen().count() == 4
    assert calls(log) == ["1", "2", "3", "4"]


@pytest.mark.parametrize("late_first", [False, True])
def test_completeness_of_a_run(spark, tmp_path, late_first):
    root, log = str(tmp_path / "hub"), str(tmp_path / "calls")
    first = [(step, f"2024-06-12 13:{step // 2:02}:00", "167", str(step)) for step in range(0, 49, 6)]
    second = [(step, f"2024-06-12 14:{step // 2:02}:00", "167", str(step)) for step in range(54, 97, 6)]
    second += [(200, RUN, "168", "6"), (201, RUN, "168", None), (202, RUN, "168", "7"), (203, RUN, "169", "0")]
    callback = recorder(log)
    for delivery in (second, first) if late_first else (first, second):
        messages(spark, root, delivery)
        runs, told = forecast_completeness(spark, root, LISTENER_REQUEST, callback=callback, schema="param string, note string")
        assert told.count() == (delivery is (first if late_first else second))
    # Steps announced again do not complete a run twice.
    messages(spark, root, first)
    runs, told = forecast_completeness(spark, root, LISTENER_REQUEST, callback=callback, schema="param string, note string")
    rows = {r["param"]: r for r in runs.collect()}
    assert len(rows) == runs.count() == 3
    assert rows["167"][2:5] == (17, [], 96) and str(rows["167"]["complete_at"]) == "2024-06-12 14:48:00"
    assert rows["168"][2:] == (1, [0, *range(12, 97, 6)], None, None)
    assert rows["169"][2:] == (1, list(range(6, 97, 6)), 0, None)
    assert [tuple(r) for r in told.collect()] == [("167", "seen")]
    assert calls(log) == ["167"]


def test_many_batches_stay_few_parts(spark, tmp_path):
    table = MergedTable(str(tmp_path / "table"), "k int, v int", ["k"], fan=3)
    assert table.read(spark).count() == 0 and not table.has(spark, 0)
    for batch in range(10):
        table.add(batch, spark.createDataFrame([(batch % 4, batch), (9, batch)], "k int, v int").coalesce(1))
        # A batch that is written again replaces its first attempt.
        if batch in (2, 5, 9):
            table.add(batch, spark.createDataFrame([(batch % 4, batch), (9, -batch)], "k int, v int").coalesce(1))
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 8), (1, 9), (2, 6), (3, 7), (9, -9)]
    assert len(table._head(spark)["parts"]) <= 4
    assert table.has(spark, 9) and not table.has(spark, 10)


def test_sessions_join_when_a_late_event_connects_them():
    early, late = (0, 100, 1, "queued", "o"), (500, 600, 3, "shipping", "o")
    assert merge_sessions([late, early], 300) == [early, late]
    assert merge_sessions([late, early, (300, 300, 2, "queued", "o")], 300) == [(0, 600, 3, "shipping", "o")]
    assert merge_sessions([early, (0, 0, 7, "failed", "o"), (100, 100, 9, "failed", "o")], 300) == [(0, 100, 9, "failed", "o")]
