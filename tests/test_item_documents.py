"""Item documents and order value maps from a few rows made up for the test."""

from __future__ import annotations

import json

from eolake.operators.orders import order_value_maps

SCHEMA = """collection_id string, folder string, level string, item_id string, datetime timestamp_ntz,
start_datetime timestamp_ntz, end_datetime timestamp_ntz, properties map<string,string>, config_text string,
item_date_override string, assets map<string,struct<href:string,type:string,roles:array<string>>>"""


def test_order_value_maps(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None)]
    events = spark.createDataFrame(rows, "event_id long, order_id string")
    for size in (1, 1000):
        got = order_value_maps(events, size).collect()
        maps = [r for r in got if r["map_no"] is not None]
        entries = [json.loads(r["values_json"]) for r in maps]
        assert {k: v for m in entries for k, v in m.items()} == {"a": 2, "b": 1, "c": 1}
        assert [r["total"] for r in maps] == [sum(m.values()) for m in entries]
        assert [r["total"] for r in got if r["map_no"] is None] == [4]
    assert [r["total_text"] for r in order_value_maps(events.limit(0)).collect()] == ["0.00"]
