"""Files processed one by one, upload comparison, open properties and raster blocks on small made-up tables."""

from __future__ import annotations

import os

import pytest

from eolake.operators.catalog import property_fields
from eolake.operators.raster import majority_blocks
from eolake.operators.transfer import compare_trees, listed_files, write_send_list


def test_upload_states_and_send_list(spark, tmp_path):
    listing = [("d/", 0, ""), ("d/a", 1, "x"), ("d/a", 1, "x"), ("d/B", 2, "y"), ("d/b ", 3, None), ("d/c", 4, "z")]
    tree = listed_files(spark.createDataFrame(listing, "key string, size bigint, etag string"))
    held = [("d/a", 1, "x"), ("d/B", 2, "Y"), ("d/b", 3, "q"), ("other", 9, "o")]
    store = spark.createDataFrame(held, "key string, size bigint, etag string")
    compared = compare_trees(tree, store)
    states = {r["key"]: r["state"] for r in compared.collect()}
    assert states == {"d/a": "unchanged", "d/B": "changed", "d/b ": "new", "d/c": "new"} and compared.count() == 4
    send = lambda overwrite: {r["key"] for r in write_send_list(compared, str(tmp_path / "send"), overwrite).collect()}
    assert send(False) == {"d/b ", "d/c"} and send(True) == set(states)
    # Once everything was sent, nothing is left to do.
    assert {r["state"] for r in compare_trees(tree, tree).collect()} == {"unchanged"}


def test_open_properties_of_any_type(spark):
    texts = ['{"a": "x", "b": 1.5, "c": ["p", 2, null], "d": null}', '{"a": "[x]", "b": true, "c": "q"}', "[1]", "{", None, '{"a": {"k": 1}}']
    items = spark.createDataFrame([("C", t) for t in texts], "collection string, properties_json string")
    rows = {r["field"]: tuple(r)[2:] for r in property_fields(items).collect()}
    assert rows == {
        "a": ("enum", "scalar", ["[x]", "x", '{"k":1}']),
        "b": ("enum", "scalar", ["1.5", "true"]),
        "c": ("enum", "array", ["2", "p", "q"]),
        "d": ("none", "scalar", []),
    }


def test_flood_blocks(spark):
    # Scene A: 5 x 4 pixels in blocks of 2; scene B: pixels wider than a block.
    flooded = {(0, 0), (0, 1), (2, 0), (2, 3), (3, 2), (3, 3), (4, 0)}
    rows = [("A", r, c, int((r, c) in flooded), 2) for r in range(5) for c in range(4)] + [("B", 0, 0, 1, 0)]
    blocks = majority_blocks(spark.createDataFrame(rows, "scene_id string, row int, col int, m int, n int"), "m").collect()
    assert sorted(map(tuple, blocks)) == [("A", 0, 0, 1, 4), ("A", 0, 1, 0, 4), ("A", 1, 0, 0, 4), ("A", 1, 1, 1, 4)]
