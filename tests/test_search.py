"""Searches with any mix of conditions, and positions numbered over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from eolake.operators.catalog import numbered, page, search
from eolake.operators.metrics import confusion_counts
from eolake.plans.catalogue import search_by_request

SCHEMA = (
    "item_id string, collection string, datetime timestamp_ntz, start_datetime timestamp_ntz, end_datetime timestamp_ntz, "
    "bbox array<double>, geometry struct<type:string,coordinates:array<array<array<double>>>>, cloud_cover double"
)


def test_numbers_follow_the_order_over_all_partitions(spark):
    rows = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(16)
    got = numbered(rows, [F.col("v").desc()]).collect()
    assert sorted((r["position"], r["v"]) for r in got) == [(i + 1, 999 - i) for i in range(1000)]
    assert numbered(rows.limit(0), [F.col("v")]).count() == 0


def test_search_applies_what_is_stated(spark):
    made = [("a", "X", 1, [0, 0, 1, 1], 5.0), ("b", "X", 2, [5, 5, 6, 6], None), ("c", "Y", 3, [0, 0, 9, 9], 1.0), ("d", "Y", None, None, 0.0)]
    rows = [(i, c, None, None, None, b and [float(x) for x in b], None, cloud, d) for i, c, d, b, cloud in made]
    items = spark.createDataFrame(rows, SCHEMA + ", day int")
    items = items.withColumn("datetime", F.make_timestamp_ntz(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    found = lambda **terms: [r["item_id"] for r in sorted(search(items, **terms).collect(), key=lambda r: r["position"])]
    assert found() == ["a", "b", "c", "d"]
    assert found(ids=["d", "a", "none"]) == ["a", "d"]
    assert found(ids=[]) == []
    assert found(collections=["X"], dates="2024-01-02T00:00:00Z/..") == ["b"]
    assert found(box=(0.5, 0.5, 2.0, 2.0)) == ["a", "c"]
    assert found(ring=[(5.5, 5.5), (7.0, 5.5), (7.0, 7.0), (5.5, 5.5)]) == ["b", "c"]
    assert found(where=[F.col("cloud_cover") < 3], order=[F.col("cloud_cover").desc()]) == ["c", "d"]
    assert found(order=[F.col("cloud_cover").asc_nulls_last()], limit=2) == ["d", "c"]


def test_requests_number_their_hits_from_one(spark):
    from conftest import data_root

    hits = search_by_request(spark, f"{data_root()}/sf0.01").collect()
    for name in ("ids", "area", "clear"):
        places = sorted(r["position"] for r in hits if r["request"] == name)
        assert places and places == list(range(1, len(places) + 1))


def test_deep_pages(spark):
    # Made-up rows.
    rows = spark.createDataFrame([(i * 7919 % 10007,) for i in range(10007)], "v int").repartition(5)
    for number in (1, 150, 201):
        got = sorted(map(tuple, page(rows, [F.col("v").asc()], number, 50).select("position", "v").collect()))
        assert got == [(v + 1, v) for v in range((number - 1) * 50, min(number * 50, 10007))]


def test_confusion_of_a_model_without_known_classes(spark):
    # Made-up predictions.
    preds = spark.createDataFrame([("new", 0, 1), ("new", 0, 1), ("old", 1, 1)], "model string, label int, predicted int")
    got = {tuple(r)[:3]: r["n"] for r in confusion_counts(preds, {"old": 2}).collect()}
    assert len(got) == 8 and got["new", 0, 1] == 2 and got["old", 1, 1] == 1 and sum(got.values()) == 3
