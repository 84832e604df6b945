"""Jobs whose real tables hold no matching rows, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from helpers import write_table

from eolake.operators.cells import cell, cells_near, search_box, store_by_cell
from eolake.plans import catalogue, fields, models
from eolake.sources import read_table


def at(hour, day=1):
    return dt.datetime(2024, 6, day, hour)


def value(variable, lat, lon, hour, number, ingested=0):
    """One forecast value; `ingested` counts hours after the run."""
    row = {"variable": variable, "level_type": "sfc", "lat": lat, "lon": lon, "valid_time": at(hour), "value": number}
    return row | {"step_h": hour, "base_time": at(0), "units": "K", "ingested_at": at(ingested, 2), "source_file": "f"}


def test_temperature_meets_snow_change(spark, tmp_path):
    rows = [value("sd", 50.0, 8.0, h, v) for h, v in ((0, 1.0), (1, 1.5), (2, 3.0), (3, float("nan")))]
    rows += [value("2t", 50.0, 8.0, h, 270.0 + h) for h in range(3)] + [value("2t", 50.0, 8.0, 3, None)]
    rows += [value("2t", 50.0, 8.0, 2, 280.0, ingested=5), value("2t", 51.0, 8.0, 2, 1.0), value("sd", 52.0, 8.0, 2, 1.0)]
    write_table(spark, tmp_path, "grid_values", rows)
    got = [tuple(r) for r in fields.temperature_vs_snow_change(spark, str(tmp_path)).collect()]
    # The first time has no change; a missing value and a missing partner drop.
    assert sorted(got) == [(50.0, 8.0, at(1), 271.0, 0.5), (50.0, 8.0, at(2), 280.0, 1.5)]


def test_series_at_the_nearest_grid_point(spark, tmp_path):
    grid = [value("2t", lat, lon, h, lat + lon + h) for lat in (10.0, 10.5) for lon in (20.0, 20.5, 21.0) for h in (0, 1)]
    write_table(spark, tmp_path, "grid_values", grid)
    places = [(" Alpha", 10.1, 20.25), ("alpha", 10.1, 20.25), ("Beta", 10.5, 21.0), ("Outside", 10.1, 22.0)]
    keys = ("location", "lat", "lon")
    write_table(spark, tmp_path, "point_series", [dict(zip(keys, p)) | {"coverage_id": str(i)} for i, p in enumerate(places)])
    got = sorted(tuple(r) for r in fields.multi_point_series(spark, str(tmp_path)).collect())
    assert got == [
        (name, lat, lon, at(h), grid_lat, grid_lon, grid_lat + grid_lon + h)
        for name, lat, lon, grid_lat, grid_lon in (("alpha", 10.1, 20.25, 10.0, 20.0), ("beta", 10.5, 21.0, 10.5, 21.0))
        for h in (0, 1)
    ]


def test_items_by_properties(spark, tmp_path):
    texts = ['{"experiment":"ssp3","variable":"2t"}', '{"experiment":"SSP3","variable":"2t"}', '{"experiment":"ssp5"}', None]
    texts += ['{"experiment":"ssp5","variable":"2t"}', '{"experiment":null,"variable":"2t"}']
    rows = [{"item_id": str(i), "properties_json": t, "updated": at(0)} for i, t in enumerate(texts)]
    # A newer version of item 4 no longer matches.
    rows.append({"item_id": "4", "properties_json": "{}", "updated": at(1)})
    write_table(spark, tmp_path, "catalog_items", rows)
    got = [tuple(r) for r in catalogue.filter_items_query(spark, str(tmp_path)).collect()]
    assert got == [("0", "ssp3", "2t")]


def test_function_over_every_element(spark, tmp_path):
    rows = [{"sample_id": i, "grp": i % 2, "features": f} for i, f in enumerate([[1.0, 2.0], [float("nan"), 3.0], [4.0]])]
    write_table(spark, tmp_path, "training_samples", rows + rows[:1])
    got = sorted(tuple(r) for r in models.custom_function_map(spark, str(tmp_path)).collect())
    assert got == [(0, 3, 20.0), (1, 2, 8.0)]


def test_items_that_hold_an_area(spark, tmp_path):
    ring = catalogue.QUERY_SQUARE
    (west, east), (south, north) = ((min(v) - 1, max(v) + 1) for v in zip(*ring))
    square = lambda w, s, e, n: {"type": "Polygon", "coordinates": [[[w, s], [e, s], [e, n], [w, n], [w, s]]]}
    shapes = [square(west, south, east, north), square(west, south, east - 1.05, north), None]
    # A notch cuts into the last shape from above, through the area.
    middle = (west + east) / 2
    notch = [[west, south], [east, south], [east, north], [middle, south + 1.05], [west, north], [west, south]]
    shapes.append({"type": "Polygon", "coordinates": [notch]})
    rows = [{"item_id": str(i), "geometry": g, "updated": at(0)} for i, g in enumerate(shapes)]
    write_table(spark, tmp_path, "catalog_items", rows)
    assert [r["item_id"] for r in catalogue.items_containing_geometry(spark, str(tmp_path)).collect()] == ["0"]


def test_box_search_reads_only_near_files(spark, tmp_path):
    rng = random.Random(2)
    boxes = [None, [-180.0, -90.0, 180.0, 90.0], [0.0, 0.0, 0.0, 0.0], [170.0, 0.0, -170.0, 5.0]]
    for _ in range(400):
        w, s, size = rng.uniform(-180, 175), rng.uniform(-90, 85), rng.choice([0, 0.5, 5, 40])
        boxes.append([w, s, w + rng.random() * size, s + rng.random() * size])
    items = spark.createDataFrame(list(enumerate(boxes)), "item_id int, bbox array<double>")
    path = str(tmp_path / "items")
    store_by_cell(items, path)
    for box in [(10.0, -15.0, 20.0, -5.0), (-180.0, -90.0, 180.0, 90.0), (0.0, 0.0, 0.0, 0.0), (100.0, 20.0, 100.1, 20.1)]:
        want = {i for i, b in enumerate(boxes) if b and b[0] <= box[2] and b[2] >= box[0] and b[1] <= box[3] and b[3] >= box[1]}
        found = search_box(spark, path, items.schema, box)
        assert {r["item_id"] for r in found.collect()} == want
    cells = items.select(cell(items["bbox"])).distinct().count()
    assert len(found.inputFiles()) >= 1 and len(set(cells_near(*box))) < 70 < cells


def test_mosaic_takes_the_clearest_scene(spark, tmp_path):
    box = [0.0, 0.0, 0.375, 0.2]
    keys = ("item_id", "cloud_cover", "datetime", "bbox", "updated")
    rows = [("a", 10.0, at(1), box, at(0)), ("b", 5.0, at(2), box, at(0)), ("b", 50.0, at(2), box, at(1))]
    # As clear as "a" and later; missing cloud cover, time or place; another month; between two centres.
    rows += [("c", 10.0, at(3), [0.2, 0.1, 0.4, 0.2], at(0)), ("d", float("nan"), at(3), box, at(0)), ("e", 1.0, None, box, at(0))]
    rows += [("f", 1.0, at(3), None, at(0)), ("g", 7.0, dt.datetime(2024, 7, 1), [0.1, 0.1, 0.2, 0.2], at(0))]
    rows += [("h", 0.0, at(3), [0.13, 0.13, 0.14, 0.14], at(0))]
    write_table(spark, tmp_path, "catalog_items", [dict(zip(keys, r)) for r in rows])
    got = sorted(tuple(r) for r in catalogue.clear_mosaic_plan(spark, str(tmp_path)).collect())
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    assert got == [(june, 0.125, 0.125, "a", 10.0, 2), (june, 0.125, 0.375, "c", 10.0, 3), (july, 0.125, 0.125, "g", 7.0, 1)]
    ordered = catalogue.scenes_to_order(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in ordered) == [(june, "a"), (june, "c"), (july, "g")]


def test_radar_meets_optical_scenes(spark, tmp_path):
    keys = ("item_id", "instrument", "datetime", "bbox", "cloud_cover", "updated")
    rows = [("r", " C-SAR", at(12, 2), [0.0, 0.0, 9.0, 9.0], None, at(0))]
    rows += [("inside", "msi", at(12, 3), [4.0, 4.0, 4.5, 4.5], 3.0, at(0)), ("corner", "MSI", at(6, 2), [9.0, 9.0, 10.0, 10.0], None, at(0))]
    rows += [("around", "msi", at(12, 1), [-9.0, -9.0, 30.0, 30.0], 1.0, at(0)), ("late", "msi", at(13, 3), [0.0, 0.0, 9.0, 9.0], 1.0, at(0))]
    rows += [("beside", "msi", at(12, 2), [9.1, 0.0, 10.0, 9.0], 1.0, at(0)), ("nowhere", "msi", at(12, 2), None, 1.0, at(0))]
    write_table(spark, tmp_path, "catalog_items", [dict(zip(keys, r)) for r in rows])
    got = sorted(tuple(r) for r in catalogue.scene_matchups(spark, str(tmp_path)).collect())
    assert got == [("r", "around", -24.0, 1.0), ("r", "corner", -6.0, None), ("r", "inside", 24.0, 3.0)]
