"""Jobs over the harvested item catalogue (`catalog_items`) and the collection records (`collections`).

Item jobs work on the newest version of every item.  Search parameters are plain keyword values;
each job is one DataFrame plan in which Catalyst merges and pushes the predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from eolake.functions.values import ts
from eolake.operators.catalog import (
    bbox_matches,
    compare,
    contains_polygon,
    facets,
    first_link,
    footprint,
    intersects_polygon,
    item_time,
    largest_collections,
    latest_items,
    links_without,
    page,
    parse_interval,
    property_equals,
    property_fields,
    property_value,
    ranked,
    search,
    span_overlaps,
    text_match,
)
from eolake.operators.cells import search_box, store_by_cell
from eolake.operators.coverage import clear_mosaic, matchups, scenes
from eolake.operators.ingest import upsert_items
from eolake.session import work_dir
from eolake.sources import read_table

# Datetime filters in STAC text form: closed, open end, open start, instant.
DATETIME_FILTERS = [
    "2024-01-01T00:00:00Z/2024-01-31T23:59:59Z",
    "2024-02-15T00:00:00Z/..",
    "../2023-01-05T00:00:00Z",
    "2023-06-01T00:00:00Z",
]
# Query box [west, south, east, north] and query polygons, rings of (lon, lat).
QUERY_BOX = (10.0, -15.0, 20.0, -5.0)
SEARCH_BOX = (0.0, -20.0, 36.0, 0.0)
QUERY_TRIANGLE = [(10.0, -15.0), (20.0, -15.0), (15.0, -5.0), (10.0, -15.0)]
QUERY_SQUARE = [(5.0, -10.0), (5.2, -10.0), (5.2, -9.8), (5.0, -9.8), (5.0, -10.0)]
# Collection of the search for clear scenes.
OPTICAL_COLLECTION = "EO.OPTA.DAT.OPTICAL_MSI.L2A"
# Free-text queries over collections: alternatives, required terms, a quoted phrase.
TEXT_QUERIES = ["radar,ocean", "climate AND level 2", '"optical multispectral"']


def items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest version of every catalogue item."""
    return latest_items(read_table(spark, sf_dir, "catalog_items"))


def filter_items_datetime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items whose time span overlaps each datetime filter, one row per (filter text, item)."""
    matches = F.array(*[
        F.when(span_overlaps(*parse_interval(text)), F.lit(text)) for text in DATETIME_FILTERS
    ])
    return (
        items(spark, sf_dir)
        .select(F.explode(F.array_compact(matches)).alias("filter"), "item_id")
    )


def filter_items_bbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items whose bbox touches or overlaps the query box."""
    return items(spark, sf_dir).filter(bbox_matches(*QUERY_BOX)).select("item_id", "collection")


def stored_items_near_box(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items touching the search box, from a stored catalogue of which only the files near the box are read."""
    latest = items(spark, sf_dir)
    target = work_dir(spark, "items_by_cell", sf_dir)
    store_by_cell(latest, target)
    return search_box(spark, target, latest.schema, SEARCH_BOX).select("item_id", "collection", "bbox", "updated")


def filter_items_intersects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items whose footprint (geometry ring, else bbox ring) intersects the query triangle."""
    return items(spark, sf_dir).filter(intersects_polygon(QUERY_TRIANGLE)).select("item_id")


def items_containing_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items whose footprint holds the whole query square."""
    return items(spark, sf_dir).filter(contains_polygon(QUERY_SQUARE)).select("item_id")


def filter_items_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items with experiment in (ssp3, ssp5) and variable 2t in their properties."""
    cond = property_equals("experiment", ["ssp3", "ssp5"]) & property_equals("variable", "2t")
    return items(spark, sf_dir).filter(cond).select(
        "item_id", property_value("experiment").alias("experiment"), property_value("variable").alias("variable")
    )


def low_cloud_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items with cloud cover below 20."""
    return items(spark, sf_dir).filter(compare("cloud_cover", "lt", 20.0)).select("item_id", "collection", "cloud_cover")


def items_sorted_limit(spark: SparkSession, sf_dir: str, limit: int = 20) -> DataFrame:
    """First items of the largest collection by cloud cover ascending and by date descending."""
    latest = items(spark, sf_dir)
    coll = latest.join(F.broadcast(largest_collections(latest, 1)), on="collection")
    by_cloud = ranked(coll, [F.col("cloud_cover").asc_nulls_last(), F.col("item_id").asc()], limit)
    by_date = ranked(coll, [item_time().desc_nulls_last(), F.col("item_id").asc()], limit)
    return (
        by_cloud.select(F.lit("cloud_asc").alias("sort"), "rank", "item_id")
        .unionByName(by_date.select(F.lit("date_desc").alias("sort"), "rank", "item_id"))
    )


def items_page(spark: SparkSession, sf_dir: str, number: int = 3, size: int = 50) -> DataFrame:
    """Page 3 (50 per page) of the catalogue in (collection, date, id) order."""
    order = [F.col("collection").asc(), item_time().asc_nulls_last(), F.col("item_id").asc()]
    return page(items(spark, sf_dir), order, number, size).select("position", "item_id")


def property_filter_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open properties that each collection can be filtered by, with their type and allowed values."""
    return property_fields(items(spark, sf_dir))


def count_matched_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches of a datetime + bbox search per collection, plus the total under a NULL collection."""
    hits = items(spark, sf_dir).filter(
        span_overlaps("2024-01-01 00:00:00", "2024-06-30 23:59:59") & bbox_matches(*SEARCH_BOX)
    )
    total = hits.agg(F.lit(None).cast("string").alias("collection"), F.count("*").alias("n"))
    return hits.groupBy("collection").agg(F.count("*").alias("n")).unionByName(total)


def latest_product(spark: SparkSession, sf_dir: str, text: str = "RADAR_01") -> DataFrame:
    """The newest item whose id contains `text`."""
    hits = items(spark, sf_dir).filter(F.col("item_id").contains(text))
    top = hits.orderBy(item_time().desc_nulls_last(), F.col("item_id").desc()).limit(1)
    return top.select(
        "item_id", "collection", F.date_format(item_time(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("datetime_iso")
    )


def retrieve_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First retrieve link of each item that has one."""
    link = first_link("retrieve")
    return items(spark, sf_dir).select("item_id", link.alias("l")).filter(F.col("l").isNotNull()).select(
        "item_id", F.col("l.href").alias("href"), F.col("l.title").alias("title")
    )


def item_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per asset of every item."""
    return items(spark, sf_dir).select("item_id", F.explode("assets").alias("a")).select(
        "item_id", F.col("a.key").alias("asset_key"), F.col("a.title").alias("title"), F.col("a.href").alias("href"),
        F.col("a.type").alias("type"), F.array_join("a.roles", ",").alias("roles"),
    )


def ordered_item_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Storage tier, order status and first federation backend per item, with defaults."""
    return items(spark, sf_dir).select(
        "item_id",
        F.coalesce("storage_tier", F.lit("online")).alias("storage_tier"),
        F.coalesce("order_status", F.lit("unknown")).alias("order_status"),
        F.get("federation_backends", 0).alias("backend"),
    )


def clean_item_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Item links without root and self entries, and how many were removed."""
    kept = links_without(["root", "self"])
    return items(spark, sf_dir).select(
        "item_id", kept.alias("links"), (F.size("links") - F.size(kept)).cast("int").alias("n_removed")
    )


def union_collections_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the three largest collections with cloud cover below 50 or unknown."""
    latest = items(spark, sf_dir)
    top = latest.join(F.broadcast(largest_collections(latest, 3)), on="collection")
    return top.filter((F.col("cloud_cover") < 50) | F.col("cloud_cover").isNull()).select(
        "collection", "item_id", "cloud_cover"
    )


def item_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allowed values of collection, platform, instrument and storage tier under the current selection."""
    return facets(
        items(spark, sf_dir),
        ["collection", "platform", "instrument", "storage_tier"],
        {"platform": "optic-2a", "storage_tier": "online"},
    )


def upsert_catalog_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the harvested records into the persistent catalogue table, newest version per item."""
    target = work_dir(spark, "catalogue", sf_dir)
    table = upsert_items(spark, read_table(spark, sf_dir, "catalog_items"), target)
    return table.select(
        "item_id", "collection", "datetime", "start_datetime", "end_datetime", "bbox", "cloud_cover", "platform",
        "storage_tier", "order_status", "updated",
    )


def catalogue_search(spark: SparkSession, sf_dir: str, limit: int = 20) -> DataFrame:
    """Collections + datetime + bbox + property search, newest first, first 20 hits."""
    latest = items(spark, sf_dir)
    hits = latest.join(F.broadcast(largest_collections(latest, 2)), on="collection").filter(
        span_overlaps("2024-03-01 00:00:00", "2024-05-31 23:59:59")
        & bbox_matches(*SEARCH_BOX)
        & (F.col("storage_tier") == "online")
    )
    top = ranked(hits, [item_time().desc_nulls_last(), F.col("item_id").asc()], limit)
    return top.select("rank", "item_id", "collection", item_time().alias("datetime"))


def every_n_years_items(
    spark: SparkSession, sf_dir: str, month: int = 7, day: int = 31, first: int = 2020, last: int = 2039, step: int = 1
) -> DataFrame:
    """Items dated on one calendar day every `step` years between two years."""
    d = F.to_date(item_time())
    return items(spark, sf_dir).filter(
        (F.month(d) == month) & (F.dayofmonth(d) == day) & F.year(d).between(first, last)
        & (((F.year(d) - first) % step) == 0)
    ).select("item_id", "collection", d.alias("day"))


def items_last_days(spark: SparkSession, sf_dir: str, now: str = "2024-12-20 15:30:00", days: int = 10) -> DataFrame:
    """Items dated from the start of the day `days` before `now` to the end of `now`'s day."""
    start = F.date_trunc("day", ts(now) - F.make_dt_interval(F.lit(days))).cast("timestamp_ntz")
    end = F.date_trunc("day", ts(now)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1))
    t = item_time()
    return items(spark, sf_dir).filter((t >= start) & (t < end)).select("item_id", "collection", t.alias("datetime"))


# ---- collections ----------------------------------------------------------------------------------

def collection_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Title, id, description and temporal extent per collection, a missing end shown as 'open'."""
    interval = F.get(F.col("extent.temporal.interval"), 0)
    start = F.split(F.get(interval, 0), "T").getItem(0)
    end = F.coalesce(F.split(F.get(interval, 1), "T").getItem(0), F.lit("open"))
    return read_table(spark, sf_dir, "collections").select(
        "collection_id", F.trim("title").alias("title"), "description",
        start.alias("start_date"), end.alias("end_date"), F.concat_ws(" to ", start, end).alias("extent_text"),
    )


def collection_providers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Comma-joined provider names per collection."""
    return read_table(spark, sf_dir, "collections").select(
        "collection_id",
        F.array_join(F.transform("providers", lambda p: p["name"]), ",").alias("providers"),
        F.size("providers").cast("int").alias("n_providers"),
    )


def free_text_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collections matching each free-text query over title, description and keywords."""
    hits = F.array(*[F.when(text_match(q), F.lit(q)) for q in TEXT_QUERIES])
    return read_table(spark, sf_dir, "collections").select(
        F.explode(F.array_compact(hits)).alias("query"), "collection_id"
    )


def filter_collections_provider(spark: SparkSession, sf_dir: str, provider: str = "Coastal Lab") -> DataFrame:
    """Collections served by a named provider, with that provider's roles."""
    match = F.get(F.filter("providers", lambda p: p["name"] == F.lit(provider)), 0)
    return read_table(spark, sf_dir, "collections").select("collection_id", match.alias("p")).filter(
        F.col("p").isNotNull()
    ).select("collection_id", F.array_join("p.roles", ",").alias("roles"))


def validate_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every rule each collection record breaks: missing required fields, id pattern, dash in id."""
    required_text = ["title", "description", "license", "short_description", "collection_id"]
    order = ["title", "description", "license", "keywords", "providers", "extent", "short_description", "collection_id"]
    checks = []
    for field in order:
        missing = F.col(field).isNull()
        if field in required_text:
            missing = missing | (F.col(field) == "")
        checks.append(F.when(missing, F.lit(f"missing:{field}")))
    checks.append(F.when(~F.coalesce(F.col("collection_id").rlike("^[A-Z._]+$"), F.lit(False)), F.lit("pattern")))
    checks.append(F.when(F.coalesce(F.col("collection_id").contains("-"), F.lit(False)), F.lit("dash")))
    return read_table(spark, sf_dir, "collections").select(
        "collection_id", F.explode(F.array_compact(F.array(*checks))).alias("issue")
    )


def item_links_with_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each item's own and collection links beside its collection's title and licence.

    The newest version of every item meets the collection table on the collection id (a left join:
    an item of an unknown collection keeps NULL title and licence).  The collection table is the
    hub's short list of collections; the join strategy is left to the optimizer's size statistics.
    """
    colls = read_table(spark, sf_dir, "collections").select(
        F.col("collection_id").alias("collection"), F.trim("title").alias("collection_title"), "license"
    )
    latest = items(spark, sf_dir).select(
        "item_id", "collection", first_link("self").href.alias("self_href"),
        first_link("collection").href.alias("collection_href"),
    )
    return latest.join(colls, on="collection", how="left").select(
        "item_id", "collection", "collection_title", "license", "self_href", "collection_href"
    )


def search_by_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All hits of three search requests: by ids, by area with dates and tier, and clear optical scenes."""
    latest = items(spark, sf_dir)
    ends = read_table(spark, sf_dir, "catalog_items").agg(F.min("item_id"), F.max("item_id")).first()
    requests = {
        "ids": search(latest, ids=[x for x in ends if x is not None]),
        "area": search(
            latest, dates="2024-03-01T00:00:00Z/..", ring=QUERY_TRIANGLE,
            where=[F.col("storage_tier").isin("online", "nearline")], order=[item_time().desc_nulls_last()],
        ),
        "clear": search(
            latest, collections=[OPTICAL_COLLECTION], where=[compare("cloud_cover", "lt", 20)],
            order=[F.col("cloud_cover").asc_nulls_last()],
        ),
    }
    hits = [found.select(F.lit(name).alias("request"), "position", "item_id", "collection") for name, found in requests.items()]
    return hits[0].union(hits[1]).union(hits[2])


def clear_mosaic_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each map cell and month, the covering scene with the fewest clouds.

    The plan is stored, and beside it the scenes to order in each month, which `scenes_to_order` reads.
    """
    target = work_dir(spark, "mosaic_plan", sf_dir)
    clear_mosaic(scenes(items(spark, sf_dir))).write.mode("overwrite").parquet(target)
    plan = spark.read.parquet(target)
    plan.select("month", "item_id").distinct().write.mode("overwrite").parquet(work_dir(spark, "mosaic_orders", sf_dir))
    return plan


def scenes_to_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct scenes that the last mosaic plan of a folder takes, by month."""
    return spark.read.parquet(work_dir(spark, "mosaic_orders", sf_dir))


def scene_matchups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Radar and optical scenes that show the same ground within a day."""
    found = scenes(items(spark, sf_dir)).withColumn("instrument", F.lower(F.trim("instrument")))
    pairs = matchups(found.where("instrument = 'c-sar'"), found.where("instrument = 'msi'"))
    return pairs.withColumnsRenamed({"left_id": "radar_id", "right_id": "optical_id"})
