"""Operators on STAC-style item and collection records.

Items keep their nested shape (links, assets, geometry as arrays of structs); every operator is a
column expression or a single aggregate so that a combined search is one scan with all predicates
merged by Catalyst.  Time spans follow the public STAC search rule: an item covers
[coalesce(start, datetime), coalesce(end, datetime)], a missing end being open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eolake.functions.geometry import bbox_intersects, bbox_ring, ring_contains, ring_intersects
from eolake.functions.values import ts


def latest_items(items: DataFrame) -> DataFrame:
    """The newest record (greatest `updated`) of every item_id; re-harvested copies collapse.

    A top-1 per key lets Spark cut each partition to its newest record before the shuffle.
    """
    w = Window.partitionBy("item_id").orderBy(F.col("updated").desc())
    return items.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def item_time() -> Column:
    """The instant an item is dated by: its datetime, else the start of its interval."""
    return F.coalesce(F.col("datetime"), F.col("start_datetime"))


def span_overlaps(start: str | None, end: str | None) -> Column:
    """Item span overlaps [start, end] (ends included); None is an open side.

    Items with neither datetime nor start never match; a NULL span end is open.
    """
    span_start = F.coalesce(F.col("start_datetime"), F.col("datetime"))
    span_end = F.coalesce(F.col("end_datetime"), F.col("datetime"))
    cond = span_start.isNotNull()
    if end is not None:
        cond = cond & (span_start <= ts(end))
    if start is not None:
        cond = cond & (span_end.isNull() | (span_end >= ts(start)))
    return cond


def parse_interval(text: str) -> tuple[str | None, str | None]:
    """STAC datetime filter text: 'a/b', 'a/..', '../b' or an instant 'a' -> (start, end)."""

    def one(part: str) -> str | None:
        part = part.strip()
        if part in ("", ".."):
            return None
        return part.replace("T", " ").rstrip("Z")

    if "/" in text:
        a, b = text.split("/", 1)
        return one(a), one(b)
    return one(text), one(text)


def footprint() -> Column:
    """First ring of the item geometry, else the ring of its bbox, else NULL."""
    return F.coalesce(F.get(F.col("geometry.coordinates"), 0), bbox_ring(F.col("bbox")))


def intersects_polygon(ring: Sequence[tuple[float, float]]) -> Column:
    """Item footprint shares a point with the query polygon (planar, boundaries included)."""
    fp = footprint()
    return fp.isNotNull() & ring_intersects(fp, ring)


def contains_polygon(ring: Sequence[tuple[float, float]]) -> Column:
    """Item geometry (first ring) holds every point of the query polygon."""
    fp = F.get(F.col("geometry.coordinates"), 0)
    return fp.isNotNull() & ring_contains(fp, ring)


def bbox_matches(west: float, south: float, east: float, north: float) -> Column:
    return bbox_intersects(F.col("bbox"), west, south, east, north)


def property_equals(field: str, values: str | Sequence[str]) -> Column:
    """A properties_json field equals a value (or any of a list), as exact text; missing or null never matches."""
    v = F.get_json_object(F.col("properties_json"), f"$.{field}")
    if isinstance(values, str):
        return v == F.lit(values)
    return v.isin(list(values))


def property_value(field: str) -> Column:
    return F.get_json_object(F.col("properties_json"), f"$.{field}")


def compare(column: str, op: str, value) -> Column:
    """Property filter by operator name: eq, ne, lt, le, gt, ge (NULL never matches)."""
    c = F.col(column)
    ops = {
        "eq": c == value, "ne": c != value, "lt": c < value, "le": c <= value, "gt": c > value, "ge": c >= value,
    }
    if op not in ops:
        raise ValueError(f"unknown operator {op!r}")
    return ops[op]


def largest_collections(items: DataFrame, n: int) -> DataFrame:
    """The n collections holding most items (ties by collection id), as a small table."""
    counts = items.groupBy("collection").agg(F.count("*").alias("n_items"))
    return counts.orderBy(F.col("n_items").desc(), F.col("collection").asc()).limit(n).select("collection")


def ranked(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first n rows in `order`, numbered 1..n (a top-k: each partition keeps only its n best)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """All rows with their place (from 1) in `order`, sorted and numbered in parallel.

    The sorted rows are checkpointed, so that a lost executor can't change which rows a partition
    holds; only the row count of each partition is then needed to number them.
    """
    rows = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(part).agg(F.count("*").alias("_n"))
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = rows.withColumn("_part", part).join(F.broadcast(starts), on="_part")
    within = F.col("_at") - F.shiftleft("_part", 33)
    return placed.withColumn(position, F.col("_start") + within + 1).drop("_at", "_part", "_start")


def search(
    items: DataFrame,
    ids: Sequence[str] | None = None,
    collections: Sequence[str] | None = None,
    dates: str | None = None,
    box: tuple[float, float, float, float] | None = None,
    ring: Sequence[tuple[float, float]] | None = None,
    where: Sequence[Column | str] = (),
    order: Sequence[Column] = (),
    limit: int | None = None,
) -> DataFrame:
    """Items that meet every stated condition, with their `position` in `order` (ties by item_id).

    `dates` is an interval text such as '2024-03-01T00:00:00Z/..', `box` is [west, south, east, north],
    `ring` a closed polygon of (lon, lat), and `where` holds conditions on properties.  What is not
    stated does not restrict; an empty list of ids or collections matches nothing.
    """
    conditions = list(where)
    if ids is not None:
        conditions.append(F.col("item_id").isin(list(ids)))
    if collections is not None:
        conditions.append(F.col("collection").isin(list(collections)))
    if dates is not None:
        conditions.append(span_overlaps(*parse_interval(dates)))
    if box is not None:
        conditions.append(bbox_matches(*box))
    if ring is not None:
        conditions.append(intersects_polygon(ring))
    for condition in conditions:
        items = items.filter(condition)
    order = [*order, F.col("item_id").asc()]
    return numbered(items, order) if limit is None else numbered(items.orderBy(*order).limit(limit), order)


def page(df: DataFrame, order: Sequence[Column], number: int, size: int) -> DataFrame:
    """Page `number` (from 1) of `size` rows in `order`, with the 1-based overall position."""
    skip = (number - 1) * size
    placed = numbered(df, order).filter(F.col("position").between(skip + 1, skip + size))
    return placed.withColumn("position", F.col("position").cast("int"))


def first_link(rel: str) -> Column:
    """First element of `links` (stored order) whose rel equals `rel` exactly."""
    return F.get(F.filter(F.col("links"), lambda l: l.rel == F.lit(rel)), 0)


def links_without(rels: Sequence[str]) -> Column:
    return F.filter(F.col("links"), lambda l: ~F.coalesce(l.rel.isin(list(rels)), F.lit(False)))


def facets(items: DataFrame, fields: Sequence[str], selection: dict[str, str]) -> DataFrame:
    """Allowed values of each field under the selections on the *other* fields.

    One aggregate pass: for field f, a row contributes its value of f when every selection on a
    field other than f holds.  The result has one row per field with kind const (one value), enum
    (several) or none.  Value sets are bounded by each field's vocabulary, not by the row count.
    """
    aggs = []
    for f in fields:
        cond = F.lit(True)
        for g, v in selection.items():
            if g != f:
                cond = cond & F.coalesce(F.col(g) == F.lit(v), F.lit(False))
        aggs.append(F.sort_array(F.collect_set(F.when(cond, F.col(f)))).alias(f))
    one = items.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("values")) for f in fields])
    out = one.select(F.inline(rows))
    kind = F.when(F.size("values") == 1, "const").when(F.size("values") > 1, "enum").otherwise("none")
    return out.select("field", kind.alias("kind"), "values")


def property_fields(items: DataFrame) -> DataFrame:
    """Fields of the open properties of each collection's items, with the values they can be filtered by.

    One row per collection and top-level key of `properties_json`, as written.  `values` are the distinct values
    in byte order: texts as they are, everything else as JSON text, arrays by their elements; JSON null is none.
    `shape` is array when any item has an array there; `kind` is const, enum or none by the number of values.
    Text that is not a JSON object adds nothing.
    """
    fields = items.select(
        "collection",
        F.from_json("properties_json", "map<string,variant>").alias("_typed"),
        F.explode(F.from_json("properties_json", "map<string,string>")).alias("field", "_text"),
    )
    is_array = F.startswith("_text", F.lit("[")) & F.startswith(F.schema_of_variant(F.col("_typed")[F.col("field")]), F.lit("ARRAY"))
    is_array = F.coalesce(is_array, F.lit(False))
    values = F.when(is_array, F.from_json("_text", "array<string>")).otherwise(F.array("_text"))
    # Each value is kept once before the lists are made, so no list grows with the items.
    distinct = fields.select("collection", "field", is_array.alias("_array"), F.explode_outer(values).alias("_value")).distinct()
    found = distinct.groupBy("collection", "field").agg(
        F.sort_array(F.collect_set("_value")).alias("values"), F.max("_array").alias("_array")
    )
    kind = F.when(F.size("values") == 1, "const").when(F.size("values") > 1, "enum").otherwise("none")
    shape = F.when(F.col("_array"), "array").otherwise("scalar")
    return found.select("collection", "field", kind.alias("kind"), shape.alias("shape"), "values")


def text_terms(q: str) -> list[list[str]]:
    """Free-text query -> OR-list of AND-lists of lower-case terms.

    Comma separates alternatives, 'AND' joins required terms, double quotes keep a phrase whole.
    """
    alternatives = []
    for part in _split_outside_quotes(q, ","):
        terms = [t.strip().strip('"').lower() for t in _split_and(part)]
        terms = [t for t in terms if t]
        if terms:
            alternatives.append(terms)
    return alternatives


def _split_outside_quotes(text: str, sep: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == sep and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def _split_and(text: str) -> list[str]:
    parts, cur, quoted, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            quoted = not quoted
        if not quoted and text[i:i + 5] == " AND ":
            parts.append("".join(cur))
            cur = []
            i += 5
            continue
        cur.append(ch)
        i += 1
    parts.append("".join(cur))
    return parts


def text_match(q: str, fields: Sequence[str] = ("title", "description"), lists: Sequence[str] = ("keywords",)) -> Column:
    """Records matching a free-text query: each term a case-insensitive substring of a field or list item."""

    def term_hit(term: str) -> Column:
        hit = F.lit(False)
        for f in fields:
            hit = hit | F.coalesce(F.lower(F.col(f)).contains(F.lit(term)), F.lit(False))
        for lst in lists:
            hit = hit | F.coalesce(F.exists(F.col(lst), lambda k: F.lower(k).contains(F.lit(term))), F.lit(False))
        return hit

    out = F.lit(False)
    for terms in text_terms(q):
        both = F.lit(True)
        for t in terms:
            both = both & term_hit(t)
        out = out | both
    return out
