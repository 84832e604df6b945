"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint of 64 bits is cut into fewer segments than there may be differing bits, so that in every
pair to be linked one segment differs in one bit at most.  Each fingerprint is indexed under every
variant of a segment with one bit wiped out; two fingerprints to be linked share a variant, meet by an
equality shuffle, and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eolake.llm.components import connected_components
from eolake.llm.packed import LOWER, NOT_SPACE, find_words, mix, text_slices, with_columns

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SMALL_BUCKET = 12
MANY_PRINTS = 1 << 24


def _fingerprints(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of each text: bit k is set if it is set in over half of the shingles' hashes."""
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    counts = np.diff(first)
    # One blank between words: keep the bytes of words and the byte after each of them.
    inside = NOT_SPACE[data]
    keep = inside.copy()
    keep[ends] = True
    packed = np.where(inside, data, 0x20).astype(np.uint8)[keep].tobytes()
    ends = np.cumsum(ends - starts + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    # A text of fewer words than a shingle is one shingle.
    shingles = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    begins = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(begins[-1]) - begins[text] + first[text]
    last = np.minimum(at + length, first[text + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(packed[i:j], SEED) for i, j in zip(starts[at].tolist(), ends[last].tolist())),
        dtype=np.uint64,
        count=len(at),
    )
    out = np.zeros(len(counts), dtype=np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals = np.add.reduceat(bits, begins[full], axis=0, dtype=np.int32)
        majority = totals * 2 > shingles[full, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def add_fingerprint(docs: DataFrame, text: str = "text", length: int = SHINGLE_WORDS) -> DataFrame:
    """Documents with `simhash`, the 64-bit fingerprint of their `length`-word shingles, as a long.

    Words are what stands between blanks, with A-Z in lower case; repeated shingles count each time.
    Texts without words, null included, have fingerprint zero.  An input column `simhash` is replaced.
    """
    kept = docs.drop("simhash")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_fingerprints(LOWER[p.data], p.offsets, length) for p in text_slices(batch.column(text))]
            found = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield with_columns(batch, {"simhash": pa.array(found, pa.int64())})

    return kept.mapInArrow(scan, T.StructType([*kept.schema.fields, T.StructField("simhash", T.LongType())]))


def variant_masks(distance: int, segments: int) -> np.ndarray:
    """One mask per variant: it keeps some segments of the 64 bits but for one wiped bit.

    With s segments and up to d differing bits, some choice of c segments differs in one bit at most as
    long as the c least affected segments do; the largest such c gives the most selective keys.
    """
    if not distance // 2 < segments <= 64:
        raise ValueError("too few segments: none is sure to differ in one bit at most")
    chosen = max(c for c in range(1, segments + 1) if _least_affected(distance, segments, c) <= 1)
    bounds = [64 * i // segments for i in range(segments + 1)]
    parts = [range(lo, hi) for lo, hi in zip(bounds, bounds[1:])]
    masks = []
    for choice in combinations(parts, chosen):
        bits = [b for part in choice for b in part]
        whole = sum(1 << b for b in bits)
        masks += [whole & ~(1 << b) for b in bits]
    return np.array(masks, dtype=np.uint64)


def _least_affected(distance: int, segments: int, chosen: int) -> int:
    """Most bits that can differ in the `chosen` least affected of the segments."""
    each, over = divmod(distance, segments)
    return sum(sorted([each + 1] * over + [each] * (segments - over))[:chosen])


def _bucket_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect, within each run of equal keys, the fingerprints at most `distance` bits apart."""
    links = []
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for gap in range(1, min(SMALL_BUCKET, len(keys))):
        near = (keys[gap:] == keys[:-gap]) & small[gap:]
        at = np.flatnonzero(near)
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= distance]
        links.append(np.stack((prints[at], prints[at + gap])))
    # In a larger bucket each fingerprint is reached once from its neighbours, so links stay fewer than members.
    for run in np.flatnonzero(sizes > SMALL_BUCKET):
        rest = np.unique(prints[edges[run] : edges[run + 1]])
        while len(rest):
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                one = queue.pop()
                near = np.bitwise_count(rest ^ one) <= distance
                found = rest[near]
                if len(found):
                    links.append(np.stack((np.full(len(found), one), found)))
                    queue.extend(found)
                    rest = rest[~near]
    return links


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, segments: int = 3) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of `simhash` values up to `distance` bits apart.

    `prints` holds distinct fingerprints.  More segments make more variants of longer keys, which suits
    tables of over about ten million fingerprints.
    """
    masks = variant_masks(distance, segments)
    tags = mix(np.arange(1, len(masks) + 1, dtype=np.uint64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for mask, tag in zip(masks, tags):
                keys = mix((own & mask) ^ tag)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0)], ["key", "simhash"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate((held[0], batch.column(0).to_numpy()))
                own = np.concatenate((held[1], batch.column(1).to_numpy().view(np.uint64)))
                cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
                held = (keys[cut:], own[cut:])
                keys, own = keys[:cut], own[:cut]
            else:
                keys, own = held
            if len(keys):
                found = np.concatenate([np.zeros((2, 0), np.uint64), *_bucket_links(keys, own, distance)], axis=1)
                found = np.unique(np.sort(found, axis=0), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    variants = prints.select("simhash").mapInArrow(index, "key long, simhash long")
    buckets = variants.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """Map distinct `simhash` values to one value of their group: columns (simhash, root)."""
    prints = prints.select("simhash").distinct().checkpoint()
    segments = 3 if prints.count() < MANY_PRINTS else distance + 1
    roots = connected_components(link_fingerprints(prints, distance, segments)).withColumnRenamed("node", "simhash")
    return prints.join(roots, "simhash", "left").select("simhash", F.coalesce("root", "simhash").alias("root"))


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, `simhash` and `component_id`, the smallest id it is linked to.

    Documents are linked when their fingerprints differ in at most `distance` bits, and belong together
    when a chain of links leads from one to the other.  Texts without words are linked to each other.
    Repeated rows and ids give a row each; a null id never names a component unless all its ids are null.
    """
    prints = add_fingerprint(docs.select(doc_id, text), text, length).select(doc_id, "simhash").checkpoint()
    least = prints.groupBy("simhash").agg(F.min(doc_id).alias("least"))
    placed = least.join(_groups(prints, distance), "simhash")
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    placed = placed.join(names, "root").select("simhash", "component_id")
    return prints.join(placed, "simhash").select(doc_id, "simhash", "component_id")


def keep_one_per_group(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One document of each group of `near_duplicates`, in its own columns: that of the smallest id.

    Among rows of that id the one whose text has the lowest hash stays; of equal rows one stays.
    """
    marked = add_fingerprint(docs, text, length)
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    rows = marked.select("simhash", order.alias("order")).groupBy("simhash").agg(F.min("order").alias("order")).checkpoint()
    best = rows.join(_groups(rows, distance), "simhash").groupBy("root").agg(F.min(F.struct("order", "simhash")).alias("best"))
    best = best.select("best.simhash", F.col("best.order").alias("_best"))
    kept = marked.join(best, "simhash").where(order.eqNullSafe(F.col("_best")))
    return kept.dropDuplicates(["simhash"]).select(docs.columns)
