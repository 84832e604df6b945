"""Find and remove benchmark passages in training documents.

The benchmark's n-grams of normalised words are broadcast as a hash set.  Each task hashes the word
windows of its documents, looks them up, and compares the words themselves before it counts a hit.
A benchmark larger than one broadcast is taken in shards, one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eolake.llm.packed import (
    ALPHANUMERIC,
    LOWER,
    find_words,
    hash_windows,
    hash_words,
    text_slices,
    with_columns,
)

WINDOW_WORDS = 10
SHARD_BYTES = 32 << 20
FILTER_BITS = 22

HIT_FIELDS = {
    "n_words": T.LongType(),
    "hit_runs": T.ArrayType(T.IntegerType()),
    "hit_items": T.ArrayType(T.StringType()),
}


@dataclass
class _Windows:
    """Distinct windows of one length, by hash: the first word of each, and `items[bounds[i]:bounds[i + 1]]` that hold it."""

    hashes: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


class WindowSet:
    """The windows of some benchmark items, by their length in words.

    The words are kept once, in arrays; a window is a place in them.  So a worker needs about five bytes for each
    byte of benchmark text.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.names = [name for name, _ in items]
        texts, sizes, hashes, counts = [np.zeros(0, np.uint8)], [[0]], [np.zeros(0, np.uint64)], [[0]]
        for piece in text_slices(pa.array([text for _, text in items], pa.string())):
            data = LOWER[piece.data]
            starts, ends, first = find_words(data, piece.offsets, ALPHANUMERIC)
            hashes.append(hash_words(data, starts, ends))
            kept = ALPHANUMERIC[data]
            data[ends], kept[ends] = 0x20, True
            texts.append(data[kept])
            sizes.append(ends - starts + 1)
            counts.append(np.diff(first))
        self.text = np.concatenate(texts)
        self.begins = _small(np.cumsum(np.concatenate(sizes)))
        first = np.cumsum(np.concatenate(counts))
        lengths = np.minimum(np.diff(first), window)
        words = np.concatenate(hashes)
        # Windows that share a hash with a different one; hardly ever any.
        self.clashes: dict[bytes, set[int]] = {}
        self.windows = {
            length: self._collect(words, first, np.flatnonzero(lengths == length), length)
            for length in np.unique(lengths[lengths > 0]).tolist()
        }

    def _collect(self, words: np.ndarray, first: np.ndarray, own: np.ndarray, length: int) -> _Windows:
        each = first[own + 1] - first[own] - length + 1
        places = _small(np.arange(each.sum()) + np.repeat(first[own] - np.cumsum(each) + each, each))
        items = np.repeat(own.astype(np.int32), each)
        hashes = hash_windows(words, length)[places]
        order = np.argsort(hashes, kind="stable")
        hashes, places, items = hashes[order], places[order], items[order]
        fresh = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        run, leaders = np.cumsum(fresh) - 1, places[fresh]
        same = np.ones(len(run), dtype=bool)
        for i in np.flatnonzero(~fresh).tolist():
            phrase = self.phrase(places[i], length)
            if phrase != self.phrase(leaders[run[i]], length):
                self.clashes.setdefault(phrase, set()).add(int(items[i]))
                same[i] = False
        run, items = run[same], items[same]
        once = np.concatenate(([True], (run[1:] != run[:-1]) | (items[1:] != items[:-1])))
        run, items = run[once], items[once]
        bounds = _small(np.searchsorted(run, np.arange(len(leaders) + 1)))
        return _Windows(hashes[fresh], leaders, bounds, items)

    def phrase(self, place: int, length: int) -> bytes:
        """The words of a window, with one blank between them."""
        return self.text[self.begins[place] : self.begins[place + length] - 1].tobytes()

    def filters(self) -> dict[int, np.ndarray]:
        """For each length, a table that tells most absent windows by their low bits."""
        out = {}
        for length, own in self.windows.items():
            out[length] = np.zeros(1 << FILTER_BITS, dtype=bool)
            out[length][own.hashes & np.uint64((1 << FILTER_BITS) - 1)] = True
        return out


def _small(values: np.ndarray) -> np.ndarray:
    """Whole numbers in four bytes each where they fit."""
    return values.astype(np.int32) if values.max(initial=0) < 1 << 31 else values


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, length: int) -> bytes:
    return b" ".join(data[starts[i] : ends[i]].tobytes() for i in range(first, first + length))


def _hits(piece, windows: WindowSet, filters: dict[int, np.ndarray], runs: list, items: list) -> np.ndarray:
    """Add the hits of one slice to `runs` (boundaries of hit word runs) and `items`; return words per text."""
    data = LOWER[piece.data]
    starts, ends, first = find_words(data, piece.offsets, ALPHANUMERIC)
    hashes = hash_words(data, starts, ends)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    touched: dict[int, set] = {}
    for length, known in windows.windows.items():
        found = hash_windows(hashes, length)
        at = np.flatnonzero(filters[length][found & np.uint64((1 << FILTER_BITS) - 1)])
        window = np.minimum(np.searchsorted(known.hashes, found[at]), len(known.hashes) - 1)
        text = np.searchsorted(first, at, "right") - 1
        real = (known.hashes[window] == found[at]) & (at + length <= first[text + 1])
        met = set()
        for i, row, k in zip(at[real].tolist(), text[real].tolist(), window[real].tolist()):
            phrase = _phrase(data, starts, ends, i, length)
            if phrase == windows.phrase(known.places[k], length):
                # A window that a text repeats names its items once.
                owners = () if (row, k) in met else known.items[known.bounds[k] : known.bounds[k + 1]].tolist()
                met.add((row, k))
            elif phrase in windows.clashes:
                owners = windows.clashes[phrase]
            else:
                continue
            change[i] += 1
            change[i + length] -= 1
            touched.setdefault(row, set()).update(windows.names[item] for item in owners)
    hit = np.cumsum(change[:-1]) > 0
    for row, owners in touched.items():
        own = np.concatenate(([False], hit[first[row] : first[row + 1]], [False]))
        runs[piece.first_row + row] = _merge(runs[piece.first_row + row], np.flatnonzero(own[1:] != own[:-1]))
        items[piece.first_row + row] = sorted(
            owners.union(items[piece.first_row + row]), key=lambda item: (item is not None, item)
        )
    return np.diff(first)


def _merge(old: list[int], new: np.ndarray) -> list[int]:
    """Union of two lists of run boundaries [start, end, start, end, ...]."""
    merged: list[int] = []
    for start, end in sorted([*zip(old[0::2], old[1::2]), *zip(new[0::2].tolist(), new[1::2].tolist())]):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Documents with the benchmark windows found in them.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.  A window is
    `window` consecutive words of an item, or all words of a shorter item.  Added columns:

    * `n_words`: words of the text,
    * `hit_runs`: word positions [start, end, start, end, ...] of maximal runs of hit words,
    * `hit_items`: identifiers (as strings, sorted) of the items with a window in the text.

    A null or empty text has no words and no hits; items without words never hit; those without an identifier
    count as one, listed as null before the others; an empty benchmark
    hits nothing.  Repeated rows are handled one by one.  Input columns named like an added one are
    replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in HIT_FIELDS]
    total = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    empty = F.array().cast("array<string>")
    out = docs.select(*kept, F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_runs"),
                      empty.alias("hit_items"))
    schema = T.StructType([*docs.select(*kept).schema.fields, *(T.StructField(k, v) for k, v in HIT_FIELDS.items())])
    for shard in range(shards):
        own = benchmark.select(F.col(item_id).cast("string"), item_text)
        own = own.where(F.pmod(F.xxhash64(item_text), F.lit(shards)) == shard)
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in own.collect()], window))

        def scan(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            filters = windows.value.filters()
            for batch in batches:
                runs = batch.column("hit_runs").to_pylist()
                items = batch.column("hit_items").to_pylist()
                counts = [_hits(p, windows.value, filters, runs, items) for p in text_slices(batch.column(text))]
                yield with_columns(
                    batch,
                    {
                        "n_words": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
                        "hit_runs": pa.array(runs, pa.list_(pa.int32())),
                        "hit_items": pa.array(items, pa.list_(pa.string())),
                    },
                )

        out = out.mapInArrow(scan, schema)
        if shard + 1 < shards:
            out = out.checkpoint()
    return out


def hit_words(runs: str = "hit_runs"):
    """Number of hit words of a row of `find_benchmark_hits`."""
    signed = F.transform(F.col(runs), lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def drop_contaminated(hits: DataFrame) -> DataFrame:
    """Documents of `find_benchmark_hits` without any hit, with their own columns only."""
    return hits.where(F.size("hit_runs") == 0).drop(*HIT_FIELDS)


def cut_hits(hits: DataFrame, text: str = "text") -> DataFrame:
    """All documents of `find_benchmark_hits` with each run of hit words cut out of its text.

    A run is cut from the start of its first word to the end of its last one, separators between them
    included; text without hits, null included, stays as it is.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for row, runs in enumerate(batch.column("hit_runs").to_pylist()):
                if runs:
                    raw = np.frombuffer(texts[row].encode() + b" ", dtype=np.uint8)
                    starts, ends, _ = find_words(LOWER[raw], np.array([0, len(raw)]), ALPHANUMERIC)
                    keep = np.ones(len(raw), dtype=bool)
                    for first, last in zip(runs[0::2], runs[1::2]):
                        keep[starts[first] : ends[last - 1]] = False
                    texts[row] = raw[:-1][keep[:-1]].tobytes().decode()
            place = batch.schema.names.index(text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return hits.mapInArrow(cut, hits.schema).drop(*HIT_FIELDS)
