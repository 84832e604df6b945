"""Remove long byte strings that occur more than once in a corpus.

Every string of 200 bytes is filed under one anchor, the 32 bytes in it with the lowest hash, so equal
strings always meet.  Consecutive strings with the same anchor form a stretch.  A stretch that occurs
twice is repeated as a whole; where different stretches share an anchor, their texts are indexed by a
run-compressed Burrows-Wheeler transform: match lengths are computed at the ends of its runs only, and
those of all other positions follow by walking through the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolake.llm.packed import GOLDEN, mix, text_slices
from eolake.session import checkpoint_root

LENGTH = 200
ANCHOR_BYTES = 32
FILTER_BITS = 24
INDEX_BYTES = 1 << 20
PIECE_BYTES = 1 << 18


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of every string of `length` bytes; of equal hashes the leftmost counts."""
    hashes = mix(data.astype(np.uint64) + np.uint64(1))
    size = 1
    while size < ANCHOR_BYTES:
        hashes = mix(hashes[:-size] * GOLDEN + hashes[size:])
        size *= 2
    place = np.arange(len(hashes), dtype=np.int32)
    span, want = 1, length - ANCHOR_BYTES + 1
    while span < want:
        step = min(span, want - span)
        left = hashes[:-step] <= hashes[step:]
        place = np.where(left, place[:-step], place[step:])
        hashes = np.where(left, hashes[:-step], hashes[step:])
        span += step
    return hashes, place


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first byte, end byte and content hash of the stretches of one text."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(data) < length:
        return none
    hashes, place = _anchors(data, length)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    end = np.append(first[1:], len(place)) - 1 + length
    raw = data.tobytes()
    digest = xxhash.xxh64_intdigest
    content = (digest(raw[i:j], p - i) for i, j, p in zip(first.tolist(), end.tolist(), place[first].tolist()))
    return hashes[first], first, end, np.fromiter(content, np.uint64, len(first))


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length of the prefixes that are ranked; symbols are 1 or more."""
    base = int(symbols.max()) + 1
    bits = len(symbols).bit_length()
    place = np.arange(len(symbols))
    size = max(1, int((63 - bits) // np.log2(base)))
    # As many symbols as fit into one number spare the first rounds.
    key = np.zeros(len(symbols), dtype=np.int64)
    for i in range(size):
        key *= base
        key[: max(0, len(key) - i)] += symbols[i:]
    rank = np.empty(len(symbols), dtype=np.int64)
    while True:
        if int(key.max()) >> (63 - bits):
            order = np.argsort(key, kind="stable")
            ranked = key[order]
        else:
            # With its place in the lowest bits a key is sorted many times faster than an order is found.
            packed = np.sort(key << bits | place)
            order, ranked = packed & ((1 << bits) - 1), packed >> bits
        rank[order] = fresh = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        if fresh[-1] == len(rank) - 1 or size >= len(rank):
            return order
        key = rank * (len(rank) + 1)
        key[:-size] += rank[size:] + 1
        size *= 2


def match_lengths(texts: list[bytes]) -> np.ndarray:
    """For each byte of the texts and the separator after each: the longest match from there to any other place."""
    sizes = np.array([len(t) for t in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts) + 1
    separators = np.cumsum(sizes + 1) - 1
    symbols[separators] = 1 + np.arange(len(texts))  # all different, so that no match runs across texts
    order = _suffix_order(symbols)
    before = symbols[order - 1]
    ends = np.flatnonzero(before[1:] != before[:-1]) + 1
    # Match lengths between the neighbours at the ends of runs, symbol by symbol.
    a, b = order[ends - 1], order[ends]
    lengths = np.zeros(len(ends), dtype=np.int64)
    live = np.arange(len(ends))
    while len(live):
        live = live[symbols[a[live] + lengths[live]] == symbols[b[live] + lengths[live]]]
        lengths[live] += 1
    best = np.zeros(len(symbols), dtype=np.int64)
    where = np.arange(len(symbols))
    for sample in (a, b):
        # Inside a run, the match one place further on is one shorter.
        known = np.full(len(symbols), -1)
        known[sample] = lengths
        last = np.maximum.accumulate(np.where(known >= 0, where, -1))
        best = np.maximum(best, np.where(last >= 0, known[last] - (where - last), 0))
    return best


def _with_anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by `anchor`, in tables of about INDEX_BYTES that hold anchors whole."""
    held: list[pa.RecordBatch] = []
    size = 0
    rows = lambda batch: max(1, len(batch) * PIECE_BYTES // max(1, batch.nbytes))
    for batch in (b.slice(i, rows(b)) for b in batches for i in range(0, len(b), rows(b))):
        anchor = batch.column("anchor").to_numpy()
        if size >= INDEX_BYTES:
            last = held[-1].column("anchor")[-1].as_py()
            cut = int(np.searchsorted(anchor, last, "right"))
            if cut < len(batch):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _each_text(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for piece in text_slices(batch.column("text")):
        for i in range(len(piece)):
            yield piece.first_row + i, piece.data[piece.offsets[i] : piece.offsets[i + 1] - 1]


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of any `length`-byte string that also starts anywhere else.

    Strings are judged on the input, overlapping occurrences and those of the same document included;
    none crosses documents.  Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the remaining bytes).  A null text is empty.  Ids may be null or repeat: a row is known by its id and text.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *stretches(data, length)) for row, data in _each_text(batch)]
            if not found:
                continue
            at = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
            anchor, first, end, content = (np.concatenate([f[i] for f in found]) for i in range(1, 5))
            columns = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
            columns += [batch.column(name).take(pa.array(at)) for name in ("id", "row")]
            columns += [pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "id", "row", "start", "end"])

    # Finding the stretches costs more than keeping them, and they are needed twice.
    schema = f"anchor long, content long, id {kind}, row long, start int, end int"
    kept = f"{checkpoint_root(docs.sparkSession)}/stretches-{uuid4()}"
    rows.mapInArrow(scan, schema).write.parquet(kept)
    places = docs.sparkSession.read.schema(schema).parquet(kept)
    distinct = places.groupBy("anchor", "content").agg(F.count("*").alias("times"))
    shared = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("times").alias("most"), F.min("content").alias("content"))
    shared = shared.where("kinds > 1 or most > 1").checkpoint()
    mixed = shared.where("kinds > 1").select("anchor")

    # A bit table of fixed size keeps most texts whose anchors are not shared from the next join.
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            bits[batch.column(0).to_numpy().view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])

    table = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in mixed.coalesce(8).mapInArrow(mark, "bits binary").collect():
        table |= np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            seen: dict[tuple[int, int], bytes] = {}
            times: Counter[tuple[int, int]] = Counter()
            for _, data in _each_text(batch):
                anchor, first, end, content = stretches(data, length)
                for i in np.flatnonzero(bits[anchor & np.uint64((1 << FILTER_BITS) - 1)]):
                    key = anchor[i], content[i]
                    times[key] += 1
                    if key not in seen:
                        seen[key] = data[first[i] : end[i]].tobytes()
            keys = np.array(list(seen), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            columns = [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(seen.values()), pa.binary())]
            columns.append(pa.array([times[key] for key in seen], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "bytes", "times"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _with_anchor_groups(batches):
            texts = group.column("bytes").to_pylist()
            long = match_lengths(texts) >= length
            bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
            runs = []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                own = np.concatenate(([False], long[lo:hi], [False]))
                runs.append(np.flatnonzero(own[1:] != own[:-1]).astype(np.int32))
            columns = [group.column(name).combine_chunks() for name in ("anchor", "content", "times")]
            columns.append(pa.array(runs, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "times", "runs"])

    texts = rows.select("text").mapInArrow(fetch, "anchor long, content long, bytes binary, times long")
    texts = texts.join(mixed, "anchor", "left_semi").groupBy("anchor", "content").agg(
        F.min("bytes").alias("bytes"), F.sum("times").alias("times")
    )
    runs = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, "anchor long, content long, times long, runs array<int>")

    # A stretch found twice is repeated from its first to its last string.
    known = runs.where("times > 1 or size(runs) > 0")
    known = known.select("anchor", "content", F.when(F.col("times") == 1, F.col("runs")).alias("runs"))
    alone = shared.where("kinds = 1").select("anchor", "content", F.lit(None).cast("array<int>").alias("runs"))
    known = known.unionAll(alone)
    spans = places.join(known, ["anchor", "content"])
    whole = F.array(F.lit(0), F.col("end") - F.col("start") - length + 1)
    spans = spans.select("id", "row", F.struct("start", F.coalesce("runs", whole).alias("runs")).alias("span"))
    spans = spans.groupBy(F.col("id").alias("of_id"), F.col("row").alias("of_row")).agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            out = []
            for row, data in _each_text(batch):
                change = np.zeros(len(data) + 1, dtype=np.int64)
                for span in spans[row] or ():
                    for first, last in zip(span["runs"][0::2], span["runs"][1::2]):
                        change[span["start"] + first] += 1
                        change[span["start"] + last - 1 + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), begins, data[~gone].tobytes()))
            columns = [pa.array([o[i] for o in out], pa.int64()) for i in range(3)]
            columns.append(pa.array([o[3] for o in out], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    same = F.equal_null("id", "of_id") & (F.col("row") == F.col("of_row"))
    return rows.join(spans, same, "left").mapInArrow(cut, schema)

