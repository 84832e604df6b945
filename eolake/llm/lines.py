"""Remove lines that repeat an earlier line of the corpus up to a few edits.

A line is split into one segment more than the edits allowed, so that two lines within that distance
share a segment at nearly the same place.  Every line is entered under the substrings that such a
segment could be for each possible length of the other line; lines that meet by an equality shuffle are
compared by a sketch first, and their texts by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eolake.llm.packed import NOT_SPACE, mix, text_slices

MAX_EDITS = 2
MIN_BYTES = 24
FILTER_BITS = 24
NEWLINE = 0x0A


@lru_cache(maxsize=100_000)
def probes(length: int, edits: int) -> list[tuple[int, int, int]]:
    """Substrings (start, end, seed) of a line under which it meets the lines up to `edits` shorter.

    Segment i of the other line can only have moved by as many places as edits fit before and after it.
    The seed tells segment and length of the other line.  With no difference in length the substrings
    include the line's own segments, so each line is indexed by its probes too.
    """
    out = []
    for other in range(length - edits, length + 1):
        each, longer = divmod(other, edits + 1)
        start, shift = 0, length - other
        for i in range(edits + 1):
            size = each + (i >= edits + 1 - longer)
            low = max(start - i, start + shift - (edits - i), 0)
            high = min(start + i, start + shift + (edits - i), length - size)
            out += [(at, at + size, other * (edits + 1) + i) for at in range(low, high + 1)]
            start += size
    return out


def within(a: bytes, b: bytes, limit: int) -> bool:
    """Whether two strings are at most `limit` edits apart, by bit vectors over a band of the distance matrix."""
    if abs(len(a) - len(b)) > limit:
        return False
    if a == b:
        return True
    # Equal ends do not change the distance.
    short = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, short) != np.frombuffer(b, np.uint8, short))
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    if short:
        ends = np.frombuffer(a, np.uint8)[-short:] != np.frombuffer(b, np.uint8)[-short:]
        differ = np.flatnonzero(ends)
        tail = short - 1 - int(differ[-1]) if len(differ) else short
        a, b = a[: len(a) - tail], b[: len(b) - tail]
    # Bit k of a column's vectors stands for row (column - limit + k); rows above the matrix never match.
    width = 2 * limit + 1
    full = (1 << width) - 1
    rise, fall = full & ~((1 << limit) - 1), 0
    column_end = limit
    rows = {}
    for row, char in enumerate(a):
        rows[char] = rows.get(char, 0) | 1 << (row + limit)
    distance = 0
    for column, char in enumerate(b):
        same = rows.get(char, 0) >> column & full
        level = (((same & rise) + rise) ^ rise) | same | fall
        up = fall | ~(level | rise) & full
        down = level & rise
        # Follow the diagonal through the band's centre.
        distance += not level >> column_end & 1
        shifted = (level & full) >> 1
        rise = (down | ~(shifted | up)) & full
        fall = shifted & up
        if distance > 2 * limit:
            return False
    # From the last cell of the diagonal go down or up to the last row of `a`.
    for row in range(len(b), len(a)):
        distance += (rise >> (row - len(b) + limit) & 1) - (fall >> (row - len(b) + limit) & 1)
    for row in range(len(b) - 1, len(a) - 1, -1):
        distance -= (rise >> (row - len(b) + limit) & 1) - (fall >> (row - len(b) + limit) & 1)
    return distance <= limit


def _lines(column: pa.Array, min_bytes: int) -> Iterator[tuple]:
    """Lines of a text column, of at least `min_bytes` bytes and not blank: rows, numbers, bytes and sketches.

    A sketch holds the parity of the counts of hashed bytes (low half) and of byte pairs (high half).
    """
    for piece in text_slices(column):
        data, offsets = piece.data, piece.offsets
        breaks = np.flatnonzero(data == NEWLINE)
        starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
        ends = np.sort(np.concatenate((breaks, offsets[1:] - 1)))
        text = np.searchsorted(offsets, starts, "right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, offsets)[text]
        long = np.flatnonzero(ends - starts >= max(min_bytes, 1))
        bounds = np.stack((starts[long], ends[long]), axis=1).ravel()
        long = long[np.logical_or.reduceat(NOT_SPACE[data], bounds)[::2]] if len(long) else long
        if not len(long):
            continue
        starts, ends = starts[long], ends[long]
        single = np.uint64(1) << (_BYTE_BITS[data]).astype(np.uint64)
        pairs = np.zeros_like(single)
        pairs[:-1] = np.uint64(1) << _PAIR_BITS[data[:-1].astype(np.uint16) << 8 | data[1:]].astype(np.uint64)
        bounds = np.stack((starts, ends), axis=1).ravel()
        inner = np.stack((starts, ends - 1), axis=1).ravel()
        paired = np.where(ends - starts > 1, np.bitwise_xor.reduceat(pairs, inner)[::2], np.uint64(0))
        sketches = np.bitwise_xor.reduceat(single, bounds)[::2] ^ paired
        raw = data.tobytes()
        texts = [raw[i:j] for i, j in zip(starts.tolist(), ends.tolist())]
        yield piece.first_row + text[long], number[long], texts, sketches


_BYTE_BITS = (mix(np.arange(256, dtype=np.uint64)) >> np.uint64(59)).astype(np.uint8)
_PAIR_BITS = (mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(999)) >> np.uint64(59)).astype(np.uint8) + 32
_LOW = np.uint64((1 << 32) - 1)


def _plausible(a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """Whether sketches allow for so few edits: each changes two byte counts and four pair counts at most."""
    differ = a ^ b
    return (np.bitwise_count(differ & _LOW) <= 2 * edits) & (np.bitwise_count(differ & ~_LOW) <= 4 * edits)


def _ids(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by `probe`, cut so that all rows of a probe come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        probe = batch.column("probe").to_numpy()
        cut = int(np.searchsorted(probe, probe[-1]))
        if cut or (held and held[-1].column("probe")[-1].as_py() != probe[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _suspects(probe: np.ndarray, line: np.ndarray, sketch: np.ndarray, edits: int) -> np.ndarray:
    """Which rows have a plausible partner of the same probe."""
    found = np.zeros(len(probe), dtype=bool)
    edges = np.flatnonzero(np.concatenate(([True], probe[1:] != probe[:-1], [True])))
    sizes = np.diff(edges)
    for gap in range(1, min(16, len(probe))):
        at = np.flatnonzero(probe[gap:] == probe[:-gap])
        if not len(at):
            break
        at = at[(line[at] != line[at + gap]) & _plausible(sketch[at], sketch[at + gap], edits)]
        found[at] = found[at + gap] = True
    for run in np.flatnonzero(sizes > 16):
        lo, hi = edges[run], edges[run + 1]
        for i in lo + np.flatnonzero(~found[lo:hi]):
            near = _plausible(sketch[i], sketch[lo:hi], edits) & (line[lo:hi] != line[i])
            found[lo:hi] |= near
            found[i] |= near.any()
    return found


def _near_lines(docs: DataFrame, firsts: DataFrame, edits: int, min_bytes: int) -> DataFrame:
    """Distinct lines (line, sketch) within `edits` of a line that comes first earlier."""
    known = "line long, sketch long"

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts, sketches in _lines(batch.column("text"), min_bytes):
                line, at = np.unique(_ids(texts), return_index=True)
                plans = [probes(len(texts[i]), edits) for i in at]
                keys = (xxhash.xxh64_intdigest(texts[i][a:b], s) for i, plan in zip(at, plans) for a, b, s in plan)
                each = np.array([len(plan) for plan in plans])
                columns = [np.fromiter(keys, np.uint64, each.sum()), np.repeat(line, each), np.repeat(sketches[at], each)]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["probe", "line", "sketch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            columns = [table.column(i).to_numpy() for i in range(3)]
            found = _suspects(columns[0], columns[1], columns[2].view(np.uint64), edits)
            yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in columns], ["probe", "line", "sketch"])

    entered = docs.select("text").mapInArrow(enter, f"probe long, {known}")
    met = entered.repartition("probe").sortWithinPartitions("probe")
    suspects = met.mapInArrow(compare, f"probe long, {known}").distinct().checkpoint()

    # A bit table of fixed size keeps most other lines from the join that fetches the texts.
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in batches:
            bits[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])

    marked = suspects.select("line").coalesce(8).mapInArrow(mark, "bits binary").collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in marked:
        bits |= np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            for _, _, texts, sketches in _lines(batch.column("text"), min_bytes):
                line, at = np.unique(_ids(texts), return_index=True)
                hit = bits[line >> np.uint64(64 - FILTER_BITS)]
                line, at = line[hit], at[hit]
                columns = [pa.array(line.view(np.int64)), pa.array(sketches[at].view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([texts[i] for i in at], pa.binary())], ["line", "sketch", "bytes"]
                )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches):
            probe, line = table.column("probe").to_numpy(), table.column("line").to_numpy()
            sketch = table.column("sketch").to_numpy().view(np.uint64)
            texts = table.column("bytes")
            begin = np.searchsorted(probe, probe)
            near = []
            for i in np.flatnonzero(begin < np.arange(len(probe))):
                earlier = begin[i] + np.flatnonzero(_plausible(sketch[i], sketch[begin[i] : i], edits))
                own = texts[i].as_py() if len(earlier) else b""
                near.append(i) if any(within(own, texts[j].as_py(), edits) for j in earlier) else None
            yield pa.RecordBatch.from_arrays([pa.array(line[near]), pa.array(sketch[near].view(np.int64))], ["line", "sketch"])

    texts = docs.select("text").mapInArrow(fetch, f"{known}, bytes binary")
    texts = texts.join(suspects.select("line", "sketch").distinct(), ["line", "sketch"], "left_semi")
    texts = texts.groupBy("line", "sketch").agg(F.min("bytes").alias("bytes"))
    texts = texts.join(firsts.select("line", "sketch", "first"), ["line", "sketch"])
    placed = suspects.join(texts, ["line", "sketch"]).repartition("probe").sortWithinPartitions("probe", "first")
    return placed.select("probe", "line", "sketch", "bytes").mapInArrow(verify, known).distinct()


def find_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Which lines of each document repeat an earlier line: columns (id, row, removed).

    Lines end at a newline and come in the order of document id and line number.  A line goes when it
    equals an earlier one, or when its first occurrence is within `edits` byte edits of a line that
    occurs earlier.  Lines under `min_bytes` bytes go only when equal, and blank ones stay.  `removed` has the
    numbers of the lines to go, from 0; documents that keep all lines have no row.  `row` is a hash of id
    and text: rows that agree in both are one document, and keep the same lines.  Null texts have no
    lines.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, number, texts, sketches in _lines(batch.column("text"), 1):
                own = [batch.column("id").take(pa.array(at)), batch.column("row").take(pa.array(at))]
                ids = pa.array(_ids(texts).view(np.int64))
                columns = [ids, pa.array(sketches.view(np.int64)), *own, pa.array(number.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["line", "sketch", "id", "row", "number"])

    lines = rows.mapInArrow(scan, f"line long, sketch long, id {kind}, row long, number int").checkpoint()
    place = F.struct("id", "row", "number")
    firsts = lines.groupBy("line", "sketch").agg(F.min(place).alias("first"), F.count("*").alias("times")).checkpoint()
    near = _near_lines(rows, firsts, edits, min_bytes).withColumn("near", F.lit(True))
    repeated = firsts.join(near, ["line", "sketch"], "left").where("times > 1 or near")
    gone = lines.join(repeated, ["line", "sketch"]).where(F.col("near").isNotNull() | ~place.eqNullSafe(F.col("first")))
    return gone.groupBy("id", "row").agg(F.sort_array(F.collect_set("number")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """All documents, in their own columns, without the lines that `find_repeated_lines` names."""
    gone = find_repeated_lines(docs, doc_id, text, **options).select(F.col("row").alias("_row"), F.col("removed").alias("_removed"))
    marked = docs.join(gone, F.xxhash64(doc_id, text) == F.col("_row"), "left").drop("_row")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).to_pylist()
            for i, removed in enumerate(batch.column("_removed").to_pylist()):
                if removed:
                    removed = set(removed)
                    texts[i] = "\n".join(s for n, s in enumerate(texts[i].split("\n")) if n not in removed)
            place = batch.schema.names.index(text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return marked.mapInArrow(cut, marked.schema).drop("_removed")
