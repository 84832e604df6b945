"""Words and word hashes of Arrow text columns, computed on whole byte buffers.

A text column reaches a Python task as one buffer of UTF-8 bytes.  Splitting and hashing that buffer
with NumPy handles about ten million words a second without creating a Python string per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)

# Lower-cases A-Z and leaves every other byte, so multi-byte characters stay whole.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Bytes of a word between blanks: everything but the space and \t \n \v \f \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Bytes of a plain word: digits, lower-case letters and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = True
ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


@dataclass
class TextSlice:
    """Consecutive rows of a text column: `data[offsets[i]:offsets[i + 1]]` is text i and one blank."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of whole rows of about `limit` bytes (null counts as empty).

    Small slices keep the work arrays in the processor's cache; a longer text is a slice of its own.
    """
    empty, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), empty), empty, blank)
    if len(texts) == 0:
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield TextSlice(row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start and end of every word, and the index of each text's first word (one more entry than texts)."""
    inside = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(29))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, taken eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = mix((eight[starts] & _KEEP[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * GOLDEN)
    rest, done = np.flatnonzero(lengths > 8), 8
    while len(rest) and done < 128:
        left = np.minimum(lengths[rest] - done, 8)
        hashes[rest] = mix(hashes[rest] * GOLDEN + (eight[starts[rest] + done] & _KEEP[left]))
        done += 8
        rest = rest[lengths[rest] > done]
    for i in rest:
        tail = hashlib.blake2b(data[starts[i] + done : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = mix(hashes[i : i + 1] * GOLDEN + np.frombuffer(tail, "<u8"))[0]
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive word hashes (windows may cross texts; mask those)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for i in range(1, length):
        out *= GOLDEN
        out += hashes[i : count + i]
        out ^= out >> np.uint64(31)
    return out


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with columns added at the end; a column of the same name is replaced."""
    kept = [name for name in batch.schema.names if name not in columns]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + list(columns.values()), kept + list(columns))
