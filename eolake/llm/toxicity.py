"""Score documents for toxicity with a small recurrent network over overlapping windows of words.

Each word enters the network as how much more often it, its leading characters and its trailing
characters occur in toxic than in clean training documents.  A bidirectional gated recurrent layer reads
windows of words, attention pools its states, and a document scores as high as its worst window.  The
network is trained in NumPy on a bounded sample of labelled documents and applied to whole texts.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eolake.llm.packed import _KEEP, ALPHANUMERIC, GOLDEN, LOWER, find_words, hash_words, mix, text_slices, with_columns

WINDOW_WORDS = 32
STRIDE_WORDS = 16
HIDDEN = 8
TABLE_BITS = 20
SMOOTHING = 2.0
TRAINING_ROWS = 1500
ROUNDS = 4
EPOCHS = 12
BATCH = 128
THRESHOLD = 0.7


def _inputs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Table positions of each word, its first four and five bytes and its last four: shape (4, words)."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    leading = eight[starts]
    parts = [
        hash_words(data, starts, ends),
        mix((leading & _KEEP[np.minimum(lengths, 4)]) + GOLDEN),
        mix((leading & _KEEP[np.minimum(lengths, 5)]) + (GOLDEN ^ np.uint64(3))),
        mix((eight[np.maximum(starts, ends - 4)] & _KEEP[np.minimum(lengths, 4)]) + (GOLDEN ^ np.uint64(5))),
    ]
    return np.stack([(p >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for p in parts])


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window; a text without words has one empty window."""
    counts = np.diff(first)
    each = np.maximum(1, -(-(counts - WINDOW_WORDS) // STRIDE_WORDS) + 1)
    text = np.repeat(np.arange(len(counts)), each)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE_WORDS
    return first[text] + begin, np.clip(counts[text] - begin, 0, WINDOW_WORDS), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Word tables and network weights; `weights` holds one recurrent layer per direction and the pooling."""

    tables: np.ndarray
    weights: dict[str, np.ndarray]
    gradients: dict[str, np.ndarray] = field(default_factory=dict)

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States (steps, HIDDEN, windows) of one direction, and what its gradient needs."""
        w, u, b = (self.weights[f"{way}_{k}"] for k in ("input", "state", "bias"))
        steps = range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1)
        state = np.zeros((HIDDEN, x.shape[2]), np.float32)
        states, trace = np.empty((len(x), HIDDEN, x.shape[2]), np.float32), []
        for t in steps:
            own, past = w @ x[t] + b, u @ state
            gates = _sigmoid(own[: 2 * HIDDEN] + past[: 2 * HIDDEN])
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            fresh = np.tanh(own[2 * HIDDEN :] + reset * past[2 * HIDDEN :])
            trace.append((t, state, keep, reset, fresh, past[2 * HIDDEN :]))
            state = state + mask[t] * (1 - keep) * (fresh - state)
            states[t] = state
        return states, trace

    def _unread(self, way: str, x: np.ndarray, mask: np.ndarray, trace: list, d_states: np.ndarray) -> None:
        """Gradients of one direction's weights from those of its states."""
        w, u, b = (np.zeros_like(self.weights[f"{way}_{k}"]) for k in ("input", "state", "bias"))
        carry = np.zeros((HIDDEN, x.shape[2]), np.float32)
        for t, state, keep, reset, fresh, past in reversed(trace):
            d_state = carry + d_states[t]
            d_step = d_state * mask[t]
            d_fresh = d_step * (1 - keep) * (1 - fresh**2)
            d_keep = d_step * (state - fresh) * keep * (1 - keep)
            d_reset = d_fresh * past * reset * (1 - reset)
            d_own = np.concatenate((d_keep, d_reset, d_fresh))
            d_past = np.concatenate((d_keep, d_reset, d_fresh * reset))
            w += d_own @ x[t].T
            u += d_past @ state.T
            b += d_own.sum(axis=1, keepdims=True)
            carry = d_state - d_step * (1 - keep) + self.weights[f"{way}_state"].T @ d_past
        self.gradients |= {f"{way}_input": w, f"{way}_state": u, f"{way}_bias": b}

    def logits(self, x: np.ndarray, mask: np.ndarray, wrong: np.ndarray | None = None) -> np.ndarray:
        """Log-odds of windows; x is (steps, inputs, windows), mask (steps, windows).

        With `wrong`, a function's value that turns log-odds into their gradient, `gradients` are set too.
        """
        ahead, ahead_trace = self._read("forward", x, mask)
        back, back_trace = self._read("backward", x, mask)
        states = np.concatenate((ahead, back), axis=1)
        weights = self.weights
        focus = np.einsum("h,thn->tn", weights["focus"], states) - 1e4 * (1 - mask)
        focus = np.exp(focus - focus.max(axis=0)) * mask
        focus /= np.maximum(focus.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,thn->hn", focus, states)
        out = weights["output"] @ pooled + weights["offset"]
        if wrong is not None:
            d_out = (_sigmoid(out) - wrong).astype(np.float32) / len(wrong)
            d_pooled = weights["output"][:, None] * d_out
            d_focus = np.einsum("hn,thn->tn", d_pooled, states)
            d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
            self.gradients = {
                "output": pooled @ d_out,
                "offset": d_out.sum(keepdims=True),
                "focus": np.einsum("tn,thn->h", d_focus, states),
            }
            d_states = focus[:, None] * d_pooled + d_focus[:, None] * weights["focus"][:, None]
            self._unread("forward", x, mask, ahead_trace, d_states[:, :HIDDEN])
            self._unread("backward", x, mask, back_trace, d_states[:, HIDDEN:])
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of each text of a slice: that of its highest window."""
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        at = _inputs(data, starts, ends)
        values = np.stack([table[own] for table, own in zip(self.tables, at)])
        begin, length, text = _windows(first)
        best = np.full(len(first) - 1, -np.inf)
        for lo in range(0, len(begin), 4096):
            part = slice(lo, lo + 4096)
            np.maximum.at(best, text[part], self.logits(*_gather(values, begin[part], length[part])))
        return _sigmoid(best)


def _gather(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (steps, inputs, windows) and mask (steps, windows) of windows over word values (inputs, words)."""
    steps = np.arange(WINDOW_WORDS)[:, None]
    mask = (steps < length).astype(np.float32)
    if not values.shape[1]:
        return np.zeros((WINDOW_WORDS, len(values), len(begin)), np.float32), mask
    at = np.minimum(begin + steps, values.shape[1] - 1)
    return values[:, at].transpose(1, 0, 2) * mask[:, None], mask


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much likelier toxic a document with a word is; 0 for a word never seen."""
    odds = np.log((toxic + SMOOTHING * share) / (clean + SMOOTHING * (1 - share)))
    return (odds - np.log(share / (1 - share))).astype(np.float32)


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> ToxicityModel:
    """Fit the word tables and the network to labelled texts (1: toxic).

    A training text's own words are judged by the other texts only, so that a word seen once tells
    nothing.  In each round every text stands for its highest window.  Without texts of both labels all
    scores equal the share of toxic ones.
    """
    truth = np.array(labels, dtype=np.float32)
    share = float(truth.mean()) if len(truth) else 0.0
    rng = np.random.default_rng(seed)
    init = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    weights = {"focus": init(2 * HIDDEN), "output": init(2 * HIDDEN), "offset": np.zeros(1, np.float32)}
    for way in ("forward", "backward"):
        weights |= {f"{way}_input": init(3 * HIDDEN, 4), f"{way}_state": init(3 * HIDDEN, HIDDEN)}
        weights[f"{way}_bias"] = np.zeros((3 * HIDDEN, 1), np.float32)
    tables = np.zeros((4, 1 << TABLE_BITS), np.float32)
    if not 0 < share < 1:
        weights["output"][:] = 0
        weights["offset"][:] = 30 if share else -30
        return ToxicityModel(tables, weights)

    pieces = []
    counts = np.zeros((2, *tables.shape), np.float32)
    for piece in text_slices(pa.array(texts, pa.string())):
        data = LOWER[piece.data]
        starts, ends, first = find_words(data, piece.offsets, ALPHANUMERIC)
        at = _inputs(data, starts, ends)
        for row in range(len(piece)):
            own = at[:, first[row] : first[row + 1]]
            pieces.append(own)
            for k in range(4):
                counts[int(truth[len(pieces) - 1]), k, np.unique(own[k])] += 1
    values = []
    for own, label in zip(pieces, truth):
        toxic = np.stack([counts[1, k, own[k]] for k in range(4)]) - label
        clean = np.stack([counts[0, k, own[k]] for k in range(4)]) - (1 - label)
        values.append(_log_odds(toxic, clean, share))
    first = np.concatenate(([0], np.cumsum([v.shape[1] for v in values])))
    values = np.concatenate(values, axis=1)
    begin, length, text = _windows(first)

    model = ToxicityModel(_log_odds(counts[1], counts[0], share), weights)
    sums = np.concatenate(([0], np.cumsum(np.maximum(values, 0).sum(axis=0))))
    ranks = sums[begin + length] - sums[begin]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for turn in range(ROUNDS):
        if turn:
            ranks = np.concatenate(
                [model.logits(*_gather(values, begin[i : i + 4096], length[i : i + 4096])) for i in range(0, len(begin), 4096)]
            )
        order = np.lexsort((ranks, text))
        top = order[np.flatnonzero(np.diff(np.append(text[order], -1)))]
        for _ in range(EPOCHS):
            rng.shuffle(top)
            for lo in range(0, len(top), BATCH):
                some = top[lo : lo + BATCH]
                model.logits(*_gather(values, begin[some], length[some]), wrong=truth[text[some]])
                step += 1
                for k, gradient in model.gradients.items():
                    mean, square = moments[k]
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient**2 - square)
                    change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    weights[k] -= (0.01 * change).astype(np.float32)
    model.gradients = {}
    return model


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Train on up to `rows` documents of each label, those whose ids have the lowest hashes."""
    known = labels.select(doc_id, F.col(label).cast("int").alias("_label")).where("_label in (0, 1)").dropDuplicates([doc_id])
    known = known.join(docs.select(doc_id).distinct(), doc_id)
    chosen = [known.where(F.col("_label") == value).orderBy(F.xxhash64(doc_id), doc_id).limit(rows) for value in (0, 1)]
    # The ids are few, so only the texts of the sample leave their place.
    chosen = docs.join(F.broadcast(chosen[0].union(chosen[1])), doc_id)
    sample = chosen.groupBy(doc_id).agg(F.min(text).alias("text"), F.min("_label").alias("label"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["key"])
        model = train([row["text"] for row in rows], [row["label"] for row in rows])
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(pickle.dumps(model), 1)])], ["model"])

    # The sample is bounded, so one task fits the model and the driver only passes it on.
    sample = sample.select(F.col(doc_id).cast("string").alias("key"), "text", "label").repartition(1)
    fitted = sample.mapInArrow(fit, "model binary").first()
    return pickle.loads(zlib.decompress(fitted["model"])) if fitted else train([], [])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Documents with `toxicity`, a score from 0 to 1 of the whole text (an input column of that name is replaced).

    Null and empty texts score as a window without words.
    """
    kept = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(LOWER[p.data], p.offsets) for p in text_slices(batch.column(text))]
            yield with_columns(batch, {"toxicity": pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())})

    return kept.mapInArrow(scan, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())]))
