"""Score texts with a word bigram model with Katz backoff.

Counts of word pairs are discounted by Good-Turing, and what that frees in a context goes to the words
never seen there, in proportion to their own probability.

Texts are kept in blocks of about two million tokens, each with its own list of words.  A block asks for
the corpus-wide count of every word and pair it holds: sorted hashes go out in packed slices, one per hash
range, each range adds up what all blocks sent, and answers come back in the order of the question.  So
a pair crosses the network once per block, not once per occurrence, and no frequent word gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eolake.llm.packed import GOLDEN, LOWER, NOT_SPACE, find_words, hash_words, mix, text_slices

DISCOUNTED = 5
BLOCK_TOKENS = 2_000_000
RANGE_KEYS = 2_000_000
END = np.uint64((1 << 64) - 2)
QUESTION = "range long, block long, keys binary, numbers binary"
ANSWER = "range long, block long, sums binary, kinds array<long>"


def discounts(kinds: dict[int, int], most: int = DISCOUNTED) -> list[float]:
    """Good-Turing factors for counts 1 to `most`, from the number of pairs seen once, twice and so on.

    Where these numbers are too few to give factors between 0 and 1, a count loses one half instead.
    """
    n = [kinds.get(r, 0) for r in range(most + 2)]
    out = []
    for r in range(1, most + 1):
        tail = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail != 1 else 0.0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def pack(values: np.ndarray) -> bytes:
    """Compress numbers with their first bytes together, then their second bytes and so on."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The numbers that `pack` compressed, as a flat array."""
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    rows = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T
    return np.ascontiguousarray(rows).reshape(-1).view(dtype)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress hashes by their differences, which are small where they are in order; any order is kept."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


class Block:
    """The tokens of some whole texts: their words, contexts and word pairs as indexes into sorted hashes."""

    def __init__(self, row: dict):
        self.number = row["block"]
        by_frequency = unpack_sorted(row["words"])
        order = np.argsort(by_frequency)
        self.words = by_frequency[order]
        self.tokens = np.argsort(order)[unpack(row["tokens"], np.int32)]
        self.lengths = np.array(row["lengths"])
        self.trains = np.repeat(np.array(row["training"], dtype=bool), self.lengths)
        # The end of one text is the context of the next one's first token.
        self.contexts = np.concatenate(([np.searchsorted(self.words, END)], self.tokens[:-1]))
        hashes = mix(self.words[self.contexts] * GOLDEN + self.words[self.tokens])
        self.pairs, self.first, self.pair = np.unique(hashes, return_index=True, return_inverse=True)

    def ask(self, keys: np.ndarray, numbers: np.ndarray, ranges: int) -> pa.RecordBatch:
        """Rows of QUESTION: sorted keys and a row of numbers for each, cut by hash range."""
        place = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(keys)]
        rows = [
            {"range": int(place[a]), "block": self.number, "keys": pack_sorted(keys[a:b]), "numbers": pack(numbers[a:b].T.astype(np.int64))}
            for a, b in zip(cuts, cuts[1:])
        ]
        types = [("range", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("numbers", pa.binary())]
        return pa.RecordBatch.from_pylist(rows, pa.schema(types))


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole texts from rows (doc_id, training, text); each text ends with the token END."""

    def block(number: int, held: list[tuple]) -> pa.RecordBatch:
        ids, training, lengths, hashes = zip(*held)
        words, tokens, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which compress better.
        order = np.argsort(-times, kind="stable")
        tokens = np.argsort(order)[tokens]
        trains = np.repeat(pa.concat_arrays(training).to_numpy(zero_copy_only=False).astype(bool), np.concatenate(lengths))
        whole = lambda parts: pa.ListArray.from_arrays([0, sum(map(len, parts))], pa.concat_arrays(parts))
        columns = {
            "block": pa.array([number]),
            "ids": whole(ids),
            "training": whole(training),
            "lengths": whole([pa.array(x) for x in lengths]),
            "words": pa.array([pack_sorted(words[order])]),
            "tokens": pa.array([pack(tokens.astype(np.int32))]),
            "n_words": pa.array([len(words)]),
            "n_tokens": pa.array([len(tokens)]),
            "n_trained": pa.array([int(trains.sum())]),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                data = LOWER[piece.data]
                starts, ends, first = find_words(data, piece.offsets, NOT_SPACE)
                hashes = np.insert(hash_words(data, starts, ends), first[1:], END)
                rows = [batch.column(name).slice(piece.first_row, len(piece)) for name in ("doc_id", "training")]
                held.append((*rows, np.diff(first) + 1, hashes))
                size += len(hashes)
                if size >= BLOCK_TOKENS:
                    yield block(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield block(number, held)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        scan,
        f"block long, ids array<{kind}>, training array<boolean>, lengths array<long>, words binary, tokens binary, "
        "n_words long, n_tokens long, n_trained long",
    )


def _answer(questions: DataFrame, wanted: bool = False) -> DataFrame:
    """Add up the whole numbers of each key over all blocks.

    Every question gets a row of sums per key, and a last number that is 1 in the first block that has the
    key.  With `wanted`, the first number of a question says whether the block needs the sums of that key;
    the others stay 0, which takes no room.  One row of each range tells how many keys have a first sum of 0, 1, 2 and so on.
    """

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = [unpack_sorted(x.as_py()) for x in table["keys"]]
        numbers = [unpack(x.as_py(), np.int64).reshape(-1, len(k)).T for k, x in zip(keys, table["numbers"])]
        known, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        numbers = np.concatenate(numbers)
        sums = [np.bincount(place, column, len(known)).astype(np.int64) for column in numbers.T]
        owner = np.zeros(len(place), dtype=np.int64)
        owner[first] = 1
        rows = np.column_stack([*(x[place] for x in sums), owner])
        if wanted:
            rows[numbers[:, 0] == 0] = 0
        parts = np.split(rows, np.cumsum([len(k) for k in keys])[:-1])
        kinds = np.bincount(np.minimum(sums[0], DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        return pa.table({
            "range": table["range"],
            "block": table["block"],
            "sums": pa.array([pack(x.T) for x in parts], pa.binary()),
            "kinds": pa.array([kinds.tolist()] + [None] * (len(parts) - 1), pa.list_(pa.int64())),
        })

    return questions.groupBy("range").applyInArrow(add, ANSWER)


def _kinds(answers: DataFrame) -> dict[int, int]:
    """Number of keys by their sum, all sums above DISCOUNTED + 1 together."""
    kinds = answers.select(F.posexplode("kinds").alias("sum", "keys")).groupBy("sum").agg(F.sum("keys").alias("keys"))
    return {row["sum"]: row["keys"] for row in kinds.collect()}


def _read(answers: pa.Table, about: str, columns: int) -> np.ndarray:
    """All sums that a block got about its words, pairs or contexts, one array per number."""
    rows = [row for row in answers.select(["about", "range", "sums"]).to_pylist() if row["about"] == about]
    rows.sort(key=lambda row: row["range"])
    return np.concatenate([unpack(row["sums"], np.int64).reshape(columns, -1) for row in rows], axis=1)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under models learned from the rows where `training` holds.

    Tokens are what stands between blanks, A-Z in lower case, and one end.  Columns: doc_id, training,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (single words, one added to each
    count and one word more for all unknown ones) and score (Katz backoff to those).  A context gets one
    count more than it has, so that unseen words keep some probability everywhere.  Null texts are empty;
    repeated rows score alike; an empty table gives no rows.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text")
    )
    blocks = _blocks(rows).checkpoint()
    n_words, n_tokens, total = (x or 0 for x in blocks.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum("n_trained")).first())
    word_ranges, pair_ranges = n_words // RANGE_KEYS + 1, n_tokens // RANGE_KEYS + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(row) for batch in batches for row in batch.to_pylist()):
            yield block.ask(block.words, np.bincount(block.tokens, block.trains, len(block.words)), word_ranges)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(row) for batch in batches for row in batch.to_pylist()):
            yield block.ask(block.pairs, np.bincount(block.pair, block.trains, len(block.pairs)), pair_ranges)

    packed = blocks.select("block", "training", "lengths", "words", "tokens")
    words = _answer(packed.mapInArrow(count_words, QUESTION)).checkpoint()
    pairs = _answer(packed.mapInArrow(count_pairs, QUESTION)).checkpoint()
    distinct = sum(keys for times, keys in _kinds(words).items() if times)
    factor = np.array([0, *discounts(_kinds(pairs)), 1])
    freed = (1 - factor[1:-1]) * np.arange(1, DISCOUNTED + 1)

    def sum_contexts(left: pa.Table, answers: pa.Table) -> pa.Table:
        """For each context: is it needed, the counts of words seen there plus one each, and pairs seen 1 to 5 times."""
        block = Block(left.drop_columns("ids").to_pylist()[0])
        known, _ = _read(answers, "words", 2)
        times, owner = _read(answers, "pairs", 2)
        context, word = block.contexts[block.first], block.tokens[block.first]
        count = lambda chosen, weights=None: np.bincount(context[chosen], weights, len(block.words))
        own = (owner > 0) & (times > 0)
        sums = [count(times == 0) > 0, count(own, known[word[own]] + 1)]
        sums += [count(own & (times == r)) for r in range(1, DISCOUNTED + 1)]
        return pa.Table.from_batches([block.ask(block.words, np.column_stack(sums), word_ranges)])

    def score(left: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(left.drop_columns("ids").to_pylist()[0])
        known, _ = _read(answers, "words", 2)
        times, _ = _read(answers, "pairs", 2)
        _, lower, *rare, _ = _read(answers, "contexts", DISCOUNTED + 3)
        single = (known + 1) / (total + distinct + 1)
        backoff = (1 + freed @ np.array(rare)) / (known + 1) / (1 - lower / (total + distinct + 1))
        context, word = block.contexts[block.first], block.tokens[block.first]
        kept = times * factor[np.minimum(times, DISCOUNTED + 1)]
        seen = np.where(times > 0, kept / (known[context] + 1), backoff[context] * single[word])
        starts = np.cumsum(block.lengths) - block.lengths
        each = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": left["ids"].combine_chunks().flatten(),
            "training": left["training"].combine_chunks().flatten(),
            "n_tokens": block.lengths,
            "n_known": each((known > 0).astype(np.int64)[block.tokens]),
            "train_tokens": np.full(len(starts), total),
            "base_score": each(np.log10(single)[block.tokens]),
            "score": each(np.log10(seen)[block.pair]),
        })

    tag = lambda answers, about: answers.select(F.lit(about).alias("about"), "range", "block", "sums")
    counts = tag(words, "words").union(tag(pairs, "pairs"))
    # Both steps deal the blocks alike, so Spark shuffles them once.
    dealt = blocks.groupBy("block")
    sums = dealt.cogroup(counts.groupBy("block")).applyInArrow(sum_contexts, QUESTION)
    answers = counts.union(tag(_answer(sums, wanted=True), "contexts"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(
        score,
        f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
