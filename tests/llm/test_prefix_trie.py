"""The tree of shared beginnings against one built turn by turn.  All conversations here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from eolake.llm.prefix_trie import build_trie, locate

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def by_hand(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as {(first_conv, depth): the other columns}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        words = lambda n: len(re.findall("[^ \t-\r]+", n[-1][1])) if n else 0
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(m[:-1] == node for m in members if m),
            len(childless),
            sum((len(members[n]) - 1) * words(n) for n in below),
        )
    return out


def found(spark, conversations, block):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = build_trie(locate(spark.createDataFrame(rows, SCHEMA), block=block), ids).collect()
    names = ("parent_conv", "n_convs", "n_children", "n_leaves", "saved_words")
    out = {(r["first_conv"], r["depth"]): tuple(r[n] for n in names) for r in nodes}
    assert len(out) == len(nodes)
    return out


def test_nodes_are_those_of_a_plain_tree(spark):
    random.seed(5)
    conversations = {}
    for conv in range(150):
        old = conversations[random.randrange(conv)] if conv else []
        turns = old[: random.randint(0, len(old) + 2)]
        turns = turns + [(random.choice("ua"), random.choice(["a b", "c", "d  e f", ""])) for _ in range(random.choice([0, 0, 1, 4]))]
        conversations[conv] = turns
    # Copies of one long conversation, and some without turns.
    conversations |= {200 + i: [("u", f"word {j}") for j in range(11)] for i in range(9)} | {300: [], 301: []}
    for block in (1, 3, 4):
        assert found(spark, conversations, block) == by_hand(conversations)


def test_nulls_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_trie(locate(none), none.select("conv_id")).count() == 0
    odd = [(1, None, None, None, ""), (2, 0, "", "", ""), (None, 0, "u", "left out", "")]
    turns = spark.createDataFrame(odd, SCHEMA)
    nodes = build_trie(locate(turns), turns.select("conv_id").distinct()).collect()
    assert sorted((r["first_conv"], r["depth"], r["n_convs"]) for r in nodes) == [(1, 0, 2), (1, 1, 2)]
