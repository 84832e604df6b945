"""Fingerprints and groups against a direct calculation on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from eolake.llm.components import connected_components
from eolake.llm.simhash import link_fingerprints, near_duplicates, variant_masks


def fingerprint(text, length=4):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest member of each node's group."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_equal_direct_calculation(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "a b c d e"), (6, "A  b\tc d\ne"), (7, "é 日本 " * 900)]
    for i in range(8, 40):
        own = list(base)
        for _ in range(i % 5):
            own[rng.randrange(400)] = "other"
        docs.append((i, " ".join(own)))
    docs += docs[-2:]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    prints = {i: fingerprint(t) for i, t in docs}
    assert {r["doc_id"]: r["simhash"] % 2**64 for r in got} == prints
    want = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(got) == len(docs)


@pytest.mark.parametrize("segments", [3, 5])
def test_links_connect_all_close_fingerprints(spark, segments):
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**62, 40, dtype=np.uint64)
    for _ in range(3):
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (len(prints), 3)).astype(np.uint64), axis=1)
        prints = np.unique(np.concatenate((prints, prints ^ flips)))
    values = prints.view(np.int64).tolist()
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"), segments=segments)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    close = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    want = groups(values, close)
    for a in values:
        for b in values:
            assert (want[a] == want[b]) == (roots.get(a, a) == roots.get(b, b))


def test_masks_need_enough_segments():
    assert len(variant_masks(4, 3)) == 64
    with pytest.raises(ValueError):
        variant_masks(4, 2)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3)], "a long, b long")
    found = connected_components(links).collect()
    parts = {}
    for r in found:
        parts.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(len, parts.values())) == [61, 100]
    assert connected_components(links.limit(0)).count() == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
