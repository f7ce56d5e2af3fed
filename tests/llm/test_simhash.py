"""Fingerprints, the trie join and groups against brute force on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from meterflow.llm import simhash
from meterflow.operators.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits_of_all_shingles():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "a b c", "Ä B\tc  d e"] + [
        " ".join(rng.choice("ab Cd é").strip() or "x" for _ in range(n)) for n in (4, 5, 50, 3000)
    ]
    assert [simhash.fingerprint(t, 4) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_keys_grow_with_the_corpus():
    assert [simhash.blocks_in_key(n, 4) for n in (0, 10**5, 10**9, 10**11)] == [1, 1, 2, 4]
    assert [len(simhash.block_masks(4, k)) for k in (1, 2, 3)] == [5, 15, 35]


@pytest.mark.parametrize("chosen", [None, 3])
def test_groups_equal_brute_force(spark, chosen):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    # One dense group that fills several pieces of a subtree.
    values |= {centres[0] ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 4, chosen)
    root = {r.node: r.root for r in connected_components(links).collect()}
    expected = list(range(len(values)))

    def find(i: int) -> int:
        while expected[i] != i:
            i = expected[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4:
                expected[find(i)] = find(j)
    groups, found = {}, {}
    for i, v in enumerate(signed):
        groups.setdefault(find(i), set()).add(v)
        found.setdefault(root.get(v, v), set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))


def test_odd_rows(spark):
    text = "some words that are long enough to make a few shingles"
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text, 3), (None, text, 4), (9, None, 5), (8, "", 6), (7, "other words entirely here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
    assert sorted(r.fp for r in simhash.one_per_group(docs).collect()) == [2, 3, 4, 6, 7]
