"""SimHash near-dedup: documents whose 64-bit fingerprints differ in few bits form a group.

Fingerprints are joined with themselves along a binary trie. A pair of trie nodes
carries the number of bits in which their paths differ; each step goes down to
the pairs of their children and drops those over the budget. Of ``max_bits + k`` blocks of
bits, two fingerprints within ``max_bits`` agree on at least ``k``, so the trie is laid once for
each choice of ``k`` blocks, those first: its subtrees below equal blocks are
independent tasks, and their budget starts unspent. ``k`` follows from the number of
fingerprints and keeps subtrees small in a corpus of any size. Subtrees that are large
all the same are cut into pieces, and pairs of pieces are the tasks. A task returns
only enough links to connect what it found connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import saved, ship_modules
from meterflow.operators.components import connected_components

BITS = 64
PIECE = 512


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned number; 0 without words.

    ASCII letters are lowered and words are split at ASCII white space. A bit is set
    when more than half of the shingle hashes have it.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    joined = b" ".join(w)
    ends = np.cumsum(np.fromiter(map(len, w), np.int64, len(w)) + 1)
    last = ends[shingle_words - 1:] if len(w) >= shingle_words else ends[-1:]
    first = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first.tolist(), (last - 1).tolist(), strict=True)),
                         np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every row."""

    ship_modules(docs.sparkSession)

    @F.pandas_udf("long")
    def fp(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in s], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), fp(F.col(text)).alias("fp"))


def trie_pairs(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs below the given pairs of trie nodes that differ in at most ``max_bits`` bits.

    A node is a range of ``values`` that is sorted within; ``nodes`` has a row for each pair:
    start and end of one, start and end of the other, bits in which their paths differ.
    All pairs are advanced together, one bit at a time; small ones are compared outright.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(BITS - 1, -2, -1):
        size = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        done = (size <= 16) | (bit < 0)
        small, nodes, size = nodes[done], nodes[~done], size[done]
        pair = np.repeat(np.arange(len(small)), size)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
        width = (small[:, 3] - small[:, 2])[pair]
        i, j = small[pair, 0] + k // width, small[pair, 2] + k % width
        near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
        found.append((i[near], j[near]))
        if not len(nodes):
            break
        ones = np.concatenate(([0], np.cumsum((values & np.uint64(1 << bit)) != 0)))
        cuts = [nodes[:, at + 1] - (ones[nodes[:, at + 1]] - ones[nodes[:, at]]) for at in (0, 2)]
        halves = [((nodes[:, at], cut), (cut, nodes[:, at + 1])) for at, cut in zip((0, 2), cuts, strict=True)]
        nodes = np.concatenate([
            np.stack([*halves[0][x], *halves[1][y], nodes[:, 4] + (x != y)], axis=1) for x in (0, 1) for y in (0, 1)
        ])
        nodes = nodes[(nodes[:, 4] <= max_bits) & (nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2])]
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``i``-``j`` connect it with."""
    root = np.arange(n)
    while len(i):
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[i] != root[j]
        i, j = i[open_], j[open_]
    return root


def blocks_in_key(fingerprints: int, max_bits: int) -> int:
    """How many equal blocks a subtree needs to hold at most ``PIECE`` of so many evenly spread fingerprints."""
    return next(k for k in count(1) if fingerprints >> (BITS * k // (max_bits + k)) <= PIECE)


def block_masks(max_bits: int, chosen: int) -> list[int]:
    """The bits of every choice of ``chosen`` out of ``max_bits + chosen`` blocks, as signed numbers."""
    edges = np.linspace(0, BITS, max_bits + chosen + 1).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(some) for some in combinations(blocks, chosen)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(distinct: DataFrame, max_bits: int, chosen: int | None = None) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints of ``distinct`` (column ``fp``) within ``max_bits`` of each other.

    ``chosen`` blocks make a key; their number changes the work, never the result.
    """
    masks = block_masks(max_bits, chosen or blocks_in_key(distinct.count(), max_bits))
    blocks = [F.struct(F.lit(k).alias("block"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("value")) for k, m in enumerate(masks)]
    keyed = distinct.select("fp", F.explode(F.array(*blocks)).alias("k")).select("fp", "k.*")
    sizes = keyed.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    piece = F.pmod(F.xxhash64("fp"), pieces).cast("int")
    # Every piece meets itself and every other piece once.
    dealt = (
        keyed.join(sizes, ["block", "value"])
        .withColumns({"piece": piece, "pieces": pieces})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("block", "value", "fp", "piece", F.least("piece", "other").alias("p"), F.greatest("piece", "other").alias("q"))
    )

    ship_modules(distinct.sparkSession)

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        rows["fp"] = rows["fp"].to_numpy().view(np.uint64)
        rows = rows.sort_values(["block", "value", "p", "q", "piece", "fp"], ignore_index=True)
        changes = (rows[["block", "value", "p", "q"]].diff() != 0).any(axis=1).to_numpy()
        start = np.flatnonzero(changes)
        end = np.append(start[1:], len(rows))
        # Two pieces lie one after the other; a piece alone meets itself.
        other = rows["piece"].to_numpy() == rows["q"].to_numpy()
        middle = end - np.add.reduceat(other.astype(np.int64), start)
        alone = rows["p"].to_numpy()[start] == rows["q"].to_numpy()[start]
        nodes = np.stack([start, np.where(alone, end, middle), np.where(alone, start, middle), end, 0 * start], axis=1)
        nodes = nodes[(nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2])]
        work = np.cumsum((nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])) // 4_000_000
        values = rows["fp"].to_numpy()
        for part in np.split(nodes, np.flatnonzero(np.diff(work)) + 1):
            if not len(part):
                continue
            low, high = part[:, 0].min(), part[:, 3].max()
            own = values[low:high]
            root = forest(len(own), *trie_pairs(own, part - [low, low, low, low, 0], max_bits))
            linked = root != np.arange(len(own))
            yield pd.DataFrame({"a": own[linked].view(np.int64), "b": own[root[linked]].view(np.int64)})

    return dealt.repartition("block", "value", "p", "q").mapInPandas(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Null, empty and blank texts
    have fingerprint zero and are linked like others. Repeated rows each get a row. A
    document without an id counts as a link but never names a group.
    """
    each = saved(fingerprints(docs, text, doc_id, shingle_words), "fingerprints")
    distinct = each.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = grouped.join(names, "root").select("fp", "component_id")
    return each.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.

    Rows that share an id stay or go together; rows without an id stay.
    """
    gone = saved(
        near_duplicates(docs, doc_id=doc_id, **options).where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)),
        "near-copies",
    )
    return docs.join(gone, doc_id, "left_anti")
