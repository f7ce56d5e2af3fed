"""Benchmark decontamination: find passages of test items in training documents, words replaced or not.

Spaced seeds are fixed masks over consecutive words; the hash of a window takes
only the words that the mask selects, so a replaced word in between does not
matter. An item of a few words is cut into one part more than it may have replaced
words, so one part is always intact. Equal hashes in a document and an item align the two, and the aligned
words around the hit are compared one by one. Documents send only windows that pass a small
bit map of the benchmark's hashes; both sides then meet in a shuffled join, so a benchmark of any size will do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import saved, ship_modules
from meterflow.operators.skew import hot_keys, key_counts, salted_join

# Positions marked 1 are compared. Two replaced words in a window of thirteen leave a hit to at least one of the masks
# in nearly all places, and longer passages offer many windows.
MASKS = ("11011011", "1110010111", "11001010111", "1111111")
SHORT_ITEM = 13
find_words = re.compile(r"\w+").findall
MOST_FILTER_BITS = 27


class _Hashes(dict):
    """Word hashes, computed on first use."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value
        return value


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-case words of a text."""
    found = find_words((text or "").lower())
    return np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))


def spaced(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash per window of ``words`` over the positions that ``mask`` selects."""
    n = len(words) - len(mask) + 1
    # Windows of different masks never share a hash.
    total = np.full(max(n, 0), xxhash.xxh64_intdigest(mask), np.uint64)
    for at, used in enumerate(mask):
        if used == "1" and n > 0:
            total = (total ^ words[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def item_seeds(words: np.ndarray, similarity: float) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Mask, hashes and first words of the windows by which an item is found."""
    n = len(words)
    if n >= SHORT_ITEM:
        for mask in MASKS:
            yield mask, spaced(words, mask), np.arange(n - len(mask) + 1)
    elif n:
        replaced = n - math.ceil(similarity * n - 1e-9)
        edges = np.linspace(0, n, min(replaced + 1, n) + 1).astype(int).tolist()
        for low, high in zip(edges, edges[1:], strict=False):
            mask = "1" * (high - low)
            yield mask, spaced(words[low:high], mask), np.array([low])


def aligned_stretch(words: np.ndarray, item: np.ndarray, start: int, window: int, similarity: float) -> tuple[int, int, float] | None:
    """First word, number of words and share of equal words of the passage, if ``item`` laid at ``start`` is one."""
    low, high = max(0, -start), min(len(item), len(words) - start)
    equal = item[low:high] == words[start + low:start + high]
    n = min(window, len(item))
    if len(equal) < n:
        return None
    sums = np.concatenate(([0], np.cumsum(equal)))
    good = np.flatnonzero(sums[n:] - sums[:-n] >= similarity * n)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + n
    return start + low + first, last - first, float(equal[first:last].mean())


def _benchmark_seeds(items: DataFrame, similarity: float) -> DataFrame:
    """One row per window of an item: ``item``, ``mask``, ``seed`` and ``place``, its first word."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for item, text in zip(f["item"], f["text"], strict=True):
                for mask, hashes, places in item_seeds(word_hashes(text), similarity):
                    yield pd.DataFrame({"item": item, "mask": mask, "seed": hashes.view(np.int64), "place": places})

    return items.select("item", "text").mapInPandas(cut, "item long, mask string, seed long, place long")


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """Which upper bits occur among the seeds, as a packed bit map of at most 16 MB however many there are."""
    bits = min(MOST_FILTER_BITS, max(16, seeds.count().bit_length() + 7))
    slot = F.shiftrightunsigned("seed", 64 - bits)
    octets = seeds.groupBy(F.shiftright(slot, 3).alias("octet")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(seed, {64 - bits}) & 7 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (bits - 3), np.uint8)
    table[octets["octet"].to_numpy(np.int64)] = octets["bits"].to_numpy(np.uint8)
    return table


def _document_seeds(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Windows of documents that may be a window of an item: ``id``, ``code``, ``seed`` and ``at``, their first word."""
    masks = [r.mask for r in seeds.select("mask").distinct().collect()]
    shared = rows.sparkSession.sparkContext.broadcast(_filter_of(seeds))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value
        shift = np.uint64(64 - 3 - (len(table).bit_length() - 1))
        for f in frames:
            found = []
            for row, text in enumerate(f["text"]):
                words = word_hashes(text)
                for mask in masks:
                    own = spaced(words, mask)
                    slot = own >> shift
                    at = np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    if len(at):
                        found.append((np.full(len(at), row), own[at].view(np.int64), at))
            if found:
                row, seed, at = map(np.concatenate, zip(*found, strict=True))
                yield pd.DataFrame({"id": f["id"].to_numpy()[row], "code": f["code"].to_numpy()[row], "seed": seed, "at": at})

    return rows.select("id", "code", "text").mapInPandas(find, "id long, code long, seed long, at long")


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
    window: int = 13, similarity: float = 0.8,
) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs``.

    Columns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity``. A passage is a
    stretch of words aligned with an item in which windows of ``window`` words (a shorter
    item: all its words) agree in at least ``similarity`` of them. Items and documents
    without words match nothing; repeated rows are searched like any other. ``item_id`` is returned as text.
    """
    ship_modules(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    seeds = saved(_benchmark_seeds(items, similarity), "benchmark-seeds")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("id"), F.xxhash64(text).alias("code"))
    own = saved(_document_seeds(rows, seeds), "document-seeds")
    # A phrase that very many documents share is dealt to several tasks.
    hits = salted_join(own, seeds.drop("mask"), ["seed"], hot_keys(key_counts(own, ["seed"]), ["seed"]), ["id", "code", "at"])
    aligned = (
        hits.groupBy("id", "code", "item").agg(F.collect_set(F.col("at") - F.col("place")).alias("starts"))
        .join(items.withColumnRenamed("text", "words"), "item")
        .groupBy("id", "code").agg(F.collect_list(F.struct("item_id", "words", "starts")).alias("items"))
    )

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = []
            for doc, text, items in zip(f["doc_id"].astype(object), f["text"], f["items"], strict=True):
                words = word_hashes(text)
                for item in items:
                    own = word_hashes(item["words"])
                    stretches = (aligned_stretch(words, own, int(start), window, similarity) for start in sorted(item["starts"]))
                    found += [(doc, item["item_id"], *s) for s in stretches if s]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(saved(aligned, "aligned-items"), ["id", "code"]).select("doc_id", "text", "items").mapInPandas(
        verify, f"doc_id {kind}, item_id string, first_word long, n_words long, similarity double")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``; rows without an id stay."""
    found = benchmark_passages(docs, benchmark, doc_id=doc_id, **options)
    return docs.join(saved(found.select(F.col("doc_id").alias(doc_id)).distinct(), "contaminated"), doc_id, "left_anti")
