"""Exact removal of long strings that occurred before, within a corpus of any size.

Suffixes that can start or cross a repeat are sampled: of the grams in every
window of ``length`` bytes the one with the smallest hash is an anchor, so equal
strings of that length have the same anchor at the same distance. An anchor seen
once in the corpus ends there. Where the bytes around an anchor equal those
around an earlier one, all of them are repeated. What is left, mostly the ends of
repeats, goes into sparse suffix arrays: the suffixes at equal grams are sorted, the
common prefixes of neighbours divide them into nested intervals, and within the
intervals of each depth the suffixes are told apart by what stands to their left.
This yields the groups of equal strings with all their occurrences; all but the
first of each group are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import saved, ship_modules

GRAM = 16
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position of ``data`` on."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.empty(n, np.uint64)
    for r in range(min(8, n)):
        count = len(range(r, n, 8))
        eight[r::8] = padded[r:r + 8 * count].view("<u8")
    m = n - GRAM + 1
    h = (eight[:m] * _ODD[0]) ^ (eight[8:8 + m] * _ODD[1])
    h ^= h >> np.uint64(32)
    h *= _ODD[2]
    return h ^ (h >> np.uint64(29))


def sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values, in linear time."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, fill, values.dtype)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n - width + 1], ahead[width - 1:n])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of ``data`` and the hashes of their grams."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = length - GRAM + 1
    h = gram_hashes(np.frombuffer(data, np.uint8))
    least = sliding(h, width, np.minimum, 2**64 - 1)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum, 0) == h)
    return at, h[at]


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode()


def _objects(ids: pd.Series) -> pd.Series:
    """Ids as they are in Spark: whole numbers stay whole where some are missing."""
    return ids.astype("Int64" if ids.dtype.kind == "f" else object).astype(object).where(ids.notna(), None)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """Per anchor: ``gram``, ``around`` (hash of the bytes that windows with this anchor can reach), ``doc``, ``at``.

    ``at`` also holds ``code``, a hash of the text, in its upper half, which tells apart rows that share an id.
    """
    reach = length - GRAM

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for doc, code, text in zip(_objects(f["doc"]), f["code"], f["text"], strict=True):
                data = _bytes_of(text)
                at, grams = anchors(data, length)
                if not len(at):
                    continue
                # The seed says how far the anchor is from where these bytes begin.
                around = [xxhash.xxh3_64_intdigest(data[max(0, a - reach):a + length], min(a, reach)) for a in at.tolist()]
                yield pd.DataFrame({
                    "gram": grams.view(np.int64), "around": np.array(around, np.uint64).view(np.int64),
                    "doc": pd.Series([doc] * len(at), dtype=object), "at": at + (code << 32),
                })

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "code", "text").mapInPandas(_joined(find), f"gram long, around long, doc {kind}, at long")


def _joined(find, rows: int = 50_000):
    """``find`` with its small frames joined to larger ones."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for f in find(frames):
            held.append(f)
            size += len(f)
            if size >= rows:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return run


def repeated_reach(left: np.ndarray, left_size: np.ndarray, right: np.ndarray, right_size: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far strings of ``length`` bytes that an earlier suffix also has reach to the left and right of each suffix.

    Rows are in order of place. ``right`` holds the suffixes, ``left`` the bytes before them
    from right to left. Zero to the right means that no such string crosses the suffix start.
    """
    n = len(right)
    order = np.argsort(np.ascontiguousarray(right).view(f"S{right.shape[1]}").ravel(), kind="stable")
    ranked = right[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), right.shape[1])
    common = np.minimum(common, np.minimum(right_size[order][1:], right_size[order][:-1]))
    to_left, to_right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    before = np.zeros(n, np.uint64)
    interval = np.empty(n, np.int64)
    for t in range(length - GRAM + 1):
        if t:
            before = (before ^ (left[:, t - 1].astype(np.uint64) + np.uint64(1))) * _ODD[0]
            before ^= before >> np.uint64(31)
        depth = length - t
        interval[order] = np.concatenate(([0], np.cumsum(common < depth)))
        member = (np.bincount(interval)[interval] > 1) & (left_size >= t) & (right_size >= depth)
        rows = np.flatnonzero(member)
        if not len(rows):
            continue
        key = (interval[rows].astype(np.uint64) * _ODD[1]) ^ before[rows]
        by_key = np.argsort(key, kind="stable")
        later = rows[by_key[1:][key[by_key[1:]] == key[by_key[:-1]]]]
        to_left[later] = t
        to_right[later] = np.maximum(to_right[later], depth)
    return to_left, to_right


def _end_spans(places: DataFrame, length: int) -> DataFrame:
    """Repeated spans ``doc``, ``code``, ``start``, ``end`` around anchors whose surroundings are new.

    ``places`` has the text of each document with its anchor positions in ``ends``.
    """
    reach = length - GRAM
    kind = places.schema["doc"].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for doc, code, text, at in zip(_objects(f["doc"]), f["code"], f["text"], f["ends"], strict=True):
                data = _bytes_of(text)
                yield pd.DataFrame({
                    "gram": [xxhash.xxh3_64_intdigest(data[a:a + GRAM]) >> 1 for a in at],
                    "doc": pd.Series([doc] * len(at), dtype=object), "at": np.asarray(at, np.int64) + (code << 32),
                    "before": [data[max(0, a - reach):a] for a in at], "after": [data[a:a + length] for a in at],
                })

    def matrix(parts: list[bytes], width: int) -> np.ndarray:
        return np.frombuffer(b"".join([p.ljust(width, b"\0") for p in parts]), np.uint8).reshape(-1, width)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if not held:
            return
        f = pd.concat(held, ignore_index=True)
        f = f[~f.duplicated(["doc", "at"])]
        before = [b[::-1] for b in f["before"]]
        after = f["after"].tolist()
        sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in (before, after)]
        left, right = repeated_reach(matrix(before, reach), sizes[0], matrix(after, length), sizes[1], length)
        found = right > 0
        at = f["at"].to_numpy()[found]
        place = at & 0xFFFFFFFF
        yield pd.DataFrame({"doc": _objects(f["doc"])[found], "code": at >> 32, "start": place - left[found], "end": place + right[found]})

    return (
        places.mapInPandas(_joined(cut, 5_000), f"gram long, doc {kind}, at long, before binary, after binary")
        .repartition("gram").sortWithinPartitions("doc", "at")
        .mapInPandas(compare, f"doc {kind}, code long, start long, end long")
    )


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 100) -> DataFrame:
    """Per document what is left without strings that started earlier.

    Texts are taken as UTF-8 bytes. A byte goes when a string of ``length`` bytes covers it
    that also starts in a document with a smaller id, or further up in the same one;
    such strings are sought in the input, not in what is left, and may overlap.
    Columns: ``doc_id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``, the
    number of gaps. Null texts count as empty. Missing ids come first; exact repeats of
    a row count as one document, other rows with one id follow a hash of their text.
    """
    ship_modules(docs.sparkSession)
    reach = length - GRAM
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).withColumns({
        "id": F.xxhash64("doc"), "code": F.xxhash64("text").bitwiseAND(0x7FFFFFFF),
    })
    # Neighbours in this order show whether a gram, and what is around it, was there before.
    by_gram = Window.partitionBy("gram").orderBy("around", "doc", "at")
    found = _anchor_rows(rows, length).withColumns({
        "last": F.lag(F.struct("around", "doc", "at")).over(by_gram), "next": F.lead("around").over(by_gram),
    })
    again = (F.col("last.around") == F.col("around")) & ~F.struct("last.doc", "last.at").eqNullSafe(F.struct("doc", "at"))
    at = F.col("at").bitwiseAND(0xFFFFFFFF).cast("int")
    places = saved(
        found.where("last is not null or next is not null")
        .select(F.xxhash64("doc").alias("id"), F.shiftright("at", 32).alias("code"), "doc", at.alias("at"), F.coalesce(again, F.lit(False)).alias("again"))
        .groupBy("id", "code", "doc")
        .agg(F.collect_set(F.when(F.col("again"), F.col("at"))).alias("whole"), F.collect_set(F.when(~F.col("again"), F.col("at"))).alias("ends")),
        "repeat-places",
    ).drop("doc")
    # The texts are dealt out once; both joins read them from there.
    dealt = rows.repartition("id", "code")
    spans = (
        _end_spans(dealt.join(places.where(F.size("ends") > 0).select("id", "code", "ends"), ["id", "code"]), length)
        .groupBy(F.xxhash64("doc").alias("id"), "code").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    joined = dealt.join(places.select("id", "code", "whole"), ["id", "code"], "left").join(spans, ["id", "code"], "left")

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for doc, text, whole, ends in zip(_objects(f["doc"]), f["text"], f["whole"], f["spans"], strict=True):
                data = _bytes_of(text)
                spans = [(max(0, a - reach), min(len(data), a + length)) for a in (whole if whole is not None else ())]
                spans += [(s["start"], s["end"]) for s in (ends if ends is not None else ())]
                kept, at, gaps = [], 0, 0
                for start, end in sorted(spans):
                    if start > at or not gaps:
                        kept.append(data[at:start])
                        gaps += 1
                    at = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                out.append((doc, left, len(data), len(data) - len(left), gaps))
            yield pd.DataFrame(out, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = rows.schema["doc"].dataType.simpleString()
    return joined.select("doc", "text", "whole", "spans").mapInPandas(
        remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long"
    )
