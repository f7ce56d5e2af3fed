"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A word is merged with a segment tree over its adjacent pairs. A leaf holds the
rank and place of a pair that can merge, a node the smaller of its children, so
the root names the leftmost pair of lowest rank. A merge changes three leaves
and the nodes above them. All new words of a batch are merged together, one
merge of each per step, and every worker remembers the words it has met.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from meterflow.llm.common import ship_modules
from meterflow.llm.recent import Recent, no_cycles

NONE = np.iinfo(np.int64).max
# Pieces of text that a worker keeps the ids of, at about 200 bytes each; twice as many just before it forgets some.
REMEMBERED = 250_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordPieces:
    """Merges words to token ids; built from the text of a tokenizer file of lower-case words with word ends."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        model = d["model"]
        self.end = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + self.end] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(self.tokens) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        pattern = d["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find = re.compile(pattern.replace(r"\s", r"\t-\r ").replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")).findall
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        # The library's own steps, as Unicode versions differ.
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.cut = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.known = Recent(self._learn, REMEMBERED)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place, as one number, of the pairs ``left``-``right``; NONE where they don't merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), (self.ranks[at] << 32) | place, NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out: list[bytes] = [b""] * len(words)
        classes = np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for power in np.unique(classes):
            size, members = 1 << int(power), np.flatnonzero(classes == power)
            for at in range(0, len(members), step := max(1, (1 << 18) // size)):
                chosen = members[at:at + step]
                for k, ids in zip(chosen.tolist(), self._merge([words[i] for i in chosen], lengths[chosen], size), strict=True):
                    out[k] = ids
        return out

    def _merge(self, words: list[bytes], length: np.ndarray, size: int) -> list[bytes]:
        n, places, power = len(words), np.arange(size), size.bit_length() - 1
        inside = places < length[:, None]
        symbol = np.full((n, size + 1), -1, np.int64)  # the last column stands for "no neighbour"
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbol[:, :size][inside] = self.inner[letters]
        symbol[np.arange(n), length - 1] = self.last[letters[np.cumsum(length) - 1]]
        after = np.where(places + 1 < length[:, None], places + 1, size)
        before = np.tile(np.where(places > 0, places - 1, size), (n, 1))
        after, before = (np.concatenate([x, np.full((n, 1), size)], axis=1) for x in (after, before))
        tree = np.full((n, 2 * size), NONE, np.int64)
        tree[:, size:] = self._leaf(symbol[:, :size], np.take_along_axis(symbol, after[:, :size], 1), places)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != NONE)
        while len(row):
            best = tree[row, 1]
            at = best & 0xFFFFFFFF
            gone = after[row, at]
            following, previous = after[row, gone], before[row, at]
            symbol[row, at], symbol[row, gone] = self.merged[best >> 32], -1
            after[row, at], before[row, following] = following, at
            changes = (
                (gone, np.full(len(row), NONE)),
                (at, self._leaf(symbol[row, at], symbol[row, following], at)),
                (np.where(previous < size, previous, gone),
                 np.where(previous < size, self._leaf(symbol[row, previous], symbol[row, at], previous), NONE)),
            )
            flat, base = tree.ravel(), row * (2 * size)
            for leaf, value in changes:
                flat[base + leaf + size] = value
            for leaf, _ in changes:
                node = (leaf + size) >> 1
                for _ in range(power - 1):
                    below = base + 2 * node
                    flat[base + node] = np.minimum(flat[below], flat[below + 1])
                    node >>= 1
            flat[base + 1] = np.minimum(flat[base + 2], flat[base + 3])
            row = row[flat[base + 1] != NONE]
        left = symbol[:, :size] >= 0
        ids = symbol[:, :size][left].astype("<u4").tobytes()
        ends = np.concatenate(([0], 4 * np.cumsum(left.sum(axis=1)))).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def _words(self, chunk: str) -> list[str]:
        """The lower-case words of a chunk of text without spaces."""
        if chunk.isascii():
            chunk = chunk.lower()
            return [chunk] if chunk.isalpha() else self.find(chunk)
        # Latin letters mean the same in every Unicode version and are composed already.
        if max(chunk) < "\u0250" and (lower := chunk.lower()).isalpha():
            return [lower]
        return [w for w, _ in self.cut(self.normal(chunk))]

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """The ids of chunks of text that hold no space."""
        words = [*map(self._words, chunks)]
        # A plain word often stood alone before, so its ids are known; the others are merged together.
        ids = {w: self.known.recall(w) if w.isalpha() and (w.isascii() or max(w) < "\u0250") else None for found in words for w in found}
        new = [w for w, x in ids.items() if x is None]
        ids.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [b"".join([ids[w] for w in found]) for found in words]

    @no_cycles()
    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text. Null gives none; special tokens' strings give their ids."""
        parts = [self.split(t) if t and "<|" in t else [t or ""] for t in texts]
        plain = [p for part in parts for p in part[::2]]
        if not plain:
            return []
        # Words never span a space or a line end. What stands between them is looked up once per batch.
        chunks = pc.split_pattern(pa.array([" ".join(plain).replace("\n", " ")], pa.large_string()), " ").flatten().dictionary_encode()
        known = self.known.look_up(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        places = np.cumsum([0, *map(len, known)], dtype=np.int64)
        packed = pa.Array.from_buffers(pa.large_binary(), len(known), [None, pa.py_buffer(places), pa.py_buffer(b"".join(known))])
        _, offsets, data = packed.take(chunks.indices).buffers()
        last = np.cumsum([p.count(" ") + p.count("\n") + 1 for p in plain])
        ends = np.frombuffer(offsets, np.int64)[last].tolist()
        ids = iter([data[a:b].to_pybytes() for a, b in zip([0, *ends], ends, strict=False)])
        return [
            b"".join([self.special[p].to_bytes(4, "little") if k % 2 else next(ids) for k, p in enumerate(part)]) for part in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` with a space between; word ends stay visible, as this kind of file has no decoder."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


_loaded: dict[str, WordPieces] = {}


def pieces_of(name: str, remembered: int = REMEMBERED) -> WordPieces:
    """This worker's ``WordPieces`` for a tokenizer file sent along with the application."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _loaded[name] = WordPieces(f.read())
    _loaded[name].known.size = remembered
    return _loaded[name]


def batches(texts: pd.Series, characters: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in lists of about so many characters; a longer text is alone."""
    batch, size = [], 0
    for t in texts:
        if batch and size + len(t or "") > characters:
            yield batch
            batch, size = [], 0
        batch.append(t)
        size += len(t or "")
    if batch:
        yield batch


def send_tokenizer(docs: DataFrame, tokenizer: str) -> str:
    """Send the tokenizer file to all workers; its name there."""
    ship_modules(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``into``, packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file. Null and empty texts have no ids.
    """
    name = send_tokenizer(docs, tokenizer)

    @F.pandas_udf("binary")
    def encode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in series:
            yield pd.Series([ids for batch in batches(s) for ids in pieces_of(name).encode(batch)], dtype=object)

    return docs.withColumn(into, encode(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that the packed token ids in ``ids`` stand for; null ids give an empty text."""
    name = send_tokenizer(docs, tokenizer)

    @F.pandas_udf("string")
    def decode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in series:
            yield pd.Series([pieces_of(name).decode(x or b"") for x in s], dtype=object)

    return docs.withColumn(into, decode(F.col(ids)))


def encoding_digests(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row ``doc_id``, ``n_tokens``, and the digests of the packed ids and of the text that they decode to.

    Texts are encoded and decoded in one step, with one vocabulary and memory of words per worker.
    """
    name = send_tokenizer(docs, tokenizer)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for s in series:
            pieces = pieces_of(name)
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
                for batch in batches(s) for ids in pieces.encode(batch)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), digest(F.col(text)).alias("d")).select("doc_id", "d.*")
