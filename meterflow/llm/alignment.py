"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers' token ends are sorted lists of byte offsets. They are merged along
diagonals: a binary search on each finds where it crosses the path of the merge, which
cuts the work into pieces of equal size that don't depend on each other. All pieces advance
together; each reports the ends that both lists have, and the groups that pieces have in
common are stitched from the reports on both sides.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.bpe import batches, byte_letters, send_tokenizer
from meterflow.llm.byte_bpe import BytePieces
from meterflow.llm.common import ship_modules
from meterflow.llm.recent import Recent, no_cycles

PIECE = 64
# Pieces of text whose tokens a worker remembers, for each tokenizer.
REMEMBERED = 150_000
# Stands for the tokens of a piece of text that the piece tokenizer changes.
CHANGED = np.array([0xFFFFFFFF], "<u4").tobytes()


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both have; both ascend strictly."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    # On a diagonal i + j is fixed: find the first i for which a[i] comes after b[j - 1]. Of equal values, a's comes first.
    while (open_ := low < high).any():
        i = (low + high) // 2
        j = diagonal - i - 1
        before = open_ & (a[np.minimum(i, len(a) - 1)] <= b[np.minimum(j, len(b) - 1)])
        low, high = np.where(before, i + 1, low), np.where(open_ & ~before, i, high)
    i, j = low, diagonal - low
    a_end, b_end = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    met = np.zeros((piece, len(diagonal)), bool)
    at = np.zeros((2, piece, len(diagonal)), np.int64)
    for step in range(piece):
        from_a = a_end[i] <= b_end[j]
        # Whatever piece took it, the value before is in the list: that joins the pieces.
        met[step] = ~from_a & (i > 0) & (a_end[i - 1] == b_end[j])
        at[:, step] = i - 1, j
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    order = met.T.ravel()
    return at[0].T.ravel()[order], at[1].T.ravel()[order]


class Aligner:
    """Tokens of both tokenizers for the same texts. ``definition`` is a byte-level tokenizer file's content."""

    def __init__(self, definition: dict, pieces_file: str):
        value = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"] for t in definition["added_tokens"]}
        self.a = BytePieces({
            bytes([value[c] for c in token]): i for token, i in definition["model"]["vocab"].items() if token not in special
        }, REMEMBERED)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        names = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_tokens = [
            bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.b_lengths = np.array([*map(len, self.b_tokens)], np.int64)
        self.kind = "<u4" if len(self.a.tokens) * len(names) <= 1 << 32 else "<u8"
        # Ids as text with what may follow them in a listing of groups.
        n = len(self.a.tokens)
        self.listed = [f"{i}{mark}" for size, marks in ((n, ",|"), (len(names), ",;")) for mark in marks for i in range(size)]
        self.a_last, self.b_first, self.b_last = n, 2 * n, 2 * n + len(names)

        # No token holds a space after another character, so text can be cut before spaces without changing its tokens.
        if any(" " in t.lstrip(b" ").decode(errors="replace") for t in self.b_tokens):
            raise ValueError("the piece tokenizer has tokens of several words")
        self.cut = re.compile(" +[^ ]*").findall
        self.known = Recent(self._b_ids, REMEMBERED)

    def _b_ids(self, chunks: list[str]) -> list[bytes]:
        """The packed ids of chunks that begin with a space, which the tokenizer adds itself."""
        alone = [self.b.piece_to_id("▁")]
        found = [x if c != " " else alone for c, x in zip(chunks, self.b.encode([c[1:] for c in chunks], num_threads=1), strict=True)]
        tokens = self.b_tokens.__getitem__
        return [
            np.array(x, "<u4").tobytes() if b"".join(map(tokens, x)) == c.encode() else CHANGED
            for c, x in zip(chunks, found, strict=True)
        ]

    def encode_b(self, texts: list[str]) -> list[np.ndarray]:
        """The piece tokenizer's ids of texts that begin with a space."""
        chunks = [*map(self.cut, texts)]
        ids = iter(self.known.look_up([c for found in chunks for c in found]))
        return [np.frombuffer(b"".join(islice(ids, len(found))), "<u4") for found in chunks]

    @no_cycles()
    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, np.ndarray]]:
        """Per text the numbers of tokens, the groups as text, and the linked pairs of ids, as ``a * b_size + b``."""
        full = [f" {t}" if t else "" for t in texts]
        a_ids, b_ids = self.a.encode(full), self.encode_b(full)
        none = np.zeros(0, np.int64)
        for k, ids in enumerate(b_ids):
            if (ids == 0xFFFFFFFF).any():
                a_ids[k] = b_ids[k] = none
        a, b = np.concatenate([none, *a_ids]).astype(np.int64), np.concatenate([none, *b_ids]).astype(np.int64)
        # One list of offsets for all texts: every text's end is one that both have.
        i, j = common_ends(np.cumsum(self.a.lengths[a]), np.cumsum(self.b_lengths[b]))
        pairs = (a[i] * len(self.b_tokens) + b[j]).astype(self.kind)
        a_codes, b_codes = a.copy(), b + self.b_first
        a_codes[i] += self.a_last
        b_codes[j] += self.b_last - self.b_first
        # In the listing a's tokens come after those of b in earlier groups, b's after a's in groups up to their own.
        a_sizes, b_sizes = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(j + 1 - b_sizes, a_sizes)] = a_codes
        codes[np.arange(len(b)) + np.repeat(i + 1, b_sizes)] = b_codes
        out, token, link = [], 0, 0
        a_end = np.cumsum([*map(len, a_ids)])
        link_ends = np.searchsorted(i, a_end)
        for x, y, end in zip(a_ids, b_ids, link_ends.tolist(), strict=True):
            size = len(x) + len(y)
            listing = "".join(map(self.listed.__getitem__, codes[token:token + size].tolist()))
            out.append((len(x), len(y), listing[:-1], pairs[link:end]))
            token, link = token + size, end
        return out


_loaded: dict[tuple[str, str], Aligner] = {}


def aligner_of(a: str, b: str) -> Aligner:
    """This worker's ``Aligner`` for two files sent along with the application."""
    if (a, b) not in _loaded:
        with open(SparkFiles.get(a), encoding="utf-8") as f:
            _loaded[a, b] = Aligner(json.load(f), SparkFiles.get(b))
    return _loaded[a, b]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row ``doc_id``, ``n_a``, ``n_b``, ``groups``, ``n_links`` and ``links``.

    ``groups`` lists the smallest groups of tokens that cover the same bytes: ``a1,a2|b1;a3|b2,b3``. ``links`` holds a
    number for each pair of tokens that end together, ``a * (size of b's vocabulary) + b``, packed as 32-bit integers
    where the vocabularies allow, else as 64-bit ones. Null and empty texts, and those whose bytes a tokenizer
    changes, have no tokens. Repeated rows each get a row.
    """
    a, b = (send_tokenizer(docs, f) for f in (byte_tokenizer, piece_tokenizer))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            ids = iter(f["doc_id"].astype(object).where(f["doc_id"].notna(), None))
            # Small results, as the groups of a text are longer than the text.
            for batch in batches(f["text"]):
                rows = [(next(ids), *row, len(links), links.tobytes()) for *row, links in aligner_of(a, b).align(batch)]
                yield pd.DataFrame(rows, columns=["doc_id", "n_a", "n_b", "groups", "n_links", "links"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(align, f"doc_id {kind}, n_a long, n_b long, groups string, n_links long, links binary")


def _links(n_links: pd.Series, links: pd.Series, at_once: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some rows at a time the number of links of each, and the links of all; a row of very many is alone."""
    sizes, first = n_links.to_numpy(np.int64), 0
    before = np.concatenate(([0], np.cumsum(sizes)))
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(before, before[first] + at_once, "right")) - 1)
        data, total = b"".join(links.iloc[first:last]), int(before[last] - before[first])
        yield sizes[first:last], np.frombuffer(data, f"<u{len(data) // total}" if total else "<u4").astype(np.int64)
        first = last


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``: how many links of all documents hold each pair of ids.

    Tokens that end together end in the same bytes, so one is the tail of the other. A token of n bytes has n tails, so
    there are at most as many pairs as both vocabularies have bytes, twice where single bytes have two ids.
    """
    ship_modules(aligned.sparkSession)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for f in frames:
            for _, found in _links(f["n_links"], f["links"]):
                own, times = np.unique(found, return_counts=True)
                pair, at = np.unique(np.concatenate([pair, own]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, times]), len(pair)).astype(np.int64)
        yield pd.DataFrame({"pair": pair, "n": n})

    each = aligned.select("n_links", "links").mapInPandas(count, "pair long, n long")
    return each.groupBy("pair").agg(F.sum("n").alias("n"))


def vocabulary_size(piece_tokenizer: str) -> int:
    """The number of ids of a piece tokenizer's file."""
    return len(sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer))


def score_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned`` with ``n_best``, its links whose count is the highest of their second id, and ``count_sum`` over all its links.

    ``b_size`` is the size of the second vocabulary. ``aligned`` is read twice, so store it first. The counts, bounded by
    the vocabularies, are sent to all workers.
    """
    counts = pair_counts(aligned).toPandas().sort_values("pair")
    highest = counts.groupby(counts["pair"] % b_size)["n"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (counts["pair"].to_numpy(), counts["n"].to_numpy(), (counts["n"] == highest).to_numpy())
    )

    @F.pandas_udf("n_best long, count_sum long")
    def score(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pair, n, best = shared.value
        for n_links, links in columns:
            sums = [np.zeros((2, 0), np.int64)]
            for sizes, found in _links(n_links, links):
                at, ends = np.searchsorted(pair, found), np.concatenate(([0], np.cumsum(sizes)))
                running = [np.concatenate(([0], np.cumsum(x[at], dtype=np.int64))) for x in (best, n)]
                sums.append(np.stack([np.diff(x[ends]) for x in running]))
            yield pd.DataFrame(np.concatenate(sums, axis=1).T, columns=["n_best", "count_sum"])

    return aligned.withColumn("_score", score("n_links", "links")).select(*aligned.columns, "_score.*")
