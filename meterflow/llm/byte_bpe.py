"""Byte-level BPE: token ids of texts from a file of ranks, and texts back from ids.

Text is cut into pieces without a regular expression. Every character has a class,
and a class is a transition between the states "inside letters", "after a space that
belongs to the next piece" and so on. Transitions compose associatively and only a
few dozen different ones arise, so each gets a number, a table holds the number of any
two in a row, and a scan over blocks of the text finds the state at every character, for
all blocks at once. A piece is merged pair by pair once and remembered. The
byte offset of every token is kept and says where decoding puts its bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.bpe import batches, send_tokenizer
from meterflow.llm.recent import Recent, no_cycles

# A code point that no valid text holds; it stands between texts.
BETWEEN = "\ud800"
# The rank of a pair that can't be joined, and the bytes from which on a queue of pairs is faster than a list.
NONE = 1 << 32
LONG_PIECE = 100

# What a character can be, and the states between characters.
OTHER, LETTER, NUMBER, SPACES, BLANK, SPACE_ALONE, SHORT, LONG, END = range(9)
FRESH, IN_OTHER, IN_LETTERS, IN_NUMBERS, IN_SPACES, AFTER_BLANK, ONE_MORE, TWO_MORE = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """State after a character, and whether it begins a piece, by character kind and state before."""
    after = np.zeros((9, 8), np.uint8)
    begins = np.ones((9, 8), bool)
    runs = ((OTHER, IN_OTHER), (LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS))
    for kind, state in runs:
        after[kind] = state
        begins[kind, [state, AFTER_BLANK]] = False
    after[SPACES], begins[SPACES, IN_SPACES] = IN_SPACES, False
    after[BLANK], after[SPACE_ALONE], after[END] = AFTER_BLANK, FRESH, FRESH
    # An apostrophe begins 's, 't, 'm, 'd (short) or 're, 've, 'll (long) unless it continues other signs.
    for kind, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        after[kind] = state
        after[kind, [IN_OTHER, AFTER_BLANK]] = IN_OTHER
        begins[kind, [IN_OTHER, AFTER_BLANK]] = False
    after[LETTER, [ONE_MORE, TWO_MORE]] = FRESH, ONE_MORE
    begins[LETTER, [ONE_MORE, TWO_MORE]] = False
    return after, begins


def _compositions(functions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that the given ones compose to, those first, and the number of "row, then column"."""
    known = {tuple(f): i for i, f in enumerate(functions.tolist())}
    number = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(functions.shape[1])), *known]))}
    table: dict[tuple[int, int], int] = {}
    while len(table) < len(number) ** 2:
        for f, i in list(number.items()):
            for g, j in list(number.items()):
                if (i, j) not in table:
                    table[i, j] = number.setdefault(tuple(g[s] for s in f), len(number))
    product = np.zeros((len(number),) * 2, np.uint16)
    for (i, j), k in table.items():
        product[i, j] = k
    return np.array(list(number), np.uint8), product


class Splitter:
    """Cuts texts where the split pattern of the rank files does."""

    def __init__(self):
        self.kinds = np.zeros(0x110000, np.uint8)
        every = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4").tobytes().decode("utf-32-le")
        letters = {bytes([b]): b for b in range(256)}
        # The library's own classes, as Unicode versions differ between libraries.
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACES, r"\s+")):
            matched = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=letters, special_tokens={}).encode_ordinary(every)
            self.kinds[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), "<u4")] = kind
        self.kinds[ord(BETWEEN)] = END
        self.after, self.begins = _transitions()
        self.functions, self.product = _compositions(self.after)
        numbers = {tuple(f): i for i, f in enumerate(self.functions.tolist())}
        self.number = np.array([numbers[tuple(f)] for f in self.after.tolist()], np.uint16)
        self.keep = numbers[tuple(range(8))]

    def _scan(self, steps: np.ndarray, width: int = 256) -> np.ndarray:
        """The composition of all steps up to each one."""
        rows = -(-len(steps) // width)
        grid = np.full(rows * width, self.keep, np.uint16)
        grid[:len(steps)] = steps
        grid = np.ascontiguousarray(grid.reshape(rows, width).T)
        for k in range(1, width):
            grid[k] = self.product[grid[k - 1], grid[k]]
        if rows > 1:
            grid[:, 1:] = self.product[self._scan(grid[-1])[:-1], grid[:, 1:]]
        return grid.T.ravel()[:len(steps)]

    def starts(self, text: str) -> np.ndarray:
        """Where the pieces of ``text`` begin, in characters. The text must end in two ``BETWEEN``."""
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        kind = self.kinds[code]
        at = np.flatnonzero(kind == SPACES)
        last = at[(kind[at + 1] != SPACES) & (kind[at + 1] != END)]
        at = np.flatnonzero(code[:-2] == ord("'"))
        one, two = code[at + 1], code[at + 2]
        pair = sum((one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")).astype(bool)
        kind[last] = np.where(code[last] == ord(" "), BLANK, SPACE_ALONE)
        kind[at[np.isin(one, [*map(ord, "stmd")])]] = SHORT
        kind[at[pair]] = LONG
        state = self.functions[self._scan(self.number[kind]), FRESH]
        before = np.concatenate(([FRESH], state[:-1]))
        return np.flatnonzero(self.begins[kind, before])


class BytePieces:
    """Token ids of texts and back; ``ranks`` holds the rank of every token's bytes, which is its id."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 300_000):
        self.ranks = ranks
        self.splitter = Splitter()
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array([*map(len, self.tokens)], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.known = Recent(lambda pieces: map(self.merge, pieces), remembered)

    def merge(self, piece: str) -> bytes:
        """The ids of one piece: the leftmost pair of lowest rank is joined until none can be."""
        word, ranks = piece.encode(), self.ranks
        if word in ranks:
            return ranks[word].to_bytes(4, "little")
        cuts = self._cuts_by_queue(word) if len(word) > LONG_PIECE else self._cuts(word)
        return np.array([ranks[word[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)], "<u4").tobytes()

    def _cuts(self, word: bytes) -> list[int]:
        """Where the tokens of a short piece begin, and its end."""
        rank, cuts = self.ranks.get, [*range(len(word) + 1)]
        pairs = [rank(word[i:i + 2], NONE) for i in range(len(word) - 1)]
        while pairs and (best := min(pairs)) < NONE:
            i = pairs.index(best)
            del pairs[i], cuts[i + 1]
            if i < len(pairs):
                pairs[i] = rank(word[cuts[i]:cuts[i + 2]], NONE)
            if i:
                pairs[i - 1] = rank(word[cuts[i - 1]:cuts[i + 1]], NONE)
        return cuts

    def _cuts_by_queue(self, word: bytes) -> list[int]:
        """The same for a piece of any length, with the pairs in a queue."""
        rank, n = self.ranks.get, len(word)
        end, before = [*range(1, n + 1)], [*range(-1, n)]
        pairs = [*(rank(word[i:i + 2], NONE) for i in range(n - 1)), NONE]
        queue = [(r, i) for i, r in enumerate(pairs) if r < NONE]
        heapq.heapify(queue)
        while queue:
            best, at = heapq.heappop(queue)
            if pairs[at] != best:
                continue
            gone = end[at]
            pairs[gone], end[at] = NONE, end[gone]
            before[end[at]] = at
            for i in (at, before[at]):
                if i >= 0:
                    pairs[i] = rank(word[i:end[end[i]]], NONE) if end[i] < n else NONE
                    if pairs[i] < NONE:
                        heapq.heappush(queue, (pairs[i], i))
        cuts = [0]
        while cuts[-1] < n:
            cuts.append(end[cuts[-1]])
        return cuts

    @no_cycles()
    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text; null and empty texts have none."""
        joined = BETWEEN.join([t or "" for t in texts]) + 2 * BETWEEN
        starts = self.splitter.starts(joined)
        cuts = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        ends = np.cumsum([len(t or "") + 1 for t in texts]) - 1
        last = np.searchsorted(starts, ends).tolist()
        out, first = [], 0
        self.known[BETWEEN] = b""
        ids = self.known.look_up(pieces)
        for k in last:
            out.append(np.frombuffer(b"".join(ids[first:k]), "<u4"))
            first = k + 1
        return out

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token begins in the text."""
        return np.cumsum(self.lengths[ids]) - self.lengths[ids]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of tokens, each put at its offset; also for a stretch of a text's tokens."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        at = np.repeat(self.places[ids] - offsets, lengths)
        return self.letters[at + np.arange(offsets[0], offsets[-1] + lengths[-1])].tobytes()


_loaded: dict[str, BytePieces] = {}


def byte_pieces_of(name: str) -> BytePieces:
    """This worker's ``BytePieces`` for a file of ranks sent along with the application."""
    if name not in _loaded:
        with open(SparkFiles.get(name), "rb") as f:
            _loaded[name] = BytePieces({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})
    return _loaded[name]


def encode_bytes(docs: DataFrame, ranks: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with the tokens of ``text`` in the struct ``into``: ``ids`` and the byte ``offsets`` at which they begin.

    ``ranks`` is the path of a file of ranks. Strings of special tokens are ordinary text. Null and empty texts
    have no tokens. Rows are independent, so repeated rows and ids don't matter; a column named like ``into`` is replaced.
    """
    name = send_tokenizer(docs, ranks)

    @F.pandas_udf("ids array<int>, offsets array<long>")
    def encode(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for s in series:
            coder = byte_pieces_of(name)
            ids = [x.astype(np.int32) for batch in batches(s) for x in coder.encode(batch)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "offsets": pd.Series([coder.offsets(x) for x in ids], dtype=object)})

    return docs.withColumn(into, encode(F.col(text)))


def decode_bytes(docs: DataFrame, ranks: str, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the struct ``tokens`` stands for. They may end within a character; null gives none."""
    name = send_tokenizer(docs, ranks)

    @F.pandas_udf("binary")
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for f in frames:
            coder = byte_pieces_of(name)
            yield pd.Series([
                b"" if ids is None else coder.decode(ids, offsets) for ids, offsets in zip(f["ids"], f["offsets"], strict=True)
            ], dtype=object)

    return docs.withColumn(into, decode(F.col(tokens)))


def byte_token_digests(docs: DataFrame, ranks: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row ``doc_id``, ``n_tokens``, and the digests of the ids (decimal, with spaces between) and of the decoded bytes.

    Texts are encoded and decoded in one step, so tokens never leave the worker.
    """
    name = send_tokenizer(docs, ranks)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for s in series:
            coder, rows = byte_pieces_of(name), []
            for batch in batches(s):
                for ids in coder.encode(batch):
                    decimal = " ".join(map(str, ids.tolist())).encode()
                    decoded = coder.decode(ids, coder.offsets(ids))
                    rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), digest(F.col(text)).alias("d")).select("doc_id", "d.*")
