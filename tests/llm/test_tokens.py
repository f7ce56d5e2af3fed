"""Byte-level tokens, fill-in-the-middle and token alignment on texts made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import alignment, byte_bpe, fill_in_middle
from meterflow.llm.queries import tokenizer_file

RNG = random.Random(4)
SIGNS = ["'", "s", "t", "re", "ve", "ll", "'S", " ", "  ", "\n", " ", "1", "²", "!", "é", "日本", "\U00010d50", "👩", "L", "\x1c", "\x85", "<P>", "▁"]
TEXTS = [None, "", " ", "\n\n", "<|endoftext|> it's '' 'll 've", "a" * 3000, "word and more " * 4000, "<0x41> x", "▁"] + [
    "".join(RNG.choices(SIGNS, k=RNG.randint(1, 30))) for _ in range(400)
]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "x") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 7, "x"), (None, "no id", 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, groups string")


def test_byte_tokens_equal_the_library(docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    for r in byte_bpe.decode_bytes(byte_bpe.encode_bytes(docs, ranks), ranks).collect():
        expected = library.encode_ordinary(r.text or "")
        assert r.tokens.ids == expected
        assert bytes(r.decoded) == (r.text or "").encode()
        assert r.tokens.offsets == [len(library.decode_bytes(expected[:i])) for i in range(len(expected))] or len(expected) > 100
    row = byte_bpe.byte_token_digests(docs, ranks).where("doc_id = 4").first()
    text = TEXTS[4].encode()
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, library.encode_ordinary(TEXTS[4]))).encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()
    assert byte_bpe.byte_token_digests(docs.limit(0), ranks).collect() == []


def test_a_stretch_of_tokens_is_decoded_by_its_offsets():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        coder = byte_bpe.BytePieces({base64.b64decode(a): int(b) for a, b in map(bytes.split, f)})
    ids, = coder.encode(["One sentence, and another's end."])
    offsets = coder.offsets(ids)
    assert coder.decode(ids[2:5], offsets[2:5]) == b"One sentence, and another's end."[offsets[2]:offsets[5]]
    long = "".join(RNG.choices("abcdef", k=150))
    assert coder._cuts(long.encode()) == coder._cuts_by_queue(long.encode())


def test_fill_in_middle_cuts_at_words_and_restores(docs):
    unit = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
    made = fill_in_middle.fill_in_middle(docs, percent=80, percent_suffix_first=50)
    forms = Counter()
    for r in made.withColumn("back", fill_in_middle.restored(F.col("fim.output"), F.col("fim.form"))).collect():
        text, fim = r.text or "", r.fim
        words = unit.findall(text)
        assert (r.back, fim.n, r.n) == (text, len(words), 7)
        forms[fim.form] += 1
        h = [int(hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 80:
            assert (fim.form, fim.output, fim.prefix_chars, fim.middle_chars) == ("plain", text, None, None)
            continue
        a, b = sorted((h[0] % (len(words) + 1), h[1] % (len(words) + 1)))
        p, m, s = ("".join(x) for x in (words[:a], words[a:b], words[b:]))
        assert fim.output == (f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < 50 else f"<P>{p}<S>{s}<M>{m}")
        assert (fim.prefix_chars, fim.middle_chars) == (len(p), len(m))
    assert min(forms[f] for f in ("plain", "psm", "spm")) > 20
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_common_ends_equal_those_of_sets():
    for size in (0, 1, 5, 300, 5000):
        for piece in (1, 3, 64):
            a, b = (np.unique(np.array([RNG.randrange(2 * size + 1) for _ in range(n)], np.int64)) for n in (size, size // 2 + 1))
            i, j = alignment.common_ends(a, b, piece)
            assert a[i].tolist() == b[j].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_alignment_equals_a_plain_walk(docs):
    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    value = {c: i for i, c in enumerate(alignment.byte_letters())}

    def tokens(text):
        x = [(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)]
        whole = (" " + text).encode()
        return (x, y) if text and b"".join(t for _, t in x) == b"".join(t for _, t in y) == whole else ([], [])

    expected, counts = [], Counter()
    for text in [*TEXTS, TEXTS[4], "no id"]:
        x, y = tokens(text or "")
        ends = [dict(zip(np.cumsum([len(t) for _, t in z]).tolist(), [i for i, _ in z], strict=True)) for z in (x, y)]
        both = sorted({*ends[0]} & {*ends[1]})
        groups = [
            "|".join(",".join(str(e[k]) for k in sorted(e) if low < k <= high) for e in ends)
            for low, high in zip([0, *both], both, strict=False)
        ]
        links = [(ends[0][k], ends[1][k]) for k in both]
        counts.update(links)
        expected.append((len(x), len(y), ";".join(groups), links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    wanted = sorted(
        (x, y, g, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
        for x, y, g, links in expected
    )
    found = alignment.score_links(alignment.align_tokens(docs, a_file, b_file), alignment.vocabulary_size(b_file))
    assert sorted((r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in found.collect()) == wanted
    assert alignment.score_links(alignment.align_tokens(docs.limit(0), a_file, b_file), 32000).collect() == []
