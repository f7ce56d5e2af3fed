"""Corpus operators on small rows made up for the test, against plain Python or the library they match."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import bpe, chat, decontaminate, html_text, lines, quality, repeats, token_store, toxicity
from meterflow.llm.queries import tokenizer_file
from meterflow.session import work_dir

RNG = random.Random(3)
TEXTS = [None, "", " \n ", "It's <|endoftext|> ΣΑΣ İ é 12 \x1c\x85", "a" * 300, "日本語 👩 ǅ ﬁ", "one two\nthree " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "host", 0) for i, t in enumerate(TEXTS)] + [(6, TEXTS[6], "host", 0), (None, "no id", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")


def test_ids_equal_the_tokenizers_library(docs):
    library = Tokenizer.from_file(tokenizer_file())
    rows = bpe.decode_ids(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file()).collect()
    for r in rows:
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.decoded == library.decode(expected, skip_special_tokens=False)


def test_token_store_returns_what_was_written(spark, docs):
    path = work_dir(spark, "token-test", fresh=True)
    token_store.write_tokens(docs, tokenizer_file(), path, end_id=2, shard_bytes=50)
    got = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_file())
    texts = ["no id", *TEXTS, TEXTS[6]]
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == ids
    assert [r.doc_id for r in got] == [None, 0, 1, 2, 3, 4, 5, 6, 6]
    assert [r.start for r in got] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    some = {(r.doc_id, r.n_tokens, bytes(r.ids)) for r in token_store.read_documents(spark, path, [3, 6, 77]).collect()}
    assert some == {(r.doc_id, r.n_tokens, bytes(r.ids)) for r in got if r.doc_id in (3, 6)}
    assert token_store.read_documents(spark, path, [77]).count() == 0


def test_repeated_bytes_equal_brute_force(spark):
    base = ["".join(RNG.choice("abcdefé ") for _ in range(700)) for _ in range(3)]
    texts = [base[0], base[0], base[1][:300] + base[0][100:260] + base[2], "x" * 400, base[2][50:] + base[1], None, "", "ab" * 90]
    got = {r.doc_id: r for r in repeats.remove_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[i].n_removed == gone.sum()
        assert got[i].n_spans == (np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum()


def test_chats_read_back_exactly(spark):
    texts = ["\\### a </turn> b", "##### \\\\ </next>\n</role>\n", None, "", "#\\# <\\/ \\/"]
    rows = [(1, i, r, t, "x") for i, (r, t) in enumerate(zip(["user", "assistant", "assistant", None, "assistant"], texts, strict=True))]
    turns = spark.createDataFrame([*rows, (2, 0, "user", "hello", "x")], "conv_id long, turn int, role string, text string, segments string")
    made = chat.format_chats(turns).withColumns({"back": chat.read_turns(F.col("formatted")), "learned": chat.learned_text(F.col("segments"))})
    got = {r.conv_id: r for r in made.collect()}
    assert [(t.role, t.text) for t in got[1].back] == [(r[2] or "", r[3] or "") for r in rows]
    assert got[1].learned == texts[1] + texts[4]
    assert got[2].formatted == "### user</role>\nhello</turn>\n" and got[2].learned == ""
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_quality_counts_equal_plain_python(docs):
    for r in quality.rate_documents(docs).collect():
        words = (r.text or "").encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        full = [x for x in (r.text or "").split("\n") if x.encode().split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(full) - len(set(full)))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_documents_of_frequent_lines_are_rejected(spark):
    menu = " ".join(["menu"] + [f"item{i}" for i in range(60)])
    own = ["".join(RNG.choices("abcdefghij", k=8)) for _ in range(5400)]
    rows = [(i, menu + "\n" + " ".join(own[90 * i:90 * i + (20 if i < 30 else 90)]), "h") for i in range(60)]
    kept = {r.doc_id: r.kept for r in quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert sorted(i for i in kept if kept[i]) == [0, *range(30, 60)]


def test_notices_of_a_large_host_are_rejected(spark):
    notice = " ".join(f"notice{i}" for i in range(60))
    own = [" ".join("".join(RNG.choices("abcdefghij", k=8)) for _ in range(20 if i < 30 else 60)) for i in range(600)]
    rows = [(i, f"{notice}\n{text}" if i < 30 else text, "h") for i, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r.doc_id for r in quality.rate_documents(docs).where("not kept").orderBy("doc_id").collect()] == [*range(1, 30)]


def test_later_runs_of_lines_go(spark):
    rows = [(1, "a\nb\nc"), (2, "x\nb\nc\ny"), (3, "b\nz"), (4, "a\n\nb\nc"), (5, None), (6, ""), (7, "q\nq\nq")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.dedup_lines(docs).collect()}
    assert got.pop(4).strip() == ""
    assert got == {1: "a\nb\nc", 2: "x\ny", 3: "b\nz", 5: None, 6: "", 7: "q"}


def test_deleted_lines_equal_brute_force(spark):
    kinds = ["a", "b", "c", "d e", "", " ", "long " * 12]
    texts = ["\n".join(RNG.choices(kinds, k=RNG.randint(1, 9))) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        parts = text.split("\n")
        full = [(i, x.strip()) for i, x in enumerate(parts) if x.strip()]
        windows = [full[k:k + 2] for k in range(len(full) - 1)]
        windows += [[line] for line in full if len(line[1]) >= 50 or len(full) == 1]
        gone = set()
        for window in windows:
            key = tuple(x for _, x in window)
            if key in seen:
                gone |= set(range(window[0][0], window[-1][0] + 1))
            seen.add(key)
        expected.append(("\n".join(x for i, x in enumerate(parts) if i not in gone), len(gone)))
    rows = [(i, text, "x", i, "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, _id int, _h string")
    got = lines.dedup_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in got] == expected
    assert [(r.lines, r._id, r._h) for r in got] == [(r[2], r[3], r[4]) for r in rows]
    assert lines.dedup_lines(docs.limit(0)).count() == 0


def test_single_long_lines_and_documents_of_one_line_go(spark):
    long = "a paragraph that is long enough to be a run of its own, whatever is around it"
    rows = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd\na"), (3, long), (4, "brief"), (5, "brief"), (6, "brief\nnew"), (7, "文" * 60), (8, "文" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.dedup_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "c\nd\na", 3: "", 4: "brief", 5: "", 6: "brief\nnew", 7: "文" * 60, 8: ""}


def test_benchmark_passages_with_replaced_words(spark):
    words = [f"word{i}" for i in range(40)]
    other = [f"other{i}" for i in range(200)]
    changed = [w if i % 9 else "new" for i, w in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, " ".join(other[:90] + changed + other[90:])), (2, " ".join(other)), (3, None), (4, " ".join(words[:8] + other)), (5, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_passages(docs, items).collect()}
    assert sorted(found) == [1, 5] and found[5].n_words == 40 and found[1].similarity >= 0.8
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, items).collect()) == [2, 3, 4]


def test_short_items_are_found_with_every_replacement_allowed(spark):
    around = " ".join(f"other{i}" for i in range(30))
    items, texts, expected = [], [], set()
    for n in range(1, 15):
        item = [f"word{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for replaced in range(n + 1):
            for chosen in itertools.islice(itertools.combinations(range(n), replaced), 100):
                changed = " ".join("new" if i in chosen else w for i, w in enumerate(item))
                # Windows of 13 words count by themselves.
                size = min(n, 13)
                if any(5 * sum(i not in chosen for i in range(k, k + size)) >= 4 * size for k in range(n - size + 1)):
                    expected.add((len(texts), str(n)))
                texts.append((len(texts), f"{around} {changed} {around}"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontaminate.benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_passages_equal_a_comparison_of_all_places(spark):
    vocabulary = list("abcde")
    items = [(i, " ".join(RNG.choices(vocabulary, k=RNG.randint(14, 18)))) for i in range(6)]
    texts = [(i, " ".join(RNG.choices(vocabulary, k=40) + items[i % 6][1].split()[:RNG.randint(10, 18)])) for i in range(60)]
    texts += [texts[0], (None, items[0][1]), (0, items[1][1]), (99, "a " * 30_000)]
    found = decontaminate.benchmark_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([*items, items[0]], "item_id long, text string"), similarity=1.0)
    expected = []
    for doc, text in texts:
        for item, passage in items:
            a, b = text.split(), passage.split()
            for start in range(-len(b), len(a)):
                same = [0 <= start + k < len(a) and a[start + k] == w for k, w in enumerate(b)]
                good = [k for k in range(len(b) - 12) if all(same[k:k + 13])]
                if good:
                    expected.append((doc, str(item), start + good[0], good[-1] + 13 - good[0]))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:4]) for r in found.collect())


def test_columns_called_like_internal_ones_stay(spark):
    extra = {name: F.lit(i) for i, name in enumerate(["_id", "_h", "_key", "_w", "removed_words", "evidence"])}
    docs = spark.createDataFrame([(1, "some words", "h"), (2, None, None)], "doc_id long, text string, source string").withColumns(extra)
    model = toxicity.ToxicityModel({"rude": 2.0}, 0.1, 1.0, 0.1)
    for rated in (quality.rate_documents(docs), toxicity.score_toxicity(docs, model)):
        assert {tuple(r) for r in rated.select(*extra).collect()} == {tuple(range(len(extra)))}


def test_toxic_segments_are_maximal():
    assert toxicity.toxic_segments([(0, 3.0), (2, 3.0), (20, 2.0)], 0.5) == [(0, 2, 5.5), (20, 20, 2.0)]


def test_toxicity_on_held_out_documents(spark):
    plain = [f"plain{i}" for i in range(300)]
    def text(toxic):
        return " ".join(RNG.choices(plain, k=80) + RNG.choices(["rude", "nasty"], k=3 * toxic) + RNG.choices(plain, k=20))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    for r in toxicity.score_toxicity(docs, model).where("doc_id >= 600").collect():
        assert (r.score >= 0.5) == bool(r.toxic)


def test_toxic_words_of_a_small_language_are_learned(spark):
    rude = {"north": ["rude", "nasty"], "south": ["grob", "mies"]}
    def text(language, toxic):
        plain = [f"{language}{k}" for k in range(300)]
        return " ".join(RNG.choices(plain, k=80) + rude[language] * (2 * toxic) + RNG.choices(plain, k=20))
    kinds = [("north", 1)] * 1200 + [("north", 0)] * 2400 + [("south", 1)] * 16 + [("south", 0)] * 60
    rows = [(i, text(*kind), *kind) for i, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    for r in toxicity.score_toxicity(docs, model).where("doc_id % 2 = 1 and language = 'south'").collect():
        assert (r.score >= 0.5) == bool(r.toxic)


def test_main_text_of_pages():
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu</ul></nav>"
        "<div class='cookie-notice'>Accept</div><article><h1>Title</h1><p><b>First&nbsp;&amp;\n line.<br><p>Short.</p>"
        "<div class='ad'>Buy</div><p>" + "Long text. " * 30 + "</p><section id='comments'><p>Nice!</p></section></article>"
        "<footer>Imprint</footer></body></html>"
    )
    assert html_text.main_text(page) == "Title\nFirst & line.\nShort.\n" + ("Long text. " * 30).strip()
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_articles_in_marked_wrappers_count():
    story, aside = "<p>" + "Long text. " * 30 + "</p><p>End.</p>", "<div class='comments'><article><p>Nice!</p></article></div>"
    expected = ("Long text. " * 30).strip() + "\nEnd."
    for page in (
        f"<div class='content-sidebar-wrap'><p>Menu</p><main>{story}{aside}</main></div>",
        f"<div class='has-sidebar'><article>{story}</article>{aside}</div>",
        f"<main><div id='no-sidebar sidebar'><article>{story}{aside}</article></div></main>",
        f"<article>{story}</article><div class='sidebar'><article><p>Other news</p></article></div>",
    ):
        assert html_text.main_text(page) == expected


def test_articles_in_forms_marked_pages_and_beside_long_comments():
    story, expected = "<p>" + "Long text. " * 30 + "</p><p>End.</p>", ("Long text. " * 30).strip() + "\nEnd."
    comment = "<div class='comments'><article><p>" + "I disagree. " * 90 + "</p></article></div>"
    for page in (
        f"<form><article>{story}</article></form>",
        f"<form><input><div>{story}</div></form>",
        f"<div class='page nav-open'><div class='menu'><p>Menu</p></div>{story}</div>",
        f"<article><p class='notice'>Moved<div>{story}</div></article>",
        f"<article>{story}</article>{comment}",
        f"{story}<div id='comments'><p>{'I disagree. ' * 90}</p></div>",
    ):
        assert html_text.main_text(page) == expected
    assert html_text.main_text("<div id='comments'><p>Nothing else.</p></div>") == "Nothing else."


def test_short_paragraphs_beside_a_very_long_one_stay():
    long, short = "Long text. " * 900, [f"Paragraph {i} of some words. " * 7 for i in range(15)]
    expected = "\n".join(x.strip() for x in (long, *short))
    menu = "".join(f"<div><ul><li><a href='/{i}'>Go</a></li></ul></div>" for i in range(9))
    assert html_text.main_text("".join(f"<p>{x}</p>" for x in (long, *short))) == expected
    assert html_text.main_text("".join(f"<article><p>{x}</p></article>" for x in (long, *short))) == expected
    assert html_text.main_text("".join(f"<p>{x}</p>" for x in (long, *short)) + menu).count("Go") <= 1


def test_ids_digest_is_over_packed_integers(docs):
    row = bpe.encoding_digests(docs.select("doc_id", "text").where("doc_id = 0"), os.path.abspath(tokenizer_file())).first()
    assert (row.n_tokens, row.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_every_word_of_a_batch_is_looked_up_once(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as f:
        pieces = bpe.WordPieces(f.read())
    asked, look_up = [], pieces.known.look_up
    monkeypatch.setattr(pieces.known, "look_up", lambda keys: asked.extend(keys) or look_up(keys))
    one, none, both = pieces.encode(["the meter", None, "the meter\nthe<|endoftext|>meter the"])
    the = pieces.encode(["the"])[0]
    end = pieces.special["<|endoftext|>"].to_bytes(4, "little")
    assert (none, both) == (b"", one + the + end + one[len(the):] + the)
    assert sorted(asked[:-1]) == ["", "meter", "the"]
