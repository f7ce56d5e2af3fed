"""Quality rules: repetition within a document and lines that a host repeats across its documents.

A host's boilerplate shows up as lines that many of its documents share. Each
document's lines are hashed after normalising, each host counts the distinct
texts that hold a line, and documents consisting mostly of such lines are
rejected. Copies of one text count once, and the first document with a frequent
line keeps it, so a much-copied article never disappears altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import WHITE_RUN, WHITE_SPACE, saved, set_aside, settled, words

SYMBOLS = "#*$%&|<>"
WINDOW = 3


def _without(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return F.translate(text, characters, "")


def _windows(w: Column) -> Column:
    """Hash and position of every window of three words in ``w``; null when there is none."""
    return F.when(
        F.size(w) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW),
            lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))).alias("h"), i.alias("i")),
        ),
    )


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case, white space collapsed and runs of digits made equal."""
    even = F.regexp_replace(F.lower(F.btrim(line, F.lit(WHITE_SPACE))), WHITE_RUN, " ")
    return F.xxhash64(F.regexp_replace(even, "[0-9]+", "0"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the within-document counts to every row of ``docs``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    three-word windows found at least twice). Null or blank text counts as zero words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    step = settled(docs.withColumns({"_w": words(body), "_l": lines})).withColumns({
        "n_words": F.size("_w").cast("long"),
        "word_chars": F.length(_without(body, WHITE_SPACE)).cast("long"),
        "n_symbols": (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long"),
        "n_dup_lines": (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long"),
        "_s": F.sort_array(_windows(F.col("_w"))),
    })
    step = settled(step)
    # Equal windows are neighbours once sorted; their words are then counted once each, by position.
    repeated = F.filter("_s", lambda x, i: x["h"].eqNullSafe(F.get("_s", i + 1)["h"])
                        | x["h"].eqNullSafe(F.get("_s", i - 1)["h"]))
    step = settled(step.withColumn("_p", F.sort_array(F.transform(repeated, lambda x: x["i"]))))
    covered = F.transform(
        "_p", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_p", i + 1), p + WINDOW) - p)
    )
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return settled(step.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))).drop("_w", "_l", "_s", "_p")


def frequent_line_words(
    docs: DataFrame, text: str = "text", host: str = "source", doc_id: str = "doc_id",
    min_documents: int = 20,
) -> DataFrame:
    """Words per document that stand in lines its host repeats: ``_id``, ``_h``, ``removed_words``.

    A line is frequent when more than ``min_documents`` distinct texts of the host hold
    it, however many texts the host has: a notice on a small part of a large host's
    pages is a notice all the same. Lines are compared in lower case
    with white space collapsed and digits made equal. The document with the
    smallest id keeps a frequent line. Documents without such lines have no row;
    a null host counts as one host.
    """
    rows = docs.select(
        F.col(doc_id).alias("_id"),
        F.xxhash64(F.col(text)).alias("_h"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host"),
        F.filter(F.split(F.col(text), "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0).alias("_l"),
    )
    lines = saved(
        rows.select("_id", "_h", "_host", F.posexplode(F.transform(
            "_l", lambda x: F.struct(_line_hash(x).alias("line"), F.size(words(x)).alias("n")))).alias("at", "x"))
        .select("_id", "_h", "_host", "at", "x.line", "x.n"),
        "host-lines",
    )
    distinct = lines.groupBy("_host", "line", "_h").agg(F.min("_id").alias("first"))
    counts = distinct.groupBy("_host", "line").agg(F.count("*").alias("held"), F.min("first").alias("first"))
    frequent = counts.where(F.col("held") > min_documents).select("_host", "line", "first")
    return (
        lines.join(saved(frequent, "frequent-lines"), ["_host", "line"])
        .where(~F.col("_id").eqNullSafe(F.col("first")))
        .dropDuplicates(["_id", "_h", "at"])
        .groupBy("_id", "_h")
        .agg(F.sum("n").alias("removed_words"))
    )


def rate_documents(docs: DataFrame, max_removed: float = 0.5, min_words: int = 50, **options) -> DataFrame:
    """``docs`` with its text statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them in
    repeated windows. ``kept``: passes that and keeps at least ``1 - max_removed`` of
    its words once the lines frequent on its host are taken out. Null or empty text
    fails. Rows with the same id are rated each by its own text; exact repeats alike.
    Other columns may have any name; those called like a result are replaced.
    """
    text, doc_id = options.get("text", "text"), options.get("doc_id", "doc_id")
    docs, names = set_aside(docs, "_key", "_id", "_h", "_w", "_l", "_s", "_p", "_part", "removed_words")
    # The text's hash goes into the join, so that the text itself needn't where it isn't asked for.
    rated = text_statistics(docs.withColumn("_key", F.xxhash64(F.col(text))), text).withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    removed = saved(frequent_line_words(docs, **options), "depleted")
    match = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_h"))
    return (
        rated.join(removed, match, "left")
        .withColumn("kept", ~F.col("base_failed") & (
            F.coalesce(F.col("removed_words"), F.lit(0)) <= max_removed * F.col("n_words")))
        .drop("_key", "_id", "_h", "removed_words")
        .withColumnsRenamed(names)
    )
