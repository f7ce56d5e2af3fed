"""Line dedup: delete runs of lines that an earlier document, or an earlier place in it, already has.

Winnowing: of every ``min_lines`` consecutive lines the smallest line hash is a
fingerprint, so any repeated run of that length has a fingerprint in common with
its earlier copy. Windows whose fingerprint occurs once are done with. The rest
are compared whole: a window equal to an earlier one is a match, and a match
extends both ways through the neighbouring windows that also match, so that the
run is deleted from its first to its last line. A long line, or the only one of
its document, says enough by itself and is a window of its own. Each window is held
against the first place that has it, never against every other copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import WHITE_SPACE, saved, settled


def _windows(docs: DataFrame, text: str, doc_id: str, min_lines: int, min_chars: int) -> DataFrame:
    """One row per window of lines: its place, its smallest line hash, the hash of all its lines."""
    lines = F.transform(
        F.split(F.col(text), "\n"),
        lambda x, i: F.struct(i.alias("i"), F.btrim(x, F.lit(WHITE_SPACE)).alias("x")),
    )
    full = F.transform(
        F.filter(lines, lambda x: F.length(x["x"]) > 0),
        lambda x: F.struct(x["i"].alias("i"), F.xxhash64(x["x"]).alias("h"), F.length(x["x"]).alias("n")),
    )
    rows = settled(docs.select(F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_h"), full.alias("_l")))
    runs = F.when(F.size("_l") >= min_lines, F.transform(
        F.sequence(F.lit(1), F.size("_l") - (min_lines - 1)), lambda i: F.slice("_l", i, min_lines)))
    alone = F.transform(
        F.filter("_l", lambda x: (x["n"] >= min_chars) | (F.size("_l") == 1)), lambda x: F.array(x))
    windows = rows.select("_id", "_h", F.explode(F.concat(F.coalesce(runs, F.array()), alone)).alias("w"))
    return windows.select(
        "_id", "_h",
        F.col("w")[0]["i"].alias("at"),
        F.element_at("w", -1)["i"].alias("to"),
        # A line alone has a fingerprint apart from those of the longer windows around it.
        F.when(F.size("w") > 1, F.array_min("w.h")).otherwise(F.xxhash64("w.h")).alias("fingerprint"),
        F.xxhash64("w.h").alias("window"),
    )


def repeated_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_lines: int = 2, min_chars: int = 50,
) -> DataFrame:
    """Lines to delete per document: ``_id``, ``_h`` (hash of the text) and ``lines``, their numbers from 0.

    A line goes when it lies in a run of at least ``min_lines`` lines, blank ones not
    counted, that also starts earlier: in a document with a smaller id or further up.
    A line of at least ``min_chars`` characters is such a run by itself; characters, as not
    every language puts spaces between words. So is the only line of a document, however
    short, when an earlier document consists of it.
    Documents without such lines have no row.
    """
    windows = _windows(docs, text, doc_id, min_lines, min_chars)
    shared = windows.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    place = F.struct("_id", "_h", "at")
    # Only windows that may be repeated are stored; most lines of a corpus occur once.
    candidates = saved(windows.join(shared, "fingerprint", "left_semi").drop("fingerprint"), "line-windows")
    first = candidates.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (
        candidates.join(first, "window")
        .where(place != F.col("first"))
        .groupBy("_id", "_h")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", "to")))).alias("lines"))
    )


def dedup_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_lines: int = 2, min_chars: int = 50,
) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from the text, and ``n_removed``, the number of lines gone.

    Every row stays, with an empty text when all its lines go. Null and empty texts
    stay as they are. Exact repeats of a row are one document and lose the same lines.
    Other columns may have any name; one called ``n_removed`` is replaced.
    """
    found = saved(repeated_lines(docs, text, doc_id, min_lines, min_chars), "repeated-lines")
    # The given columns travel inside one struct, where their names can't meet those used here.
    row = F.col("row")
    match = row[doc_id].eqNullSafe(F.col("_id")) & (F.xxhash64(row[text]) == F.col("_h"))
    parts = F.when(F.col("lines").isNotNull(), F.split(row[text], "\n"))
    joined = settled(docs.select(F.struct(*docs.columns).alias("row")).join(found, match, "left").withColumn("parts", parts))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("lines"))
    cleaned = F.when(F.col("lines").isNull(), row[text]).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("parts", i)), "\n"))
    return joined.select(
        *[(cleaned if c == text else row[c]).alias(c) for c in docs.columns if c != "n_removed"],
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_removed"),
    )
