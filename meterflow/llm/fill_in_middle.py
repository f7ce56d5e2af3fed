"""Fill-in-the-middle: documents rearranged so that a model learns to write what stands between two parts.

One full match of a repeated group cuts a text into its words: the regex library keeps
the end of every repetition, so the number of words and both cuts are read from the match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import settled, ship_modules

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"

# A word takes the white space before it; white space at the end stands alone. Possessive, so nothing is kept to go back to.
WORDS = regex.compile(r"([ \t-\r]*+[^ \t-\r]++|[ \t-\r]++)*+")


def word_ends(text: str) -> list[int]:
    """Where each word of ``text`` ends, in characters."""
    return WORDS.fullmatch(text).ends(1)


def draws(seed: int, doc_id: str | None) -> list[int]:
    """Four numbers below 2^32 that a document always gets."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", into: str = "fim",
    seed: int = 42, percent: int = 50, percent_suffix_first: int = 80,
) -> DataFrame:
    """``docs`` with the struct ``into``: ``n`` words, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    About ``percent`` of the texts are cut at two random words and rearranged, of these ``percent_suffix_first``
    with the suffix first (``spm``), the others with the prefix first (``psm``). Null and empty texts and those that
    hold a mark stay as they are (``plain``), with null lengths; null counts as empty. The draw depends on seed and
    id alone, so rows of the same id and text get the same output; no id counts as an empty one.
    """
    ship_modules(docs.sparkSession)

    @F.pandas_udf("n long, form string, a int, b int")
    def cut(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in columns:
            rows = []
            for i, t in zip(ids, texts, strict=True):
                ends = [0, *word_ends(t or "")]
                n = len(ends) - 1
                h = draws(seed, i)
                if not t or any(m in t for m in MARKS) or h[2] % 100 >= percent:
                    rows.append((n, PLAIN, 0, 0))
                else:
                    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
                    rows.append((n, SPM if h[3] % 100 < percent_suffix_first else PSM, ends[a], ends[b]))
            yield pd.DataFrame(rows, columns=["n", "form", "a", "b"])

    c = F.col(into)
    whole = F.coalesce(F.col(text), F.lit(""))
    prefix, middle = F.substring(whole, F.lit(1), c["a"]), F.substring(whole, c["a"] + 1, c["b"] - c["a"])
    suffix = F.substring(whole, c["b"] + 1, F.length(whole))
    output = (
        F.when(c["form"] == PSM, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(c["form"] == SPM, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(whole)
    )
    moved = c["form"] != PLAIN
    made = F.struct(
        c["n"].alias("n"), c["form"].alias("form"), F.when(moved, c["a"].cast("long")).alias("prefix_chars"),
        F.when(moved, (c["b"] - c["a"]).cast("long")).alias("middle_chars"), output.alias("output"),
    )
    return settled(docs.withColumn(into, cut(F.col(doc_id).cast("string"), F.col(text)))).withColumn(into, made)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    part = F.split(output, "|".join(MARKS))
    return (
        F.when(form == PSM, F.concat(part[1], part[3], part[2]))
        .when(form == SPM, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
