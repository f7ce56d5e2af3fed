"""Chat formatting: one training text per conversation, with a mask over what the model learns to say.

The template, with ``<`` and ``>`` standing for nothing but themselves::

    ### user</role>
    first text</next>
    another text of the same speaker</turn>
    ### assistant</role>
    answer</turn>

Texts and roles are escaped so that none of these marks can occur in them:
a backslash is doubled, ``</`` becomes ``<\\/`` and ``##`` becomes ``#\\#``. Undoing
the three in reverse order gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import settled

HEAD, ROLE_END, NEXT, TURN_END = "### ", "</role>\n", "</next>\n", "</turn>\n"


def escape(text: Column) -> Column:
    """``text`` with the template's marks made harmless."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</"), F.lit("<\\/"))
    return F.replace(text, F.lit("##"), F.lit("#\\#"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    text = F.replace(text, F.lit("#\\#"), F.lit("##"))
    text = F.replace(text, F.lit("<\\/"), F.lit("</"))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _segment(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("learn"))


def _segments(block: Column, learn_role: str) -> Column:
    """The pieces of a block: its header, then each text and the mark after it."""
    texts = F.transform(block["texts"], lambda x, i: F.array(
        _segment(x, block["role"] == learn_role),
        _segment(F.when(i + 1 < F.size(block["texts"]), NEXT).otherwise(TURN_END), F.lit(False)),
    ))
    header = _segment(F.concat(F.lit(HEAD), block["role"], F.lit(ROLE_END)), F.lit(False))
    return F.concat(F.array(header), F.flatten(texts))


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow their number;
    equal numbers follow role and text. Adjacent turns of one role share a header.
    ``formatted`` is the text of all ``segments`` joined; a segment's ``learn`` is true
    for the texts of ``learn_role``, never for marks between them. Null roles and texts
    count as empty.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    rows = settled(turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t")))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("t") - 1),
        lambda i: (i == 0) | (F.get("t", i)["role"] != F.get("t", F.greatest(i - 1, F.lit(0)))["role"]),
    )
    rows = settled(rows.withColumn("starts", starts))
    merged = F.transform("starts", lambda s, j: F.struct(
        F.get("t", s)["role"].alias("role"),
        F.transform(F.slice("t", s + 1, F.coalesce(F.get("starts", j + 1), F.size("t")) - s), lambda x: x["text"])
        .alias("texts"),
    ))
    return (
        settled(rows.select("conv_id", merged.alias("merged")))
        .select("conv_id", F.flatten(F.transform("merged", lambda b: _segments(b, learn_role))).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    blocks = F.filter(F.split(formatted, TURN_END), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.get(F.split(b, ROLE_END, 2), F.lit(1)), NEXT),
        lambda x: F.struct(
            unescape(F.substring(F.get(F.split(b, ROLE_END, 2), F.lit(0)), len(HEAD) + 1, 2**31 - 1)).alias("role"),
            unescape(x).alias("text"),
        ),
    )))


def learned_text(segments: Column) -> Column:
    """All text under the mask, in order, unescaped and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
