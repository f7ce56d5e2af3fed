"""Jobs over the tables of a data folder, one function of ``(spark, sf_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    alignment,
    bpe,
    byte_bpe,
    chat,
    decontaminate,
    fill_in_middle,
    html_text,
    lines,
    quality,
    repeats,
    simhash,
    token_store,
    toxicity,
)
from meterflow.llm.common import read_table, saved
from meterflow.session import work_dir


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names, by default the tokenizer of lower-case words."""
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = html_text.extract_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Every formatted conversation read back: its turns and the text a model learns from, as digests."""
    made = chat.format_chats(turns)
    read = made.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("segments")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.encoding_digests(docs, tokenizer_file())


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels; the rest is marked as held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return lines.dedup_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "n_removed", "text")


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality.rate_documents(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of the benchmark in documents."""
    return decontaminate.benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read place, length and checksum of each back."""
    path = work_dir(spark, "tokens", fresh=True)
    token_store.write_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file(), path, end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier strings of 100 bytes, and the digest of what is left."""
    left = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded byte by byte and decoded again: number of tokens and digests of ids and bytes."""
    return byte_bpe.byte_token_digests(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle, and restored from that, as digests."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    made = fill_in_middle.fill_in_middle(docs).select("doc_id", "fim.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs of tokens are."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    found = alignment.align_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)
    listed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + 1)
    stored = saved(found.select(
        "doc_id", "n_a", "n_b", n_groups.cast("long").alias("n_groups"), listed, "n_links", "links"), "aligned")
    return alignment.score_links(stored, alignment.vocabulary_size(pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
