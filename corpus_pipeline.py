"""From raw documents to token ids: the corpus pipeline.

Every stage takes what the one before it kept, stored as Parquet, and all but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import bpe, decontaminate, lines, quality, simhash
from meterflow.llm.common import read_table, saved
from meterflow.llm.queries import tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Rows of the same id and text share a verdict; null and empty texts fail. Verdicts find their documents by a
    merge join whatever their number, so no table that grows with the corpus is sent to every executor.
    """
    key = F.xxhash64("text")
    # The hash is taken first, so texts don't travel with the verdicts.
    rated = quality.rate_documents(docs.select("doc_id", "text", "source", key.alias("_kept_key")))
    kept = rated.where("kept").select(F.col("doc_id").alias("_kept_id"), "_kept_key")
    match = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (key == F.col("_kept_key"))
    return docs.join(kept.hint("merge"), match, "left_semi")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with no text left go."""
    cleaned = lines.dedup_lines(docs).where("n_removed = 0 or text <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed as little-endian unsigned 32-bit integers, and their number."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_file())
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
