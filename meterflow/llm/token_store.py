"""A store of token ids for training: compressed shards with an index, in document order.

A shard is a row of a Parquet table. It holds the documents of a range of ids, each
compressed on its own with a zstandard dictionary that all shards share, one
after the other in ``data``. The arrays ``doc_id``, ``n_tokens`` and ``offset`` are the index:
one document is read by cutting its bytes out and decompressing them. Every shard
names the dictionary by its hash. Ids take two bytes each where the vocabulary
allows, else four, as ``width`` says.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.bpe import batches, encode_texts, pieces_of, send_tokenizer

SHARD = (
    "part int, shard int, dictionary string, width int, start long, doc_id array<{id}>, "
    "n_tokens array<long>, offset array<long>, data binary"
)


def train_dictionary(docs: DataFrame, tokenizer: str, width: int, text: str, rows: int, size: int) -> bytes:
    """A dictionary learned from the ids of at most ``rows`` documents of up to 20,000 characters, chosen by hash."""
    sample = docs.select(F.col(text).alias("text")).where("length(text) between 1 and 20000").orderBy(F.xxhash64("text")).limit(rows)
    ids = [np.frombuffer(r.ids, "<u4").astype(f"<u{width}").tobytes() for r in encode_texts(sample, tokenizer).select("ids").collect()]
    try:
        return zstandard.train_dictionary(size, ids).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b"".join(ids)[-size:]


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end_id: int, text: str = "text", doc_id: str = "doc_id",
    shard_bytes: int = 8_000_000, sample_rows: int = 1000, dictionary_bytes: int = 65_536, remembered: int = 500_000,
) -> None:
    """Write the ids of every text, each followed by ``end_id``, to a new store at ``path``.

    Documents come in ascending order of id, those without one first; equal ids in order
    of their text's hash. Null and empty texts have only the end id. Workers keep the ids of
    about ``remembered`` pieces of text.
    """
    spark = docs.sparkSession
    name = send_tokenizer(docs, tokenizer)
    width = 2 if max(pieces_of(name).width, end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer, width, text, sample_rows, dictionary_bytes)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary string, bytes binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    end = np.array([end_id], "<u4").tobytes()

    def shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        counts: list[int] = []
        data: list[bytes] = []

        def shard() -> pd.DataFrame:
            offsets = [0, *accumulate(map(len, data))][:-1]
            return pd.DataFrame([(part, number, digest, width, start, doc_ids, counts, offsets, b"".join(data))])

        size = 0
        for f in frames:
            each = iter(f["doc_id"].astype(object).where(f["doc_id"].notna(), None))
            for batch in batches(f["text"]):
                for ids in pieces_of(name, remembered).encode(batch):
                    values = np.frombuffer(ids + end, "<u4")
                    doc_ids.append(next(each))
                    counts.append(len(values))
                    data.append(pack.compress(values.astype(f"<u{width}").tobytes()))
                    size += len(data[-1])
                    if size >= shard_bytes:
                        yield shard()
                        number, start, size = number + 1, start + sum(counts), 0
                        doc_ids, counts, data = [], [], []
        if data:
            yield shard()

    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered.mapInPandas(shards, SHARD.format(id=kind)).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` (packed, four bytes each)."""
    shards = spark.read.parquet(f"{path}/shards")
    dictionaries = {r.dictionary: bytes(r.bytes) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    shared = spark.sparkContext.broadcast(dictionaries)
    # One number per partition that wrote; their running total places each partition in the whole.
    parts = shards.groupBy("part").agg(F.max(F.col("start") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    sizes = {r.part: r.n for r in parts.collect()}
    before = dict(zip(sorted(sizes), [0, *accumulate(sizes[k] for k in sorted(sizes))], strict=False))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)) for k, v in shared.value.items()}
        for f in frames:
            for r in f.itertuples():
                start = before[r.part] + r.start + np.cumsum(r.n_tokens) - r.n_tokens
                ends = [*r.offset[1:], len(r.data)]
                ids = [
                    np.frombuffer(packers[r.dictionary].decompress(r.data[a:b]), f"<u{r.width}").astype("<u4").tobytes()
                    for a, b in zip(r.offset, ends, strict=True)
                ]
                yield pd.DataFrame({"doc_id": pd.Series(list(r.doc_id), dtype=object), "start": start, "n_tokens": r.n_tokens, "ids": ids})

    kind = shards.schema["doc_id"].dataType.elementType.simpleString()
    return shards.mapInPandas(documents, f"doc_id {kind}, start long, n_tokens long, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (packed, four bytes each) of a few documents of a store.

    The ids of all shards are searched first; then only the shards that hold a wanted
    document are read, and only its own bytes are decompressed. Documents that share an id
    each get a row; ids that the store doesn't have get none.
    """
    shards = spark.read.parquet(f"{path}/shards")
    kind = shards.schema["doc_id"].dataType.elementType.simpleString()
    wanted = F.array(*map(F.lit, doc_ids)).cast(f"array<{kind}>")
    places = shards.where(F.arrays_overlap("doc_id", wanted)).select("part", "shard").collect()
    here = reduce(or_, [(F.col("part") == r.part) & (F.col("shard") == r.shard) for r in places], F.lit(False))
    ends = F.concat(F.slice("offset", 2, F.size("offset")), F.array(F.octet_length("data").cast("long")))
    index = F.arrays_zip("doc_id", "n_tokens", "offset", ends.alias("end"))
    found = shards.where(here).select(
        "dictionary", "width", "data", F.explode(F.filter(index, lambda x: F.array_contains(wanted, x["doc_id"]))).alias("x"))
    piece = F.substring("data", (F.col("x.offset") + 1).cast("int"), (F.col("x.end") - F.col("x.offset")).cast("int"))
    dictionaries = {r.dictionary: bytes(r.bytes) for r in spark.read.parquet(f"{path}/dictionary").collect()}

    @F.pandas_udf("binary")
    def unpack(dictionary: pd.Series, width: pd.Series, data: pd.Series) -> pd.Series:
        packers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionaries[k])) for k in dictionary.unique()}
        return pd.Series([
            np.frombuffer(packers[k].decompress(d), f"<u{w}").astype("<u4").tobytes()
            for k, w, d in zip(dictionary, width, data, strict=True)
        ])

    return found.select("x.doc_id", "x.n_tokens", unpack("dictionary", "width", piece).alias("ids"))
