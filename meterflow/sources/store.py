"""Parquet tables under a state folder, written so that reruns add nothing twice.

``append_new`` is the merge the jobs use for ledgers, outboxes and curated
tables: rows whose key is already stored are left out, the rest appended.
``overwrite_partitions`` replaces only the partitions a write touches, so a
retried step rewrites its own output instead of duplicating it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Buckets of a merged table; each is sorted by one task during a merge.
BUCKETS = 32


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed table is stored at ``path``: Spark writes the marker file after all others."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def append_new(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not stored at ``path`` yet; returns them. Nulls in a key are equal.

    The returned frame is planned against the table as listed before the
    write, so evaluating it later still yields exactly the appended rows.
    """
    spark = df.sparkSession
    stored = read_or_empty(spark, path, df.schema).select(*[F.col(k).alias(f"_stored_{k}") for k in key])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in key])
    new = df.dropDuplicates(key).join(stored, same, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return new


def merge_by_digest(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Like ``append_new`` for rows whose ``key`` is unique in ``df``, merged into a table that grows with every merge.

    The table is stored in buckets of ``digest``, a hash of the key, so a merge shuffles only the
    new rows, however many are stored. A table that ``append_new`` wrote has no buckets and can't be continued.
    """
    spark = df.sparkSession
    rows = df.withColumn("digest", F.unhex(F.md5(F.to_json(F.struct(*key)))))
    # The session's catalog knows the buckets; the name stands for the path.
    name = f"merged_{hashlib.md5(path.encode()).hexdigest()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (digest) INTO {BUCKETS} BUCKETS LOCATION '{location}'"
    )
    new = rows.join(spark.table(name).select("digest").hint("merge"), "digest", "left_anti").select(*rows.columns)
    new.write.insertInto(name)
    return new.drop("digest")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` at ``path`` unless a completed copy is already there; read it back.

    Used to freeze a run's plan: a resumed run reads the same decisions instead
    of recomputing them against tables the first attempt already changed.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
