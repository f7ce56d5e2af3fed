"""Helpers shared by the corpus operators: reading tables, words, saved intermediate tables."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import meterflow
from meterflow.session import work_dir

# Space and the control characters tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_RUN = "[ \\t-\\r]+"


_shipped: set[str] = set()


def ship_modules(spark: SparkSession) -> None:
    """Let Python workers import this package, also where it is not installed; done once per application.

    Imported modules stay loaded in a worker, so tables built on first use serve all its tasks.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        source = Path(meterflow.__file__).resolve().parent
        folder = Path(tempfile.mkdtemp(prefix="package-")).resolve()
        sc.addPyFile(shutil.make_archive(str(folder / "meterflow"), "zip", source.parent, source.name))
        _shipped.add(sc.applicationId)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<sf_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    The stored table survives lost executors, is computed once however often it
    is read, and tells Spark its true size, so joins broadcast it only while it
    is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed at this point, once per row.

    Spark copies a column's expression into later filters and projections; inside an array
    function that means once per element. It doesn't do so past a condition, always
    true here, on a column that depends on where the row is.
    """
    return df.withColumn("_part", F.spark_partition_id()).where("_part >= 0").drop("_part")


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns called like one of ``names`` renamed, and the mapping that names them back."""
    aside = {c: f"{c}_{uuid.uuid4().hex}" for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(aside), {new: old for old, new in aside.items()}


def words(text: Column) -> Column:
    """The runs of characters between white space, in order; none for null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_RUN)).otherwise(F.array().cast("array<string>"))

