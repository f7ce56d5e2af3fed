"""Equi-joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. When one account
holds a third of all readings, that task does a third of the work. Here the
rows of each hot key on the large side are spread over ``buckets`` salt values
(a hash of columns that identify a row), and the hot key's rows on the small
side are repeated once per salt value. The join then runs on (key, salt) in
one pass over the large side, with no row dropped or added.

Which keys are hot, and how many buckets each gets, comes from a count per
key. Callers pass counts from the cheapest source at hand (raw feed rows,
counted with map-side combine), so the large side is not computed twice.
Sizes are bounded: at most ``rows / min_rows`` keys are hot, so the broadcast
hot-key table stays small; each hot key's small-side rows (a handful of
submission rows per account) are repeated ``rows / rows_per_bucket`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key on the large side from which the key is salted.
HOT_KEY_ROWS = 1_000_000
# Rows of a hot key that one join task takes.
ROWS_PER_BUCKET = 1_000_000
# Feed rows that one task groups: one or two hundred MB.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to spread ``rows`` over: by their number, as rows that compress well fill memory unnoticed."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // ROWS_PER_TASK)


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key (``rows``), counted with map-side combine."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def hot_keys(
    counts: DataFrame, keys: list[str], min_rows: int = HOT_KEY_ROWS, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Keys counted at ``min_rows`` rows or more, with the number of ``buckets`` to cut each into."""
    return counts.where(F.col("rows") >= min_rows).select(
        *keys, F.greatest(F.lit(1), F.ceil(F.col("rows") / rows_per_bucket)).cast("int").alias("buckets")
    )


def salted_join(
    big: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame, row_id: list[str]
) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``keys``, each hot key's ``big`` rows spread over its buckets.

    Equal to ``big.join(small, keys)`` for any ``hot`` table (keys and
    ``buckets``); rows with a null key never match. ``row_id`` names columns of
    ``big`` whose hash picks a row's bucket.
    """
    table = F.broadcast(hot.select(*keys, "buckets"))
    is_hot = F.col("buckets").isNotNull()
    salted_big = big.join(table, keys, "left").withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*row_id), F.col("buckets"))).otherwise(F.lit(0)).cast("int")
    )
    salted_small = small.join(table, keys, "left").withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.col("buckets") - 1)).otherwise(F.array(F.lit(0))))
    )
    return salted_big.drop("buckets").join(salted_small.drop("buckets"), [*keys, "_salt"]).drop("_salt")
