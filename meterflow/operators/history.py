"""Histories: capacity tags across snapshots, and each meter's usage with every day counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import month_start, parse_date
from meterflow.functions.text import normalize_account
from meterflow.operators.prepare import UTILITY, profile_columns, usage_qty
from meterflow.operators.proration import expand_months, valid_periods

METER = [UTILITY, "account", "meter_no"]
# Feed rows per task of the meter history: about 500 MB of sorted pieces.
ROWS_PER_TASK = 250_000


def snapshot_sequence(snapshots: DataFrame) -> DataFrame:
    """A utility's snapshot files numbered by time, each with the time of the next; of equal times the first name counts."""
    files = snapshots.groupBy(UTILITY, "modification_time").agg(F.min("file_name").alias("file_name"))
    by_time = Window.partitionBy(UTILITY).orderBy("modification_time")
    return files.select(
        "*", F.row_number().over(by_time).alias("seq"), F.lead("modification_time").over(by_time).alias("next_time")
    )


def cap_tag_history(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per account, the stretches of consecutive snapshots that list it with the same tags.

    ``valid_to`` is the time of the utility's next snapshot, null while the newest one
    still has the tags. An account that is missing from a snapshot starts a new stretch when it returns.
    """
    listed = (
        snapshots.join(snapshot_sequence(snapshots), [UTILITY, "file_name", "modification_time"])
        .join(profile_columns(profiles, "width"), UTILITY, "left")
        .withColumn("account", normalize_account(F.col("account_raw"), F.col("width")))
        .where(F.col("account").isNotNull())
        .groupBy(UTILITY, "account", "seq", "modification_time", "next_time")
        .agg(F.min(F.struct("row_idx", "cap_tag", "trans_tag")).alias("row"))
        .select(UTILITY, "account", "seq", "modification_time", "next_time", F.struct("row.cap_tag", "row.trans_tag").alias("tags"))
    )
    # An account has one row per snapshot at most, so its window stays small.
    earlier = Window.partitionBy(UTILITY, "account").orderBy("seq")
    goes_on = (F.lag("seq").over(earlier) == F.col("seq") - 1) & F.lag("tags").over(earlier).eqNullSafe(F.col("tags"))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    return (
        listed.withColumn("starts", starts)
        .withColumn("stretch", F.sum("starts").over(earlier))
        .groupBy(UTILITY, "account", "stretch", "tags")
        .agg(F.min("modification_time").alias("valid_from"), F.max_by("next_time", "seq").alias("valid_to"))
        .select(UTILITY, "account", "valid_from", "valid_to", "tags.cap_tag", "tags.trans_tag")
    )


def month_pieces(readings: DataFrame) -> DataFrame:
    """The part of each reading's period in every calendar month it touches, as ``first_day`` and ``last_day``."""
    return (
        expand_months(readings)
        .withColumn("first_day", F.greatest("from_date", month_start(F.col("month_end"))))
        .withColumn("last_day", F.least("end_date", "month_end"))
    )


def settled_days(pieces: Column) -> Column:
    """Stretches of days, each with the greatest ``reading`` among the ``pieces`` that cover it.

    Whose day it is can change only where a piece begins or after one ends, so only those days are looked at.
    """
    begins = F.transform(pieces, lambda p: p["first_day"])
    after = F.transform(pieces, lambda p: F.date_add(p["last_day"], 1))
    bounds = F.array_sort(F.array_distinct(F.concat(begins, after)))

    def stretch(day: Column, i: Column) -> Column:
        covering = F.filter(pieces, lambda p: (p["first_day"] <= day) & (p["last_day"] >= day))
        return F.struct(
            day.alias("first_day"),
            F.date_sub(F.get(bounds, i + 1), 1).alias("last_day"),
            F.array_max(F.transform(covering, lambda p: p["reading"])).alias("reading"),
        )

    return F.when(F.size(pieces) == 1, pieces).otherwise(
        F.filter(F.transform(bounds, stretch), lambda s: s["reading"].isNotNull())
    )


def meter_history(usage: DataFrame, files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per meter, stretches of days that belong to one reading, each day to the reading delivered last.

    A reading delivered again keeps its first arrival, so redelivery changes nothing. Rows are
    shuffled by meter once. Days are then settled within a meter's calendar month, from at most one piece per
    first and last day, and stretches are put together among those of one reading, so memory never holds a whole meter.
    """
    arrived = files.select("file_id", F.col("modification_time").alias("arrived_at"))
    typed = usage.join(profile_columns(profiles, "width"), UTILITY, "left").select(
        UTILITY,
        normalize_account(F.col("account_raw"), F.col("width")).alias("account"),
        "meter_no",
        parse_date(F.col("from_raw")).alias("from_date"),
        parse_date(F.col("to_raw")).alias("to_date"),
        usage_qty(usage).alias("qty"),
        "file_id",
    )
    period = ["from_date", "end_date", "qty"]
    # Compressed rows of a meter are small, so tasks are sized by rows, not by shuffled bytes.
    tasks = max(usage.sparkSession.sparkContext.defaultParallelism, 1 + usage.count() // ROWS_PER_TASK)
    readings = (
        valid_periods(typed, profiles)
        .dropna(subset=["account", "meter_no", "qty"])
        .join(arrived, "file_id", "left")
        .select(*METER, *period, "arrived_at")
        .repartition(tasks, *METER)
        .groupBy(*METER, *period)
        .agg(F.min("arrived_at").alias("delivered_at"))
    )
    month = [*METER, "month_end"]
    owned = (
        month_pieces(readings)
        .groupBy(*month, "first_day", "last_day")
        .agg(F.max(F.struct("delivered_at", *period)).alias("reading"))
        .groupBy(*month)
        .agg(F.collect_list(F.struct("first_day", "last_day", "reading")).alias("pieces"))
        .select(*METER, F.inline(settled_days(F.col("pieces"))))
        .withColumn("days", F.datediff("last_day", "first_day") + 1)
    )
    earlier = Window.partitionBy(*METER, "reading").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    # Without a gap, the first day moves on by just the days before it.
    before = F.coalesce(F.sum("days").over(earlier), F.lit(0)).cast("int")
    length = F.datediff("reading.end_date", "reading.from_date") + 1
    return (
        owned.withColumn("stretch", F.date_sub("first_day", before))
        .groupBy(*METER, "reading", "stretch")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("days").alias("days"))
        .select(
            *METER, "first_day", "last_day", "reading.delivered_at",
            (F.col("reading.qty") / length * F.col("days")).alias("period_use"),
        )
    )
