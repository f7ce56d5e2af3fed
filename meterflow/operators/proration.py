"""Proration of billing periods onto calendar months.

A reading covers the inclusive period ``from_date .. to_date - end_offset``.
Its quantity is spread evenly over those days and each calendar month gets the
share of the days it contains. Everything here is a narrow transformation
(filter, generate, project): no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.dates import month_start, overlap_days
from meterflow.operators.prepare import UTILITY, profile_columns


def with_end_offset(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the utility's end offset (0: end date inclusive, 1: exclusive)."""
    if "end_offset" in readings.columns:
        return readings
    return readings.join(profile_columns(profiles, "end_offset"), UTILITY, "left")


def valid_periods(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Readings whose period can be prorated, with ``end_date`` and ``period_days``.

    Unparseable dates and empty or reversed periods are dropped; null
    quantities stay. All input columns are kept.
    """
    with_offset = with_end_offset(readings, profiles)
    end_date = F.date_sub(F.col("to_date"), F.col("end_offset"))
    return (
        with_offset.withColumn("end_date", end_date)
        .where(F.col("from_date").isNotNull() & F.col("end_date").isNotNull())
        .where(F.col("end_date") >= F.col("from_date"))
        .withColumn("period_days", F.datediff(F.col("end_date"), F.col("from_date")) + 1)
        .drop("end_offset")
    )


def daily_rate(valid: DataFrame) -> DataFrame:
    """Adds ``daily_use`` = qty / period_days (null when qty is null)."""
    return valid.withColumn("daily_use", F.col("qty") / F.col("period_days"))


def expand_months(valid: DataFrame) -> DataFrame:
    """One row per reading per calendar month its period touches, as ``month_end``.

    Both ends are truncated to the first of their month before stepping, so a
    period that starts late in a month never skips the next one, and a period
    ending on a month's last day adds nothing for the following month.
    """
    months = F.sequence(month_start(F.col("from_date")), month_start(F.col("end_date")), F.expr("INTERVAL 1 MONTH"))
    return (
        valid.withColumn("month_end", F.explode(months))
        .withColumn("month_end", F.last_day(F.col("month_end")))
    )


def prorate_usage(valid: DataFrame) -> DataFrame:
    """Slices: ``attr_days`` of each reading in each month and its ``prorated_use``."""
    sliced = expand_months(valid)
    attr = overlap_days(F.col("from_date"), F.col("end_date"), F.col("month_end"))
    return sliced.withColumn("attr_days", attr).withColumn(
        "prorated_use", F.col("qty") / F.col("period_days") * F.col("attr_days")
    )
