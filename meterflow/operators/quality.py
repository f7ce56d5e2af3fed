"""Feed quality: typed loads with problem flags, repeats, overlaps, gaps and profiles.

These jobs watch the feeds rather than price deals: how much is redelivered,
which periods overlap or leave gaps, and what the utilities answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import parse_date
from meterflow.functions.text import normalize_account, strip_text
from meterflow.operators.prepare import READING_KEY, READING_PERIOD, UTILITY, profile_columns, usage_qty
from meterflow.operators.skew import tasks_for

NO_ACCOUNT, BAD_DATE, EMPTY_PERIOD = "no_account", "bad_date", "empty_period"
PROBLEMS = (NO_ACCOUNT, BAD_DATE, EMPTY_PERIOD)


def load_usage_feed(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """Typed 867 rows, one per (utility, file_id, row_no), flagged when they cannot be prorated."""
    rows = usage.dropDuplicates([UTILITY, "file_id", "row_no"])
    typed = rows.join(profile_columns(profiles, "ldc_code", "end_offset"), UTILITY, "left").select(
        UTILITY,
        "file_id",
        "row_no",
        "account_raw",
        parse_date(F.col("from_raw")).alias("from_date"),
        parse_date(F.col("to_raw")).alias("to_date"),
        usage_qty(rows).alias("qty"),
        F.coalesce(F.col("ldc"), F.col("ldc_code").cast("string")).alias("ldc"),
        "end_offset",
    )
    problem = (
        F.when(F.col("account_raw").isNull(), F.lit(NO_ACCOUNT))
        .when(F.col("from_date").isNull() | F.col("to_date").isNull(), F.lit(BAD_DATE))
        .when(F.date_sub(F.col("to_date"), F.col("end_offset")) < F.col("from_date"), F.lit(EMPTY_PERIOD))
    )
    return typed.withColumn("problem", problem).drop("end_offset")


def usage_quality_report(loaded: DataFrame) -> DataFrame:
    """Per utility: rows, rows per problem, and null, negative and zero quantities."""
    return loaded.groupBy(UTILITY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("problem") == p).alias(p) for p in PROBLEMS],
        F.count_if(F.col("qty").isNull()).alias("null_qty"),
        F.count_if(F.col("qty") < 0).alias("negative_qty"),
        F.count_if(F.col("qty") == 0).alias("zero_qty"),
    )


def load_response_feed(responses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Typed 814 rows, one per (utility, file_id, row_no), with padded accounts."""
    rows = responses.dropDuplicates([UTILITY, "file_id", "row_no"])
    return rows.join(profile_columns(profiles, "width"), UTILITY, "left").select(
        UTILITY,
        "file_id",
        "row_no",
        normalize_account(F.col("account_raw"), F.col("width")).alias("account"),
        "description",
        "reason",
    )


def response_reason_counts(loaded: DataFrame) -> DataFrame:
    """Responses and distinct accounts per utility, normalised answer and exact reason."""
    answer = F.lower(strip_text(F.col("description")))
    return (
        loaded.withColumn("answer", answer)
        .groupBy(UTILITY, "answer", "reason")
        .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("account").alias("accounts"))
    )


def redelivery_summary(usage: DataFrame) -> DataFrame:
    """Per utility: raw rows, distinct readings, repeated rows and readings present more than once."""
    rows = usage.withColumn("qty", usage_qty(usage)).repartition(tasks_for(usage), UTILITY, *READING_PERIOD)
    per_reading = rows.groupBy(UTILITY, *READING_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_reading.groupBy(UTILITY).agg(
        F.sum("n").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_readings"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    )


def metered_periods(valid: DataFrame) -> DataFrame:
    """Valid periods that name both an account and a meter."""
    return valid.where(F.col("account").isNotNull() & F.col("meter_no").isNotNull()).select(
        UTILITY, "account", "meter_no", "file_id", "row_no", "from_date", "end_date"
    )


def period_overlaps(valid: DataFrame) -> DataFrame:
    """Pairs of readings of one meter whose inclusive periods share days.

    A range self-join made an equi-join by bucketing: every period is listed
    under each month it touches and pairs meet on (meter, month). A pair is kept
    only in the month holding the first shared day, so it appears once, and
    candidate pairs are limited to periods that share a month.
    """
    meter = [UTILITY, "account", "meter_no"]
    periods = metered_periods(valid)
    months = F.sequence(F.trunc("from_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    bucketed = periods.withColumn("bucket", F.explode(months))
    a = bucketed.select(
        *meter, "bucket", *[F.col(c).alias(f"{c}_a") for c in ["file_id", "row_no", "from_date", "end_date"]]
    )
    b = bucketed.select(
        *meter, "bucket", *[F.col(c).alias(f"{c}_b") for c in ["file_id", "row_no", "from_date", "end_date"]]
    )
    first_a = (F.col("file_id_a") < F.col("file_id_b")) | (
        (F.col("file_id_a") == F.col("file_id_b")) & (F.col("row_no_a") < F.col("row_no_b"))
    )
    shared_start = F.greatest("from_date_a", "from_date_b")
    shared_end = F.least("end_date_a", "end_date_b")
    pairs = (
        a.join(b, [*meter, "bucket"])
        .where(first_a)
        .where(shared_start <= shared_end)
        .where(F.trunc(shared_start, "month") == F.col("bucket"))
    )
    return pairs.select(
        *meter,
        "file_id_a",
        "row_no_a",
        "file_id_b",
        "row_no_b",
        (F.datediff(shared_end, shared_start) + 1).alias("overlap_days"),
    )


def coverage_gaps(valid: DataFrame) -> DataFrame:
    """Runs of uncovered days between the first and last covered day of each meter.

    A window per meter carries the latest end date seen so far; a period that
    starts more than a day after it opens a gap. Only the longest period from
    each start date matters, so the readings are reduced to those before the
    shuffle and a window holds at most one row per calendar day.
    """
    meter = [UTILITY, "account", "meter_no"]
    periods = metered_periods(valid).groupBy(*meter, "from_date").agg(F.max("end_date").alias("end_date"))
    w = (
        Window.partitionBy(*meter)
        .orderBy("from_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_to = F.max("end_date").over(w)
    return (
        periods.withColumn("_covered_to", covered_to)
        .where(F.col("from_date") > F.date_add(F.col("_covered_to"), 1))
        .select(
            *meter,
            F.date_add(F.col("_covered_to"), 1).alias("gap_start"),
            F.date_sub(F.col("from_date"), 1).alias("gap_end"),
            (F.datediff(F.col("from_date"), F.col("_covered_to")) - 1).alias("gap_days"),
        )
    )


def approx_distinct_accounts(usage: DataFrame, profiles: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct padded accounts per utility and reading year (HyperLogLog++)."""
    rows = (
        usage.where(F.col("account_raw").isNotNull())
        .withColumn("from_date", parse_date(F.col("from_raw")))
        .where(F.col("from_date").isNotNull())
        .join(profile_columns(profiles, "width"), UTILITY, "left")
    )
    return rows.groupBy(UTILITY, F.year("from_date").alias("year")).agg(
        F.approx_count_distinct(normalize_account(F.col("account_raw"), F.col("width")), relative_error).alias(
            "accounts"
        )
    )


def approx_daily_use_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of daily use per utility; each is an observed value."""
    q = F.percentile_approx("daily_use", [0.5, 0.9, 0.99], accuracy)
    return (
        rates.where(F.col("daily_use").isNotNull())
        .groupBy(UTILITY)
        .agg(q.alias("_q"))
        .select(UTILITY, *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def broker_activity(cleaned: DataFrame) -> DataFrame:
    """Per utility and broker over the whole sheet: distinct deals, distinct accounts and rows."""
    return cleaned.groupBy(UTILITY, "broker").agg(
        F.count_distinct("rfp_name").alias("deals"),
        F.count_distinct("account").alias("accounts"),
        F.count(F.lit(1)).alias("rows"),
    )


# Register dials roll over at this value.
REGISTER_WRAP = 100_000


def register_read_check(valid: DataFrame, tolerance: float = 0.5, relative_tolerance: float = 0.05) -> DataFrame:
    """Readings whose register advance disagrees with the billed quantity.

    The advance is ``end_read - start_read``, taken modulo the dial's wrap so a
    register that rolled over counts forward, times the meter multiplier. A
    reading is flagged when the two differ by more than ``tolerance`` units and
    by more than ``relative_tolerance`` of the quantity, which leaves out the
    rounding of fractional multipliers. Readings lacking a register value,
    multiplier or quantity are not judged.
    """
    advance = F.pmod(F.col("end_read") - F.col("start_read"), F.lit(float(REGISTER_WRAP))) * F.col("multiplier")
    # Reads carry a few decimals; rounding drops binary noise so exact ties are not flagged.
    advance = F.round(advance, 6)
    judged = valid.where(
        F.col("start_read").isNotNull()
        & F.col("end_read").isNotNull()
        & F.col("multiplier").isNotNull()
        & F.col("qty").isNotNull()
    ).withColumn("register_use", advance)
    allowed = F.round(F.greatest(F.lit(tolerance), F.abs(F.col("qty")) * relative_tolerance), 6)
    return judged.where(F.round(F.abs(F.col("register_use") - F.col("qty")), 6) > allowed).select(
        UTILITY,
        "file_id",
        "row_no",
        "account",
        "meter_no",
        "from_date",
        "end_date",
        "qty",
        "register_use",
        (F.col("register_use") - F.col("qty")).alias("difference"),
    )


def feed_latency(readings: DataFrame, file_order: DataFrame) -> DataFrame:
    """How many days after a reading's period end its first file was dated, per utility.

    Each distinct reading counts once, at the file that first delivered it
    (the one de-duplication keeps). Readings without a parsed period end or
    whose file name carries no date are left out; a negative value means the
    file is dated before the period ends. The result is the whole distribution:
    one row per (utility, latency_days) with the readings and their share of
    the utility's measured readings, small enough to read percentiles from.
    """
    dated = readings.where(F.col("to_date").isNotNull()).join(
        file_order.select(UTILITY, "file_id", "name_date"), [UTILITY, "file_id"]
    )
    counts = (
        dated.where(F.col("name_date").isNotNull())
        .groupBy(UTILITY, F.datediff(F.col("name_date"), F.col("to_date")).alias("latency_days"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    per_utility = Window.partitionBy(UTILITY)
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(per_utility))
