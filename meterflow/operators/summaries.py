"""Joining readings to deals and the three report summaries.

Readings reach a deal through the account: an account submitted under two
deals gets its readings twice, and monthly summaries credit an account to its
alphabetically first deal. All summaries are built-in aggregations with
map-side combine, so one account with a huge share of the readings is reduced
per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.dates import days_in_month, nominal_month_days, parse_date
from meterflow.functions.text import normalize_account
from meterflow.operators.prepare import UTILITY, profile_columns
from meterflow.operators.proration import expand_months, prorate_usage, valid_periods
from meterflow.operators.skew import HOT_KEY_ROWS, hot_keys, key_counts, salted_join

KEY = [UTILITY, "account"]
MONTH_COLUMNS = [f"m{i:02d}" for i in range(1, 13)]


def raw_account_counts(rows: DataFrame, profiles: DataFrame, min_rows: int = HOT_KEY_ROWS // 8) -> DataFrame:
    """Raw feed rows per padded (utility, account), for raw ids with at least ``min_rows`` rows.

    Counts raw account text first (map-side combine over two columns) and
    keeps only the large ids before padding, so the padding and the second sum
    see a handful of rows. The counts are upper bounds of each account's
    distinct readings, used only to find accounts too large for one join task;
    an account is found when its large raw spellings reach the hot threshold.
    """
    raw = key_counts(rows.where(F.col("account_raw").isNotNull()), [UTILITY, "account_raw"])
    padded = raw.where(F.col("rows") >= min_rows).join(profile_columns(profiles, "width"), UTILITY, "left").select(
        UTILITY, normalize_account(F.col("account_raw"), F.col("width")).alias("account"), "rows"
    )
    return padded.groupBy(*KEY).agg(F.sum("rows").alias("rows"))


def usage_for_submissions(
    readings: DataFrame, prepared_subs: DataFrame, account_counts: DataFrame | None = None
) -> DataFrame:
    """Every reading of a submitted account, once per submission row carrying a deal.

    An equi-join on (utility, account). Null accounts never match; readings
    with bad dates are kept. ``account_counts`` (rows per account, e.g.
    ``raw_account_counts``) marks accounts large enough to be salted over
    several join tasks; without it the readings are counted here.
    """
    subs = prepared_subs.where(F.col("rfp_name").isNotNull() & F.col("account").isNotNull()).select(
        UTILITY, "account", F.col("row_no").alias("sub_row_no"), "rfp_name", "broker"
    )
    readings = readings.where(F.col("account").isNotNull())
    counts = account_counts if account_counts is not None else key_counts(readings, KEY)
    joined = salted_join(readings, subs, KEY, hot_keys(counts, KEY), ["file_id", "row_no"])
    return joined.select(
        UTILITY,
        "account",
        "file_id",
        "row_no",
        "sub_row_no",
        "rfp_name",
        "broker",
        "from_date",
        "to_date",
        "qty",
        *[c for c in readings.columns if c not in {UTILITY, "account", "file_id", "row_no", "from_date", "to_date", "qty"}],
    )


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _deal_rows(prepared_subs: DataFrame) -> DataFrame:
    """Submission rows that attach an account to a deal."""
    return prepared_subs.where(F.col("rfp_name").isNotNull() & F.col("account").isNotNull())


def deal_monthly_usage(
    readings: DataFrame, prepared_subs: DataFrame, profiles: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Per (utility, account, month_end): first deal, covered days and usage (null as 0).

    A reading counts once per submission row of its account, so the monthly sums
    of an account are taken first and then multiplied by its rows. They are combined before the
    shuffle, or spread over ``tasks`` by account and month.
    """
    deals = _deal_rows(prepared_subs).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_rows"), F.min("rfp_name").alias("rfp_name"))
    slices = prorate_usage(valid_periods(readings, profiles))
    if tasks:
        slices = slices.repartition(tasks, *KEY, "month_end")
    months = slices.groupBy(*KEY, "month_end").agg(
        F.sum("attr_days").alias("_days"), _sum_or_zero(F.col("prorated_use")).alias("_use")
    )
    return months.join(deals.hint("shuffle_hash"), KEY).select(
        *KEY,
        "month_end",
        "rfp_name",
        (F.col("_days") * F.col("_rows")).cast("bigint").alias("attr_days_sum"),
        (F.col("_use") * F.col("_rows")).alias("prorated_use"),
    )


def readings_per_deal(readings: DataFrame, prepared_subs: DataFrame) -> DataFrame:
    """Per deal: its readings, each counted once per submission row of its account."""
    per_account = readings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_readings"))
    rows = _deal_rows(prepared_subs).groupBy(*KEY, "rfp_name").agg(F.count(F.lit(1)).alias("_rows"))
    return rows.join(per_account, KEY).groupBy(UTILITY, "rfp_name").agg(
        F.sum(F.col("_readings") * F.col("_rows")).alias("readings")
    )


def complete_months(monthly: DataFrame) -> DataFrame:
    """Account-months whose covered days equal the month's real length."""
    return (
        monthly.withColumn("month_days", days_in_month(F.col("month_end")))
        .where(F.col("attr_days_sum") == F.col("month_days"))
        .select("rfp_name", UTILITY, "account", "month_end", "attr_days_sum", "month_days", "prorated_use")
    )


def calendar_profile(monthly: DataFrame) -> DataFrame:
    """Typical year: per account and month number, usage per day times the nominal month length.

    Derived from the monthly sums (sums and minimums compose), so the slices
    are aggregated once.
    """
    by_month = monthly.withColumn("month_no", F.month("month_end")).groupBy(UTILITY, "account", "month_no").agg(
        F.min("rfp_name").alias("rfp_name"),
        F.sum("prorated_use").alias("_use"),
        F.sum("attr_days_sum").alias("_days"),
    )
    return by_month.select(
        UTILITY,
        "account",
        "month_no",
        "rfp_name",
        (F.col("_use") / F.col("_days") * nominal_month_days(F.col("month_no"))).alias("use"),
    )


def calendar_pivot(profile: DataFrame) -> DataFrame:
    """One row per account with twelve month columns ``m01 .. m12`` (null where absent)."""
    return profile.groupBy(UTILITY, "account").agg(
        F.min("rfp_name").alias("rfp_name"),
        *[F.max(F.when(F.col("month_no") == i, F.col("use"))).alias(name) for i, name in enumerate(MONTH_COLUMNS, 1)],
    )


def monthly_pivot(monthly: DataFrame, months: list) -> DataFrame:
    """One row per account with one column per month-end in ``months`` (``yyyy-MM-dd``)."""
    return monthly.groupBy(UTILITY, "account").agg(
        F.min("rfp_name").alias("rfp_name"),
        *[
            F.max(F.when(F.col("month_end") == F.lit(m), F.col("prorated_use"))).alias(str(m))
            for m in sorted(months)
        ],
    )


def observed_months(monthly: DataFrame) -> list:
    """Distinct month-ends of the data; bounded by the calendar, not by the row count."""
    return [r[0] for r in monthly.select("month_end").distinct().orderBy("month_end").collect()]


def rfp_monthly_totals(complete: DataFrame) -> DataFrame:
    """Per deal and complete month: total usage and the number of account-months."""
    return complete.groupBy(UTILITY, "rfp_name", "month_end").agg(
        F.sum("prorated_use").alias("prorated_use"),
        F.count(F.lit(1)).alias("attr_count"),
        F.count(F.lit(1)).alias("acct_count"),
    )


def drop_empty_months(monthly: DataFrame) -> DataFrame:
    """Per deal, the ascending month-ends its accounts have (the month-by-month sheet's columns)."""
    return monthly.groupBy(UTILITY, "rfp_name").agg(F.array_sort(F.collect_set("month_end")).alias("months"))


def account_month_coverage(monthly: DataFrame) -> DataFrame:
    """Per account: first and last month with usage, months with usage, complete months."""
    complete = F.col("attr_days_sum") == days_in_month(F.col("month_end"))
    return monthly.groupBy(UTILITY, "account").agg(
        F.min("month_end").alias("first_month"),
        F.max("month_end").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(complete).alias("complete"),
    )


def annual_usage_per_rfp(pivot: DataFrame) -> DataFrame:
    """Per deal: accounts, typical annual usage (nulls as 0) and empty month cells."""
    annual = sum((F.coalesce(F.col(m), F.lit(0.0)) for m in MONTH_COLUMNS), F.lit(0.0))
    empty = sum((F.col(m).isNull().cast("bigint") for m in MONTH_COLUMNS), F.lit(0).cast("bigint"))
    return pivot.groupBy(UTILITY, "rfp_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(annual).alias("annual_use"),
        F.sum(empty).cast("bigint").alias("empty_cells"),
    )


def top_accounts_by_usage(profile: DataFrame, k: int) -> DataFrame:
    """The ``k`` accounts per utility with the greatest typical-year usage.

    Spark plans the rank filter as a window group limit, which keeps only
    ``k`` rows per utility in every task before the shuffle.
    """
    annual = profile.groupBy(UTILITY, "account").agg(
        F.sum("use").alias("annual_use"), F.min("rfp_name").alias("rfp_name")
    )
    w = Window.partitionBy(UTILITY).orderBy(F.col("annual_use").desc(), F.col("account").asc())
    return (
        annual.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(UTILITY, "rank", "account", "rfp_name", "annual_use")
    )


def peak_month_per_account(profile: DataFrame) -> DataFrame:
    """Per account: the month with the greatest typical use (earliest on ties) and its use."""
    best = F.max(F.struct(F.col("use"), (-F.col("month_no")).alias("neg_month"), F.col("month_no")))
    return profile.groupBy(UTILITY, "account").agg(best.alias("_peak"), F.count(F.lit(1)).alias("months")).select(
        UTILITY,
        "account",
        F.col("_peak.month_no").alias("peak_month"),
        F.col("_peak.use").alias("peak_use"),
        "months",
    )


def count_once_monthly_usage(
    usage_raw: DataFrame, prepared_subs: DataFrame, profiles: DataFrame, padded: DataFrame
) -> DataFrame:
    """Monthly usage per deal and account counting every reading once.

    ``padded`` holds raw usage rows with ``account`` already padded. Readings are
    de-duplicated on the padded account, so ``123`` and ``0123`` are one
    reading, and each joins each distinct deal of its account once.
    """
    readings = padded.groupBy(UTILITY, "account", "from_raw", "to_raw", "qty").agg(F.count(F.lit(1)).alias("_n"))
    readings = readings.select(
        UTILITY,
        "account",
        parse_date(F.col("from_raw")).alias("from_date"),
        parse_date(F.col("to_raw")).alias("to_date"),
        "qty",
    )
    deals = (
        prepared_subs.where(F.col("rfp_name").isNotNull() & F.col("account").isNotNull())
        .select(UTILITY, "account", "rfp_name")
        .distinct()
    )
    hot = hot_keys(key_counts(padded.where(F.col("account").isNotNull()), KEY), KEY)
    joined = salted_join(readings.where(F.col("account").isNotNull()), deals, KEY, hot, ["from_date", "to_date", "qty"])
    slices = prorate_usage(valid_periods(joined, profiles))
    return slices.groupBy(UTILITY, "rfp_name", "account", "month_end").agg(
        F.sum("attr_days").cast("bigint").alias("attr_days_sum"),
        _sum_or_zero(F.col("prorated_use")).alias("prorated_use"),
    )


def monthly_peak_demand(valid: DataFrame, prepared_subs: DataFrame) -> DataFrame:
    """Per submitted account and calendar month: the greatest metered demand and the readings behind it.

    Every valid reading of a submitted account counts once per month its
    period touches, however many deals list the account. ``peak_kw`` is null
    when no reading of the month carries a demand value.
    """
    submitted = prepared_subs.where(F.col("rfp_name").isNotNull()).select(*KEY).distinct()
    # Months are reduced before the join, so an account with very many readings never fills one task.
    months = expand_months(valid).groupBy(UTILITY, "account", "month_end").agg(
        F.max("demand_kw").alias("peak_kw"),
        F.count(F.lit(1)).alias("readings"),
    )
    return months.join(submitted, KEY, "left_semi")


def deal_load_factor(complete: DataFrame, peaks: DataFrame) -> DataFrame:
    """Per deal and complete month: energy used over (summed account peaks x hours in the month).

    Only account-months fully covered by readings count. ``peak_kw`` adds up
    the accounts' own monthly peaks (they need not coincide), so the factor is
    a lower bound of the deal's true load factor; it is null when no account
    of the month has a demand value. ``metered_accounts`` counts the accounts
    that carry one.
    """
    per_account = complete.join(peaks.select(*KEY, "month_end", "peak_kw"), [*KEY, "month_end"], "left")
    deal_months = per_account.groupBy(UTILITY, "rfp_name", "month_end").agg(
        F.sum("prorated_use").alias("energy"),
        F.sum("peak_kw").alias("peak_kw"),
        F.count(F.lit(1)).alias("accounts"),
        F.count("peak_kw").alias("metered_accounts"),
        F.first("month_days").alias("month_days"),
    )
    hours = F.col("month_days") * F.lit(24)
    return deal_months.select(
        UTILITY,
        "rfp_name",
        "month_end",
        "accounts",
        "metered_accounts",
        "energy",
        "peak_kw",
        F.when(F.col("peak_kw") > 0, F.col("energy") / (F.col("peak_kw") * hours)).alias("load_factor"),
    )
