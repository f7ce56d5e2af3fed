"""Batch jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<table>.parquet``. Jobs
with a lookback take ``lookback_days`` (default 10); jobs tied to a run date
take ``as_of`` (default: the latest submission day of the sheet). Every job
reads whole tables and lets Catalyst prune columns and push filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import dates as fd
from meterflow.functions import text as ft
from meterflow.operators import followup, history, pricing
from meterflow.operators import prepare as prep
from meterflow.operators import quality as qa
from meterflow.operators import sheets
from meterflow.operators import status as st
from meterflow.operators import summaries as sm
from meterflow.operators.proration import expand_months as _expand
from meterflow.operators.proration import prorate_usage as _prorate
from meterflow.operators.proration import valid_periods as _valid
from meterflow.plans.context import DEFAULT_LOOKBACK_DAYS, RunContext
from meterflow.sources import discovery as disc
from meterflow.sources.tables import Inputs

U = prep.UTILITY
LB = DEFAULT_LOOKBACK_DAYS


def _ctx(spark, root, lookback_days=LB, as_of=None, **kw) -> RunContext:
    return RunContext(spark, root, lookback_days=lookback_days, as_of=as_of, **kw)


# --- scalar functions over the feeds ----------------------------------------------------------


def normalize_account(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw usage accounts with their padded, E-prefixed form."""
    inp = Inputs(spark, root)
    raw = inp.usage.where(F.col("account_raw").isNotNull()).select(U, "account_raw").distinct()
    return raw.join(prep.profile_columns(inp.profiles, "width"), U, "left").select(
        U, "account_raw", ft.normalize_account(F.col("account_raw"), F.col("width")).alias("account")
    )


def sanitize_rfp_name(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw deal names with the file-name-breaking characters replaced by spaces."""
    subs = Inputs(spark, root).submissions
    raw = subs.where(F.col("rfp_raw").isNotNull()).select("rfp_raw").distinct()
    return raw.select("rfp_raw", ft.sanitize_rfp_name(F.col("rfp_raw")).alias("cleaned"))


def strip_text(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw submitted account texts with surrounding white space removed."""
    subs = Inputs(spark, root).submissions
    raw = subs.where(F.col("account_raw").isNotNull()).select("account_raw").distinct()
    return raw.select("account_raw", ft.strip_text(F.col("account_raw")).alias("trimmed"))


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw period-start texts of the usage feed with the date they denote."""
    usage = Inputs(spark, root).usage
    raw = usage.where(F.col("from_raw").isNotNull()).select("from_raw").distinct()
    return raw.select("from_raw", fd.parse_date(F.col("from_raw")).alias("day"))


def _parsed_days(spark: SparkSession, root: str) -> DataFrame:
    return parse_date(spark, root).where(F.col("day").isNotNull()).select("day").distinct()


def date_key(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed days with their ``yyyyMMdd`` key."""
    return _parsed_days(spark, root).select("day", fd.date_key(F.col("day")).alias("date_key"))


def month_end(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed days with the last day of their month."""
    return _parsed_days(spark, root).select("day", fd.month_end(F.col("day")).alias("month_end"))


def previous_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed days with the last day of the month before."""
    return _parsed_days(spark, root).select("day", fd.previous_month_end(F.col("day")).alias("prev_month_end"))


def _months(spark, root) -> DataFrame:
    return _expand(_ctx(spark, root).valid)


def overlap_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of each valid reading's period inside each month it touches."""
    m = _months(spark, root)
    return m.select(
        U,
        "file_id",
        "row_no",
        "month_end",
        fd.overlap_days(F.col("from_date"), F.col("end_date"), F.col("month_end")).alias("overlap_days"),
    )


def days_in_month(spark: SparkSession, root: str) -> DataFrame:
    """Real length of every month the readings touch."""
    m = _months(spark, root).select("month_end").distinct()
    return m.select("month_end", fd.days_in_month(F.col("month_end")).alias("month_days"))


def nominal_month_days(spark: SparkSession, root: str) -> DataFrame:
    """Month number and non-leap length of every month the readings touch."""
    m = _months(spark, root).select("month_end").distinct().withColumn("month_no", F.month("month_end"))
    return m.select("month_end", "month_no", fd.nominal_month_days(F.col("month_no")).alias("nominal_days"))


def daily_rate(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted end date, period length and usage per day of every valid reading."""
    return _ctx(spark, root).rates.select(U, "file_id", "row_no", "end_date", "period_days", "daily_use")


def quarter_label(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ledger write dates with their reporting quarter."""
    days = Inputs(spark, root).ledger.select(F.to_date("written_at").alias("day")).distinct()
    return days.select("day", fd.quarter_label(F.col("day")).alias("quarter"))


def utility_profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Width, LDC code and end offset of every utility found in the sheet or the feeds."""
    inp = Inputs(spark, root)
    return prep.utility_profile_lookup(inp.profiles, inp.submissions, inp.usage, inp.responses)


# --- submissions ------------------------------------------------------------------------------


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    """The submission sheets as text, with sheet order (``row_no``) and utility."""
    return Inputs(spark, root).submissions.select(
        "row_no", U, "account_raw", "day_raw", "rfp_raw", "broker_raw"
    )


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The sheet's four used columns under engine names."""
    return prep.project_columns(Inputs(spark, root).submissions)


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows that carry an account."""
    return prep.drop_null_keys(Inputs(spark, root).submissions)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows with an account, blank day, deal and broker filled from above."""
    return prep.fill_raw_cells(Inputs(spark, root).submissions).select(
        "row_no", U, "account_raw", "day_raw", "rfp_raw", "broker_raw"
    )


def forward_fill_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row with an account and a parsed (or inherited) submission day."""
    return prep.fill_submission_days(Inputs(spark, root).submissions)


def latest_submission_day(spark: SparkSession, root: str) -> DataFrame:
    """Latest submission day per utility."""
    return _ctx(spark, root).latest_day


def lookback_filter(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Sheet rows dated within the lookback of their utility's latest day."""
    dated = prep.fill_submission_days(Inputs(spark, root).submissions)
    return prep.lookback_filter(dated, lookback_days).select("row_no", U, "day_submitted")


def prepare_submissions(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Cleaned, padded, filled submission rows inside the lookback."""
    return _ctx(spark, root, lookback_days).prepared_subs.select(
        "row_no", U, "account", "day_submitted", "rfp_name", "broker"
    )


def distinct_rfps(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Deals to pull per utility with their first sheet row."""
    return _ctx(spark, root, lookback_days).rfps


# --- feeds ------------------------------------------------------------------------------------


def harmonize_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every 867 row with one quantity column and an LDC code."""
    inp = Inputs(spark, root)
    return prep.harmonize_usage(inp.usage, inp.profiles)


def dedupe_usage(spark: SparkSession, root: str) -> DataFrame:
    """First copy of every raw reading in file order, with its copy count."""
    ctx = _ctx(spark, root)
    return prep.dedupe_usage(ctx.usage_rows, ctx.usage_order)


def prepare_usage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed readings per utility."""
    return _ctx(spark, root).readings


def prepare_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every 814 row with a padded account."""
    return _ctx(spark, root).prepared_responses


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """First response per utility and account, in file order."""
    return _ctx(spark, root).first_responses


def load_response_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed 814 rows keyed by (utility, file_id, row_no)."""
    inp = Inputs(spark, root)
    return qa.load_response_feed(inp.responses, inp.profiles)


def load_usage_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed 867 rows keyed by (utility, file_id, row_no) with a problem flag."""
    inp = Inputs(spark, root)
    return qa.load_usage_feed(inp.usage, inp.profiles)


# --- proration and summaries ------------------------------------------------------------------


def usage_for_submissions(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Readings of submitted accounts, once per submission row with a deal."""
    return _ctx(spark, root, lookback_days).joined.select(
        U, "account", "file_id", "row_no", "sub_row_no", "rfp_name", "broker", "from_date", "to_date", "qty"
    )


def valid_periods(spark: SparkSession, root: str) -> DataFrame:
    """Readings that can be prorated, with adjusted end date and period length."""
    return _ctx(spark, root).valid.select(
        U, "file_id", "row_no", "account", "from_date", "end_date", "period_days", "qty"
    )


def expand_months(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid reading and month it touches."""
    return _months(spark, root).select(U, "file_id", "row_no", "month_end")


def prorate_usage(spark: SparkSession, root: str) -> DataFrame:
    """Month slices of every valid reading: days and prorated usage."""
    return _prorate(_ctx(spark, root).valid).select(
        U, "file_id", "row_no", "account", "month_end", "attr_days", "prorated_use"
    )


def monthly_usage(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Usage and covered days per submitted account and month."""
    return _ctx(spark, root, lookback_days).monthly.select(
        U, "account", "month_end", "rfp_name", "attr_days_sum", "prorated_use"
    )


def complete_months(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Account-months fully covered by readings (the ts_data sheet)."""
    return _ctx(spark, root, lookback_days).complete


def calendar_profile(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Typical year per account and month number."""
    return _ctx(spark, root, lookback_days).profile


def calendar_pivot(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Typical year per account with twelve month columns (the cal_summary sheet)."""
    return _ctx(spark, root, lookback_days).pivot


def monthly_pivot(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Month-by-month usage per account, one column per observed month-end (the tab_summary sheet)."""
    monthly = _ctx(spark, root, lookback_days).monthly
    return sm.monthly_pivot(monthly, sm.observed_months(monthly))


def usage_summaries(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """The three deal summaries stacked in long form, tagged by sheet.

    ``cal_summary`` rows carry ``month_no``; ``tab_summary`` and ``ts_data``
    rows carry ``month_end``. ``value`` is the use of the cell.
    """
    ctx = _ctx(spark, root, lookback_days)
    ctx.share_readings()
    cal = ctx.profile.select(
        F.lit("cal_summary").alias("sheet"), U, "account", "rfp_name", "month_no", F.col("use").alias("value")
    )
    tab = ctx.monthly.select(
        F.lit("tab_summary").alias("sheet"), U, "account", "rfp_name", "month_end", "attr_days_sum",
        F.col("prorated_use").alias("value"),
    )
    ts = ctx.complete.select(
        F.lit("ts_data").alias("sheet"), U, "account", "rfp_name", "month_end", "attr_days_sum", "month_days",
        F.col("prorated_use").alias("value"),
    )
    return cal.unionByName(tab, allowMissingColumns=True).unionByName(ts, allowMissingColumns=True)


def rfp_monthly_totals(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Per deal and complete month: total usage and account-month counts."""
    return sm.rfp_monthly_totals(_ctx(spark, root, lookback_days).complete)


def drop_empty_months(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Per deal, the month-ends its month-by-month sheet shows."""
    return sm.drop_empty_months(_ctx(spark, root, lookback_days).monthly)


def count_once_monthly_usage(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Monthly usage per deal and account, counting each reading once."""
    ctx = _ctx(spark, root, lookback_days)
    padded = (
        ctx.usage_rows.join(prep.profile_columns(ctx.profiles, "width"), U, "left")
        .select(
            U,
            ft.normalize_account(F.col("account_raw"), F.col("width")).alias("account"),
            "from_raw",
            "to_raw",
            prep.usage_qty(ctx.usage_rows).alias("qty"),
        )
    )
    return sm.count_once_monthly_usage(ctx.usage_rows, ctx.prepared_subs, ctx.profiles, padded)


def annual_usage_per_rfp(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Typical annual usage per deal with the count of empty month cells."""
    return sm.annual_usage_per_rfp(_ctx(spark, root, lookback_days).pivot)


def account_month_coverage(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Per submitted account: first and last month, months with usage, complete months."""
    return sm.account_month_coverage(_ctx(spark, root, lookback_days).monthly)


def top_accounts_by_usage(spark: SparkSession, root: str, k: int = 10, lookback_days: int = LB) -> DataFrame:
    """The k largest submitted accounts per utility by typical-year usage."""
    return sm.top_accounts_by_usage(_ctx(spark, root, lookback_days).profile, k)


def peak_month_per_account(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Each submitted account's peak month of the typical year."""
    return sm.peak_month_per_account(_ctx(spark, root, lookback_days).profile)


# --- status and decisions ---------------------------------------------------------------------


def account_status(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Back / Not Back per submitted account."""
    return _ctx(spark, root, lookback_days).status


def attach_responses(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Account status with the first 814 answer (the Acct_Data sheet)."""
    return _ctx(spark, root, lookback_days).acct_data


def missing_account_count(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Accounts still without usage per deal."""
    return _ctx(spark, root, lookback_days).missing


def report_decisions(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """Write, exists or not_back per deal for the run date's quarter."""
    return _ctx(spark, root, lookback_days, as_of).decisions()


def report_name(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """Folder and file name of every deal's report."""
    ctx = _ctx(spark, root, lookback_days, as_of)
    with_q = ctx.missing.withColumn("quarter", fd.quarter_label(F.lit(ctx.as_of).cast("date")))
    return st.report_name(with_q, ctx.profiles).select(U, "rfp_name", "missing", "folder", "file_name")


def rfp_slice(
    spark: SparkSession, root: str, utility: str | None = None, rfp_name: str | None = None, lookback_days: int = LB
) -> DataFrame:
    """Joined readings of one deal (its 867 Data sheet).

    Without a deal given, the deal with the most joined readings is shown.
    """
    joined = usage_for_submissions(spark, root, lookback_days)
    if utility is None or rfp_name is None:
        top = (
            joined.groupBy(U, "rfp_name")
            .count()
            .orderBy(F.col("count").desc(), U, "rfp_name")
            .limit(1)
            .collect()
        )
        if not top:
            return joined.limit(0)
        utility, rfp_name = top[0][U], top[0]["rfp_name"]
    return joined.where((F.col(U) == utility) & (F.col("rfp_name") == rfp_name))


def report_row_order(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Row position of every row in each sheet of each deal report.

    Acct_Data keeps sheet order (first submission row), 867 Data the order of
    the feed files; cal_summary and tab_summary sort by account, ts_data by
    account and month.
    """
    ctx = _ctx(spark, root, lookback_days)
    ctx.share_readings()
    sheet_row = ctx.prepared_subs.groupBy(U, "account").agg(F.min("row_no").alias("sheet_row"))
    rows = sheets.numbered_sheet_rows({
        "Acct_Data": ctx.status.join(sheet_row, [U, "account"]),
        "867 Data": sheets.in_file_order(ctx.joined, ctx.usage_order),
        "cal_summary": ctx.pivot,
        "tab_summary": ctx.monthly.select(U, "rfp_name", "account").distinct(),
        "ts_data": ctx.complete,
    })
    return rows.select(U, "rfp_name", "sheet", "account", "month_end", "row_order")


def shared_accounts(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Accounts under several deals with their status deal and usage deal."""
    return st.shared_accounts(_ctx(spark, root, lookback_days).prepared_subs)


def rfp_status_summary(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """One line per deal: accounts, back, readings, complete months, missing and decision."""
    ctx = _ctx(spark, root, lookback_days, as_of)
    ctx.share_readings()
    readings = sm.readings_per_deal(ctx.deal_readings, ctx.prepared_subs)
    return st.rfp_status_summary(ctx.decisions(), ctx.status, readings, ctx.complete)


def latest_file(spark: SparkSession, root: str) -> DataFrame:
    """Newest capacity-tag snapshot per utility."""
    return st.latest_file(Inputs(spark, root).snapshots)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each utility's newest snapshot with dates as yyyyMMdd."""
    return st.read_latest_snapshot(Inputs(spark, root).snapshots)


def cap_tags_for_submissions(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Newest capacity and transmission tags of every submitted account."""
    ctx = _ctx(spark, root, lookback_days)
    snap = st.read_latest_snapshot(ctx.inputs.snapshots)
    return st.cap_tags_for_submissions(ctx.status, snap, ctx.profiles)


def cap_tag_history(spark: SparkSession, root: str) -> DataFrame:
    """Every account's capacity and transmission tags over time, to price or check a deal with the tags of any day."""
    inp = Inputs(spark, root)
    return history.cap_tag_history(inp.snapshots, inp.profiles)


def meter_history(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's usage with every day counted once, whatever was corrected, redelivered or overlaps."""
    inp = Inputs(spark, root)
    return history.meter_history(inp.usage, inp.files, inp.profiles)


# --- feed quality -----------------------------------------------------------------------------


def redelivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows against distinct readings per utility."""
    return qa.redelivery_summary(Inputs(spark, root).usage)


def period_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of readings of one meter whose periods share days."""
    return qa.period_overlaps(_ctx(spark, root).valid)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Uncovered stretches between readings of each meter."""
    return qa.coverage_gaps(_ctx(spark, root).valid)


def usage_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per utility, 867 rows by problem and quantity sign."""
    return qa.usage_quality_report(load_usage_feed_rows(spark, root))


def response_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Responses and accounts per utility, answer and reason."""
    return qa.response_reason_counts(load_response_feed_rows(spark, root))


def broker_activity(spark: SparkSession, root: str) -> DataFrame:
    """Deals, accounts and rows per utility and broker over the whole sheet."""
    return qa.broker_activity(_ctx(spark, root).cleaned_subs)


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts with usage per utility and reading year."""
    inp = Inputs(spark, root)
    return qa.approx_distinct_accounts(inp.usage, inp.profiles)


def approx_daily_use_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of daily usage per utility."""
    return qa.approx_daily_use_quantiles(_ctx(spark, root).rates)


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Files found, readable files and rows per utility, feed and name date."""
    inp = Inputs(spark, root)
    return disc.feed_health(inp.files, inp.routes, inp.usage, inp.responses)


# --- discovery --------------------------------------------------------------------------------


def pull_dates(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """The days whose files a run pulls per utility."""
    return _ctx(spark, root, lookback_days, as_of).pull_window


def discover_files(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """Feed files of each utility whose name date lies in the pull window."""
    return _ctx(spark, root, lookback_days, as_of).discovered


def union_file_lists(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """Discovered files numbered in pull order per utility and feed."""
    return disc.union_file_lists(_ctx(spark, root, lookback_days, as_of).discovered)


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Route-matching files that cannot be read as their feed."""
    inp = Inputs(spark, root)
    return disc.quarantine_bad_files(inp.files, inp.routes)


def optional_feed(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """Per utility and feed: whether the run has files and rows."""
    ctx = _ctx(spark, root, lookback_days, as_of)
    return disc.optional_feed(ctx.profiles, ctx.discovered, ctx.inputs.usage, ctx.inputs.responses)


def union_feeds(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """867 rows of all readable discovered files, both layouts in one table."""
    ctx = _ctx(spark, root, lookback_days, as_of)
    return disc.union_feeds(ctx.inputs.usage, ctx.discovered)


def read_feed_workbooks(spark: SparkSession, root: str, lookback_days: int = LB, as_of=None) -> DataFrame:
    """Rows of the discovered workbooks of both feeds with file and row positions."""
    ctx = _ctx(spark, root, lookback_days, as_of)
    files = disc.union_file_lists(ctx.discovered)
    return disc.read_feed_workbooks(ctx.inputs.usage, ctx.inputs.responses, files)


# --- added reports ----------------------------------------------------------------------------


def monthly_peak_demand(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Greatest metered demand per submitted account and month, for capacity pricing."""
    ctx = _ctx(spark, root, lookback_days, reading_columns=["demand_kw"])
    return sm.monthly_peak_demand(ctx.valid, ctx.prepared_subs)


def register_read_check(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose register advance (with roll-over and multiplier) disagrees with the quantity."""
    ctx = _ctx(spark, root, reading_columns=["start_read", "end_read", "multiplier"])
    return qa.register_read_check(ctx.valid)


def feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """Distribution per utility of days from a reading's period end to the date of the file that first delivered it."""
    ctx = _ctx(spark, root)
    return qa.feed_latency(ctx.readings, ctx.usage_order)


def deal_load_factor(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Per deal and complete month: energy over summed account peak demand times the month's hours."""
    ctx = _ctx(spark, root, lookback_days, reading_columns=["demand_kw"])
    return sm.deal_load_factor(ctx.complete, sm.monthly_peak_demand(ctx.valid, ctx.prepared_subs))


# --- follow-up --------------------------------------------------------------------------------


def usage_year_over_year(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Complete months beside the same month a year earlier, to flag accounts whose load changed."""
    ctx = _ctx(spark, root, lookback_days)
    ctx.share_readings()
    return followup.usage_year_over_year(ctx.complete)


def stale_reports(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose newest issued report is outdated by usage that arrived later."""
    ctx = _ctx(spark, root)
    inp = ctx.inputs
    return followup.stale_reports(inp.ledger, ctx.cleaned_subs, inp.usage, inp.files, inp.profiles)


def request_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """How long each utility takes from a submission to its first answer and first usage."""
    ctx = _ctx(spark, root)
    inp = ctx.inputs
    return followup.request_turnaround(ctx.cleaned_subs, inp.usage, inp.responses, inp.files, inp.profiles)


def mistyped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Submitted accounts without usage beside numbers with usage that are one typing slip away."""
    ctx = _ctx(spark, root)
    return followup.mistyped_accounts(ctx.cleaned_subs, ctx.inputs.usage, ctx.inputs.profiles)


def forecast_usage(
    spark: SparkSession, root: str, lookback_days: int = LB, cutoff: dt.date | None = None
) -> DataFrame:
    """Expected monthly usage per submitted account for the year after ``cutoff``, with actuals where known.

    Without a cutoff, the month-end a year before the latest complete month, so that forecasts can be checked.
    """
    ctx = _ctx(spark, root, lookback_days)
    ctx.share_readings()
    if cutoff is None:
        cutoff = ctx.complete.agg(F.last_day(F.add_months(F.max("month_end"), -12))).first()[0]
    known = _valid(ctx.deal_readings, ctx.profiles).where(F.col("end_date") <= F.lit(cutoff).cast("date"))
    return followup.forecast_usage(known, ctx.complete, cutoff)


# --- pricing ----------------------------------------------------------------------------------

ALL_DAYS = 100_000


def linked_deals(spark: SparkSession, root: str) -> DataFrame:
    """Groups of deals that share accounts, so that one customer's load isn't priced twice."""
    return pricing.linked_deals(_ctx(spark, root).cleaned_subs)


def estimate_missing_accounts(spark: SparkSession, root: str, lookback_days: int = LB) -> DataFrame:
    """Expected yearly usage of submitted accounts, so that a deal can be priced before the last utility answers."""
    known = pricing.yearly_use(_ctx(spark, root, ALL_DAYS).profile).checkpoint()
    return pricing.estimate_missing_accounts(_ctx(spark, root, lookback_days).status, known)
