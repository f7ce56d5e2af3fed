"""Reports of deals that left the lookback window before their usage was back.

Daily pulls look at the latest submissions only, so such a deal's report is never issued
by them. This run takes every deal without a row in the window, whatever its age, and
goes through the usual stages: plan, report tables, workbooks, ledger and outbox.

An account can be listed under several of these deals. Each report covers all accounts of its
deal, so the tables here are per deal and account, where those of a pull credit an
account to one deal.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.dates import quarter_label
from meterflow.operators import prepare as prep
from meterflow.operators import status as st
from meterflow.operators import summaries as sm
from meterflow.operators.prepare import UTILITY
from meterflow.plans.context import DEFAULT_LOOKBACK_DAYS, RunContext
from meterflow.plans.run import DEAL, PLAN_COLUMNS, PullRun
from meterflow.sources import store
from meterflow.sources.tables import USAGE_PASS_THROUGH

KEY = [UTILITY, "account"]


def deals_out_of_window(cleaned_subs: DataFrame, lookback_days: int) -> DataFrame:
    """Sheet rows of the deals that have no row within the lookback."""
    named = cleaned_subs.where("rfp_name is not null")
    return named.join(prep.lookback_filter(cleaned_subs, lookback_days).select(*DEAL), DEAL, "left_anti")


def accounts_of_deals(subs: DataFrame, accounts_with_usage: DataFrame) -> DataFrame:
    """One row per deal and account: its first sheet row, how many it has, and whether usage is back."""
    listed = subs.where("account is not null").groupBy(*DEAL, "account").agg(
        F.min("row_no").alias("sheet_row"), F.count(F.lit(1)).alias("sheet_rows")
    )
    seen = accounts_with_usage.select(*KEY, F.lit(st.BACK).alias("_back"))
    return listed.join(seen, KEY, "left").withColumn("status", F.coalesce("_back", F.lit(st.NOT_BACK))).drop("_back")


def late_reports_due(subs: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deals with some usage back, unless a report with as few or fewer missing accounts was issued in any quarter."""
    counts = accounts.groupBy(*DEAL).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("status") == st.NOT_BACK).alias("missing")
    )
    days = subs.groupBy(*DEAL).agg(F.max("day_submitted").alias("day_submitted"))
    best = ledger.groupBy(*DEAL).agg(F.min("missing").alias("_issued"))
    return (
        counts.where("missing < accounts").join(days, DEAL).join(best, DEAL, "left")
        .where("_issued is null or _issued > missing").drop("_issued")
    )


def monthly_use_of_deals(readings: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Monthly sums per deal and account. Readings are summed per account before they meet the deals."""
    once = accounts.select(*KEY, F.lit("").alias("rfp_name")).distinct()
    months = sm.deal_monthly_usage(readings, once, profiles).drop("rfp_name")
    return months.join(accounts.select(*DEAL, "account", "sheet_rows"), KEY).select(
        *KEY, "month_end", "rfp_name",
        (F.col("attr_days_sum") * F.col("sheet_rows")).alias("attr_days_sum"),
        (F.col("prorated_use") * F.col("sheet_rows")).alias("prorated_use"),
    )


class LateRun(PullRun):
    """One run over all deals out of the window. Stopped and started again, it goes on where it was."""

    def __init__(
        self, spark: SparkSession, root: str, state_dir: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS, as_of=None, **options,
    ):
        day = RunContext(spark, root, lookback_days, as_of).as_of
        super().__init__(spark, root, state_dir, lookback_days, day, **options)
        # All usage and responses count, whatever their day.
        self.ctx.windowed = False
        self.ctx.reading_columns = USAGE_PASS_THROUGH

    def open_run(self, name: str) -> str:
        return super().open_run(f"late_{name}")

    def quarantine(self) -> None:
        """Unreadable files are recorded by the pulls of their days."""

    @cached_property
    def submissions(self) -> DataFrame:
        late = deals_out_of_window(self.ctx.cleaned_subs, self.ctx.lookback_days)
        return store.write_once(late, self.run_path(self.run_id, "submissions"))

    @cached_property
    def accounts(self) -> DataFrame:
        back = st.padded_accounts(self.ctx.usage_rows, self.ctx.profiles)
        return store.write_once(accounts_of_deals(self.submissions, back), self.run_path(self.run_id, "accounts"))

    def plan(self) -> DataFrame:
        """The reports to issue; computed once."""
        if store.exists(self.spark, self.plan_path):
            return self.spark.read.parquet(self.plan_path)
        due = late_reports_due(self.submissions, self.accounts, self.ctx.ledger_keys(self.issued()))
        dated = due.withColumns({"quarter": quarter_label(F.lit(self.ctx.as_of).cast("date")), "decision": F.lit(st.WRITE)})
        named = st.report_name(dated, self.ctx.profiles)
        return store.write_once(named.select(*PLAN_COLUMNS, "day_submitted", "accounts"), self.plan_path)

    def report_tables(self, deals: DataFrame) -> dict[str, DataFrame]:
        """The five sheets of the given deals, each with all accounts that the deal lists."""
        ctx, keys = self.ctx, deals.select(*DEAL, "quarter", "missing")
        accounts = self.accounts.join(keys, DEAL, "left_semi")
        ctx.prepared_subs = self.submissions.join(keys, DEAL, "left_semi")
        ctx.response_rows = prep.rows_of_accounts(ctx.response_rows, ctx.profiles, accounts)
        ctx.deal_readings = ctx.deal_readings.checkpoint()
        ctx.monthly = monthly_use_of_deals(ctx.deal_readings, accounts, ctx.profiles).checkpoint()
        # A typical year is per utility and account; with the deal in place of the utility it is per deal.
        by_deal = sm.calendar_pivot(sm.calendar_profile(ctx.monthly.withColumn(UTILITY, F.struct(*DEAL))))
        ctx.pivot = by_deal.withColumn(UTILITY, F.col(f"{UTILITY}.{UTILITY}"))
        listed = st.attach_responses(accounts, ctx.first_responses)
        places = accounts.select(*DEAL, "account", "sheet_row")
        return self.sheets(ctx, keys) | {"Acct_Data": listed.join(places, [*DEAL, "account"]).join(keys, DEAL)}


def issue_late_reports(
    spark: SparkSession, root: str, state_dir: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS, as_of=None,
) -> DataFrame:
    """Issue all late reports that are due; one row for each."""
    run = LateRun(spark, root, state_dir, lookback_days, as_of)
    return run.run().select(
        *DEAL, "day_submitted", "accounts", "missing", "quarter", "folder", "file_name"
    )
