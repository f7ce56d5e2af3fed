"""Catching up on missed days: every report that the daily pulls of a period would have issued.

A pull of one day depends on earlier ones only through the ledger, and a report is due on the first day
on which its deal has that number of missing accounts. So all days are decided in one job:
each utility and day is a run of its own, with the submissions and files there were on
that day, and the ledger rules are applied to the first days afterwards. Only the days
on which something is issued are then carried through to report tables.

The operators of a single pull are used as they are, with the name of a run in
place of the utility.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.dates import quarter_label
from meterflow.operators import prepare as prep
from meterflow.operators import status as st
from meterflow.operators import summaries as sm
from meterflow.operators.prepare import UTILITY
from meterflow.plans.context import DEFAULT_LOOKBACK_DAYS, RunContext
from meterflow.plans.run import DEAL, LEDGER_KEY, PLAN_COLUMNS, PullRun
from meterflow.sources import discovery as disc
from meterflow.sources import store

RUN = "run"


def first_day_of_quarter(day: dt.date) -> dt.date:
    return day.replace(month=3 * ((day.month - 1) // 3) + 1, day=1)


def dated_cells(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sheet rows with their day, own deal and broker, and the nearest of each from above with that row's day.

    Rows without a day of their own or from above are on no day's sheet.
    """
    dated = prep.forward_fill(prep.clean_cells(submissions, profiles), ["day_submitted"]).where("day_submitted is not null")
    sources = {
        f"{c}_above": F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), F.col("day_submitted").alias("day")))
        for c in ("rfp_name", "broker")
    }
    return prep.forward_fill(dated.withColumns(sources), [*sources])


def daily_runs(dated: DataFrame, utilities: DataFrame, first_day: dt.date, last_day: dt.date, lookback_days: int) -> DataFrame:
    """One row per utility and day with submissions so far: ``run``, ``run_day`` and the window from ``since`` to ``until``."""
    every = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    days = utilities.select(UTILITY, F.explode(every).alias("run_day")) if first_day <= last_day else (
        utilities.select(UTILITY, F.lit(first_day).cast("date").alias("run_day")).limit(0))
    submitted = dated.select(UTILITY, "day_submitted").distinct()
    latest = days.join(submitted, UTILITY).where("day_submitted <= run_day").groupBy(UTILITY, "run_day").agg(F.max("day_submitted").alias("until"))
    return latest.select(
        F.concat_ws(" ", UTILITY, "run_day").alias(RUN), UTILITY, "run_day", F.date_sub("until", lookback_days).alias("since"), "until",
    )


def submissions_by_run(dated: DataFrame, runs: DataFrame) -> DataFrame:
    """Prepared submissions of every run, with the run's name as ``utility``.

    A blank deal or broker means "as above" among the rows there were on that day. Where the nearest row
    above came later (rows are sometimes dated before those over them), the blank is filled afresh from that day's rows.
    """
    later = [F.coalesce(F.col(f"{c}_above.day") > F.col("run_day"), F.lit(False)) for c in ("rfp_name", "broker")]
    seen = dated.join(F.broadcast(runs), UTILITY).withColumn("_later", later[0] | later[1])
    columns = ["row_no", F.col(RUN).alias(UTILITY), "account", "day_submitted"]
    windowed = seen.where(F.col("day_submitted").between(F.col("since"), F.col("until")))
    usual = windowed.where("not _later").select(
        *columns, F.col("rfp_name_above.value").alias("rfp_name"), F.col("broker_above.value").alias("broker"))
    afresh = windowed.where("_later").select(RUN).distinct()
    cells = seen.where("day_submitted <= run_day and (_later or rfp_name is not null or broker is not null)")
    filled = prep.forward_fill(cells.join(F.broadcast(afresh), RUN, "left_semi"), ["rfp_name", "broker"], partition=RUN)
    window = F.col("_later") & F.col("day_submitted").between(F.col("since"), F.col("until"))
    return usual.unionByName(filled.where(window).select(*columns, "rfp_name", "broker"))


def files_by_run(files: DataFrame, routes: DataFrame, runs: DataFrame) -> DataFrame:
    """``run, utility, feed, file_id``: readable files that each run's pull would have found."""
    matched = disc.match_routes(files, routes).where("readable").select(
        UTILITY, "feed", "file_id", "name_date", F.to_date("modification_time").alias("arrived")
    ).distinct()
    found = matched.join(F.broadcast(runs), UTILITY).where(
        (F.col("arrived") <= F.col("run_day")) & F.col("name_date").between(F.col("since"), F.date_add("run_day", 1))
    )
    return found.select(RUN, UTILITY, "feed", "file_id")


def reports_due(counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """The reports that daily pulls issue: ``run_day`` and the ledger key.

    ``counts`` has a row per deal and day with usage: ``run_day``, quarter and missing accounts. A count is issued on its first day
    in the quarter, unless the ledger has it or the complete report was issued before.
    """
    deal = [UTILITY, "quarter", "rfp_name"]
    first = counts.groupBy(*LEDGER_KEY).agg(F.min("run_day").alias("run_day"))
    complete = first.where("missing = 0").select(*deal, F.col("run_day").alias("_complete"))
    closed = ledger.where("missing = 0").select(*deal).distinct()
    return (
        first.join(ledger.select(*LEDGER_KEY).distinct(), LEDGER_KEY, "left_anti")
        .join(closed, deal, "left_anti")
        .join(complete, deal, "left")
        .where("_complete is null or missing = 0 or run_day < _complete")
        .select("run_day", *LEDGER_KEY)
    )


class BackfillRun(PullRun):
    """The pulls of ``first_day`` through ``last_day`` as one run with the usual stages.

    ``last_day`` defaults to the latest submission day, ``first_day`` to the start of its quarter.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_dir: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
        first_day: dt.date | str | None = None, last_day: dt.date | str | None = None, **options,
    ):
        last = RunContext(spark, root, lookback_days, last_day).as_of
        self.first_day = dt.date.fromisoformat(str(first_day)) if first_day else first_day_of_quarter(last)
        run_id = f"backfill_{self.first_day}_{last}_L{lookback_days}"
        super().__init__(spark, root, state_dir, lookback_days, last, run_id=run_id, **options)
        self.base = self.run_path(run_id)

    @cached_property
    def dated(self) -> DataFrame:
        return store.write_once(dated_cells(self.ctx.submissions, self.ctx.inputs.profiles), f"{self.base}/cells")

    @cached_property
    def runs(self) -> DataFrame:
        menu = self.ctx.scoped(self.ctx.inputs.profiles).select(UTILITY).distinct()
        runs = daily_runs(self.dated, menu, self.first_day, self.ctx.as_of, self.ctx.lookback_days)
        return store.write_once(runs, f"{self.base}/days")

    @cached_property
    def submissions(self) -> DataFrame:
        return store.write_once(submissions_by_run(self.dated, self.runs), f"{self.base}/submissions")

    @cached_property
    def files(self) -> DataFrame:
        found = files_by_run(self.ctx.inputs.files, self.ctx.scoped(self.ctx.inputs.routes), self.runs)
        return store.write_once(found, f"{self.base}/files")

    @cached_property
    def status(self) -> DataFrame:
        """Account status in every run. Which files name an account is found once, whatever the number of days."""
        profiles = self.ctx.inputs.profiles
        submitted = self.dated.where("account is not null").select(UTILITY, "account").distinct()
        named = self.ctx.inputs.usage.where("account_raw is not null").select(UTILITY, "file_id", "account_raw").distinct()
        accounts = (
            named.join(prep.profile_columns(profiles, "width"), UTILITY, "left")
            .select(UTILITY, "file_id", prep.normalize_account(F.col("account_raw"), F.col("width")).alias("account"))
            .join(submitted, [UTILITY, "account"], "left_semi").distinct()
        )
        seen = accounts.join(self.files.where("feed = '867'"), [UTILITY, "file_id"])
        seen = seen.select(F.col(RUN).alias(UTILITY), "account").distinct()
        return store.write_once(st.account_status(self.submissions, seen), f"{self.base}/status")

    def plan(self) -> DataFrame:
        """All reports to issue, with the day of each; computed once."""
        if store.exists(self.spark, self.plan_path):
            return self.spark.read.parquet(self.plan_path)
        missing = st.missing_account_count(prep.distinct_rfps(self.submissions), self.status)
        counts = missing.join(st.deals_with_usage(self.submissions, self.status), DEAL, "left_semi")
        of_day = counts.withColumnRenamed(UTILITY, RUN).join(F.broadcast(self.runs), RUN)
        ledger = self.ctx.inputs.ledger.where(F.col("written_at") < F.lit(self.first_day).cast("date").cast("timestamp_ntz"))
        due = reports_due(of_day.withColumn("quarter", quarter_label(F.col("run_day"))), ledger)
        named = st.report_name(due.withColumn("decision", F.lit(st.WRITE)), self.ctx.inputs.profiles)
        return store.write_once(named.select("run_day", *PLAN_COLUMNS), self.plan_path)

    def quarantine(self) -> None:
        """Unreadable files are recorded by the pulls of their days."""

    def report_tables(self, deals: DataFrame) -> dict[str, DataFrame]:
        """The five sheets of the given reports, each as on the day of its issue."""
        days = self.plan().select("run_day", *LEDGER_KEY).join(deals.select(*LEDGER_KEY), LEDGER_KEY, "left_semi")
        named = days.join(F.broadcast(self.runs.select(RUN, UTILITY, "run_day")), [UTILITY, "run_day"])
        keys = named.select(F.col(RUN).alias(UTILITY), "rfp_name", "quarter", "missing", F.col(UTILITY).alias("_utility"))
        # All rows of the accounts in these reports, as an account's usage is credited to the first of its deals.
        accounts = self.submissions.join(keys, DEAL, "left_semi").select(UTILITY, "account").distinct()
        runs = self.runs.join(keys.select(F.col(UTILITY).alias(RUN)).distinct(), RUN, "left_semi")
        files = self.files.join(F.broadcast(runs.select(RUN)), RUN, "left_semi")
        of_utility = accounts.withColumnRenamed(UTILITY, RUN).join(F.broadcast(runs), RUN).select(UTILITY, "account")

        def by_run(rows: DataFrame, feed: str) -> DataFrame:
            wanted = prep.rows_of_accounts(rows, self.ctx.inputs.profiles, of_utility)
            found = wanted.join(files.where(F.col("feed") == feed).drop("feed"), [UTILITY, "file_id"])
            return found.drop(UTILITY).withColumnRenamed(RUN, UTILITY)

        def each_run(table: DataFrame) -> DataFrame:
            return table.join(F.broadcast(runs.select(UTILITY, RUN)), UTILITY).drop(UTILITY).withColumnRenamed(RUN, UTILITY)

        ctx = RunContext(self.spark, self.ctx.inputs.root, self.ctx.lookback_days, self.ctx.as_of, windowed=True)
        ctx.profiles = each_run(self.ctx.inputs.profiles)
        ctx.prepared_subs = self.submissions.join(accounts, [UTILITY, "account"], "left_semi")
        ctx.status = self.status
        ctx.usage_rows, ctx.response_rows = by_run(self.ctx.inputs.usage, "867"), by_run(self.ctx.inputs.responses, "814")
        # A run has no more readings of an account than the whole feed.
        ctx.account_counts = each_run(sm.raw_account_counts(self.ctx.inputs.usage, self.ctx.inputs.profiles))
        ctx.usage_order, ctx.response_order = each_run(self.ctx.usage_order), each_run(self.ctx.response_order)
        ctx.deal_readings = ctx.deal_readings.checkpoint()
        ctx.monthly = ctx.monthly.checkpoint()
        return {
            sheet: rows.drop(UTILITY).withColumnRenamed("_utility", UTILITY)
            for sheet, rows in self.sheets(ctx, keys).items()
        }


def backfill(
    spark: SparkSession, root: str, state_dir: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS, first_day=None, last_day=None,
) -> DataFrame:
    """Issue all reports of the period; one row for each, with the day of the pull that would have issued it.

    Started again after a stop, it goes on where it was.
    """
    run = BackfillRun(spark, root, state_dir, lookback_days, first_day, last_day)
    issued = run.run()
    return issued.select("run_day", UTILITY, "rfp_name", "quarter", "missing", "folder", "file_name")
