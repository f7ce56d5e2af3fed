"""The shared intermediate tables of one run, built lazily and once.

A ``RunContext`` holds the inputs and parameters (lookback, run date, the
utilities in scope) and exposes every intermediate table the jobs combine:
cleaned submissions, readings, joined readings, slices, monthly sums, status
and so on. Jobs that need several of them share one lazy plan, so Spark can
reuse exchanges between them.

With ``windowed=True`` the run sees only the rows of feed files discovered for
the run's pull window, as a scheduled pull does; otherwise it sees the whole
feed tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import prepare as prep
from meterflow.operators import status as st
from meterflow.operators import summaries as sm
from meterflow.operators.proration import daily_rate, valid_periods
from meterflow.operators.skew import ROWS_PER_TASK, hot_keys, tasks_for
from meterflow.sources import discovery as disc
from meterflow.sources.tables import USAGE_PASS_THROUGH, Inputs

DEFAULT_LOOKBACK_DAYS = 10
# Feed files up to which every task gets the whole list of them, at about 100 bytes each.
BROADCAST_FILES = 2_000_000


class RunContext:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
        as_of: dt.date | str | None = None,
        utilities: list[str] | None = None,
        menu_only: bool = False,
        windowed: bool = False,
        reading_columns: list[str] | None = None,
    ):
        self.spark = spark
        self.reading_columns = reading_columns
        self.inputs = Inputs(spark, root)
        self.lookback_days = lookback_days
        self._as_of = as_of
        self.utilities = utilities
        self.menu_only = menu_only
        self.windowed = windowed

    # --- scope ---------------------------------------------------------------------------

    def scoped(self, df: DataFrame) -> DataFrame:
        """Rows of the utilities in scope; the filter reaches the Parquet scan."""
        if self.utilities is not None:
            df = df.where(F.col(prep.UTILITY).isin(self.utilities))
        if self.menu_only:
            menu = self.inputs.profiles.where(F.col("in_menu")).select(prep.UTILITY)
            df = df.join(F.broadcast(menu), prep.UTILITY, "left_semi")
        return df

    @cached_property
    def profiles(self) -> DataFrame:
        return self.inputs.profiles

    @cached_property
    def as_of(self) -> dt.date:
        """The run date: given, or the latest submission day of the whole sheet.

        Deriving it from the sheet keeps a rerun on the same inputs identical;
        nothing reads the clock.
        """
        if self._as_of is not None:
            return self._as_of if isinstance(self._as_of, dt.date) else dt.date.fromisoformat(str(self._as_of))
        latest = prep.latest_submission_day(prep.fill_submission_days(self.inputs.submissions))
        day = latest.agg(F.max("max_day")).collect()[0][0]
        if day is None:
            raise ValueError("the submission sheet has no dated rows; pass as_of explicitly")
        return day

    # --- submissions ---------------------------------------------------------------------

    @cached_property
    def submissions(self) -> DataFrame:
        return self.scoped(self.inputs.submissions)

    @cached_property
    def cleaned_subs(self) -> DataFrame:
        return prep.clean_submissions(self.submissions, self.profiles)

    @cached_property
    def prepared_subs(self) -> DataFrame:
        return prep.lookback_filter(self.cleaned_subs, self.lookback_days)

    @cached_property
    def rfps(self) -> DataFrame:
        return prep.distinct_rfps(self.prepared_subs)

    @cached_property
    def latest_day(self) -> DataFrame:
        return prep.latest_submission_day(prep.fill_submission_days(self.submissions))

    # --- discovery -----------------------------------------------------------------------

    @cached_property
    def pull_window(self) -> DataFrame:
        return disc.pull_dates(self.latest_day, self.lookback_days, self.as_of)

    @cached_property
    def discovered(self) -> DataFrame:
        return disc.discover_files(self.inputs.files, self.scoped(self.inputs.routes), self.pull_window)

    # --- feeds ---------------------------------------------------------------------------

    @cached_property
    def usage_rows(self) -> DataFrame:
        rows = self.scoped(self.inputs.usage)
        return disc.readable_rows(rows, self.discovered, "867") if self.windowed else rows

    @cached_property
    def feed_tasks(self) -> int:
        """Tasks that take the rows of the usage feed; counted from the files' metadata."""
        return tasks_for(self.inputs.usage)

    @cached_property
    def response_rows(self) -> DataFrame:
        rows = self.scoped(self.inputs.responses)
        return disc.readable_rows(rows, self.discovered, "814") if self.windowed else rows

    @cached_property
    def usage_order(self) -> DataFrame:
        order = prep.feed_file_order(self.inputs.files, self.inputs.routes, "867")
        # A file brings hundreds of readings: sending the list of files around spares a shuffle of the feed.
        return F.broadcast(order) if self.inputs.files.count() <= BROADCAST_FILES else order

    @cached_property
    def response_order(self) -> DataFrame:
        return prep.feed_file_order(self.inputs.files, self.inputs.routes, "814")

    @cached_property
    def readings(self) -> DataFrame:
        """Distinct typed readings (prepare_usage)."""
        first = prep.dedupe_usage(self.usage_rows, self.usage_order, self.reading_payload, self.feed_tasks)
        return prep.type_readings(first, self.profiles)

    @cached_property
    def deal_readings(self) -> DataFrame:
        """Distinct typed readings of the accounts submitted under a deal within the lookback."""
        deals = self.prepared_subs.where(F.col("rfp_name").isNotNull())
        large = hot_keys(self.account_counts, [prep.UTILITY, "account"], ROWS_PER_TASK // 4, ROWS_PER_TASK // 4)
        rows = prep.readings_by_account(self.usage_rows, self.profiles, deals, self.feed_tasks, large)
        first = prep.dedupe_usage(rows, self.usage_order, self.reading_payload)
        return prep.type_readings(first, self.profiles)

    @property
    def reading_payload(self) -> list[str]:
        """Columns kept from the first copy of a reading: all report columns in a pull run."""
        if self.reading_columns is not None:
            return ["ldc", "meter_no", *[c for c in self.reading_columns if c not in ("ldc", "meter_no")]]
        return USAGE_PASS_THROUGH if self.windowed else ["ldc", "meter_no"]

    @cached_property
    def valid(self) -> DataFrame:
        return valid_periods(self.readings, self.profiles)

    @cached_property
    def rates(self) -> DataFrame:
        return daily_rate(self.valid)

    @cached_property
    def prepared_responses(self) -> DataFrame:
        return prep.prepare_responses(self.response_rows, self.profiles)

    @cached_property
    def first_responses(self) -> DataFrame:
        return prep.first_per_key(self.prepared_responses, self.response_order)

    # --- deals ---------------------------------------------------------------------------

    @cached_property
    def joined(self) -> DataFrame:
        """Readings attached to submission rows (usage_for_submissions)."""
        return sm.usage_for_submissions(self.deal_readings, self.prepared_subs, self.account_counts)

    def share_readings(self) -> None:
        """Store submissions and the readings of their accounts once when several outputs of a job read them.

        Each branch (monthly sums, status, decisions, counts) then reads the
        checkpointed rows instead of deriving them again from the sheet and
        the feed. Call before any branch is built.
        """
        self.prepared_subs = self.prepared_subs.checkpoint()
        self.deal_readings = self.deal_readings.checkpoint()

    @cached_property
    def account_counts(self) -> DataFrame:
        """Raw feed rows per padded account: finds accounts too large for one join task."""
        return sm.raw_account_counts(self.usage_rows, self.profiles)

    @cached_property
    def monthly(self) -> DataFrame:
        return sm.deal_monthly_usage(self.deal_readings, self.prepared_subs, self.profiles, self.feed_tasks)

    @cached_property
    def complete(self) -> DataFrame:
        return sm.complete_months(self.monthly)

    @cached_property
    def profile(self) -> DataFrame:
        return sm.calendar_profile(self.monthly)

    @cached_property
    def pivot(self) -> DataFrame:
        return sm.calendar_pivot(self.profile)

    @cached_property
    def status(self) -> DataFrame:
        accounts = st.padded_accounts(self.usage_rows, self.profiles)
        return st.account_status(self.prepared_subs, accounts)

    @cached_property
    def acct_data(self) -> DataFrame:
        return st.attach_responses(self.status, self.first_responses)

    @cached_property
    def missing(self) -> DataFrame:
        return st.missing_account_count(self.rfps, self.status)

    def ledger_keys(self, extra: DataFrame | None = None) -> DataFrame:
        ledger = self.inputs.ledger.select(prep.UTILITY, "quarter", "rfp_name", "missing")
        if extra is not None:
            ledger = ledger.unionByName(extra.select(prep.UTILITY, "quarter", "rfp_name", "missing"))
        return ledger

    def decisions(self, issued: DataFrame | None = None) -> DataFrame:
        with_usage = st.deals_with_usage(self.prepared_subs, self.status)
        return st.report_decisions(self.missing, with_usage, self.ledger_keys(issued), self.as_of)

    def named_decisions(self, issued: DataFrame | None = None) -> DataFrame:
        return st.report_name(self.decisions(issued), self.profiles)
