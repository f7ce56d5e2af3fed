"""Jobs that write tables: loads, curated merges, the pull run and its outputs.

Each takes ``(spark, root)`` plus an optional output folder; without one it
writes under a fresh folder of the cluster's shared checkpoint directory
(``spark.checkpoint.dir``). Every write is a keyed merge or a partition
overwrite, so running a job twice on the same inputs adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import prepare as prep
from meterflow.plans import core
from meterflow.plans.backfill import backfill
from meterflow.plans.context import DEFAULT_LOOKBACK_DAYS
from meterflow.plans.late import issue_late_reports
from meterflow.plans.run import LEDGER_KEY, PullRun, pull_decisions
from meterflow.session import work_dir
from meterflow.sources import store
from meterflow.sources.tables import Inputs

U = prep.UTILITY
LB = DEFAULT_LOOKBACK_DAYS
ROW_KEY = [U, "file_id", "row_no"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or work_dir(spark, name, fresh=True)).rstrip("/")


# --- loads ------------------------------------------------------------------------------------


def load_usage_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load 867 rows: clean rows to ``usage`` (by utility), flagged rows to ``quarantine``.

    Returns every loaded row with its problem flag.
    """
    out = _out(spark, out_dir, "load_usage_feed")
    # Typed and freed of repeats once, for both tables and the result.
    rows = core.load_usage_feed_rows(spark, root).checkpoint()
    store.append_new(rows.where(F.col("problem").isNull()), f"{out}/usage", ROW_KEY, partition_by=[U])
    store.append_new(rows.where(F.col("problem").isNotNull()), f"{out}/quarantine", ROW_KEY)
    return rows


def load_response_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load 814 rows into a response table partitioned by utility; returns the loaded rows."""
    out = _out(spark, out_dir, "load_response_feed")
    rows = core.load_response_feed_rows(spark, root)
    store.append_new(rows, f"{out}/responses", ROW_KEY, partition_by=[U])
    return rows


def load_submissions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole cleaned, filled sheet and the count of rows dropped for lacking an account."""
    out = _out(spark, out_dir, "load_submissions")
    inp = Inputs(spark, root)
    cleaned = prep.clean_submissions(inp.submissions, inp.profiles).select(
        "row_no", U, "account", "day_submitted", "rfp_name", "broker"
    )
    cleaned.write.mode("overwrite").partitionBy(U).parquet(f"{out}/submissions")
    dropped = inp.submissions.groupBy(U).agg(F.count_if(F.col("account_raw").isNull()).alias("dropped_rows"))
    dropped.write.mode("overwrite").parquet(f"{out}/dropped_rows")
    return spark.read.schema(cleaned.schema).parquet(f"{out}/submissions").select(*cleaned.columns)


def quarantine_bad_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Record route-matching files that cannot be read as their feed in the error table; returns them."""
    out = _out(spark, out_dir, "quarantine_bad_files")
    bad = core.quarantine_bad_files(spark, root)
    store.append_new(bad, f"{out}/quarantine", [U, "feed", "file_id"])
    return bad


# --- curated readings -------------------------------------------------------------------------

CURATED_KEY = [U, *prep.READING_KEY]


def merge_usage_batch(batch: DataFrame, inputs: Inputs, curated_path: str) -> DataFrame:
    """Merge one batch of 867 rows into the curated reading table; returns the rows added.

    Within the batch the first copy in file order wins; a reading whose key is
    already curated is left as it is, so merging a batch twice changes nothing.
    """
    order = prep.feed_file_order(inputs.files, inputs.routes, "867")
    first = prep.dedupe_usage(batch, order, payload=["ldc", "meter_no"])
    # The raw texts go along, as they tell readings apart.
    raw = {f"{c}_text": F.col(c) for c in prep.READING_PERIOD}
    typed = prep.type_readings(first.withColumns(raw), inputs.profiles)
    return store.merge_by_digest(typed.withColumnsRenamed({f"{c}_text": c for c in prep.READING_PERIOD}), curated_path, CURATED_KEY)


def curated_readings(spark: SparkSession, curated_path: str) -> DataFrame:
    """The curated reading table in the prepare_usage layout."""
    return spark.read.parquet(curated_path).select(
        U, "file_id", "row_no", "account", "from_date", "to_date", "qty", "ldc", "meter_no"
    )


# --- the pull run -----------------------------------------------------------------------------


def _run(spark, root, state_dir, name, lookback_days, as_of, utilities=None) -> PullRun:
    return PullRun(spark, root, _out(spark, state_dir, name), lookback_days, as_of, utilities=utilities)


def run_isolated(run: PullRun) -> DataFrame:
    """Run all menu utilities together; if that fails, each on its own, so that one cannot stop the others.

    Utilities that fail on their own too are recorded in the ``errors`` table of the
    state folder and left out of the result. If all fail, the first error is raised. Decisions that the joint run had
    stored still hold, so reports issued before it failed count as written.
    """
    try:
        run.run()
        return pull_decisions(run)
    except Exception as error:
        first = error
    menu = run.ctx.inputs.profiles.where(F.col("in_menu")).select(U).distinct().orderBy(U).collect()
    plans, failed = [], []
    for row in menu:
        try:
            alone = PullRun(run.spark, run.ctx.inputs.root, run.state, run.ctx.lookback_days, run.ctx.as_of, [row[U]], after=run)
            alone.run()
            plans.append(pull_decisions(alone))
        except Exception as error:
            failed.append((row[U], run.run_id, str(error)))
    if failed:
        errors = run.spark.createDataFrame(failed, "utility string, run_id string, reason string")
        errors.withColumn("failed_at", F.current_timestamp()).write.mode("append").parquet(run.path("errors"))
    if not plans:
        raise first
    run.finish()
    return reduce(DataFrame.unionByName, plans)


def pull_all_utilities(
    spark: SparkSession, root: str, lookback_days: int = LB, as_of=None, state_dir: str | None = None
) -> DataFrame:
    """The whole run for every menu utility; returns each deal's decision and report name."""
    return run_isolated(_run(spark, root, state_dir, "pull_all_utilities", lookback_days, as_of))


def default_utility(spark: SparkSession, root: str) -> str:
    """The utility with the most submission rows (ties by name): the default single-utility pull."""
    row = (
        Inputs(spark, root).submissions.groupBy(U).count().orderBy(F.col("count").desc(), U).limit(1).collect()
    )
    return row[0][U]


def pull_utility(
    spark: SparkSession,
    root: str,
    utility: str | None = None,
    lookback_days: int = LB,
    as_of=None,
    state_dir: str | None = None,
) -> DataFrame:
    """The whole run for one utility, in the menu or not, as if it were the only one."""
    utility = utility or default_utility(spark, root)
    run = _run(spark, root, state_dir, "pull_utility", lookback_days, as_of, utilities=[utility])
    run.run()
    return pull_decisions(run)


def write_rfp_reports(
    spark: SparkSession, root: str, lookback_days: int = LB, as_of=None, state_dir: str | None = None
) -> DataFrame:
    """Write the reports of deals marked write; returns the manifest with sheet row counts."""
    run = _run(spark, root, state_dir, "write_rfp_reports", lookback_days, as_of)
    run.quarantine()
    manifest = run.reports()
    return manifest.select(
        U, "rfp_name", "folder", "file_name", "acct_rows", "usage_rows", "cal_rows", "tab_rows", "ts_rows"
    )


def notification_outbox(
    spark: SparkSession, root: str, lookback_days: int = LB, as_of=None, state_dir: str | None = None
) -> DataFrame:
    """Run the pull and return this run's outbox messages."""
    run = _run(spark, root, state_dir, "notification_outbox", lookback_days, as_of)
    run.run()
    outbox = spark.read.parquet(run.path("outbox"))
    mine = outbox.join(run.to_write().select(*LEDGER_KEY), LEDGER_KEY, "left_semi")
    return mine.select(U, "rfp_name", "subject", "body", "attachment")


def ledger_after_run(run: PullRun) -> DataFrame:
    """The ledger after a run: the given one plus the issues of all runs, one row per key."""
    given = run.ctx.inputs.ledger.select(*LEDGER_KEY).withColumn("_now", F.lit(False))
    added = run.issued().select(*LEDGER_KEY, (F.col("run_id") == run.run_id).alias("_now"))
    return (
        given.unionByName(added)
        .groupBy(*LEDGER_KEY)
        .agg(F.max("_now").alias("issued_now"))
    )


def ledger_merge(
    spark: SparkSession, root: str, lookback_days: int = LB, as_of=None, state_dir: str | None = None
) -> DataFrame:
    """Run the pull and return the merged ledger with the keys this run added."""
    run = _run(spark, root, state_dir, "ledger_merge", lookback_days, as_of)
    run.run()
    return ledger_after_run(run)


def issued_by_run(run: PullRun) -> DataFrame:
    """Reports recorded in the ledger under the run's id, across all of its attempts."""
    return run.issued().where(F.col("run_id") == run.run_id).select(U, "rfp_name", "quarter", "missing")


def resume_pull(run: PullRun) -> DataFrame:
    """Finish a run that may have stopped part-way; returns every report it issued."""
    run.run()
    return issued_by_run(run)


def backfill_runs(
    spark: SparkSession, root: str, lookback_days: int = LB, first_day=None, last_day=None, state_dir: str | None = None
) -> DataFrame:
    """Catch up on missed days: issue what the daily pulls of a period would have issued, one row per report."""
    return backfill(spark, root, _out(spark, state_dir, "backfill_runs"), lookback_days, first_day, last_day)


def late_reports(
    spark: SparkSession, root: str, lookback_days: int = LB, as_of=None, state_dir: str | None = None
) -> DataFrame:
    """Issue the reports of deals that left the lookback before their usage was back, one row per report."""
    return issue_late_reports(spark, root, _out(spark, state_dir, "late_reports"), lookback_days, as_of)
