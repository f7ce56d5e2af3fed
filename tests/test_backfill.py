"""Catching up on missed days against one pull per day, on tables cut to what there was on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators.prepare import fill_submission_days
from meterflow.plans import jobs
from meterflow.plans.backfill import BackfillRun, reports_due
from meterflow.plans.context import RunContext
from meterflow.plans.run import LEDGER_KEY, PullRun
from tests.conftest import normalize
from tests.test_run import altered

FIRST, LAST = dt.date(2024, 11, 26), dt.date(2024, 12, 3)


def daily_pulls(spark, root, folder):
    """The reports that one pull after the other issues."""
    issued = []
    schema = "run_day date, utility string, quarter string, rfp_name string, missing long, folder string, file_name string"
    for k in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=k)

        def so_far(t):
            return t.join(fill_submission_days(t).where(F.col("day_submitted") <= day).select("row_no"), "row_no", "left_semi")

        tables = altered(
            spark, root, folder / str(day), submissions=so_far,
            feed_files=lambda t: t.where(F.to_date("modification_time") <= day),
            report_ledger=lambda t: t.where(F.to_date("written_at") < FIRST),
        )
        pull = RunContext(spark, tables, as_of=day, menu_only=True, windowed=True)
        due = pull.named_decisions(spark.createDataFrame(issued, schema)).where("decision = 'write'")
        issued += [(day, *r) for r in due.select(*LEDGER_KEY, "folder", "file_name").collect()]
    return sorted(issued)


def test_backfill_equals_daily_pulls_and_resumes(spark, sf001, tmp_path):
    expected = daily_pulls(spark, sf001, tmp_path)
    assert expected
    state = str(tmp_path / "backfill")
    stopped = BackfillRun(spark, sf001, state, first_day=FIRST, last_day=LAST)
    stopped.run(("plan", "reports", "ledger"))
    issued = jobs.backfill_runs(spark, sf001, first_day=FIRST, last_day=LAST, state_dir=state)
    assert sorted(map(tuple, issued.select("run_day", *LEDGER_KEY, "folder", "file_name").collect())) == expected
    again = BackfillRun(spark, sf001, state, first_day=FIRST, last_day=LAST)
    again.run()
    for table in ("ledger", "outbox", "reports/manifest"):
        stored = spark.read.parquet(f"{state}/{table}").select(*LEDGER_KEY).collect()
        assert sorted(map(tuple, stored)) == sorted(r[1:5] for r in expected)
    # One report's tables are those of a pull on its day.
    day, *key = expected[-1][:5]
    pull = PullRun(spark, str(tmp_path / str(day)), str(tmp_path / "single"), as_of=day, utilities=[key[0]])
    pull.run(("plan", "reports"))
    report = " and ".join(f"{c} = '{v}'" for c, v in zip(LEDGER_KEY, key, strict=True))
    for sheet in ("Acct_Data", "867 Data", "cal_summary", "tab_summary", "ts_data"):
        rows = [
            normalize(run.report_rows(sheet).where(report).select(
                *sorted({*pull.report_rows(sheet).columns} - {"attempt", "file_order"})).collect())
            for run in (again, pull)
        ]
        assert rows[0] == rows[1], sheet


def test_reports_are_due_once_per_count_until_complete(spark):
    days = [(1, 3), (2, 3), (3, 2), (4, 0), (5, 1), (6, 0)]
    counts = spark.createDataFrame(
        [(dt.date(2024, 11, d), "U", "Q4_2024", deal, n) for deal in ("a", "b", "c") for d, n in days],
        "run_day date, utility string, quarter string, rfp_name string, missing long",
    )
    ledger = spark.createDataFrame([("U", "Q4_2024", "b", 2), ("U", "Q4_2024", "c", 0)], "utility string, quarter string, rfp_name string, missing long")
    got = sorted((r.rfp_name, r.run_day.day, r.missing) for r in reports_due(counts, ledger).collect())
    assert got == [("a", 1, 3), ("a", 3, 2), ("a", 4, 0), ("b", 1, 3), ("b", 4, 0)]
