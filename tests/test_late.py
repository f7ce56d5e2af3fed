"""Late reports: which deals are due, what their tables hold, and that nothing is issued twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow.plans import jobs, late
from meterflow.plans.run import LEDGER_KEY


def test_late_deals_are_due_until_a_report_as_complete_was_issued(spark):
    day = dt.date(2024, 5, 1)
    old = dt.date(2024, 1, 1)
    rows = [
        (1, "a", "E1", old), (2, "a", "E2", old), (3, "a", "E2", old), (4, "a", None, old), (5, "b", "E2", None),
        (6, "c", "E1", old), (7, "c", "E2", day), (8, "d", "E1", old), (9, "d", "E2", old), (10, "e", "E1", old), (11, None, "E1", old),
    ]
    subs = spark.createDataFrame([("U", *r) for r in rows], "utility string, row_no long, rfp_name string, account string, day_submitted date")
    back = spark.createDataFrame([("U", "E1")], "utility string, account string")
    ledger = spark.createDataFrame([("U", "Q1_2023", "d", 1), ("U", "Q1_2023", "a", 2)], "utility string, quarter string, rfp_name string, missing long")
    out = late.deals_out_of_window(subs, 10)
    assert {r.rfp_name for r in out.collect()} == {"a", "b", "d", "e"}
    due = late.late_reports_due(out, late.accounts_of_deals(out, back), ledger)
    got = sorted((r.rfp_name, r.day_submitted, r.accounts, r.missing) for r in due.collect())
    assert got == [("a", old, 2, 1), ("e", old, 1, 0)]


def test_late_reports_resume_cover_whole_deals_and_come_once(spark, sf001, tmp_path):
    state = str(tmp_path)
    stopped = late.LateRun(spark, sf001, state)
    stopped.run(("plan", "reports"))
    issued = jobs.late_reports(spark, sf001, state_dir=state)
    expected = sorted(map(tuple, issued.select(*LEDGER_KEY).collect()))
    assert expected
    for table in ("ledger", "outbox", "reports/manifest"):
        assert sorted(map(tuple, spark.read.parquet(f"{state}/{table}").select(*LEDGER_KEY).collect())) == expected
    manifest = stopped.manifest().join(issued.select(*LEDGER_KEY, "accounts"), LEDGER_KEY)
    assert manifest.where("acct_rows <> accounts").count() == 0
    assert manifest.where("usage_rows > 0").count() == len(expected)
    # Each month of an account counts once per deal that lists it.
    months = stopped.report_rows("tab_summary").groupBy(*LEDGER_KEY, "account", "month_end").count()
    assert months.where(F.col("count") > 1).count() == 0
    assert jobs.late_reports(spark, sf001, state_dir=state).count() == 0
