"""The pull run: decisions, written workbooks, and reruns that issue nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meterflow.plans import jobs
from meterflow.plans.context import RunContext
from meterflow.plans.run import PullRun
from meterflow.sources.workbook import read_sheet_names, read_sheet_rows


SHEETS = ["Acct_Data", "867 Data", "cal_summary", "tab_summary", "ts_data"]


def altered(spark, root, folder, **changes) -> str:
    """A data folder like ``root`` with the tables named in ``changes`` passed through their functions."""
    folder.mkdir()
    for table in os.listdir(root):
        name = table.removesuffix(".parquet")
        if name in changes:
            changes[name](spark.read.parquet(f"{root}/{table}")).write.parquet(str(folder / table))
        else:
            os.symlink(f"{root}/{table}", folder / table)
    return str(folder)


def test_pulls_decide_afresh_and_issue_nothing_twice(spark, sf001, tmp_path):
    expected = jobs.pull_all_utilities(spark, sf001, state_dir=str(tmp_path / "one")).where("decision = 'write'")
    late = expected.select("utility").first()[0]
    before = altered(spark, sf001, tmp_path / "before", usage_raw=lambda t: t.where(F.col("utility") != late))
    state = str(tmp_path / "state")
    first = jobs.pull_all_utilities(spark, before, state_dir=state)
    assert {r.decision for r in first.where(F.col("utility") == late).collect()} == {"not_back"}
    second = jobs.pull_all_utilities(spark, sf001, state_dir=state).where("decision = 'write'")
    assert {r.utility for r in second.collect()} == {late}
    third = jobs.pull_all_utilities(spark, sf001, state_dir=state)
    assert third.where("decision = 'write'").count() == 0
    writes = expected.count()
    assert spark.read.parquet(f"{state}/ledger").count() == spark.read.parquet(f"{state}/outbox").count() == writes


def test_large_deals_continue_in_further_files_with_every_row(spark, sf001, tmp_path):
    long_names = altered(
        spark, sf001, tmp_path / "long", submissions=lambda t: t.withColumn("rfp_raw", F.concat("rfp_raw", F.repeat(F.lit("x"), F.lit(900))))
    )
    run = PullRun(spark, long_names, str(tmp_path / "state"), part_rows=7)
    run.run()
    manifest = run.reports().collect()
    assert manifest and max(len(m.workbook_paths) for m in manifest) > 1
    for m in manifest:
        assert all(read_sheet_names(p) == SHEETS for p in m.workbook_paths)
        rows = [sum(read_sheet_rows(p, i) - 1 for p in m.workbook_paths) for i in range(1, 6)]
        assert rows == [m.acct_rows, m.usage_rows, m.cal_rows, m.tab_rows, m.ts_rows]


def test_one_failing_utility_does_not_stop_the_others(spark, sf001, tmp_path, monkeypatch):
    names = [r[0] for r in spark.read.parquet(f"{sf001}/submissions.parquet").select("utility").distinct().orderBy("utility").limit(2).collect()]
    bad, good = names
    root = altered(spark, sf001, tmp_path / "two", utility_profiles=lambda t: t.withColumn("in_menu", F.col("utility").isin(names)))
    write = PullRun.reports

    def reports(run):
        if run.ctx.utilities in (None, [bad]):
            raise OSError("folder is read-only")
        return write(run)

    monkeypatch.setattr(PullRun, "reports", reports)
    state = str(tmp_path / "state")
    assert {r.utility for r in jobs.pull_all_utilities(spark, root, state_dir=state).collect()} == {good}
    assert [(r.utility, r.reason) for r in spark.read.parquet(f"{state}/errors").collect()] == [(bad, "folder is read-only")]


def issuing_utilities(spark, root) -> list[str]:
    due = RunContext(spark, root, menu_only=True, windowed=True).decisions().where("decision = 'write'")
    return sorted(r[0] for r in due.select("utility").distinct().collect())


def test_reports_issued_before_a_late_failure_count_as_written(spark, sf001, tmp_path, monkeypatch):
    queue, failed = PullRun.outbox, []

    def outbox(run):
        if not failed:
            failed.append(run)
            raise OSError("outbox is full")
        return queue(run)

    monkeypatch.setattr(PullRun, "outbox", outbox)
    names = issuing_utilities(spark, sf001)[:2]
    root = altered(spark, sf001, tmp_path / "few", utility_profiles=lambda t: t.withColumn("in_menu", F.col("utility").isin(names)))
    state = str(tmp_path / "state")
    issued = jobs.pull_all_utilities(spark, root, state_dir=state).where("decision = 'write'").count()
    outbox = spark.read.parquet(f"{state}/outbox")
    assert failed and issued == outbox.count() == spark.read.parquet(f"{state}/ledger").count() > 0
    assert outbox.where("subject = concat(utility, '--', rfp_name) and body = rfp_name and attachment like '%.xlsx'").count() == issued


def test_a_stopped_attempt_leaves_no_rows_in_reports(spark, sf001, tmp_path, monkeypatch):
    state, write = str(tmp_path / "state"), PullRun.write_workbooks
    utility = issuing_utilities(spark, sf001)[0]

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(PullRun, "write_workbooks", stop)
    with pytest.raises(OSError):
        PullRun(spark, sf001, state, utilities=[utility]).run()
    monkeypatch.setattr(PullRun, "write_workbooks", write)
    run = PullRun(spark, sf001, state, utilities=[utility])
    run.run()
    written = run.manifest().agg(F.sum("acct_rows"), F.sum("usage_rows"), F.sum("ts_rows")).first()
    assert tuple(written) == tuple(run.report_rows(s).count() for s in ("Acct_Data", "867 Data", "ts_data"))
    attempts = os.listdir(f"{state}/reports/acct_data")
    assert len(attempts) == 2 and all(len(os.listdir(f"{state}/reports/acct_data/{a}")) <= 12 for a in attempts)


def test_single_utility_run_matches_all_utilities(spark, sf001, tmp_path):
    everything = jobs.pull_all_utilities(spark, sf001, state_dir=str(tmp_path / "all"))
    utility = everything.where(F.col("decision") == "write").select("utility").first()[0]
    single = jobs.pull_utility(spark, sf001, utility=utility, state_dir=str(tmp_path / "one"))
    expected = everything.where(F.col("utility") == utility)
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, expected.collect()))


def test_local_path_understands_file_uris():
    from meterflow.plans.run import local_path

    assert local_path("/shared/state") == "/shared/state"
    assert local_path("file:/tmp/a%20b/state") == "/tmp/a b/state"
    assert local_path("file:///tmp/state") == "/tmp/state"
    assert local_path("hdfs://cluster/state") is None


def test_workbooks_land_under_a_file_uri_state_folder(spark, sf001, tmp_path):
    state = f"file:{tmp_path}/uri-state"
    jobs.pull_all_utilities(spark, sf001, state_dir=state)
    paths = [p for r in spark.read.parquet(f"{state}/reports/manifest").collect() for p in r.workbook_paths]
    assert paths and all(p.startswith(str(tmp_path)) and os.path.exists(p) for p in paths)
