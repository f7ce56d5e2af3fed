"""Steps over the usage feed spread their rows by number, and large reports are written row by row."""

from __future__ import annotations

import weakref
from itertools import count

import pandas as pd
from pyspark.sql import functions as F

from meterflow.operators import skew
from meterflow.operators.prepare import dedupe_usage, readings_by_account, rows_of_accounts
from meterflow.operators.quality import redelivery_summary
from meterflow.operators.summaries import deal_monthly_usage
from meterflow.plans.jobs import load_usage_feed
from meterflow.plans.run import _encode_files
from meterflow.sources.store import merge_by_digest
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.workbook import read_sheet_rows, sheet_xml


def feed(spark, n: int):
    """Made-up readings of one account, each delivered twice."""
    rows = spark.range(2 * n).select(
        F.lit(1).alias("file_id"), F.col("id").alias("row_no"), F.lit("u").alias("utility"), F.lit("7").alias("account_raw"),
        F.date_add(F.lit("2024-01-01"), (F.col("id") % n).cast("int")).cast("string").alias("from_raw"),
        F.date_add(F.lit("2024-01-01"), (F.col("id") % n).cast("int")).cast("string").alias("to_raw"), F.lit(1.0).alias("total_usage"),
    )
    columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["usage_raw"]]
    # Stored, as Spark would plan around constants.
    return rows.select(*columns).localCheckpoint()


def profiles(spark):
    return spark.createDataFrame([("u", 3, 1, 0, True, "out")], SCHEMAS["utility_profiles"])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_copies_are_found_in_as_many_tasks_as_asked_for(spark):
    order = spark.createDataFrame([], "utility string, file_id long, folder_rank int, name_date date, file_name string")
    first = dedupe_usage(feed(spark, 200), order, tasks=50)
    assert first.where("copies = 2").count() == 200
    assert tasks_with_rows(first) > 30


def test_redelivery_is_counted_in_tasks_sized_by_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    summary = redelivery_summary(feed(spark, 200))
    assert summary.first().asDict() == {
        "utility": "u", "raw_rows": 400, "distinct_readings": 200, "repeated_rows": 200, "repeated_groups": 200,
    }
    assert ", 41)" in plan(summary)


def test_rows_of_one_large_account_are_looked_up_in_several_tasks(spark):
    accounts = spark.createDataFrame([("u", "E007"), ("u", None)], "utility string, account string")
    found = rows_of_accounts(feed(spark, 200), profiles(spark), accounts, tasks=40)
    assert found.count() == 400
    assert tasks_with_rows(found) > 3


def test_readings_of_submitted_accounts_are_shuffled_once(spark):
    accounts = spark.createDataFrame([("u", "E007"), ("u", "E007"), ("u", None)], "utility string, account string")
    order = spark.createDataFrame([], "utility string, file_id long, folder_rank int, name_date date, file_name string")
    large = spark.createDataFrame([("u", "E007", 40)], "utility string, account string, buckets int")
    rows = readings_by_account(feed(spark, 200), profiles(spark), accounts, 40, large)
    first = dedupe_usage(rows, F.broadcast(order), ["meter_no"])
    assert first.where("copies = 2").count() == 200
    assert first.count() == 200
    assert tasks_with_rows(first) > 20
    # The feed once, and the accounts twice: to list each once and to meet the feed.
    assert plan(first).count("Exchange hashpartitioning") == 3


def test_months_of_one_large_account_are_summed_in_several_tasks(spark):
    readings = spark.sql("""
        select 'u' as utility, 'E007' as account, date_add(date'2024-01-01', cast(id as int)) as from_date,
        date_add(date'2024-01-01', cast(id as int)) as to_date, 2.0D as qty from range(366)""").localCheckpoint()
    subs = spark.createDataFrame([("u", "E007", "a"), ("u", "E007", "b")], "utility string, account string, rfp_name string")
    months = deal_monthly_usage(readings, subs, profiles(spark), tasks=40)
    assert "40)" in plan(months)
    assert {(r.rfp_name, r.attr_days_sum / 2, r.prorated_use / 4) for r in months.where("month(month_end) < 3").collect()} == {
        ("a", 31.0, 31.0), ("a", 29.0, 29.0)}


def test_a_merge_leaves_stored_rows_where_they_are(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1.0), ("a", None), (None, None)], "account string, qty double")
    path = str(tmp_path / "it's curated")
    merge_by_digest(rows, path, ["account", "qty"])
    more = spark.createDataFrame([("a", None), ("b", None)], "account string, qty double")
    added = merge_by_digest(more, path, ["account", "qty"])
    assert spark.read.parquet(path).count() == 4
    assert plan(added).count("Exchange") == 1


def test_a_loaded_feed_is_typed_once(spark, tmp_path):
    feed(spark, 20).write.parquet(str(tmp_path / "usage_raw.parquet"))
    profiles(spark).write.parquet(str(tmp_path / "utility_profiles.parquet"))
    loaded = load_usage_feed(spark, str(tmp_path), str(tmp_path / "out"))
    assert loaded.count() == 40
    assert "Exchange" not in plan(loaded)


def test_a_sheet_is_written_without_holding_its_rows():
    pieces = sheet_xml(["n"], ([i] for i in count()))
    assert [next(pieces)[:6] for _ in range(4)][1:] == ["<row r"] * 3


def test_workbook_files_are_written_without_holding_their_rows(tmp_path):
    seen = []

    def frame(rows):
        return pd.DataFrame(rows, columns=["report_id", "part", "sheet", "payload"])

    def frames():
        yield frame([(7, 0, 0, '{"folder": "/f", "months": ["2024-01-31"]}'), (7, 0, 1, '{"account": "E1"}')])
        for i in range(20):
            rows = frame([(7, 0, 2, f'{{"account": "E1", "qty": {i}.5}}')] * 50)
            seen.append(weakref.ref(rows))
            yield rows
            del rows
            assert sum(r() is not None for r in seen) <= 1
        yield frame([(7, 0, 4, '{"account": "E1", "use": {"2024-01-31": 2.0}}'), (7, 1, 0, '{"folder": "/f"}'), (7, 1, 2, '{"qty": 1.0}')])

    written = pd.concat(_encode_files(frames(), str(tmp_path)))
    assert written.report_id.tolist() == [7, 7]
    rows = [[read_sheet_rows(p, i) - 1 for i in range(1, 6)] for p in written.workbook_path]
    assert rows == [[1, 1000, 0, 1, 0], [0, 1, 0, 0, 0]]
