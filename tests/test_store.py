"""Stored tables: merging with missing keys, and half-written tables."""

from __future__ import annotations

import os

from meterflow.sources import store


def test_merging_twice_adds_nothing_with_missing_keys(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1.0), ("a", None), (None, None)], "account string, qty double")
    path = str(tmp_path / "curated")
    store.append_new(rows, path, ["account", "qty"])
    store.append_new(rows, path, ["account", "qty"])
    assert spark.read.parquet(path).count() == 3


def test_a_table_without_its_marker_is_written_again(spark, tmp_path):
    path = str(tmp_path / "plan")
    rows = spark.range(100).repartition(4)
    store.write_once(rows, path)
    part = next(f for f in os.listdir(path) if f.startswith("part-"))
    os.remove(f"{path}/{part}")
    os.remove(f"{path}/_SUCCESS")
    assert store.write_once(rows, path).count() == 100
    assert store.write_once(spark.range(5), path).count() == 100
