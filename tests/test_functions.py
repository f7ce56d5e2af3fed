"""Scalar column functions on hand-built edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow.functions import dates as fd
from meterflow.functions import text as ft


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_date_layouts(spark):
    cases = {
        "2024-01-05": dt.date(2024, 1, 5),
        "2024-01-05 10:00:00": dt.date(2024, 1, 5),
        "1/5/2024": dt.date(2024, 1, 5),
        "01/05/2024": dt.date(2024, 1, 5),
        "20240105": dt.date(2024, 1, 5),
        "2024-02-29": dt.date(2024, 2, 29),
        "2023-02-29": None,
        "202401": None,
        "45000": None,
        "n/a": None,
        "": None,
        " 2024-01-05": None,
        "00/00/0000": None,
        "2024-13-01": None,
        "2024-01-05T10:00:00": None,
        "2024-01-05 25:00:00": None,
    }
    df = one_col(spark, list(cases)).select("s", fd.parse_date(F.col("s")).alias("d"))
    got = {r.s: r.d for r in df.collect()}
    assert got == cases


def test_normalize_account_pads_without_cutting(spark):
    df = spark.createDataFrame(
        [("123", 10), ("0000000123", 10), ("12345678901", 10), (" 12", 5), (None, 10)], "a string, w int"
    )
    got = [r[0] for r in df.select(ft.normalize_account(F.col("a"), F.col("w"))).collect()]
    assert got == ["E0000000123", "E0000000123", "E12345678901", "E00 12", None]


def test_sanitize_and_strip(spark):
    # Made-up deal names with every replaced character, a backslash and Unicode spaces.
    names = ["Acme/North#1", "a,b@c?d:e;f", "back\\slash", " \t Ærø Foods 　", "#"]
    df = one_col(spark, names).select(
        "s", ft.sanitize_rfp_name(F.col("s")).alias("clean"), ft.clean_rfp_name(F.col("s")).alias("both")
    )
    got = {r.s: (r.clean, r.both) for r in df.collect()}
    assert got["Acme/North#1"] == ("Acme North 1", "Acme North 1")
    assert got["a,b@c?d:e;f"][0] == "a b c d e f"
    assert got["back\\slash"][0] == "back\\slash"
    assert got[" \t Ærø Foods 　"][1] == "Ærø Foods"
    assert got["#"] == (" ", "")


def test_month_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),), (dt.date(2023, 1, 31),), (dt.date(2100, 2, 1),)], "d date")
    rows = df.select(
        fd.month_end(F.col("d")),
        fd.previous_month_end(F.col("d")),
        fd.days_in_month(F.col("d")),
        fd.nominal_month_days(F.month("d")),
        fd.quarter_label(F.col("d")),
        fd.date_key(F.col("d")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 2, 29), dt.date(2024, 1, 31), 29, 28, "Q1_2024", "20240210"),
        (dt.date(2023, 1, 31), dt.date(2022, 12, 31), 31, 31, "Q1_2023", "20230131"),
        (dt.date(2100, 2, 28), dt.date(2100, 1, 31), 28, 28, "Q1_2100", "21000201"),
    ]


def test_file_name_date(spark):
    # Made-up feed file names: prefix, yyyyMMdd, six characters, extension.
    names = ["HU867_ABC20240713049668.xlsx", "R814_X20241301000000.xlsx", "short.xlsx"]
    got = [r[0] for r in one_col(spark, names).select(fd.file_name_date(F.col("s"))).collect()]
    assert got == [dt.date(2024, 7, 13), None, None]
