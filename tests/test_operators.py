"""Operators on small hand-built tables: fill, proration laws, overlaps, gaps and idempotent writes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from meterflow.operators import prepare as prep
from meterflow.operators import quality as qa
from meterflow.operators.proration import prorate_usage, valid_periods
from meterflow.sources import store

D = dt.date


def test_block_forward_fill_equals_plain_fill(spark):
    # Made-up sheet: two utilities, sparse values, rows out of order across blocks.
    rng = random.Random(7)
    rows = []
    for i in range(1, 400):
        u = "A" if rng.random() < 0.6 else "B"
        rows.append((i, u, rng.choice([None, None, None, f"v{i}"]), rng.choice([None, "", f"w{i}"])))
    df = spark.createDataFrame(rows, "row_no bigint, utility string, x string, y string")
    blocked = prep.forward_fill(df, ["x", "y"], block_rows=7).orderBy("row_no").collect()
    expected, last = [], {}
    for i, u, x, y in rows:
        lx, ly = last.get(u, (None, None))
        x, y = (x if x is not None else lx), (y if y is not None else ly)
        last[u] = (x, y)
        expected.append((i, u, x, y))
    assert [tuple(r) for r in blocked] == expected


def readings(spark, rows):
    return spark.createDataFrame(
        rows, "utility string, file_id bigint, row_no bigint, account string, meter_no string, "
        "from_date date, to_date date, qty double"
    )


def profiles(spark):
    return spark.createDataFrame([("U0", 10, 1, 1), ("U1", 10, 2, 0)], "utility string, width int, ldc_code int, "
                                 "end_offset int")


def test_proration_laws_and_edges(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        start = D(2023, 1, 1) + dt.timedelta(days=rng.randrange(0, 700))
        length = rng.randrange(-3, 120)
        qty = rng.choice([None, 0.0, -5.0, float(rng.randrange(1, 5000))])
        rows.append((rng.choice(["U0", "U1"]), 1, i, "E1", "M1", start, start + dt.timedelta(days=length), qty))
    valid = valid_periods(readings(spark, rows), profiles(spark))
    sliced = prorate_usage(valid)
    per = sliced.groupBy("row_no").agg(
        F.sum("attr_days").alias("days"), F.sum("prorated_use").alias("use"), F.min("attr_days").alias("min_days")
    )
    check = valid.join(per, "row_no").collect()
    assert len(check) == valid.count()
    for r in check:
        assert r.days == r.period_days and r.min_days >= 1
        assert (r.qty is None and r.use is None) or abs(r.use - r.qty) < 1e-6 * max(1.0, abs(r.qty))
    # Empty and reversed periods never reach proration.
    kept = {r.row_no for r in valid.collect()}
    for u, _, i, _, _, s, e, _ in rows:
        offset = 1 if u == "U0" else 0
        assert (i in kept) == ((e - dt.timedelta(days=offset)) >= s)


def test_month_end_period_adds_no_next_month(spark):
    rows = [("U1", 1, 1, "E1", "M1", D(2024, 1, 20), D(2024, 2, 29), 41.0)]
    months = [r.month_end for r in prorate_usage(valid_periods(readings(spark, rows), profiles(spark))).collect()]
    assert months == [D(2024, 1, 31), D(2024, 2, 29)]


def brute_pairs(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[:2] != b[:2] or (a[2], a[3]) >= (b[2], b[3]):
                continue
            s, e = max(a[4], b[4]), min(a[5], b[5])
            if s <= e:
                out.add((a[2], a[3], b[2], b[3], (e - s).days + 1))
    return out


def test_period_overlaps_equals_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(120):
        start = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(0, 200))
        rows.append(("E1", rng.choice(["M1", "M2"]), i % 3, i, start, start + dt.timedelta(days=rng.randrange(0, 70))))
    df = spark.createDataFrame(
        [("U1", f, r, a, m, s, e) for a, m, f, r, s, e in rows],
        "utility string, file_id bigint, row_no bigint, account string, meter_no string, from_date date, "
        "end_date date",
    )
    got = {(r.file_id_a, r.row_no_a, r.file_id_b, r.row_no_b, r.overlap_days)
           for r in qa.period_overlaps(df).collect()}
    expected = brute_pairs([(a, m, f, r, s, e) for a, m, f, r, s, e in rows])
    assert got == expected


def test_coverage_gaps_equals_day_scan(spark):
    rng = random.Random(5)
    periods = []
    for i in range(40):
        s = D(2024, 1, 1) + dt.timedelta(days=rng.randrange(0, 300))
        periods.append((i, s, s + dt.timedelta(days=rng.randrange(0, 20))))
    df = spark.createDataFrame(
        [("U1", 1, i, "E1", "M1", s, e) for i, s, e in periods],
        "utility string, file_id bigint, row_no bigint, account string, meter_no string, from_date date, "
        "end_date date",
    )
    got = sorted((r.gap_start, r.gap_end, r.gap_days) for r in qa.coverage_gaps(df).collect())
    covered = {s + dt.timedelta(days=k) for _, s, e in periods for k in range((e - s).days + 1)}
    day, last, gaps = min(covered), max(covered), []
    while day <= last:
        if day not in covered:
            start = day
            while day not in covered:
                day += dt.timedelta(days=1)
            gaps.append((start, day - dt.timedelta(days=1), (day - start).days))
        day += dt.timedelta(days=1)
    assert got == gaps



def test_coverage_gaps_carry_long_periods_across_months(spark):
    # Made-up periods of two meters: short ones and some spanning several months,
    # so a period's cover often comes from a month bucket well before its own.
    rng = random.Random(17)
    rows, per_meter = [], {"M1": [], "M2": []}
    for i in range(120):
        m = rng.choice(["M1", "M2"])
        s = D(2023, 1, 1) + dt.timedelta(days=rng.randrange(0, 700))
        e = s + dt.timedelta(days=rng.choice([rng.randrange(0, 15), rng.randrange(40, 150)]))
        rows.append(("U1", 1, i, "E1", m, s, e))
        per_meter[m].append((s, e))
    rows.append(("U1", 1, 999, "E1", None, D(2023, 1, 1), D(2023, 1, 2)))  # no meter: not judged
    df = spark.createDataFrame(
        rows,
        "utility string, file_id bigint, row_no bigint, account string, meter_no string, from_date date, "
        "end_date date",
    )
    got = sorted((r.meter_no, r.gap_start, r.gap_end, r.gap_days) for r in qa.coverage_gaps(df).collect())
    expected = []
    for m, periods in per_meter.items():
        covered = {s + dt.timedelta(days=k) for s, e in periods for k in range((e - s).days + 1)}
        day, last = min(covered), max(covered)
        while day <= last:
            if day not in covered:
                start = day
                while day not in covered:
                    day += dt.timedelta(days=1)
                expected.append((m, start, day - dt.timedelta(days=1), (day - start).days))
            day += dt.timedelta(days=1)
    assert got == sorted(expected)


def test_append_new_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "k string, v int")
    assert store.append_new(df, path, ["k"]).count() == 2
    assert store.append_new(df, path, ["k"]).count() == 0
    assert spark.read.parquet(path).count() == 2


def test_salted_join_equals_plain_join(spark):
    # Made-up readings: one account holds most rows, some accounts have no submission, some keys are null.
    rng = random.Random(13)
    big = spark.createDataFrame(
        [("U1", rng.choice(["E1"] * 8 + ["E2", "E3", None]), i) for i in range(500)],
        "utility string, account string, row_no bigint",
    )
    small = spark.createDataFrame(
        [("U1", "E1", "deal a"), ("U1", "E1", "deal b"), ("U1", "E2", "deal c"), ("U1", None, "deal d")],
        "utility string, account string, rfp_name string",
    )
    from meterflow.operators.skew import hot_keys, key_counts, salted_join

    keys = ["utility", "account"]
    plain = sorted(tuple(r) for r in big.join(small, keys).collect())
    counts = key_counts(big, keys)
    for min_rows, per_bucket in ((1, 7), (50, 10), (50, 10**9), (10**9, 10)):
        hot = hot_keys(counts, keys, min_rows, per_bucket)
        salted = salted_join(big, small, keys, hot, ["row_no"])
        assert sorted(tuple(r) for r in salted.select("utility", "account", "row_no", "rfp_name").collect()) == plain
    # The hot account is cut into many buckets.
    hot = hot_keys(counts, keys, 50, 10)
    assert hot.where("account = 'E1'").first()["buckets"] >= 30



def test_register_read_check_counts_forward_through_roll_over(spark):
    # Made-up readings: a dial rolling over 100000, a multiplier, an exact tie at 5% and missing register values.
    rows = [
        ("U1", 1, 1, "E1", "M1", D(2024, 1, 1), D(2024, 1, 31), 20.0, 99990.0, 10.0, 1.0),  # rolled over: 20
        ("U1", 1, 2, "E1", "M1", D(2024, 2, 1), D(2024, 2, 29), 20.0, 100.0, 150.0, 1.0),  # 50 against 20
        ("U1", 1, 3, "E1", "M1", D(2024, 3, 1), D(2024, 3, 31), 80.0, 1371.3, 1372.0, 120.0),  # 84: tie at 5%
        ("U1", 1, 4, "E1", "M1", D(2024, 4, 1), D(2024, 4, 30), 80.0, 10.0, 20.0, 10.0),  # 100 against 80
        ("U1", 1, 5, "E1", "M1", D(2024, 5, 1), D(2024, 5, 31), 80.0, None, 20.0, 10.0),  # not judged
    ]
    df = spark.createDataFrame(
        rows,
        "utility string, file_id bigint, row_no bigint, account string, meter_no string, from_date date, "
        "end_date date, qty double, start_read double, end_read double, multiplier double",
    )
    got = {r.row_no: (r.register_use, r.difference) for r in qa.register_read_check(df).collect()}
    assert got == {2: (50.0, 30.0), 4: (100.0, 20.0)}


def test_monthly_peak_demand_counts_each_reading_once_per_month(spark):
    # Made-up readings and sheet rows: E1 is listed under two deals, E2 under none,
    # one reading spans two months and one carries no demand value.
    from meterflow.operators.summaries import monthly_peak_demand

    valid = spark.createDataFrame(
        [
            ("U1", 1, 1, "E1", D(2024, 1, 20), D(2024, 2, 10), 40.0),
            ("U1", 1, 2, "E1", D(2024, 2, 11), D(2024, 2, 29), 55.0),
            ("U1", 1, 3, "E1", D(2024, 3, 1), D(2024, 3, 31), None),
            ("U1", 1, 4, "E2", D(2024, 1, 1), D(2024, 1, 31), 99.0),
        ],
        "utility string, file_id bigint, row_no bigint, account string, from_date date, end_date date, "
        "demand_kw double",
    )
    subs = spark.createDataFrame(
        [("U1", "E1", "deal a"), ("U1", "E1", "deal b"), ("U1", "E2", None)],
        "utility string, account string, rfp_name string",
    )
    got = sorted(tuple(r) for r in monthly_peak_demand(valid, subs).collect())
    assert got == [
        ("U1", "E1", D(2024, 1, 31), 40.0, 1),
        ("U1", "E1", D(2024, 2, 29), 55.0, 2),
        ("U1", "E1", D(2024, 3, 31), None, 1),
    ]


def test_feed_latency_is_the_whole_distribution(spark):
    # Made-up readings and files: one file is dated before a period ends, one file name has no date,
    # one reading has no parsed period end.
    readings = spark.createDataFrame(
        [
            ("U1", 10, D(2024, 1, 31)),
            ("U1", 10, D(2024, 1, 31)),
            ("U1", 11, D(2024, 2, 29)),
            ("U1", 12, D(2024, 3, 31)),
            ("U1", 10, None),
            ("U2", 20, D(2024, 1, 31)),
        ],
        "utility string, file_id bigint, to_date date",
    )
    files = spark.createDataFrame(
        [("U1", 10, D(2024, 2, 5)), ("U1", 11, D(2024, 2, 27)), ("U1", 12, None), ("U2", 20, D(2024, 2, 5))],
        "utility string, file_id bigint, name_date date",
    )
    got = sorted(tuple(r) for r in qa.feed_latency(readings, files).collect())
    assert got == [("U1", -2, 1, 1 / 3), ("U1", 5, 2, 2 / 3), ("U2", 5, 1, 1.0)]
