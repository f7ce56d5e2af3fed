"""Histories on small tables with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import random

from meterflow.operators import history


def test_tags_change_end_and_return(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    profiles = spark.createDataFrame([("U", 3)], "utility string, width int")
    rows = [
        ("a", day[1], 1, "7", 1.0, None), ("a", day[1], 2, "007", 9.0, 9.0),  # the first row of a file counts
        ("b", day[2], 1, "7", 1.0, None), ("b", day[2], 2, "8", 2.0, 2.0),
        ("c", day[2], 1, "7", 5.0, 5.0),  # same time as b, later name
        ("d", day[3], 1, "7", 3.0, None), ("d", day[3], 2, None, 1.0, 1.0),
        ("e", day[4], 1, "7", 3.0, None), ("e", day[4], 2, "8", 2.0, 2.0),
    ]
    snapshots = spark.createDataFrame([("U", *r) for r in rows],
        "utility string, file_name string, modification_time timestamp_ntz, row_idx long, account_raw string, cap_tag double, trans_tag double")
    got = sorted(map(tuple, history.cap_tag_history(snapshots, profiles).collect()), key=lambda r: r[1:3])
    assert got == [
        ("U", "E007", day[1], day[3], 1.0, None), ("U", "E007", day[3], None, 3.0, None),
        ("U", "E008", day[2], day[3], 2.0, 2.0), ("U", "E008", day[4], None, 2.0, 2.0),
    ]


def test_each_day_belongs_to_the_reading_delivered_last(spark):
    profiles = spark.createDataFrame([("U", 3, 0)], "utility string, width int, end_offset int")
    files = spark.createDataFrame([(i, dt.datetime(2024, 3, i)) for i in (1, 2, 3)], "file_id long, modification_time timestamp_ntz")
    rows = [
        (1, "7", "2024-01-01", "2024-01-10", 100.0), (2, "7", "2024-01-04", "2024-01-05", 8.0),
        (3, "007", "2024-01-01", "2024-01-10", 100.0),  # delivered again: keeps its first arrival
        (9, "7", "2024-01-10", "2024-01-11", 2.0), (3, "7", "2024-01-09", "2024-01-01", 5.0),
    ]
    usage = spark.createDataFrame([("U", "m", *r, None) for r in rows],
        "utility string, meter_no string, file_id long, account_raw string, from_raw string, to_raw string, projected_usage double, total_usage double")
    got = sorted((r.first_day.day, r.last_day.day, r.period_use) for r in history.meter_history(usage, files, profiles).collect())
    assert got == [(1, 3, 30.0), (4, 5, 8.0), (6, 10, 50.0), (11, 11, 1.0)]


def test_history_equals_days_settled_one_by_one_from_few_pieces(spark):
    """Made-up readings of three meters that overlap within and across months."""
    rng, first = random.Random(5), dt.date(2023, 11, 20)
    rows = []
    for _ in range(150):
        start = first + dt.timedelta(rng.randrange(120))
        rows.append((rng.choice("abc"), rng.randrange(1, 9), start, start + dt.timedelta(rng.choice([0, 3, 30, 70])), float(rng.randrange(1, 4))))
    files = spark.createDataFrame([(i, dt.datetime(2024, 3, i)) for i in range(1, 8)], "file_id long, modification_time timestamp_ntz")
    profiles = spark.createDataFrame([("U", 3, 0)], "utility string, width int, end_offset int")
    usage = spark.createDataFrame([("U", m, i, "7", str(a), str(b), q, None) for m, i, a, b, q in rows],
        "utility string, meter_no string, file_id long, account_raw string, from_raw string, to_raw string, projected_usage double, total_usage double")

    arrived, owner = {}, {}
    for m, i, a, b, q in rows:  # file 8 is not listed: it counts as delivered before all others
        arrived[m, a, b, q] = min(arrived.get((m, a, b, q), 99), i % 8)
    for (m, a, b, q), at in arrived.items():
        for k in range((b - a).days + 1):
            day = m, a + dt.timedelta(k)
            owner[day] = max(owner.get(day, (-1,)), (at, a, b, q))
    want = []
    for m, day in sorted(owner):
        at, a, b, q = owner[m, day]
        share = q / ((b - a).days + 1)
        if owner.get((m, day - dt.timedelta(1))) == owner[m, day]:
            want[-1] = (m, want[-1][1], day, want[-1][3] + share)
        else:
            want.append((m, day, day, share))
    got = sorted((r.meter_no, r.first_day, r.last_day, round(r.period_use, 6)) for r in history.meter_history(usage, files, profiles).collect())
    assert got == [(*w[:3], round(w[3], 6)) for w in want]

    long = spark.createDataFrame([(dt.date(2023, 11, 20), dt.date(2024, 1, 2))], "from_date date, end_date date")
    assert [(r.first_day, r.last_day) for r in history.month_pieces(long).orderBy("first_day").collect()] == [
        (dt.date(2023, 11, 20), dt.date(2023, 11, 30)), (dt.date(2023, 12, 1), dt.date(2023, 12, 31)), (dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
    ]
