"""Groups of linked deals and usage estimates on small tables, with the expected rows written out or counted plainly."""

from __future__ import annotations

import random
from statistics import median

from meterflow.operators import pricing
from meterflow.plans import core


def test_deals_are_grouped_over_any_number_of_links(spark):
    chain = [("U", f"d{i:02d}", account, "b") for i in range(30) for account in (f"E{i}", f"E{i + 1}")]
    rows = chain + chain[:3] + [
        ("U", "apart", "E99", "b"), ("V", "d00", "E1", "x"), ("U", None, "E1", None), ("U", "", "E5", "y"),
        ("U", "x", "E200", None), ("U", "y", "E200", ""), ("U", "y", None, "c"), ("U", "y", "E201", "d"),
    ]
    subs = spark.createDataFrame(rows, "utility string, rfp_name string, account string, broker string")
    got = sorted(map(tuple, pricing.linked_deals(subs).collect()))
    ends = {0: 1, 29: 1}
    expected = [("U", f"d{i:02d}", "d00", 30, 31, 1, ends.get(i, 2)) for i in range(30)]
    assert got == sorted([*expected, ("U", "x", "x", 2, 2, 2, 1), ("U", "y", "x", 2, 2, 2, 1)])
    assert pricing.linked_deals(subs.limit(0)).count() == 0


def test_estimates_are_medians_of_the_other_accounts(spark):
    rng = random.Random(5)
    for sizes in ((1, 0), (1, 1), (2, 1), (3, 4), (6, 1)):
        use = {(u, f"E{i}"): float(rng.randint(1, 9)) for u, n in zip("UV", sizes, strict=True) for i in range(n)}
        accounts = [*use, ("U", "new"), ("V", "new"), ("W", "new")]
        known = spark.createDataFrame([(*k, v) for k, v in use.items()], "utility string, account string, actual double")
        status = spark.createDataFrame([(*a, "deal", "Back") for a in accounts], "utility string, account string, rfp_name string, status string")
        got = {(r.utility, r.account): (r.estimate, r.actual) for r in pricing.estimate_missing_accounts(status, known).collect()}
        assert len(got) == len(accounts)
        for a in accounts:
            others = [v for k, v in use.items() if k != a]
            near = [v for k, v in use.items() if k != a and k[0] == a[0]] or others
            assert got[a] == (median(near) if near else None, use.get(a)), (sizes, a)


def test_estimates_come_near_the_median_of_the_utility(spark, sf01):
    rows = core.estimate_missing_accounts(spark, sf01, lookback_days=400).where("actual is not null").collect()
    assert len(rows) >= 200
    by_utility = {}
    for r in rows:
        by_utility.setdefault(r.utility, []).append(r.actual)
    plain = sum(abs(median(by_utility[r.utility]) - r.actual) for r in rows)
    assert sum(abs(r.estimate - r.actual) for r in rows) <= 1.05 * plain
