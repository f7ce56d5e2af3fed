"""Each job equals its reference SQL run in DuckDB, on the sampled and the odd tables."""

from __future__ import annotations

import pytest

from meterflow.plans import core, jobs
from meterflow.plans.reference_sql import reference_sql
from tests.conftest import duck, normalize

CASES = sorted(reference_sql())


def job(name):
    return getattr(core, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    got = job(name)(spark, root)
    expected = duck(root, reference_sql()[name])
    rows = got.collect()
    assert len(rows) == len(expected)
    assert normalize(rows) == normalize(expected)
