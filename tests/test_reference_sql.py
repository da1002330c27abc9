"""Every report that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from churnscope import jobs
from churnscope.plans.oracle import reference_sql
from tests.compare import duck_rows, same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cols, expected = duck_rows(folder, SQL[name])
    assert df.columns == cols
    a, b = same_rows(got, expected)
    assert len(a) == len(b)
    mismatch = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatch, mismatch[:5]
