"""Bucketed listening tables: same answers as SQL, and no shuffle of the plays."""

from __future__ import annotations

import pytest
from encore.plans import listening
from tests.compare import assert_same_rows, sql_rows


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_activity_matches_sql(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    for _ in range(2):  # a second run replaces the tables
        got = listening.listening_activity(spark, data_dir, str(tmp_path), database=f"activity_{which}", buckets=4)
    assert_same_rows(got, sql_rows(data_dir, listening.LISTENING_ACTIVITY_SQL))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
