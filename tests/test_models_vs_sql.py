"""The model, metric and profile jobs against the DuckDB reference SQL."""

import math

import pytest

from quarry.jobs import build as B
from quarry.jobs import models as J
from quarry.jobs import reference_sql as R
from tests.conftest import data_dir, duckdb_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_hourly_activity_estimate_within_bound(spark, dataset):
    folder = data_dir(dataset)
    exact = {r[:3]: r for r in duckdb_rows(folder, R.HOURLY_ACTIVITY_EXACT_SQL)}
    approx = J.hourly_activity(spark, folder).collect()
    assert len(approx) == len(exact)
    for row in approx:
        key = (row.event_date, row.event_hour, row.event_type)
        want = exact[key]
        assert row.num_events == want[3]
        assert abs(row.num_distinct_users - want[4]) <= math.ceil(0.1 * want[4])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_active_users_within_bound(spark, dataset):
    folder = data_dir(dataset)
    exact = {r[0]: r[1:] for r in duckdb_rows(folder, R.ACTIVE_USERS_SQL)}
    found = {r.event_date: (r.daily_users, r.weekly_users) for r in J.active_users_rollup(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for day, figures in exact.items():
        assert all(abs(a - b) <= math.ceil(0.1 * b) for a, b in zip(found[day], figures, strict=True))


def test_full_build_statuses(spark):
    folder = data_dir("sf0.01")
    status = {r.table_name: r for r in B.full_model_build(spark, folder).collect()}
    assert list(status) == ["fact", "dim_user", "dim_repo", "event_mart",
                            "daily_events_by_type", "hourly_activity",
                            "active_pushers", "popular_repos"]
    checks = duckdb_rows(folder, R.MODEL_KEY_CHECKS_SQL)
    failed = any(not c[4] for c in checks)
    assert status["fact"].n_rows == len(duckdb_rows(folder, R.FACT_EVENTS_SQL))
    for name in B.DEPENDENT:
        assert status[name].status == ("skipped" if failed else "written")
