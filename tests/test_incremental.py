"""Scheduled incremental builds against a run-by-run DuckDB replay, and the
corrected builds against full builds."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.jobs import incremental as J
from quarry.jobs import reference_sql as R
from quarry.plans import incremental as inc
from quarry.schema import FACT_COLUMNS, MART_COLUMNS, REPO_COLUMNS, USER_COLUMNS
from quarry.sources.tables import build_runs, landing_events
from tests import sequential_reference as S
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

DATASETS = ["odd"]

# Made up for the test: (id, type, payload, created_at, load_timestamp), loaded on three days.
ANN = '{"issue": {"user": {"id": 7, "login": "ann", "type": "User"}}}'
ANNA = ANN.replace("ann", "anna")
PULL = '{"pull_request": {"user": {"id": 8}, "base": {"repo": {"id": 5, "name": "old"}}, "head": {"repo": {"id": 6}}}}'
EVENTS = [
    ("1", "IssuesEvent", ANN, "2024-03-01 10:00:00", "2024-03-02 01:00:00"),
    ("1", "IssuesEvent", ANN, "2024-03-01 10:00:00", "2024-03-02 01:00:00"),
    (None, "PushEvent", None, None, "2024-03-02 01:00:00"),
    ("7", "PushEvent", "{}", "2024-03-01 12:00:00", "2024-03-02 01:00:00"),
    ("2", "PullRequestEvent", PULL, "2024-03-01 11:00:00", "2024-03-02 02:00:00"),
    ("2", "WatchEvent", "{}", "2024-03-03 09:00:00", "2024-03-04 01:00:00"),
    ("3", "PullRequestEvent", PULL.replace("old", "older"), "2024-02-01 09:00:00", "2024-03-04 01:00:00"),
    ("4", "IssuesEvent", "not JSON", "2024-03-03 10:00:00", "2024-03-04 02:00:00"),
    ("5", "IssuesEvent", ANNA, "2024-02-28 10:00:00", "2024-03-04 02:00:00"),
    (None, None, ANNA, "2024-03-03 12:00:00", "2024-03-04 03:00:00"),
    ("6", "PushEvent", "{}", "2024-03-08 10:00:00", "2024-03-09 01:00:00"),
]
# The first run finds nothing loaded yet, the last one is a retry.
RUNS = ["2024-03-01 00:00:00", "2024-03-03 00:00:00", "2024-03-05 00:00:00", "2024-03-05 00:00:00"]


def write_folder(folder) -> str:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE e (id VARCHAR, type VARCHAR, payload VARCHAR, created_at TIMESTAMPTZ, load_timestamp TIMESTAMPTZ)")
    con.executemany("INSERT INTO e VALUES (?, ?, ?, ?, ?)", EVENTS)
    con.execute("CREATE TABLE r (run_id BIGINT, run_ts TIMESTAMPTZ, trigger VARCHAR)")
    con.executemany("INSERT INTO r VALUES (?, ?, 'schedule')", [*enumerate(RUNS)])
    account = "{'id': 7::BIGINT, 'login': 'ann', 'gravatar_id': '', 'avatar_url': '', 'url': ''}"
    for name, sql in {
        "landing_events": f"""SELECT id, type, true AS public, payload, {{'id': 5::BIGINT, 'name': 'r', 'url': ''}} AS repo,
            {account} AS actor, {account} AS org, created_at, NULL::VARCHAR AS other, load_timestamp FROM e""",
        "build_runs": "FROM r",
        "archive_lines": "SELECT 'f' AS file_name, 1::BIGINT AS line_no, '' AS line",
    }.items():
        con.execute(f"COPY ({sql}) TO '{folder}/{name}.parquet'")
    return str(folder)


@pytest.fixture(scope="module")
def builds():
    return {}


@pytest.fixture(autouse=True)
def one_replay_for_all(builds, monkeypatch):
    """Jobs differ in the table they report, so one replay per rule set keeps the tables of all."""
    def shared(spark, landing, runs, wanted, corrected=False):
        key = (corrected, *landing.inputFiles())
        if key not in builds:
            tables = ["mart", "daily_counts"] if corrected else inc.ORDER
            builds[key] = inc.replay(spark, landing, runs, tables, corrected)
        return builds[key]
    monkeypatch.setattr(J, "replay", shared)


@pytest.fixture(scope="module", params=DATASETS)
def replayed(request):
    folder = data_dir(request.param)
    return folder, S.original_replay(folder)


@pytest.mark.parametrize("job,table", [
    (J.incremental_fact_replay, "fact"),
    (J.incremental_dim_user_replay, "dim_user"),
    (J.incremental_dim_repo_replay, "dim_repo"),
    (J.incremental_mart_replay, "mart"),
    (J.incremental_daily_counts_replay, "daily"),
    (J.incremental_active_pushers_replay, "pushers"),
    (J.incremental_popular_repos_replay, "popular"),
], ids=lambda x: getattr(x, "__name__", x))
def test_original_replay(spark, replayed, job, table):
    folder, ref = replayed
    assert_same_rows(job(spark, folder).collect(), ref.con.execute(f"SELECT * FROM {table}").fetchall())


def test_runs_take_odd_rows_from_landing_read_once(spark, tmp_path, monkeypatch):
    folder, read = write_folder(tmp_path), []
    keep = inc.M.keep_first_copy
    monkeypatch.setattr(inc.M, "keep_first_copy", lambda rows: read.extend(rows.inputFiles()) or keep(rows))
    landing = landing_events(spark, folder)
    build = inc.replay(spark, landing, build_runs(spark, folder), ["mart", "daily_counts", "active_pushers"])
    assert read and not set(read) & set(landing.inputFiles())
    ref = S.original_replay(folder)
    for name, table, columns in [
            ("fact", "fact", FACT_COLUMNS), ("dim_user", "dim_user", USER_COLUMNS), ("dim_repo", "dim_repo", REPO_COLUMNS),
            ("mart", "mart", MART_COLUMNS), ("daily_counts", "daily", J._COLUMNS["daily_counts"]),
            ("active_pushers", "pushers", J._COLUMNS["active_pushers"])]:
        assert_same_rows(build.read(name).select(*columns).collect(), ref.con.execute(f"SELECT * FROM {table}").fetchall())


def test_marks_open_only_the_days_since_the_last_mark(spark, tmp_path):
    build = inc.Build(spark, str(tmp_path))
    for event_date in ("2024-03-01 10:00:00", "2024-03-02 11:00:00", None, "2024-03-02 09:00:00"):
        rows = spark.createDataFrame([(event_date,)], "t string").select(
            F.col("t").cast("timestamp").alias("event_date"), F.to_date("t").alias("event_day"))
        inc.TB.append(rows, build.table("mart", rows, "event_day"))
    assert inc.read_marks(build, ["mart"]) == {"mart": [(None, "2024-03-02 11:00:00", 4)]}
    assert inc.read_marks(build, ["mart"]) == {"mart": [(None, "2024-03-02 11:00:00", 2)]}


def test_hourly_activity_replay(spark, replayed):
    folder, ref = replayed
    exact = {r[:3]: r for r in ref.hourly_exact()}
    got = J.hourly_activity_replay(spark, folder).collect()
    assert len(got) == len(exact)
    for row in got:
        want = exact[(row.event_date, row.event_hour, row.event_type)]
        assert row.num_events == want[3]
        assert abs(row.num_distinct_users - want[4]) <= math.ceil(0.1 * want[4])


@pytest.mark.parametrize("dataset", DATASETS)
def test_corrected_fact_replay(spark, dataset):
    folder = data_dir(dataset)
    assert_same_rows(J.incremental_fact_corrected_replay(spark, folder).collect(),
                     S.corrected_fact(folder))


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", [
    (J.incremental_dim_user_corrected_replay, R.DIM_USER_CORRECTED_SQL),
    (J.incremental_dim_repo_corrected_replay, R.DIM_REPO_SQL),
], ids=["dim_user", "dim_repo"])
def test_corrected_dimensions_equal_full_builds(spark, dataset, job, sql):
    folder = data_dir(dataset)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


@pytest.mark.parametrize("dataset", DATASETS)
def test_corrected_daily_counts_equal_full_count(spark, dataset):
    folder = data_dir(dataset)
    want = duckdb_rows(folder, f"""SELECT CAST(created_at AS DATE), event_type, count(*)
                                   FROM ({R.FACT_EVENTS_ALL_TYPES_SQL}) GROUP BY ALL""")
    assert_same_rows(J.incremental_daily_counts_corrected_replay(spark, folder).collect(), want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_corrected_mart_has_one_row_per_fact_id(spark, dataset):
    folder = data_dir(dataset)
    mart = J.incremental_mart_corrected_replay(spark, folder).collect()
    fact_ids = {r[0] for r in S.corrected_fact(folder)}
    ids = [r.id for r in mart]
    assert len(ids) == len(set(ids))
    assert set(ids) == fact_ids
