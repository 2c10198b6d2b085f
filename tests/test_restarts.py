"""Merges and counts that are stopped after any write and then repeated.

The events are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.jobs.reference_sql import DIM_USER_CORRECTED_SQL
from quarry.operators import tables as TB
from quarry.plans import incremental as inc
from quarry.schema import FACT_COLUMNS, USER_COLUMNS
from quarry.sources.tables import read_table
from quarry.streaming import hourly_counts as H
from tests.conftest import assert_same_rows, data_dir, duckdb_rows
from tests.sequential_reference import corrected_fact


class Stopped(Exception):
    pass


def stop_at(monkeypatch, module, name, call, after=True):
    """Let the ``call``-th use of a function end the job, once its work is done or before."""
    real, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == call and not after:
            raise Stopped
        result = real(*args, **kwargs)
        if len(calls) == call:
            raise Stopped
        return result

    monkeypatch.setattr(module, name, stopping)


def content(spark, table):
    return sorted(map(tuple, TB.read(spark, table).collect()), key=str)


@pytest.mark.parametrize("name,call,after", [
    ("_set_state", 1, False), ("_set_state", 1, True), ("_swap_in", 1, False), ("_set_state", 2, False)])
def test_merge_is_completed_after_a_stop(spark, tmp_path, monkeypatch, name, call, after):
    rows = "id string, n int, day string"
    start = spark.createDataFrame([("a", 1, "x"), ("b", 1, "x=/"), ("c", 1, "y")], rows)
    change = spark.createDataFrame([("b", 2, "y"), ("d", 2, "z")], rows)
    table = TB.table_for(start, str(tmp_path / "table"), "day", ("id",))
    TB.write(start, table)
    with monkeypatch.context() as patched:
        stop_at(patched, TB, name, call, after)
        with pytest.raises(Stopped):
            TB.merge(spark, table, change, ["id"])
    # A new process knows nothing of the stopped one.
    TB._SETTLED.discard(table.path)
    TB.merge(spark, table, change, ["id"])
    assert content(spark, table) == [("a", 1, "x"), ("b", 2, "y"), ("c", 1, "y"), ("d", 2, "z")]


@pytest.mark.parametrize("module,name,call", [(H, "_store_windows", 1), (TB, "merge", 1), (TB, "replace_rows", 2)])
def test_hourly_counts_after_a_stop(spark, tmp_path, monkeypatch, module, name, call):
    def landing(*rows):
        return spark.createDataFrame(
            [(i, "PushEvent", True, None, None, None, dt.datetime(2024, 5, 1, hour), dt.datetime(2024, 5, 2)) for i, hour in rows],
            "id string, type string, public boolean, repo struct<id: bigint>, actor struct<id: bigint>, "
            "org struct<id: bigint>, created_at timestamp, load_timestamp timestamp")

    state, counts = H.state_table(spark, str(tmp_path / "state")), H.count_table(spark, str(tmp_path / "counts"))
    H.count_batch(spark, landing(("a", 5), ("b", 5), ("c", 7)), 0, state, counts)
    with monkeypatch.context() as patched:
        stop_at(patched, module, name, call)
        with pytest.raises(Stopped):
            H.count_batch(spark, landing(("a", 3), ("c", 6), ("d", 5)), 1, state, counts)
    H.count_batch(spark, landing(("a", 3), ("c", 6), ("d", 5)), 1, state, counts)
    assert sorted((r.window_start.hour, r.num_events) for r in H.counts_view(spark, counts.path).collect()) == [
        (3, 1), (5, 2), (6, 1)]


@pytest.mark.parametrize("module,name,call,after", [
    (inc.Build, "note", 1, False), (TB, "merge", 3, False), (TB, "_swap_in", 1, False),
    (inc, "daily_corrected_step", 2, False), (inc.Build, "note", 4, False)])
def test_corrected_build_goes_on_after_a_stop(spark, tmp_path, monkeypatch, module, name, call, after):
    """The run after the stop is a later one, in a process that knows nothing of the first."""
    landing = read_table(spark, data_dir("odd"), "landing_events")
    times = [dt.datetime(2024, 3, day) for day in (12, 20)] + [dt.datetime(2024, 5, 1)]
    runs = [inc.Run(i, time, None) for i, time in enumerate(times)]
    wanted = ["fact", "dim_user", "daily_counts"]
    with monkeypatch.context() as patched:
        stop_at(patched, module, name, call, after)
        build = inc.Build(spark, str(tmp_path))
        with pytest.raises(Stopped):
            for run in runs:
                inc.corrected_run(build, landing, run, wanted)
    TB._SETTLED.clear()
    build = inc.Build(spark, str(tmp_path))
    inc.corrected_run(build, landing, runs[-1], wanted)
    # Of equal copies the one of the earlier run stays, so load times depend on the runs.
    fact = build.read("fact").select(*FACT_COLUMNS[:-1])
    assert FACT_COLUMNS[-1] == "load_timestamp"
    assert_same_rows(fact.collect(), [row[:-1] for row in corrected_fact(data_dir("odd"))])
    counts = fact.groupBy(F.to_date("created_at"), "event_type").count()
    assert_same_rows(build.read("daily_counts").select("event_date", "event_type", "total_events").collect(), counts.collect())
    assert_same_rows(build.read("dim_user").select(*USER_COLUMNS).collect(),
                     duckdb_rows(data_dir("odd"), DIM_USER_CORRECTED_SQL))
