"""Merging rows into partitioned tables."""

from quarry.operators import tables as T
from quarry.session import new_work_dir


def test_rows_leave_partitions_whose_names_are_escaped(spark):
    columns = "id string, type string"
    rows = spark.createDataFrame([("1", "a:b"), ("2", "c d"), ("3", "x%y"), ("4", "stays")], columns)
    table = T.table_for(rows, new_work_dir(spark, "merge"), "type", ["id"])
    T.write(rows, table)
    moved = spark.createDataFrame([("1", "new"), ("2", "new"), ("3", "new")], columns)
    T.merge(spark, table, moved, ["id"])
    assert sorted(map(tuple, T.read(spark, table).collect())) == [
        ("1", "new"), ("2", "new"), ("3", "new"), ("4", "stays")]


def test_merge_looks_up_keys_as_they_come(spark, monkeypatch):
    columns, looked_up, join = "id string, n int, day string", [], T._key_join
    table = T.table_for(spark.createDataFrame([], columns), new_work_dir(spark, "merge"), "day", ["id"])
    T.write(spark.createDataFrame([("1", 1, "x"), ("2", 1, "x"), (None, 1, "y")], columns), table)
    monkeypatch.setattr(T, "_key_join", lambda left, right, *how: looked_up.append(right) or join(left, right, *how))
    T.merge(spark, table, spark.createDataFrame([("1", 2, "y"), (None, 2, "y"), (None, 2, "y")], columns), ["id"])
    plans = [keys._jdf.queryExecution().optimizedPlan().toString() for keys in looked_up]
    assert plans and not any("Aggregate" in plan for plan in plans)
    assert sorted(map(tuple, T.read(spark, table).collect()), key=str) == [
        ("1", 2, "y"), ("2", 1, "x"), (None, 1, "y"), (None, 2, "y"), (None, 2, "y")]


def test_removed_keys_may_repeat(spark):
    columns = "id string, n int, day string"
    table = T.table_for(spark.createDataFrame([], columns), new_work_dir(spark, "merge"), "day", ["id"])
    T.write(spark.createDataFrame([("1", 1, "x"), ("2", 1, "x"), (None, 1, "y")], columns), table)
    removed = spark.createDataFrame([("1",), ("1",), (None,)], "id string")
    T.replace_rows(spark, table, removed, spark.createDataFrame([("3", 2, "y")], columns), ["id"])
    assert sorted(map(tuple, T.read(spark, table).collect()), key=str) == [("2", 1, "x"), ("3", 2, "y"), (None, 1, "y")]
