"""The as-of join against a search through all observations, with one key that holds most rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.asof import latest_as_of


def test_latest_as_of_equals_brute_force(spark):
    draw = random.Random(2)
    start = dt.datetime(2024, 3, 1)

    def moment():
        return None if draw.random() < 0.05 else start + dt.timedelta(minutes=20 * draw.randrange(300))

    def key():
        return draw.choice([1, 1, 1, 1, 2, 3, None])

    events = [(i, key(), moment()) for i in range(600)]
    seen = [(key(), moment(), draw.randrange(3), draw.choice(["p", "q", None])) for _ in range(200)]
    found = latest_as_of(spark.createDataFrame(events, "event int, key int, time timestamp"), "key", "time",
                         spark.createDataFrame(seen, "owner int, at timestamp, priority int, name string"), "owner", "at",
                         [F.col("priority")], ["name"])
    expected = set()
    for event, owner, time in events:
        known = [(at, priority, name is not None, name or "") for k, at, priority, name in seen
                 if None not in (owner, time, at) and k == owner and at <= time]
        expected.add((event, owner, time, (max(known)[3] or None) if known else None))
    rows = found.collect()
    assert len(rows) == len(events) and {tuple(row) for row in rows} == expected
