"""As-of join: what was last observed at or before each event.

A window over a key's whole history would put a much observed key into one task.
So time is cut into hours: the last observation before an hour is carried into it,
one small row per key and hour, and the events of an hour only look at that row
and at the observations within the hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(events: DataFrame, key: str, time: str, observations: DataFrame, seen_key: str, seen_time: str,
                 order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``events`` with the ``values`` of the latest observation of their key that is not later.

    Of observations at one time the largest by ``order`` counts, then the largest
    values.  Events without a key or time, or without an observation that old, get
    NULL values; observations without a key or time are ignored.  No event is
    added or lost."""
    seen = observations.where(F.col(seen_key).isNotNull() & F.col(seen_time).isNotNull()).select(
        F.col(seen_key).alias("key"), F.col(seen_time).alias("time"), F.date_trunc("hour", seen_time).alias("hour"),
        F.struct(F.col(seen_time).alias("at"), *[term.alias(f"o{i}") for i, term in enumerate(order)],
                 F.struct(*values).alias("values")).alias("seen"))
    event = F.struct(*events.columns).alias("event")
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    asking = events.where(dated).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.date_trunc("hour", time).alias("hour"), event)

    before = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (seen.groupBy("key", "hour").agg(F.max("seen").alias("seen"))
               .unionByName(asking.select("key", "hour").distinct(), allowMissingColumns=True)
               .groupBy("key", "hour").agg(F.max("seen").alias("seen"))
               .withColumn("seen", F.max("seen").over(before)).where(F.col("seen").isNotNull())
               .select("key", F.col("hour").alias("time"), "hour", "seen"))

    # Rows of one time are peers: all observations at an event's own time count.
    until = Window.partitionBy("key", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (asking.unionByName(seen, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
             .withColumn("seen", F.max("seen").over(until)).where(F.col("event").isNotNull()))
    undated = events.where(~dated).select(event)
    return found.select("event", "seen").unionByName(undated, allowMissingColumns=True).select(
        "event.*", *[F.col(f"seen.values.{name}").alias(name) for name in values])
