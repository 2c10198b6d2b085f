"""Event counts per one-hour window and type, maintained from a landing stream.

Each non-null id of the 13 fact types counts once, in the one-hour window
holding its earliest known created_at, under that row's type (ties to the
smaller type name); copies without a time are ignored.  A late copy with an
earlier time moves the event to another window, so the stream keeps one
state row per id (its earliest copy) in a table partitioned by day and, per
micro-batch, recounts only the windows whose ids changed (the windows they
left and entered) and replaces those windows' counts.  Repeats and replays
add nothing; backfills of any age still count.

The windows a micro-batch touches are stored under its number before the state
changes.  If the stream stops behind the state, the repeated batch no longer
sees what changed and recounts the stored windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from quarry.functions import calendar as C
from quarry.operators import tables as TB
from quarry.operators.dedup import keep_one
from quarry.plans import models as M
from quarry.schema import FACT_TYPES

STATE_SCHEMA = ("id string, event_type string, created_at timestamp, "
                "window_start timestamp, window_day date")
COUNT_SCHEMA = ("window_start timestamp, window_end timestamp, event_type string, "
                "num_events bigint, window_day date")


def state_table(spark, path):
    return TB.table_for(spark.createDataFrame([], STATE_SCHEMA), path, "window_day", ("id",))


def count_table(spark, path):
    return TB.table_for(spark.createDataFrame([], COUNT_SCHEMA), path, "window_day")


def _earliest(df: DataFrame) -> DataFrame:
    return keep_one(df, ["id"], [F.col("created_at"), F.col("event_type")],
                    ["id", "event_type", "created_at"], pick="min")


def _window(df: DataFrame) -> DataFrame:
    start = F.date_trunc("hour", "created_at")
    return df.withColumn("window_start", start).withColumn("window_day", C.event_day(start))


def _stored_windows(spark: SparkSession, path: str) -> DataFrame | None:
    """The windows stored by an earlier run of the same batch, if they are whole."""
    try:
        rows = spark.read.schema("window_start timestamp, window_day date, is_last boolean").json(path)
    except AnalysisException:
        return None
    return None if rows.where("is_last").isEmpty() else rows.where("NOT is_last").select("window_start", "window_day")


def _store_windows(spark: SparkSession, windows: DataFrame, path: str) -> DataFrame:
    """Store a batch's windows, a few per hour and day it touches, in one file that ends with a mark."""
    rows = windows.withColumn("is_last", F.lit(False)).unionByName(
        spark.range(1).select(F.lit(True).alias("is_last")), allowMissingColumns=True)
    rows.coalesce(1).write.mode("overwrite").json(path)
    return _stored_windows(spark, path)


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: TB.Table,
                counts: TB.Table) -> None:
    # A copy without an event time cannot place the event in a window; the
    # event counts once a copy with a time arrives.
    rows = M.fact_rows(batch, FACT_TYPES).where(
        F.col("id").isNotNull() & F.col("created_at").isNotNull())
    incoming = _earliest(rows.select("id", "event_type", "created_at"))
    stored = TB.read(spark, state).join(incoming.select("id"), "id", "left_semi")
    best = _earliest(stored.select("id", "event_type", "created_at").unionByName(incoming))
    changed = TB.materialize(
        _window(best.join(stored.select("id", "event_type", "created_at"),
                          ["id", "event_type", "created_at"], "left_anti")), "count_changes")
    old_windows = stored.join(changed.select("id"), "id", "left_semi").select(
        "window_start", "window_day")
    path = f"{state.path}/_windows/batch-{batch_id}"
    windows = _stored_windows(spark, path)
    if windows is None:
        windows = _store_windows(spark, changed.select("window_start", "window_day")
                                 .unionByName(old_windows).distinct(), path)
    TB.merge(spark, state, changed, ["id"])
    days = [r[0] for r in windows.select("window_day").distinct().collect()]
    if not days:
        return
    recount = (TB.read(spark, state).where(F.col("window_day").isin(days))
               .join(windows, ["window_start", "window_day"], "left_semi")
               .groupBy("window_start", "window_day", "event_type")
               .agg(F.count(F.lit(1)).alias("num_events"))
               .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))
    TB.replace_rows(spark, counts, windows, recount, ["window_start"])


def start_hourly_counts(landing: DataFrame, state_path: str, counts_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = landing.sparkSession
    state, counts = state_table(spark, state_path), count_table(spark, counts_path)
    TB.create_if_absent(spark, state)
    TB.create_if_absent(spark, counts)
    writer = (landing.writeStream
              .foreachBatch(lambda batch, batch_id: count_batch(spark, batch, batch_id, state, counts))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def counts_view(spark: SparkSession, counts_path: str) -> DataFrame:
    return (TB.read(spark, count_table(spark, counts_path))
            .where(F.col("num_events") > 0)
            .select("window_start", "window_end", "event_type", "num_events"))
