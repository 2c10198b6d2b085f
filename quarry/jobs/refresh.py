"""The whole hourly run: new archive files into landing, then the models and daily figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import calendar as C
from quarry.jobs.build import run_build
from quarry.operators import tables as TB
from quarry.operators.dedup import keep_one
from quarry.plans.ingest import LANDING_CONTENT, LANDING_STORED
from quarry.sources import archive as A
from quarry.streaming.file_stream import FILES, unpack_and_judge


def load_into_landing(spark: SparkSession, files: DataFrame, landing: TB.Table, quarantine_path: str,
                      load_time: dt.datetime) -> DataFrame:
    """Merge whole gzip files into the full landing table on id; returns one verdict per file.

    An id's line in its latest file replaces every stored row with that id.  A
    second run over the same files writes the same rows again."""
    lines, verdicts = unpack_and_judge(spark, files, quarantine_path)
    events = A.events_of(lines.where("line_no IS NOT NULL"), verdicts.where("accepted"))
    latest_first = [-F.unix_date("file_date"), -F.col("file_hour"), F.col("created_at").isNull(), F.col("created_at"),
                    F.col("line_no")]
    rows = keep_one(events.where("id IS NOT NULL"), ["id"], latest_first, LANDING_CONTENT).withColumns(
        {"load_timestamp": F.lit(load_time), "load_day": F.lit(load_time.date())})
    TB.create_if_absent(spark, landing)
    TB.merge(spark, landing, TB.materialize(rows.select(*LANDING_STORED), "file_events"), ["id"])
    return verdicts


def daily_figures(mart: DataFrame) -> DataFrame:
    """Per day and event type: events, distinct user names and distinct repositories."""
    return mart.groupBy(C.event_day("event_date").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("total_events"), F.count_distinct("username").alias("num_users"),
        F.count_distinct("repo_full_name").alias("num_repos"))


def refresh_metrics(spark: SparkSession, folder: str, landing: TB.Table, root: str, load_time: dt.datetime) -> DataFrame:
    """Load the archive files of ``folder``, rebuild every table under ``root`` and return the daily figures.

    The models follow the corrected rules.  If a key check fails, the mart is not
    written and the run stops with an error."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", FILES).load(folder)
    load_into_landing(spark, files, landing, f"{root}/quarantine", load_time)
    _, checks, mart = run_build(spark, TB.read(spark, landing), load_time, root, corrected=True)
    if mart is None:
        failed = [f"{row.table_name}.{row.column_name}" for row in checks.where("NOT passed").collect()]
        raise ValueError(f"key checks failed on {', '.join(failed)}")
    return daily_figures(mart)
