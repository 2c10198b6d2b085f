"""Reading the input tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of files).  Only the columns a job uses are read: Spark
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landing_events(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table: the event envelope plus load_timestamp."""
    return read_table(spark, folder, "landing_events")


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw archive lines: file_name, line_no, line."""
    return read_table(spark, folder, "archive_lines")


def build_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The build schedule: run_id, run_ts, trigger."""
    return read_table(spark, folder, "build_runs")


def latest_run_ts(spark: SparkSession, folder: str):
    """The time of the last scheduled build (one scalar)."""
    return build_runs(spark, folder).agg(F.max("run_ts")).first()[0]
