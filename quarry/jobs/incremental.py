"""Incremental builds replayed over the build schedule of an input folder.

Each job replays every scheduled run against the folder's landing table,
maintaining the tables it reports and those they depend on, and returns its
table after the last run.  See ``quarry.plans.incremental`` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.incremental import replay
from quarry.schema import FACT_COLUMNS, MART_COLUMNS, REPO_COLUMNS, USER_COLUMNS
from quarry.sources.tables import build_runs, landing_events

_COLUMNS = {
    "fact": FACT_COLUMNS, "dim_user": USER_COLUMNS, "dim_repo": REPO_COLUMNS,
    "mart": MART_COLUMNS,
    "daily_counts": ("event_date", "event_type", "total_events"),
    "active_pushers": ("event_date", "username", "total_pushes"),
    "popular_repos": ("event_date", "repo_name", "total_stargazers", "total_watchers",
                      "total_forks", "total_open_issues"),
    "hourly_activity": ("event_date", "event_hour", "event_type", "num_events",
                        "num_distinct_users"),
}


def _replayed(spark: SparkSession, folder: str, name: str, corrected: bool) -> DataFrame:
    b = replay(spark, landing_events(spark, folder), build_runs(spark, folder), [name],
               corrected=corrected)
    return b.read(name).select(*_COLUMNS[name])


def incremental_fact_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The event fact after the schedule, with per-type load-time marks."""
    return _replayed(spark, folder, "fact", False)


def incremental_dim_user_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension after the schedule: one load mark, whole-row merges."""
    return _replayed(spark, folder, "dim_user", False)


def incremental_dim_repo_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The repository dimension after the schedule, with an event-time mark."""
    return _replayed(spark, folder, "dim_repo", False)


def incremental_mart_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The appended event mart after the schedule, boundary repeats included."""
    return _replayed(spark, folder, "mart", False)


def incremental_daily_counts_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per type after the schedule, reopening the last day."""
    return _replayed(spark, folder, "daily_counts", False)


def incremental_active_pushers_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily human push counts after the schedule, reopening the last day."""
    return _replayed(spark, folder, "active_pushers", False)


def incremental_popular_repos_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily peak repository counts after the schedule, reopening the last day."""
    return _replayed(spark, folder, "popular_repos", False)


def hourly_activity_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The trailing-seven-day hourly table the last scheduled run leaves."""
    return _replayed(spark, folder, "hourly_activity", False)


def incremental_fact_corrected_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected event fact after the schedule (equals a full build)."""
    return _replayed(spark, folder, "fact", True)


def incremental_daily_counts_corrected_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected daily counts after the schedule (equals a full count)."""
    return _replayed(spark, folder, "daily_counts", True)


def incremental_dim_user_corrected_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected user dimension after the schedule."""
    return _replayed(spark, folder, "dim_user", True)


def incremental_dim_repo_corrected_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The repository dimension tracking load time after the schedule."""
    return _replayed(spark, folder, "dim_repo", True)


def incremental_mart_corrected_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected mart after the schedule: upserts of the fact's slices."""
    return _replayed(spark, folder, "mart", True)
