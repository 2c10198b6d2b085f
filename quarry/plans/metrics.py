"""Metrics over the event mart and the dashboard tiles over the metrics.

Every metric is a grouped aggregate with a partial (map-side) step, so the
shuffle carries one row per group per input partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import calendar as C
from quarry.operators.topk import top_n, top_n_per_group

# Substring (case-insensitive) that marks a bot account name.
BOT_PATTERN = "%bot%"


def daily_events_by_type(mart: DataFrame) -> DataFrame:
    """Events per UTC day and event type."""
    return (mart.groupBy(C.event_day("event_date").alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("total_events")))


def hourly_activity(mart: DataFrame, as_of: Column, exact: bool = False,
                    rsd: float = 0.02, days: int = 7) -> DataFrame:
    """Events and distinct user names per UTC day, hour and type over the
    ``days`` before ``as_of`` (strictly later than as_of minus days, no upper
    bound).  The distinct count is a HyperLogLog++ estimate with relative
    standard deviation ``rsd`` unless ``exact``; NULL names are not counted."""
    recent = mart.where(C.trailing_window("event_date", as_of, days))
    users = (F.count_distinct("username") if exact
             else F.approx_count_distinct("username", rsd))
    return (recent.groupBy(C.event_day("event_date").alias("event_date"),
                           C.hour_label("event_date").alias("event_hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("num_events"),
                 users.cast("bigint").alias("num_distinct_users")))


# Precision of the stored user summaries: 2**12 registers give an error of 1.6 %
# and are exact for small numbers.
SKETCH_BITS = 12


def user_sketches(mart: DataFrame) -> DataFrame:
    """A mergeable summary of the user names per UTC day, hour and event type; undated rows are left out."""
    dated = mart.where(F.col("event_date").isNotNull())
    return dated.groupBy(C.event_day("event_date").alias("event_date"), C.hour_label("event_date").alias("event_hour"),
                         "event_type").agg(F.hll_sketch_agg("username", SKETCH_BITS).alias("users"))


def active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimated users of each day, and of the ``days`` days that end with it, from stored summaries alone."""
    daily = sketches.groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))
    # A day's summary counts for itself and the days after it.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    return (daily.select("event_date", "users", ahead)
            .groupBy(F.date_add("event_date", F.col("ahead")).alias("event_date"))
            .agg(F.max(F.when(F.col("ahead") == 0, F.hll_sketch_estimate("users"))).alias("daily_users"),
                 F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"))
            .where(F.col("daily_users").isNotNull()))


def human_pushes(mart: DataFrame, bot_pattern: str = BOT_PATTERN) -> DataFrame:
    """Push events by accounts of type exactly 'User' with a name that does
    not contain ``bot_pattern`` in any case (a plain substring test)."""
    return mart.where(
        (F.col("event_type") == "PushEvent") & (F.col("user_type") == "User")
        & F.col("username").isNotNull() & ~F.lower("username").like(bot_pattern))


def active_pushers(mart: DataFrame, bot_pattern: str = BOT_PATTERN) -> DataFrame:
    """Push events (not commits) per UTC day and human user name."""
    return (human_pushes(mart, bot_pattern)
            .groupBy(C.event_day("event_date").alias("event_date"), "username")
            .agg(F.count(F.lit(1)).alias("total_pushes")))


def _peaks() -> list[Column]:
    return [F.max("repo_stargazers_count").alias("total_stargazers"),
            F.max("repo_watchers_count").alias("total_watchers"),
            F.max("repo_forks_count").alias("total_forks"),
            F.max("repo_open_issues_count").alias("total_open_issues")]


def popular_repos(mart: DataFrame) -> DataFrame:
    """Peak stars, watchers, forks and open issues per UTC day and short
    repository name; different owners' repositories with one short name
    share a row."""
    return (mart.where(F.col("repo_name").isNotNull())
            .groupBy(C.event_day("event_date").alias("event_date"), "repo_name")
            .agg(*_peaks()))


def top_pushers_per_day(pushers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most active pushers of each day; ties to the smaller name."""
    ranked = top_n_per_group(pushers, ["event_date"],
                             [F.desc("total_pushes"), F.asc("username")], n, "day_rank")
    return ranked.select("event_date", "username", "total_pushes", "day_rank")


def top_repos_per_day(mart: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` busiest repositories (by full name) of each day by event
    count, with their peak counts; ties to the smaller full name."""
    per_repo = (mart.where(F.col("repo_full_name").isNotNull())
                .groupBy(C.event_day("event_date").alias("event_date"), "repo_full_name")
                .agg(F.count(F.lit(1)).alias("num_events"), *_peaks()))
    ranked = top_n_per_group(per_repo, ["event_date"],
                             [F.desc("num_events"), F.asc("repo_full_name")], n, "day_rank")
    return ranked.select("event_date", "repo_full_name", "num_events", "total_stargazers",
                         "total_watchers", "total_forks", "total_open_issues", "day_rank")


def _in_range(col: str, start: dt.date, end: dt.date) -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def slice_daily_counts(daily: DataFrame, start: dt.date, end: dt.date,
                       types: Sequence[str]) -> DataFrame:
    """Daily counts for a date range (both ends included) and event types."""
    return daily.where(_in_range("event_date", start, end)
                       & F.col("event_type").isin(list(types)))


def range_top_pushers(pushers: DataFrame, start: dt.date, end: dt.date,
                      n: int = 10) -> DataFrame:
    """The ``n`` pushers with the most pushes over a date range."""
    totals = (pushers.where(_in_range("event_date", start, end))
              .groupBy("username").agg(F.sum("total_pushes").alias("total_pushes")))
    ranked = top_n(totals, [F.desc("total_pushes"), F.asc("username")], n, "range_rank")
    return ranked.select("username", "total_pushes", "range_rank")


def range_popular_repos(popular: DataFrame, start: dt.date, end: dt.date,
                        n: int = 10) -> DataFrame:
    """The ``n`` short repository names with the most stars over a range,
    with the number of days each was active in it."""
    per_name = (popular.where(_in_range("event_date", start, end))
                .groupBy("repo_name")
                .agg(F.max("total_stargazers").alias("max_stargazers"),
                     F.count(F.lit(1)).alias("active_days"))
                .where(F.col("max_stargazers").isNotNull()))
    ranked = top_n(per_name, [F.desc("max_stargazers"), F.asc("repo_name")], n, "range_rank")
    return ranked.select("repo_name", "max_stargazers", "active_days", "range_rank")
