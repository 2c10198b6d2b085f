"""Full builds of the models, metrics, checks and profiles.

Each job reads the landing table of an input folder, writes the table it
builds (partitioned by day where it has one) under a fresh folder of the
session's scratch area, and returns the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import calendar as C
from quarry.operators import tables as TB
from quarry.plans import histories as H
from quarry.plans import influence
from quarry.plans import metrics as MT
from quarry.plans import models as M
from quarry.plans import profiles as P
from quarry.plans.incremental import schedule
from quarry.plans.staging import all_staged, create_views, flatten, staged_as_text
from quarry.schema import FACT_COLUMNS, MART_COLUMNS, REPO_COLUMNS, USER_COLUMNS
from quarry.session import new_work_dir
from quarry.sources.tables import build_runs, landing_events, latest_run_ts

# Dashboard defaults: the date range and event types of the standard tiles.
SLICE_START, SLICE_END = dt.date(2024, 3, 10), dt.date(2024, 3, 16)
SLICE_TYPES = ("PushEvent", "PullRequestEvent", "IssuesEvent")
RANGE_START, RANGE_END = dt.date(2024, 3, 8), dt.date(2024, 3, 21)


def write_by_day(spark: SparkSession, df: DataFrame, name: str, day_source: str,
                 columns, day_col: str = "day", cluster=()) -> DataFrame:
    """Write ``df`` partitioned by the UTC day of ``day_source`` into a fresh
    folder and return the written rows with ``columns``."""
    dated = df.withColumn(day_col, C.event_day(day_source))
    table = TB.table_for(dated, new_work_dir(spark, name), day_col, cluster)
    TB.write(dated, table)
    return TB.read(spark, table).select(*columns)


def write_partitioned(spark: SparkSession, df: DataFrame, name: str,
                      partition: str, cluster=()) -> DataFrame:
    """Write ``df`` partitioned by one of its columns and return it."""
    table = TB.table_for(df, new_work_dir(spark, name), partition, cluster)
    TB.write(df, table)
    return TB.read(spark, table).select(*[c for c in df.columns])


# ------------------------------------------------------------ lazy models


def _fact(spark, folder):
    return M.build_fact(landing_events(spark, folder))


def _users(spark, folder, corrected=False):
    return M.build_dim_user(landing_events(spark, folder), corrected)


def _repos(spark, folder):
    return M.build_dim_repo(landing_events(spark, folder))


def _mart(spark, folder):
    landing = landing_events(spark, folder)
    return M.event_mart(M.build_fact(landing), M.build_dim_user(landing),
                        M.build_dim_repo(landing))


# ------------------------------------------------------------------- jobs


def flatten_landing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows with the envelope flattened into plain columns."""
    return flatten(landing_events(spark, folder))


def staged_pull_request_events(spark: SparkSession, folder: str) -> DataFrame:
    """The pull-request staging view: flattened envelope, the payload and the
    eight pull-request parts (author, base, base repository, base user, head,
    head repository, head user, merger) as JSON text."""
    return staged_as_text(landing_events(spark, folder), "PullRequestEvent")


def staged_event_views(spark: SparkSession, folder: str) -> DataFrame:
    """The staging views of all registered types, created by name, and their rows as one table."""
    landing = landing_events(spark, folder)
    create_views(landing)
    return all_staged(landing)


def build_fact_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event fact over the 13 fact types, written by day of created_at."""
    return write_by_day(spark, _fact(spark, folder), "fact_events", "created_at",
                        FACT_COLUMNS, "created_day", ("event_type", "id"))


def build_fact_events_all_types(spark: SparkSession, folder: str) -> DataFrame:
    """The event fact over all 14 registered types (corrected rules)."""
    fact = M.build_fact_all_types(landing_events(spark, folder))
    return write_by_day(spark, fact, "fact_events_all_types", "created_at",
                        FACT_COLUMNS, "created_day", ("event_type", "id"))


def extract_payload_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every account observation the user dimension reads, by role."""
    return M.user_observations(landing_events(spark, folder)).select(
        "id", "role", "user_id", "username", "user_type", "updated_at", "load_timestamp")


def extract_payload_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Every repository observation the repository dimension reads, by role."""
    obs = M.repo_observations(landing_events(spark, folder))
    return obs.select("id", "role", *REPO_COLUMNS)


def extract_pull_request_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Account and repository ids named in pull-request payloads."""
    return M.pull_request_roles(landing_events(spark, folder))


def build_dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension (original roles), written by day of updated_at."""
    return write_by_day(spark, _users(spark, folder), "dim_user", "updated_at",
                        USER_COLUMNS, "updated_day", ("user_id",))


def build_dim_user_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension with the corrected roles and no NULL ids."""
    return _users(spark, folder, corrected=True)


def build_dim_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The repository dimension, written by day of updated_at."""
    return write_by_day(spark, _repos(spark, folder), "dim_repo", "updated_at",
                        REPO_COLUMNS, "updated_day", ("repo_id",))


def build_event_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The wide event mart, written by day of event_date."""
    return write_by_day(spark, _mart(spark, folder), "event_mart", "event_date",
                        MART_COLUMNS, "event_day", ("event_type", "id"))


def build_event_mart_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The event mart with the attributes valid when each event happened, written by day of event_date."""
    landing = landing_events(spark, folder)
    # Each join reads the observations twice; payloads are parsed once.
    users = TB.materialize(M.user_observations(landing, M.USER_ROLES_CORRECTED), "user_observations")
    repos = TB.materialize(M.repo_observations(landing), "repo_observations")
    mart = M.event_mart_as_of(M.build_fact_all_types(landing), users, repos)
    return write_by_day(spark, mart, "event_mart_as_of", "event_date", MART_COLUMNS, "event_day", ("event_type", "id"))


def build_commit_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The commits of all pushes, each credited to the first push that brought it."""
    return M.build_commits(landing_events(spark, folder))


def active_users_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and weekly active users from stored hourly summaries."""
    sketches = write_partitioned(spark, MT.user_sketches(_mart(spark, folder)), "user_sketches", "event_date")
    return MT.active_users(sketches)


def user_login_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every login of every account, with the first and last time it was seen."""
    return H.user_logins(landing_events(spark, folder))


def repo_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every full name of every repository, with the first and last time it was seen."""
    return H.repo_names(landing_events(spark, folder))


def pull_request_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Every pull request from opening to merge."""
    return H.pull_requests(landing_events(spark, folder))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the accounts first seen in a week were active in later weeks."""
    return H.weekly_retention(M.build_fact_all_types(landing_events(spark, folder)))


def daily_count_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """The daily figures that each scheduled build changed, and by how much."""
    runs = [(run.run_id, run.run_ts) for run in schedule(build_runs(spark, folder))]
    return H.daily_count_restatements(landing_events(spark, folder), runs)


def daily_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events per day and type, written by event_date.

    The mart holds exactly one row per fact row and these counts read no
    dimension column, so Spark drops both dimension joins from the plan."""
    daily = MT.daily_events_by_type(_mart(spark, folder))
    return write_partitioned(spark, daily, "daily_events_by_type", "event_date")


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-seven-day hourly activity as of the last build; the distinct
    user count is an estimate.  The table is replaced on every run."""
    as_of = latest_run_ts(spark, folder)
    table = MT.hourly_activity(_mart(spark, folder), F.lit(as_of))
    path = new_work_dir(spark, "hourly_activity")
    table.write.mode("overwrite").partitionBy("event_date").parquet(path)
    # With no event in the window there is no file to read a schema from.
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def hourly_activity_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-seven-day hourly activity with an exact distinct user count."""
    as_of = latest_run_ts(spark, folder)
    return MT.hourly_activity(_mart(spark, folder), F.lit(as_of), exact=True)


def active_pushers(spark: SparkSession, folder: str) -> DataFrame:
    """Push events per day and human user name, written by event_date."""
    pushers = MT.active_pushers(_mart(spark, folder))
    return write_partitioned(spark, pushers, "active_pushers", "event_date")


def popular_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Peak popularity counts per day and short repository name."""
    popular = MT.popular_repos(_mart(spark, folder))
    return write_partitioned(spark, popular, "popular_repos", "event_date")


def top_pushers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most active human pushers of each day."""
    return MT.top_pushers_per_day(MT.active_pushers(_mart(spark, folder)))


def top_repos_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 busiest repositories (by full name) of each day."""
    return MT.top_repos_per_day(_mart(spark, folder))


def slice_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard filter over daily counts: a date range and three types."""
    return MT.slice_daily_counts(MT.daily_events_by_type(_mart(spark, folder)),
                                 SLICE_START, SLICE_END, SLICE_TYPES)


def range_top_pushers(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tile: the ten most active human pushers over a date range."""
    return MT.range_top_pushers(MT.active_pushers(_mart(spark, folder)),
                                RANGE_START, RANGE_END)


def range_popular_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard tile: the ten most starred short names over a date range."""
    return MT.range_popular_repos(MT.popular_repos(_mart(spark, folder)),
                                  RANGE_START, RANGE_END)


def contributor_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts ranked by whose work draws comments from accounts that draw comments."""
    return influence.contributor_influence(landing_events(spark, folder))


def model_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The seven key checks on the fact and both dimensions."""
    landing = landing_events(spark, folder)
    return P.model_key_checks(M.build_fact(landing), M.build_dim_user(landing),
                              M.build_dim_repo(landing))


def orphan_event_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Fact events whose actor or repository has no dimension row."""
    landing = landing_events(spark, folder)
    return P.orphan_event_refs(M.build_fact(landing), M.build_dim_user(landing),
                               M.build_dim_repo(landing))


def repo_short_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Short repository names shared by several repositories."""
    return P.repo_short_name_collisions(_repos(spark, folder))


def landing_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.landing_type_summary(landing_events(spark, folder))


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.payload_schema_profile(landing_events(spark, folder))


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_event_ids(landing_events(spark, folder))


def late_arrivals_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_arrivals_per_day(landing_events(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return P.load_audit(landing_events(spark, folder))
