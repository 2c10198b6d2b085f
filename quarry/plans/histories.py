"""How accounts, repositories, pull requests and published figures changed over time.

All are grouped aggregates with a partial step before the shuffle, so a much
seen key costs no more than others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import calendar as C
from quarry.functions import json as J
from quarry.functions.lax import lax_int
from quarry.plans import models as M
from quarry.schema import FACT_COLUMNS, REGISTERED_TYPES


def _first_and_last(seen: DataFrame, *keys: str) -> DataFrame:
    return seen.groupBy(*keys).agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))


def user_logins(landing: DataFrame) -> DataFrame:
    """Every login an account was seen with in payloads, exactly as written, and when."""
    seen = M.user_observations(landing, M.USER_ROLES_CORRECTED).where("user_id IS NOT NULL AND username IS NOT NULL")
    return _first_and_last(seen.select("user_id", F.col("username").alias("login"), F.col("updated_at").alias("seen_at")),
                           "user_id", "login")


def repo_names(landing: DataFrame) -> DataFrame:
    """Every full name a repository was seen with, in events and in payloads, and when."""
    named = landing.select(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("full_name"),
                           F.col("created_at").alias("seen_at"))
    in_payloads = M.repo_observations(landing).select("repo_id", F.col("repo_full_name").alias("full_name"),
                                                      F.col("updated_at").alias("seen_at"))
    seen = named.unionByName(in_payloads).where("repo_id IS NOT NULL AND full_name IS NOT NULL")
    return _first_and_last(seen, "repo_id", "full_name").select(
        "repo_id", "full_name", F.substring_index("full_name", "/", -1).alias("short_name"), "first_seen", "last_seen")


def pull_requests(landing: DataFrame) -> DataFrame:
    """Every pull request: when it opened and closed, whether it merged, and how much review it drew.

    A pull request is known by its repository and number; events without either
    are left out."""
    rows = landing.where(F.col("type").isin("PullRequestEvent", "PullRequestReviewCommentEvent")).select(
        "id", "created_at", F.col("type") == "PullRequestEvent", F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"), J.parse("payload").alias("pj")).toDF(
        "id", "created_at", "is_own", "actor_id", "repo_id", "pj")
    action, merged = J.at(F.col("pj"), "$.action"), J.at(F.col("pj"), "$.pull_request.merged")
    read = rows.select(
        "id", "created_at", "is_own", "actor_id", "repo_id",
        lax_int(J.at(F.col("pj"), "$.pull_request.number")).alias("pr_number"),
        F.when(F.col("is_own") & (J.kind_name(action) == "STRING"), F.try_variant_get(action, "$", "string")).alias("action"),
        F.coalesce((J.kind_name(merged) == "BOOLEAN") & F.try_variant_get(merged, "$", "boolean"), F.lit(False))
        .alias("merged"))
    closed = F.coalesce(F.col("action") == "closed", F.lit(False))
    return read.where("repo_id IS NOT NULL AND pr_number IS NOT NULL").groupBy("repo_id", "pr_number").agg(
        F.min(F.when(F.col("action") == "opened", F.col("created_at"))).alias("opened_at"),
        F.max(F.when(closed, F.col("created_at"))).alias("closed_at"),
        F.max(closed & F.col("merged")).alias("merged"),
        F.count_distinct(F.when(~F.col("is_own"), F.col("id"))).alias("n_review_comments"),
        F.count_distinct("actor_id").alias("n_participants"))


def weekly_retention(fact: DataFrame) -> DataFrame:
    """Accounts by the week they were first seen in, and how many of them were active in each later week.

    Weeks start on Monday, UTC.  Events without an account or time are left out."""
    weeks = fact.where("actor_id IS NOT NULL AND created_at IS NOT NULL").select(
        "actor_id", F.date_trunc("week", "created_at").cast("date").alias("week")).distinct()
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("actor_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = joined.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_accounts"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_accounts"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", size.alias("cohort_size"), "active_accounts")


def daily_count_restatements(landing: DataFrame, runs: Sequence[tuple[int, dt.datetime]]) -> DataFrame:
    """The daily counts per event type that each build changed, with the figure before and after.

    ``runs`` are the builds (run_id, run_ts) in order; a build sees the rows loaded
    until then.  An event counts under the day and type of its earliest copy seen so
    far, so a late copy may move it.  Each event's moves are summed per build
    instead of building the fact anew for each."""
    # The number of builds before the first that sees a row.
    build = reduce(lambda n, run: n + (F.lit(run[1]) < F.col("load_timestamp")).cast("int"), runs, F.lit(0))
    rows = M.fact_rows(landing, REGISTERED_TYPES).where(F.col("id").isNotNull()).withColumn("build", build)
    copies = rows.where(F.col("build") < len(runs)).groupBy("id", "build").agg(F.min(F.struct(
        *[term.alias(f"o{i}") for i, term in enumerate(M.first_copy_order())], F.struct(*FACT_COLUMNS).alias("row"))).alias("copy"))
    so_far = Window.partitionBy("id").orderBy("build")
    moves = copies.withColumn("now", F.min("copy").over(so_far)).withColumn("old", F.lag("now").over(so_far))

    def figure(copy: str, change: int) -> Column:
        return F.struct(F.lit(change).alias("change"), C.event_day(F.col(f"{copy}.row.created_at")).alias("event_date"),
                        F.col(f"{copy}.row.event_type").alias("event_type"))

    changes = (moves.select("build", F.inline(F.when(F.col("old").isNull(), F.array(figure("now", 1)))
                                              .otherwise(F.array(figure("now", 1), figure("old", -1)))))
               .groupBy("build", "event_date", "event_type").agg(F.sum("change").alias("change"))
               .where("change != 0"))
    total = F.sum("change").over(Window.partitionBy("event_date", "event_type").orderBy("build"))
    run_ids = F.array(*[F.lit(run_id).cast("bigint") for run_id, _ in runs])
    return changes.withColumn("total_events", total).select(
        F.get(run_ids, F.col("build")).alias("run_id"), "event_date", "event_type",
        (F.col("total_events") - F.col("change")).alias("previous_events"), "total_events")
