"""Profiles and audits of the landing table and the models.

They explain the data the models see: which types land, how payloads are
shaped, which ids repeat, which events arrive late, what each load wrote,
which fact rows find no dimension row and which short names collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import calendar as C
from quarry.functions import json as J
from quarry.operators.quality import check_rows
from quarry.schema import FACT_TYPES, REGISTERED_TYPES


def landing_type_summary(landing: DataFrame) -> DataFrame:
    """Per type: rows, distinct ids, whether the models read it, event-time
    range and latest load."""
    return landing.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.max("load_timestamp").alias("last_load"),
    ).select("type", "n_rows", "n_ids",
             F.col("type").isin(list(REGISTERED_TYPES)).alias("registered"),
             F.col("type").isin(list(FACT_TYPES)).alias("in_fact"),
             "first_created", "last_created", "last_load")


def payload_schema_profile(landing: DataFrame) -> DataFrame:
    """Per event type, every top-level payload member with the JSON kind of
    its value and the number of rows holding it, over all rows whose payload
    is a JSON object."""
    parsed = landing.select(F.col("type").alias("event_type"), "payload",
                            J.parse("payload").alias("pj"))
    # Only text that parses as one JSON object; its members are then read
    # as a map of VARIANT values straight from the text.
    objects = parsed.where(F.try_variant_get("pj", "$", "struct<type: variant>").isNotNull())
    members = objects.select(
        "event_type",
        F.explode(F.from_json("payload", "map<string,variant>")).alias("member", "value"))
    return (members.groupBy("event_type", "member",
                            J.json_kind(F.col("value")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


# Columns compared to tell a harmless replay from a conflicting copy.
_CONTENT = ("id", "type", "public", "payload", "repo", "actor", "org",
            "created_at", "other")


def duplicate_event_ids(landing: DataFrame) -> DataFrame:
    """Ids stored more than once: rows, distinct loads, first and last load,
    and whether all copies are equal apart from the load time.

    Two grouped passes: per (id, load) then per id.  Copies are equal if the
    smallest and largest content struct are, so no row list is ever collected
    for an id, however many copies it has.  The two long texts stand in it as
    their SHA-256 digests, so no payload is shuffled."""
    content = F.struct(*[F.sha2(c, 256) if c in ("payload", "other") else F.col(c) for c in _CONTENT])
    per_load = (landing.where(F.col("id").isNotNull())
                .groupBy("id", "load_timestamp")
                .agg(F.count(F.lit(1)).alias("n"), F.min(content).alias("lo"),
                     F.max(content).alias("hi")))
    per_id = per_load.groupBy("id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_loads"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return (per_id.where(F.col("n_rows") > 1)
            .select("id", "n_rows", "n_loads", "first_load", "last_load",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("same_content")))


def late_arrivals_per_day(landing: DataFrame, lag_hours: int = 48) -> DataFrame:
    """Per UTC event day: events (ids), those first loaded more than
    ``lag_hours`` after their earliest created_at, and the largest lag."""
    per_id = (landing.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.min("created_at").alias("created_at"),
                   F.min("load_timestamp").alias("first_load"))
              .where(F.col("created_at").isNotNull()))
    lag_us = F.unix_micros("first_load") - F.unix_micros("created_at")
    lagged = per_id.select(C.event_day("created_at").alias("event_day"),
                           lag_us.alias("lag_us"))
    return lagged.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("lag_us") > lag_hours * 3_600_000_000).alias("n_late"),
        F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"))


def load_audit(landing: DataFrame) -> DataFrame:
    """Per load time: rows, distinct ids, the sorted list of types, the
    event-time range and the hours from the first event to the load."""
    per_load = landing.groupBy("load_timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.sort_array(F.collect_set("type")).alias("types"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"))
    lag = F.unix_micros("load_timestamp") - F.unix_micros("first_created")
    return per_load.select(
        "load_timestamp", "n_rows", "n_ids", "types", "first_created", "last_created",
        F.floor(lag / F.lit(3_600_000_000)).cast("bigint").alias("max_lag_hours"))


def model_key_checks(fact: DataFrame, users: DataFrame, repos: DataFrame) -> DataFrame:
    """The seven key-quality checks with their violation counts."""
    out = (check_rows("fact", fact, "id", ("unique", "not_null"))
           .unionByName(check_rows("fact", fact, "event_type", ("not_null",)))
           .unionByName(check_rows("dim_user", users, "user_id", ("unique", "not_null")))
           .unionByName(check_rows("dim_repo", repos, "repo_id", ("not_null", "unique"))))
    return out.withColumn("passed", F.col("violations") == 0)


def orphan_event_refs(fact: DataFrame, users: DataFrame, repos: DataFrame) -> DataFrame:
    """Per UTC day and type: fact events, and those whose actor or repository
    has no dimension row (NULL ids never match)."""
    u = users.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("actor_id"), F.lit(True).alias("has_user"))
    r = repos.where(F.col("repo_id").isNotNull()).select(
        "repo_id", F.lit(True).alias("has_repo"))
    joined = fact.join(u, "actor_id", "left").join(r, "repo_id", "left")
    return joined.groupBy(C.event_day("created_at").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("has_user").isNull()).alias("n_no_user"),
        F.count_if(F.col("has_repo").isNull()).alias("n_no_repo"))


def repo_short_name_collisions(repos: DataFrame) -> DataFrame:
    """Short names (exact case) held by two or more repository ids."""
    return (repos.where(F.col("repo_name").isNotNull()).groupBy("repo_name")
            .agg(F.count_distinct("repo_id").alias("n_repos"),
                 F.count_distinct("repo_full_name").alias("n_owners"),
                 F.max("repo_stargazers_count").alias("max_stargazers"))
            .where(F.col("n_repos") >= 2))
