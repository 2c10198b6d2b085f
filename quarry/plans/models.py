"""The core models: event fact, payload observations, user and repository
dimensions and the wide event mart.

All functions are lazy ``DataFrame -> DataFrame`` compositions; callers
decide what to write.  Two rule sets exist where the established build rules
differ from their evident intent:

- the *original* rules (default) keep the established results, e.g. the
  fact leaves out ReleaseEvent and one user role reads the base repository
  as an account, so existing dashboards keep their numbers;
- the *corrected* rules use all 14 registered types, read the base user and
  drop NULL ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import calendar as C
from quarry.functions import json as J
from quarry.functions.lax import LAX, lax_int, lax_string
from quarry.operators.asof import latest_as_of
from quarry.operators.dedup import keep_one, neg_micros
from quarry.schema import (FACT_COLUMNS, FACT_TYPES, REGISTERED_TYPES,
                           REPO_ATTRIBUTES, REPO_COLUMNS, REPO_FIELDS,
                           USER_COLUMNS, repo_column)

# ---------------------------------------------------------------- fact


def fact_rows(landing: DataFrame, types: Sequence[str] = FACT_TYPES) -> DataFrame:
    """Landing rows of the given types projected to the fact's columns."""
    return landing.where(F.col("type").isin(list(types))).select(
        "id", F.col("type").alias("event_type"), "public",
        F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"),
        F.col("org.id").alias("org_id"), "created_at", "load_timestamp")


def first_copy_order() -> list[Column]:
    """Earliest created_at (NULL first), then the latest load."""
    return [F.col("created_at"), neg_micros("load_timestamp")]


def keep_first_copy(rows: DataFrame) -> DataFrame:
    """One row per id: earliest created_at, then latest load_timestamp, then
    the smallest output columns (NULL first).  NULL ids form one group."""
    return keep_one(rows, ["id"], first_copy_order(), FACT_COLUMNS, pick="min")


def build_fact(landing: DataFrame, types: Sequence[str] = FACT_TYPES,
               drop_null_ids: bool = False) -> DataFrame:
    """The deduplicated event fact, one row per event id."""
    rows = fact_rows(landing, types)
    if drop_null_ids:
        rows = rows.where(F.col("id").isNotNull())
    return keep_first_copy(rows)


def build_fact_all_types(landing: DataFrame) -> DataFrame:
    """The fact over all 14 registered types, NULL ids dropped."""
    return build_fact(landing, REGISTERED_TYPES, drop_null_ids=True)


# -------------------------------------------------- payload observations

# Account objects the user dimension reads: (role, event type, JSON path).
# Role 3 reads the base *repository* as an account under the original rules.
USER_ROLES = (
    (1, "CommitCommentEvent", "$.comment.user"),
    (2, "PullRequestReviewCommentEvent", "$.pull_request.user"),
    (3, "PullRequestReviewCommentEvent", "$.pull_request.base.repo"),
    (4, "PullRequestReviewCommentEvent", "$.pull_request.head.user"),
    (5, "IssueCommentEvent", "$.issue.user"),
    (6, "IssueCommentEvent", "$.comment.user"),
    (7, "PullRequestEvent", "$.pull_request.user"),
    (8, "PullRequestEvent", "$.pull_request.base.user"),
    (9, "PullRequestEvent", "$.pull_request.head.user"),
    (10, "IssuesEvent", "$.issue.user"),
)
# The corrected roles read the base user in role 3.
USER_ROLES_CORRECTED = tuple(
    (r, t, "$.pull_request.base.user" if r == 3 else p) for r, t, p in USER_ROLES)

# Repository objects the repository dimension reads: (role, event type, path).
REPO_ROLES = (
    (1, "PullRequestReviewCommentEvent", "$.pull_request.base.repo"),
    (2, "PullRequestReviewCommentEvent", "$.pull_request.head.repo"),
    (3, "PullRequestEvent", "$.pull_request.head.repo"),
    (4, "PullRequestEvent", "$.pull_request.base.repo"),
)


def _by_type(roles, make) -> Column:
    """An array of observation structs chosen by the row's event type."""
    per_type: dict[str, list[Column]] = {}
    for role, event_type, path in roles:
        per_type.setdefault(event_type, []).append(make(role, path))
    expr = None
    for event_type, structs in per_type.items():
        cond = F.col("type") == event_type
        arr = F.array(*structs)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def _objects(landing: DataFrame, roles, fields) -> DataFrame:
    """One row per (landing row, role of its type): the JSON object at the
    role's path as a struct of its ``fields`` (each a small VARIANT, NULL
    when missing or when the value is not an object).  The payload is parsed
    once per row and each object is located once; fields are then read from
    the small struct, not from the whole payload."""
    types = sorted({t for _, t, _ in roles})
    ddl = "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"
    parsed = landing.where(F.col("type").isin(types)).select(
        "id", "type", "created_at", "load_timestamp", J.parse("payload").alias("pj"))

    def make(role: int, path: str) -> Column:
        return F.struct(F.lit(role).alias("role"),
                        F.try_variant_get(F.col("pj"), path, ddl).alias("obj"))

    return parsed.select("id", F.inline(_by_type(roles, make)),
                         F.col("created_at").alias("updated_at"), "load_timestamp")


def user_observations(landing: DataFrame, roles=USER_ROLES) -> DataFrame:
    """One row per (landing row, role of its type), even when the account
    object is missing: lax-typed user_id, username, user_type."""
    obj = _objects(landing, roles, ("id", "login", "type"))
    return obj.select("id", "role", lax_int(F.col("obj.id")).alias("user_id"),
                      lax_string(F.col("obj.login")).alias("username"),
                      lax_string(F.col("obj.type")).alias("user_type"),
                      "updated_at", "load_timestamp")


def repo_observations(landing: DataFrame, roles=REPO_ROLES) -> DataFrame:
    """One row per (landing row, role) with a non-null lax repo id: the 23
    repository attributes, lax-typed."""
    obj = _objects(landing, roles, tuple(f for f, _ in REPO_FIELDS))
    return (obj.select("id", "role", *[
        LAX[kind](F.col(f"obj.`{field}`")).alias(repo_column(field))
        for field, kind in REPO_FIELDS], "updated_at", "load_timestamp")
            .where(F.col("repo_id").isNotNull()))


# Ids named in pull-request payloads: (output column, JSON path).
PULL_REQUEST_REFS = (
    ("author_id", "$.pull_request.user.id"),
    ("base_user_id", "$.pull_request.base.user.id"),
    ("head_user_id", "$.pull_request.head.user.id"),
    ("merged_by_id", "$.pull_request.merged_by.id"),
    ("base_repo_id", "$.pull_request.base.repo.id"),
    ("head_repo_id", "$.pull_request.head.repo.id"),
)


def pull_request_roles(landing: DataFrame) -> DataFrame:
    """One row per pull-request or review-comment landing row with the
    lax-typed account and repository ids its payload names."""
    rows = landing.where(F.col("type").isin(
        "PullRequestEvent", "PullRequestReviewCommentEvent")).select(
        "id", F.col("type").alias("event_type"), "created_at",
        J.parse("payload").alias("pj"))
    return rows.select("id", "event_type", "created_at", *[
        lax_int(J.at(F.col("pj"), path)).alias(name) for name, path in PULL_REQUEST_REFS])


# ---------------------------------------------------------- dimensions


def latest_order(name_col: str) -> list[Column]:
    """Latest updated_at, non-null name first, larger event id (longer, then
    greater text), lower role, later load."""
    return [F.col("updated_at"), F.col(name_col).isNotNull(), F.length("id"),
            F.col("id"), -F.col("role"), F.col("load_timestamp")]


def latest_users(observations: DataFrame) -> DataFrame:
    """One row per user_id (NULL ids form one group) by ``latest_order``."""
    return keep_one(observations, ["user_id"], latest_order("username"),
                    USER_COLUMNS, pick="max")


def latest_repos(observations: DataFrame) -> DataFrame:
    """One row per repo_id by ``latest_order``."""
    return keep_one(observations, ["repo_id"], latest_order("repo_name"),
                    REPO_COLUMNS, pick="max")


def build_dim_user(landing: DataFrame, corrected: bool = False) -> DataFrame:
    """The user dimension: latest id, login and account type per account
    seen in payloads.  ``corrected`` reads the base user in role 3 and drops
    NULL ids."""
    if corrected:
        obs = user_observations(landing, USER_ROLES_CORRECTED)
        return latest_users(obs.where(F.col("user_id").isNotNull()))
    return latest_users(user_observations(landing, USER_ROLES))


def build_dim_repo(landing: DataFrame) -> DataFrame:
    """The repository dimension: latest attributes per repository id,
    ordered by event time (never by the repository's own updated_at)."""
    return latest_repos(repo_observations(landing))


# ---------------------------------------------------------------- mart


def event_mart(fact: DataFrame, users: DataFrame, repos: DataFrame) -> DataFrame:
    """Fact rows enriched with user and repository attributes and calendar
    labels, one row per fact row.  Both joins are left equi-joins on keys
    unique in the dimensions, so they never add rows; NULL never matches.
    Neither side is forced to broadcast: adaptive execution broadcasts a
    dimension only when its measured size is under the threshold and
    otherwise sort-merges, splitting skewed keys (e.g. one very active bot)."""
    u = users.select(F.col("user_id").alias("actor_id"), "username", "user_type")
    r = repos.select(*REPO_ATTRIBUTES)
    return mart_columns(fact.join(u, "actor_id", "left").join(r, "repo_id", "left"))


def mart_columns(joined: DataFrame) -> DataFrame:
    """The mart's columns of fact rows that carry user and repository attributes."""
    return joined.select(
        "id", "event_type", "public", F.col("created_at").alias("event_date"),
        "repo_id", "actor_id", "username", "user_type", *REPO_ATTRIBUTES[1:],
        *C.calendar_labels("created_at"))


def event_mart_as_of(fact: DataFrame, users: DataFrame, repos: DataFrame) -> DataFrame:
    """The mart with the attributes that were known when each event happened.

    ``users`` and ``repos`` are the observations the dimensions are built from
    (see user_observations and repo_observations), not the dimensions."""
    def known(rows: DataFrame, key: str, observations: DataFrame, seen_key: str, name: str, values) -> DataFrame:
        return latest_as_of(rows, key, "created_at", observations, seen_key, "updated_at",
                            latest_order(name)[1:], values)

    named = known(fact, "actor_id", users, "user_id", "username", ("username", "user_type"))
    return mart_columns(known(named, "repo_id", repos, "repo_id", "repo_name", REPO_ATTRIBUTES[1:]))


# ------------------------------------------------------------- commits


def _json_string(v: Column, path: str) -> Column:
    """The member at ``path`` if it is a JSON string, exactly as it is."""
    member = J.at(v, path)
    return F.when(J.kind_name(member) == "STRING", F.try_variant_get(member, "$", "string"))


COMMIT_COLUMNS = ("sha", "event_id", "repo_id", "actor_id", "pushed_at", "author_name", "author_email", "message")


def build_commits(landing: DataFrame) -> DataFrame:
    """One row per commit, credited to the first push that brought it.

    The commits are the objects with a text under ``sha`` in the push's list of
    commits.  Of several pushes the earliest counts, one without a time last; then
    the smallest columns."""
    commits = F.try_variant_get(J.parse("payload"), "$.commits", "array<variant>")
    pushes = landing.where(F.col("type") == "PushEvent").select(
        F.col("id").alias("event_id"), F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"),
        F.col("created_at").alias("pushed_at"), F.explode(commits).alias("commit"))
    v = F.col("commit")
    rows = pushes.select(
        _json_string(v, "$.sha").alias("sha"), "event_id", "repo_id", "actor_id", "pushed_at",
        _json_string(v, "$.author.name").alias("author_name"), _json_string(v, "$.author.email").alias("author_email"),
        _json_string(v, "$.message").alias("message")).where(F.col("sha").isNotNull())
    # NULL is the smallest value of a struct, so whether a column is NULL comes before it.
    order = [term for name in ("pushed_at", *COMMIT_COLUMNS[1:]) for term in (F.col(name).isNull(), F.col(name))]
    return keep_one(rows, ["sha"], order, COMMIT_COLUMNS, pick="min")
