"""Schemas, type lists and column lists of the event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The event envelope of one archive line, as declared for ingest.  payload and
# other are kept as JSON text; created_at is ISO-8601 text in the archive and a
# UTC timestamp once parsed.
ACCOUNT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("gravatar_id", T.StringType()),
    T.StructField("avatar_url", T.StringType()),
    T.StructField("url", T.StringType()),
])
REPO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
])
ENVELOPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("payload", T.StringType()),
    T.StructField("repo", REPO),
    T.StructField("actor", ACCOUNT),
    T.StructField("org", ACCOUNT),
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("other", T.StringType()),
])
# The landing table: the envelope with a typed created_at and the load time.
LANDING = T.StructType(
    [f if f.name != "created_at" else T.StructField("created_at", T.TimestampType())
     for f in ENVELOPE.fields]
    + [T.StructField("load_timestamp", T.TimestampType())]
)

# The 13 event types of the event fact, in the order the fact lists them.
FACT_TYPES = (
    "PushEvent", "PullRequestEvent", "PullRequestReviewCommentEvent",
    "IssueCommentEvent", "IssuesEvent", "CommitCommentEvent", "CreateEvent",
    "DeleteEvent", "ForkEvent", "GollumEvent", "MemberEvent", "PublicEvent",
    "WatchEvent",
)
# The 14 registered (modelled) types: the fact types plus ReleaseEvent.
REGISTERED_TYPES = FACT_TYPES[:12] + ("ReleaseEvent", "WatchEvent")

FACT_COLUMNS = ("id", "event_type", "public", "repo_id", "actor_id", "org_id",
                "created_at", "load_timestamp")
USER_COLUMNS = ("user_id", "username", "user_type", "updated_at", "load_timestamp")

# Repository object fields read from payloads, with their lax type:
# "int" lax integer, "bool" lax boolean, "str" lax string.
REPO_FIELDS = (
    ("id", "int"), ("name", "str"), ("full_name", "str"), ("private", "bool"),
    ("description", "str"), ("fork", "bool"), ("created_at", "str"),
    ("updated_at", "str"), ("pushed_at", "str"), ("git_url", "str"),
    ("stargazers_count", "int"), ("watchers_count", "int"), ("language", "str"),
    ("has_issues", "str"), ("has_downloads", "str"), ("has_wiki", "str"),
    ("has_pages", "str"), ("forks_count", "int"), ("open_issues_count", "int"),
    ("forks", "int"), ("open_issues", "int"), ("watchers", "int"),
    ("default_branch", "str"),
)


def repo_column(field: str) -> str:
    """Dimension column name of a repository field."""
    if field == "private":
        return "repo_is_private"
    if field == "fork":
        return "repo_is_fork"
    return f"repo_{field}"


REPO_ATTRIBUTES = tuple(repo_column(f) for f, _ in REPO_FIELDS)  # repo_id first
REPO_COLUMNS = REPO_ATTRIBUTES + ("updated_at", "load_timestamp")

MART_COLUMNS = (
    ("id", "event_type", "public", "event_date", "repo_id", "actor_id",
     "username", "user_type")
    + REPO_ATTRIBUTES[1:]
    + ("event_year", "event_month", "weekday_short")
)
