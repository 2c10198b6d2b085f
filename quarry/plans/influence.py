"""Whose work draws comments, and from whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.lax import lax_int
from quarry.operators.pagerank import page_rank

# Where a comment's payload names the author of what is commented on.
AUTHORS = {"IssueCommentEvent": "$.issue.user.id",
           "PullRequestReviewCommentEvent": "$.pull_request.user.id"}


def comment_links(landing: DataFrame) -> DataFrame:
    """One row per comment: source, who wrote it, and target, whose issue or pull request it is on."""
    comments = landing.where(F.col("type").isin(*AUTHORS)).select(
        "type", F.col("actor.id").alias("source"), J.parse("payload").alias("pj"))
    author = F.coalesce(*[F.when(F.col("type") == event_type, lax_int(J.at(F.col("pj"), path)))
                          for event_type, path in AUTHORS.items()])
    return comments.select("source", author.alias("target"))


def contributor_influence(landing: DataFrame) -> DataFrame:
    """Accounts by the comments their work draws, those of influential accounts counting
    for more: user_id, influence (its sum is 1), n_commenters."""
    return page_rank(comment_links(landing)).select(
        F.col("node").alias("user_id"), F.col("rank").alias("influence"), F.col("n_linking").alias("n_commenters"))
