"""Influence against an exact solution of its equations."""

import json

import numpy as np
import pytest

from quarry.jobs import models as J
from quarry.operators.pagerank import page_rank
from tests.conftest import data_dir, duckdb_rows


def solved(links) -> dict:
    """rank and number of linking nodes per node, from the linear equations."""
    links = {(a, b) for a, b in links if a is not None and b is not None and a != b}
    nodes = sorted({node for link in links for node in link})
    place, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    for a, b in links:
        passed[place[b], place[a]] = 1
    linking = passed.sum(axis=1)
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / max(n, 1))
    ranks = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / max(n, 1)))
    return {node: (ranks[i], linking[i]) for node, i in place.items()}


def assert_ranks(found, links):
    want = solved(links)
    assert len(found) == len(want)
    for node, rank, n_linking in found:
        assert rank == pytest.approx(want[node][0], rel=0.01) and n_linking == want[node][1]
    assert not found or sum(row[1] for row in found) == pytest.approx(1)


@pytest.mark.parametrize("links", [
    [],
    [(1, 1), (None, 2), (2, None)],
    [(1, 2), (1, 2), (2, 1), (3, 1)],
    # A funnel: many chains end in one node, which links to none.
    [(100 * chain + i, 100 * chain + i + 1 if i < 12 else 0) for chain in range(1, 9) for i in range(13)],
    # A ring with a hub that links to all and is linked to by a few.
    [(i, i % 40 + 1) for i in range(1, 41)] + [(0, i) for i in range(1, 41)] + [(7, 0), (8, 0)],
], ids=["none", "no usable link", "repeated", "funnel", "ring"])
def test_ranks_solve_their_equations(spark, links):
    rows = spark.createDataFrame(links, "source bigint, target bigint")
    assert_ranks([tuple(r) for r in page_rank(rows).collect()], links)


def author_id(event_type, payload):
    try:
        value = json.loads(payload)["issue" if event_type == "IssueCommentEvent" else "pull_request"]["user"]["id"]
        return None if value is None else round(float(value))
    except (TypeError, KeyError, ValueError):
        return None


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_contributor_influence(spark, dataset):
    folder = data_dir(dataset)
    comments = duckdb_rows(folder, "SELECT actor.id, type, payload FROM landing_events WHERE type IN "
                                   "('IssueCommentEvent', 'PullRequestReviewCommentEvent')")
    found = [tuple(r) for r in J.contributor_influence(spark, folder).collect()]
    assert found
    assert_ranks(found, [(actor, author_id(*rest)) for actor, *rest in comments])
