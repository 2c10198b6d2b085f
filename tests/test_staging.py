"""Staging views: payload parts round-trip to the same JSON values."""

import json
from collections import Counter
from decimal import Decimal

from quarry.jobs import models as J
from quarry.functions import json as JF
from tests.conftest import data_dir, duckdb_rows


def _canon(v):
    """JSON value with numbers in one canonical form (10.0 equals 10)."""
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize())
    return v


def _load(text):
    return None if text is None else _canon(json.loads(text, parse_float=Decimal,
                                                        parse_int=Decimal))


def test_json_text_has_one_form(spark):
    # Made up for the test: odd numbers, control characters, repeated and unsorted members.
    cases = {
        '{"b": 10.0, "a": {"d": 1.10, "c": -2}}': '{"a":{"c":-2,"d":1.1},"b":10}',
        '[1e2, 1.5e-7, -2.5E10, 1.25e1, 0.5]': '[100,0.00000015,-25000000000,12.5,0.5]',
        '{"a": 1, "a": "1.0E5"}': '{"a":"1.0E5"}',
        r'["\u001F\n", "\\u001F", "\/é"]': r'["\u001f\n","\\u001F","/é"]',
        'null': None, '{} {}': None,
    }
    rows = spark.createDataFrame([(text,) for text in cases], "given string")
    got = {r.given: r.text for r in rows.select("given", JF.text(JF.parse("given")).alias("text")).collect()}
    assert got == cases


def test_every_registered_type_has_a_view(spark):
    folder = data_dir("odd")
    rows = J.staged_event_views(spark, folder)
    types = ("CommitCommentEvent", "IssuesEvent", "IssueCommentEvent", "PullRequestEvent",
             "PullRequestReviewCommentEvent")
    got = Counter(r.event_type for r in rows.select("event_type").collect())
    want = dict(duckdb_rows(folder, "SELECT type, count(*) FROM landing_events GROUP BY type"))
    assert len(got) > len(types) and all(want[t] == n for t, n in got.items())
    assert "issue_user_json" in spark.table("staged_issues_event").columns
    assert "user_json" not in spark.table("staged_push_event").columns


def test_all_views_come_from_one_read(spark):
    folder = data_dir("odd")
    together = J.staged_event_views(spark, folder)
    assert together._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    for view in ("staged_pull_request_event", "staged_issue_comment_event", "staged_commit_comment_event",
                 "staged_push_event"):
        alone = spark.table(view)
        kind = alone.first()["event_type"]
        same = together.where(together.event_type == kind).select(*alone.columns)
        assert Counter(map(tuple, same.collect())) == Counter(map(tuple, alone.collect()))
