"""Which archive lines are valid, on lines made up for the test."""

import pytest

from quarry.sources import archive as A

GOOD = '"id":"1","type":"PushEvent","created_at":"2024-03-01T10:00:00Z"'
CASES = [
    ("{" + GOOD + "}", None),
    ("  {" + GOOD + "}  ", None),
    ("{" + GOOD + "} trailing", "malformed"),
    ("{" + GOOD + "}{" + GOOD + "}", "malformed"),
    ("{" + GOOD + "},{" + GOOD + "}", "malformed"),
    ("{" + GOOD, "malformed"),
    ("{" + GOOD + ',"payload":{"a":1,"a":2}}', None),
    ("{" + GOOD + ',"repo":{"id":5,"a: b":"x"}}', None),
    ("{" + GOOD + ',"repo":{"id":"5"}}', "bad_field"),
    ("{" + GOOD + ',"repo":[1]}', "bad_field"),
    ('{"id":"1","type":"PushEvent","created_at":"12:30"}', "bad_field"),
    ('{"id":"1"}', "no_type"),
    (" ", "blank"),
]


def lines_of(spark, texts):
    return spark.createDataFrame([("2024-04-01-0.json.gz", i, text) for i, text in enumerate(texts)],
                                 "file_name string, line_no bigint, line string")


def test_reasons(spark):
    rows = A.classify(lines_of(spark, [text for text, _ in CASES])).orderBy("line_no").collect()
    assert [row["reason"] for row in rows] == [reason for _, reason in CASES]


@pytest.mark.parametrize("payload,text,has", [
    ("{}", None, False), ("{ }", None, False), ("null", None, False), ('"{}"', '"{}"', True),
    ('"word"', '"word"', True), ("[1,2]", "[1,2]", True), ('{"a":"b"}', '{"a":"b"}', True)])
def test_payload_stays_json(spark, payload, text, has):
    row = A.parse_valid(lines_of(spark, ["{" + GOOD + f',"payload":{payload}' + "}"])).first()
    assert (row["payload"], row["has_payload"]) == (text, has)
