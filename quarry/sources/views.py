"""Named views over event files where they lie, as newline-delimited JSON or as CSV.

A view is read with a declared schema, never an inferred one, and nothing is
loaded: each query on it reads the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The event envelope as flat columns; payload and other are JSON text.
EVENT_FILE = ("id string, type string, public boolean, repo_id bigint, repo_name string, repo_url string, "
              "actor_id bigint, actor_login string, actor_url string, org_id bigint, org_login string, org_url string, "
              "created_at timestamp, payload string, other string")

# How text stays as it is in CSV: quotes are doubled, backslashes mean nothing,
# white space and line breaks are kept, and only an unquoted empty field is NULL.
_CSV = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_JSON = {"timestampFormat": _CSV["timestampFormat"]}
WRITE_OPTIONS = {"json": _JSON, "csv": _CSV | {"nullValue": "", "emptyValue": '""'}}
# What an unquoted empty field is read as; no text holds it by chance.
READ_OPTIONS = {"json": _JSON, "csv": _CSV | {"nullValue": "no value 5f1d", "emptyValue": ""}}


def write_files(events: DataFrame, path: str, file_format: str, by: str) -> None:
    """Write events as files of a format, in one folder per value of column ``by``."""
    events.write.partitionBy(by).options(**WRITE_OPTIONS[file_format]).format(file_format).save(path)


def declare_view(spark: SparkSession, name: str, path: str, file_format: str, schema: str = EVENT_FILE) -> DataFrame:
    """Create the temporary view ``name`` over the files under ``path`` and return it.

    ``file_format`` is json or csv.  Columns that the folder names carry are to be
    part of ``schema``."""
    rows = spark.read.schema(schema).options(**READ_OPTIONS[file_format]).format(file_format).load(path)
    rows.createOrReplaceTempView(name)
    return spark.table(name)
