"""Hourly archive files: naming, line validation and parsing.

An archive file covers one hour and is named ``YYYY-MM-DD-H.json.gz`` with
the hour not zero-padded.  Each line should be one event object.  A line is
valid when it is not blank, parses as exactly one JSON object, has a JSON
string under ``type`` and every envelope field present has its declared
type: ``id``, ``type``, ``created_at`` strings (``created_at`` an ISO-8601
time), ``public`` a boolean, ``repo``/``actor``/``org`` objects or null whose
``id`` is a JSON integer or null and whose other members are strings or
null; ``payload`` and ``other`` any JSON.  Unknown keys are ignored.  One
invalid line rejects the whole hour.

Lines are handled as a DataFrame of (file_name, line_no, line); validation
is a column expression over the parsed VARIANT, so it runs per task without
Python.  Only unpacking compressed files takes Python, since Spark's own
reader cannot tell a damaged file from a whole one.
"""

from __future__ import annotations

import gzip
import io
import zlib
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.schema import ENVELOPE

FILE_NAME = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"
# An ISO-8601 date and time; Spark would take a time alone for one of today.
FULL_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def file_date(name: Column | str) -> Column:
    return F.to_date(F.regexp_extract(J.col(name), FILE_NAME, 1))


def file_hour(name: Column | str) -> Column:
    return F.regexp_extract(J.col(name), FILE_NAME, 2).try_cast("int")


def file_hour_start(name: Column | str) -> Column:
    """The start of the hour a file covers, as a UTC timestamp."""
    return F.make_timestamp_ntz(
        F.year(file_date(name)), F.month(file_date(name)), F.dayofmonth(file_date(name)),
        file_hour(name), F.lit(0), F.lit(0)).cast("timestamp")


def file_name_for(hour_start) -> str:
    """The archive file name of the hour starting at ``hour_start`` (a datetime)."""
    return f"{hour_start:%Y-%m-%d}-{hour_start.hour}.json.gz"


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (a cheap struct cast, without
    computing the whole value's schema)."""
    return F.try_variant_get(v, "$", "struct<type: variant>").isNotNull()


def _field_ok(v: Column, name: str, kinds: tuple[str, ...]) -> Column:
    """True when the member is absent, JSON null or of one of ``kinds``."""
    k = J.kind_name(J.at(v, f"$.{name}"))
    return k.isNull() | (k == "VOID") | k.isin(list(kinds))


def _account_ok(v: Column, name: str) -> Column:
    """Object-or-null whose id is an integer or null and whose other members
    are strings or null."""
    k = J.kind_name(J.at(v, f"$.{name}"))
    members = F.map_entries(F.try_variant_get(v, f"$.{name}", "map<string,variant>"))

    def member_ok(m: Column) -> Column:
        kind = J.kind_name(m["value"])
        return F.when(m["key"] == "id", kind.isin("VOID", *INTEGER_KINDS)).otherwise(kind.isin("VOID", "STRING"))

    return k.isNull() | (k == "VOID") | F.coalesce(F.forall(members, member_ok), F.lit(False))


def reason_of(text: Column, v: Column) -> Column:
    """Why a line cannot load, from its text and its parsed VARIANT ``v``:
    'blank', 'malformed', 'no_type', 'bad_field', or NULL for a valid line
    (the first reason that applies)."""
    type_kind = J.kind_name(J.at(v, "$.type"))
    created_kind = J.kind_name(J.at(v, "$.created_at"))
    created = F.try_variant_get(v, "$.created_at", "string")
    created_ok = (created_kind.isNull() | (created_kind == "VOID")
                  | ((created_kind == "STRING") & created.rlike(FULL_TIME)
                     & created.try_cast("timestamp").isNotNull()))
    fields_ok = (_field_ok(v, "id", ("STRING",)) & created_ok
                 & _field_ok(v, "public", ("BOOLEAN",))
                 & _account_ok(v, "repo") & _account_ok(v, "actor") & _account_ok(v, "org"))
    return (F.when(text.rlike(r"^\s*$"), F.lit("blank"))
            .when(v.isNull() | ~is_object(v), F.lit("malformed"))
            .when(type_kind.isNull() | (type_kind != "STRING"), F.lit("no_type"))
            .when(~fields_ok, F.lit("bad_field")))


def classify(lines: DataFrame) -> DataFrame:
    """Lines with the file's date and hour and the line's ``reason``.  Each
    line is parsed once; the checks read the parsed value."""
    parsed = lines.select("file_name", "line_no", "line", J.parse("line").alias("v"))
    return parsed.select("file_name", "line_no", "line",
                         file_date("file_name").alias("file_date"),
                         file_hour("file_name").alias("file_hour"),
                         reason_of(F.col("line"), F.col("v")).alias("reason"))


def validate_files(lines: DataFrame) -> DataFrame:
    """One row per file: line counts and whether the hour may load."""
    c = classify(lines)
    return (c.groupBy("file_name", "file_date", "file_hour")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("reason") == "blank").alias("n_blank"),
                 F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
                 .alias("n_invalid"))
            .withColumn("accepted", (F.col("n_blank") == 0) & (F.col("n_invalid") == 0)))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot load, unchanged, with its reason."""
    return classify(lines).where(F.col("reason").isNotNull())


def parse_envelope(valid: DataFrame) -> DataFrame:
    """Valid lines to typed envelope columns with the declared schema (never
    an inferred one).  payload and other stay JSON text, with empty objects
    and JSON null turned into NULL."""
    parsed = valid.select("*", F.from_json("line", ENVELOPE).alias("e"), J.parse("line").alias("whole"))
    payload = J.present_text(J.at(F.col("whole"), "$.payload"), F.col("e.payload"))
    other = J.present_text(J.at(F.col("whole"), "$.other"), F.col("e.other"))
    return parsed.select(
        *[c for c in valid.columns if c not in ("line", "reason", "v")],
        F.col("e.id").alias("id"), F.col("e.type").alias("type"),
        F.col("e.public").alias("public"), payload.alias("payload"),
        F.col("e.repo").alias("repo"), F.col("e.actor").alias("actor"),
        F.col("e.org").alias("org"),
        F.col("e.created_at").try_cast("timestamp").alias("created_at"),
        other.alias("other"),
        payload.isNotNull().alias("has_payload"), other.isNotNull().alias("has_other"))


def parse_valid(lines: DataFrame) -> DataFrame:
    """Every valid line of every file (rejected files included), parsed."""
    return parse_envelope(classify(lines).where(F.col("reason").isNull()))


def accepted_files(lines: DataFrame) -> DataFrame:
    """Names, dates and hours of the files without any blank or invalid line."""
    return validate_files(lines).where("accepted").select("file_name", "file_date", "file_hour")


def accepted_events(lines: DataFrame) -> DataFrame:
    """Parsed lines of the files without any blank or invalid line.

    Lines are classified once, in the per-file verdict; the verdict holds one
    row per hourly file, a size bounded by the hours loaded, so it is
    broadcast to select the accepted files' lines, which are all valid."""
    return events_of(lines, accepted_files(lines))


def events_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed lines of the given accepted ``files``."""
    good = F.broadcast(files.select("file_name"))
    return parse_envelope(lines.join(good, "file_name", "left_semi")
                          .select("file_name", "line_no", "line",
                                  file_date("file_name").alias("file_date"),
                                  file_hour("file_name").alias("file_hour")))


# Lines of unpacked files, and after them one closing row per file without line_no,
# which tells how the file was damaged, if it was.
UNPACKED = "file_name string, line_no bigint, line string, damage string"
# Unpacked bytes held at a time.
PART = 1 << 22


def _unpack(file_name: str, content: bytes):
    """Yield the rows of one gzip file, which may have several members in a row."""
    def rows(lines: list[bytes | None], first: int) -> pd.DataFrame:
        return pd.DataFrame({"file_name": file_name, "line_no": range(first, first + len(lines)),
                             "line": [_as_text(line) for line in lines], "damage": None})

    n, rest, damage = 0, b"", None
    try:
        with gzip.open(io.BytesIO(content)) as unpacked:
            while part := unpacked.read(PART):
                *lines, rest = (rest + part).split(b"\n")
                if lines:
                    yield rows(lines, n + 1)
                n += len(lines)
        if rest:
            yield rows([rest], n + 1)
    except (EOFError, OSError, zlib.error) as error:
        damage = str(error)
    yield pd.DataFrame({"file_name": [file_name], "line_no": pd.array([None], "Int64"), "line": [None], "damage": [damage]})


def _as_text(line: bytes) -> str | None:
    """The line as text; None, which no check accepts, if it is not UTF-8."""
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def unpack_files(files: DataFrame) -> DataFrame:
    """Whole gzip files (path and content, as Spark's binaryFile format reads them) to their lines.

    A gzip file can only be read from its start, so one task unpacks it.  A
    damaged file does not fail the job: its readable lines come out and its
    closing row names the damage (see UNPACKED).  Files without a single byte are
    skipped by Spark's reader: they load nothing and have no row."""
    def unpack(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from _unpack(unquote(path).rsplit("/", 1)[-1], content)

    return files.select("path", "content").mapInPandas(unpack, UNPACKED)


def validate_unpacked(unpacked: DataFrame) -> DataFrame:
    """One row per file: the counts of validate_files, the damage, and the verdict.

    A file is accepted if it could be read to its end and has no blank or
    invalid line; an empty file is."""
    counts = validate_files(unpacked.where("line_no IS NOT NULL"))
    count = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_lines", "n_blank", "n_invalid")]
    return (unpacked.where("line_no IS NULL").select("file_name", "damage")
            .join(counts.select("file_name", "n_lines", "n_blank", "n_invalid"), "file_name", "left")
            .select("file_name", file_date("file_name").alias("file_date"), file_hour("file_name").alias("file_hour"),
                    *count, "damage")
            .withColumn("accepted", F.col("damage").isNull() & (F.col("n_blank") + F.col("n_invalid") == 0)))
