"""Stream hourly archive files into a landing table.

Input: a streaming DataFrame of archive lines (file_name, line_no, line)
where every file arrives whole in one micro-batch.  Per micro-batch:

- each file is validated; the lines of rejected files (any blank or invalid
  line) go to a quarantine table, partitioned by batch so a replayed batch
  overwrites its own rows;
- the accepted files' events are merged into the stream's landing table on
  id.  Per id the line of the latest file (by date, then hour) wins, then
  the earliest created_at, then the smaller line number; a stored row is
  replaced only by a line of the same or a later file, so the result does
  not depend on the order files arrive in.  All rows of one micro-batch get
  one load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import calendar as C
from quarry.operators import tables as TB
from quarry.operators.dedup import keep_one
from quarry.sources import archive as A

STORED = ("id", "type", "public", "repo_id", "repo_name", "actor_id", "actor_login",
          "org_id", "created_at", "has_payload", "has_other", "file_name", "file_rank",
          "line_no", "load_timestamp", "load_batch", "load_day")
VIEW = ("id", "type", "public", "repo_id", "repo_name", "actor_id", "actor_login",
        "org_id", "created_at", "has_payload", "has_other", "file_name")


def _file_rank():
    """A number ordering files by date, then hour."""
    return (F.unix_date(A.file_date("file_name")).cast("bigint") * 24
            + A.file_hour("file_name"))


def _newest_first(df: DataFrame, undated_last: bool) -> DataFrame:
    undated = [F.col("created_at").isNull()] if undated_last else []
    order = [-F.col("file_rank"), *undated, F.col("created_at"), F.col("line_no")]
    return keep_one(df.where(F.col("id").isNotNull()), ["id"], order, STORED, pick="min")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: TB.Table,
                 quarantine_path: str, load_batch: int) -> None:
    """Validate one micro-batch of archive lines and merge its accepted files."""
    lines = TB.materialize(batch.select("file_name", "line_no", "line"), "stream_batch")
    verdict = A.validate_files(lines)
    rejected = verdict.where(~F.col("accepted")).select("file_name")
    (A.classify(lines).join(rejected, "file_name", "left_semi")
     .select("file_name", "line_no", "line", "reason", F.lit(batch_id).alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(quarantine_path))
    merge_events(spark, A.accepted_events(lines), landing, load_batch)


def merge_events(spark: SparkSession, events: DataFrame, landing: TB.Table, load_batch: int = 1,
                 undated_last: bool = False) -> None:
    """Merge the parsed events of accepted files into ``landing`` on id.

    Of several lines of an id in its latest file the earliest created_at wins; a
    missing one comes first, or last with ``undated_last``."""
    events = events.select(
        "id", "type", "public", F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"), F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"), F.col("org.id").alias("org_id"),
        "created_at", "has_payload", "has_other", "file_name", _file_rank().alias("file_rank"),
        "line_no", F.current_timestamp().alias("load_timestamp"),
        F.lit(load_batch).alias("load_batch"))
    events = events.withColumn("load_day", C.event_day("load_timestamp"))
    incoming = _newest_first(events, undated_last)
    stored = TB.read(spark, landing).join(incoming.select("id"), "id", "left_semi")
    # Keep, per id, the newer of the stored row and the batch's row.
    winners = _newest_first(stored.select(*STORED).unionByName(incoming), undated_last)
    changed = winners.join(stored.select("id", "file_rank", "line_no"),
                           ["id", "file_rank", "line_no"], "left_anti")
    TB.merge(spark, landing, TB.materialize(changed, "stream_winners"), ["id"])


def landing_table(path: str, spark: SparkSession) -> TB.Table:
    schema = ("id string, type string, public boolean, repo_id bigint, repo_name string, "
              "actor_id bigint, actor_login string, org_id bigint, created_at timestamp, "
              "has_payload boolean, has_other boolean, file_name string, file_rank bigint, "
              "line_no bigint, load_timestamp timestamp, load_batch int, load_day date")
    df = spark.createDataFrame([], schema)
    return TB.table_for(df, path, ("type", "load_day"), ("id",))


def start_archive_stream(lines: DataFrame, landing_path: str, quarantine_path: str,
                         checkpoint: str, load_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start the archive stream; returns the running query."""
    spark = lines.sparkSession
    table = landing_table(landing_path, spark)
    TB.create_if_absent(spark, table)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, table, quarantine_path, load_batch)

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landing_view(spark: SparkSession, landing_path: str, with_batch: bool = False) -> DataFrame:
    rows = TB.read(spark, landing_table(landing_path, spark))
    cols = list(VIEW) + (["load_batch"] if with_batch else [])
    return rows.select(*cols)
