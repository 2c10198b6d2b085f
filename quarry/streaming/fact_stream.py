"""Stream landing rows into the event fact.

Input: a streaming DataFrame of landing rows.  Every micro-batch upserts the
13 fact types on id: per id the row with the greatest load time wins, then
the earliest created_at, then the smallest fact columns, across the stored
row and the batch, so late and replayed rows are never dropped and the
result does not depend on the order loads arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import calendar as C
from quarry.operators import tables as TB
from quarry.operators.dedup import keep_one, neg_micros
from quarry.plans import models as M
from quarry.schema import FACT_COLUMNS, FACT_TYPES

FACT_SCHEMA = ("id string, event_type string, public boolean, repo_id bigint, actor_id bigint, "
               "org_id bigint, created_at timestamp, load_timestamp timestamp, created_day date")


def _latest_load_first(df: DataFrame) -> DataFrame:
    order = [neg_micros("load_timestamp"), F.col("created_at")]
    return keep_one(df, ["id"], order, FACT_COLUMNS, pick="min")


def fact_table(spark: SparkSession, path: str) -> TB.Table:
    return TB.table_for(spark.createDataFrame([], FACT_SCHEMA), path, "created_day",
                        ("event_type", "id"))


def upsert_batch(spark: SparkSession, batch: DataFrame, table: TB.Table) -> None:
    rows = M.fact_rows(batch, FACT_TYPES).where(F.col("id").isNotNull())
    incoming = _latest_load_first(rows)
    stored = TB.read(spark, table).join(incoming.select("id"), "id", "left_semi")
    winners = (_latest_load_first(stored.select(*FACT_COLUMNS).unionByName(incoming))
               .withColumn("created_day", C.event_day("created_at")))
    TB.merge(spark, table, TB.materialize(winners, "fact_stream_winners"), ["id"])


def start_fact_stream(landing: DataFrame, fact_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    spark = landing.sparkSession
    table = fact_table(spark, fact_path)
    TB.create_if_absent(spark, table)
    writer = (landing.writeStream
              .foreachBatch(lambda batch, _id: upsert_batch(spark, batch, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def fact_view(spark: SparkSession, fact_path: str) -> DataFrame:
    return TB.read(spark, fact_table(spark, fact_path)).select(*FACT_COLUMNS)
