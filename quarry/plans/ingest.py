"""Merging archive hours into the landing table.

The landing table is keyed on the event id and partitioned by type and load
day.  Merging one accepted hour behaves like a SQL MERGE on id: every stored
row whose id equals a line's id takes all columns of that line and the new
load time; lines whose id is not stored are inserted, every copy if the file
repeats one; NULL ids never match; a file that repeats an id landing already
holds makes the merge fail.

Several hours merged one after another in ascending hour order have a closed
form, so a whole backfill is one Spark plan instead of one job per hour.
Per id, with L stored rows and files F1 < ... < Fm holding it:

- L > 0: the L rows take the content of the id's line in Fm;
- L = 0 and m = 1: every copy of the id in F1 is inserted as it is;
- L = 0 and m > 1: the c copies F1 inserted take the content of Fm's line;
- the merge fails if a file holds several lines of an id that landing holds
  at that point (L > 0, or an earlier file inserted it).

Only (id, file) pairs are grouped and ranked, so an id's work is bounded by
the number of hours it appears in, not by its number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import calendar as C
from quarry.operators.tables import materialize

# Landing columns in stored order (load_day is the partition column).
LANDING_CONTENT = ("id", "type", "public", "payload", "repo", "actor", "org",
                   "created_at", "other")
LANDING_STORED = LANDING_CONTENT + ("load_timestamp", "load_day")

OUTPUT = ("id", "type", "public", "repo_id", "actor_id", "org_id", "created_at",
          "has_payload", "load_timestamp")


class MergeConflict(RuntimeError):
    """A file repeats an id that the landing table already holds."""


def landing_view(landing: DataFrame) -> DataFrame:
    """Landing rows as reported: flat ids and whether a payload is present."""
    return landing.select("id", "type", "public", F.col("repo.id").alias("repo_id"),
                          F.col("actor.id").alias("actor_id"),
                          F.col("org.id").alias("org_id"), "created_at",
                          F.col("payload").isNotNull().alias("has_payload"),
                          "load_timestamp")


def stored(rows: DataFrame) -> DataFrame:
    """Rows in the landing table's stored layout."""
    return rows.withColumn("load_day", C.event_day("load_timestamp")).select(*LANDING_STORED)


def still_to_merge(landing: DataFrame, events: DataFrame) -> DataFrame:
    """Events but for those that an earlier attempt at the same run merged.

    A merge stamps every row it writes with its load time.  So an id that landing
    holds with the load time of merge k has been through all merges up to k.
    Events without an id are known by their type."""
    key = F.coalesce(F.concat(F.lit("id "), "id"), F.concat(F.lit("type "), "type")).alias("key")
    # One row per merged file.
    merges = F.broadcast(events.select("load_timestamp", "k").distinct())
    done = (landing.select(key, "load_timestamp").join(merges, "load_timestamp")
            .groupBy("key").agg(F.max("k").alias("done")))
    return events.select("*", key).join(done, "key", "left").where(
        F.col("done").isNull() | (F.col("k") > F.col("done"))).drop("key", "done")


def merge_plan(landing: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """The result of merging ``events`` into ``landing`` in order of ``k``.

    ``events``: parsed lines with ``k`` (merge position), ``file_name``,
    ``line_no`` and the ``load_timestamp`` of merge k.  The per-(id, file)
    ranking is materialized once: every output reads it.  Returns the ids whose
    stored rows are replaced (``removed``), the rows to store for them and
    for new ids (``added``), per-file statistics (``files``) and conflicting
    (id, file) pairs (``conflicts``)."""
    content = F.struct(*[F.col(c) for c in LANDING_CONTENT], F.col("load_timestamp"))
    keyed = events.where(F.col("id").isNotNull())
    per_file = keyed.groupBy("id", "k", "file_name").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min(F.struct(F.col("line_no"), content.alias("row"))).alias("first_line"))
    ids = per_file.select("id").distinct()
    held = (landing.join(ids, "id", "left_semi").groupBy("id")
            .agg(F.count(F.lit(1)).alias("stored_rows")))
    by_id = Window.partitionBy("id")
    ranked = (per_file.join(held, "id", "left")
              .withColumn("stored_rows", F.coalesce("stored_rows", F.lit(0)))
              .withColumn("first_k", F.min("k").over(by_id))
              .withColumn("last_k", F.max("k").over(by_id))
              .withColumn("first_cnt", F.min(F.when(F.col("k") == F.col("first_k"),
                                                    F.col("cnt"))).over(by_id))
              .withColumn("held", F.when(F.col("stored_rows") > 0, F.col("stored_rows"))
                          .when(F.col("k") > F.col("first_k"), F.col("first_cnt"))
                          .otherwise(F.lit(0))))
    ranked = materialize(ranked, "merge_ranked")
    conflicts = ranked.where((F.col("cnt") > 1) & (F.col("held") > 0)).select(
        "id", "file_name", "cnt", "held")
    last = ranked.where(F.col("k") == F.col("last_k")).select(
        "id", "stored_rows", "first_k", "last_k", "first_cnt",
        F.col("first_line.row").alias("row"))

    # Stored ids: each stored row takes the last file's line.
    replaced = (landing.select("id").join(last.where(F.col("stored_rows") > 0), "id")
                .select("row.*"))
    # New ids seen in one file: every copy as it is.
    single = last.where((F.col("stored_rows") == 0) & (F.col("first_k") == F.col("last_k")))
    inserted = (keyed.join(single.select("id", F.col("first_k").alias("k")), ["id", "k"])
                .select(*LANDING_CONTENT, "load_timestamp"))
    # New ids seen in several files: the first file's copies, last content.
    multi = last.where((F.col("stored_rows") == 0) & (F.col("first_k") < F.col("last_k")))
    repeated = (multi.select(F.explode(F.array_repeat(F.col("row"), F.col("first_cnt")
                                                       .cast("int"))).alias("r"))
                .select("r.*"))
    nameless = events.where(F.col("id").isNull()).select(*LANDING_CONTENT, "load_timestamp")

    added = stored(replaced.unionByName(inserted).unionByName(repeated).unionByName(nameless))
    removed = last.where(F.col("stored_rows") > 0).select("id")
    files = (events.groupBy("k", "file_name").agg(F.count(F.lit(1)).alias("n_loaded"))
             .join(ranked.groupBy("k").agg(F.sum("held").alias("n_matched")), "k", "left")
             .withColumn("n_matched", F.coalesce("n_matched", F.lit(0)).cast("bigint")))
    return {"removed": removed, "added": added, "files": files, "conflicts": conflicts}
