"""Load compressed hourly archive files into a landing table, as a batch or as they appear.

Every file is unpacked and judged whole: a damaged file, or one with a blank or
invalid line, loads nothing and is noted in a quarantine table with the reason,
and the others load all the same.  Accepted files merge on event id as in the
archive stream: the latest file's line replaces the stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import tables as TB
from quarry.schema import ENVELOPE
from quarry.sources import archive as A
from quarry.streaming.archive_stream import landing_table, merge_events

FILES = "*.json.gz"
WHOLE_FILE = "path string, modificationTime timestamp, length bigint, content binary"
# Downloads are read some at a time: one file unpacks to hundreds of megabytes.
FILES_A_BATCH = 24


def unpack_and_judge(spark: SparkSession, files: DataFrame, quarantine_path: str,
                     batch_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """The lines of whole gzip files (path, content) and one verdict per file.

    Rejected files go to the quarantine table with their damage and numbers of
    blank and invalid lines, partitioned by batch, so that a batch that is
    loaded again replaces its own rows."""
    lines = TB.materialize(A.unpack_files(files), "unpacked")
    verdicts = TB.materialize(A.validate_unpacked(lines), "verdicts")
    reason = (F.when(F.col("damage").isNotNull(), F.concat(F.lit("damaged: "), "damage"))
              .when(F.col("n_invalid") > 0, "invalid lines").otherwise("blank lines"))
    (verdicts.where("NOT accepted").withColumn("reason", reason).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(quarantine_path))
    return lines, verdicts


def load_files(spark: SparkSession, files: DataFrame, landing: TB.Table, quarantine_path: str,
               batch_id: int = 0) -> DataFrame:
    """Load whole gzip files (path, content); returns one verdict per file."""
    lines, verdicts = unpack_and_judge(spark, files, quarantine_path, batch_id)
    events = A.events_of(lines.where("line_no IS NOT NULL"), verdicts.where("accepted"))
    merge_events(spark, events, landing, undated_last=True)
    return verdicts


def load_folder(spark: SparkSession, folder: str, landing_path: str, quarantine_path: str) -> DataFrame:
    """Load all archive files of a folder at once; returns one verdict per file."""
    landing = landing_table(landing_path, spark)
    TB.create_if_absent(spark, landing)
    files = spark.read.format("binaryFile").option("pathGlobFilter", FILES).load(folder)
    return load_files(spark, files, landing, quarantine_path)


def start_file_stream(spark: SparkSession, folder: str, landing_path: str, quarantine_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Load archive files as they appear in a folder; returns the running query.

    The checkpoint knows which files were loaded.  A batch that is repeated after
    a stop merges the same lines again, which changes nothing."""
    landing = landing_table(landing_path, spark)
    TB.create_if_absent(spark, landing)
    files = (spark.readStream.schema(WHOLE_FILE).format("binaryFile").option("pathGlobFilter", FILES)
             .option("maxFilesPerTrigger", FILES_A_BATCH).load(folder))

    def each(batch: DataFrame, batch_id: int) -> None:
        load_files(spark, batch, landing, quarantine_path, batch_id)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_file_view(spark: SparkSession, folder: str, verdicts: DataFrame, name: str = "latest_archive_file") -> DataFrame | None:
    """Declare a named view over the events of the latest accepted file, read where it lies.

    Returns the view, or None if no file was accepted."""
    latest = verdicts.where("accepted").orderBy(F.desc("file_date"), F.desc("file_hour")).select("file_name").first()
    if latest is None:
        return None
    spark.read.schema(ENVELOPE).json(f"{folder}/{latest.file_name}").createOrReplaceTempView(name)
    return spark.table(name)
