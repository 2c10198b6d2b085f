"""Session settings and the scratch area used for written tables.

Every job assumes UTC: event times, load times and the calendar labels are all
UTC.  ``configure`` applies the SQL settings the jobs rely on to an existing
session; ``local_session`` builds a local session for development and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job depends on.  AQE re-plans joins from runtime sizes (a
# dimension is broadcast only when its measured size is under the threshold,
# otherwise sort-merge with skewed partitions split), coalesces small shuffle
# partitions and splits skewed ones when rebalancing before a write.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Coalesce small shuffle partitions only down to 64 KB each, so small
    # partitioned writes still spread over all cores; large data is
    # unaffected (partitions there are far bigger).
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Events may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Rows may hold texts of 100 KB and more; a Python worker holds a few
    # batches at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the UTC and adaptive-execution settings to ``spark``."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "quarry") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is ``spark.checkpoint.dir`` as the cluster names it.  Only a local
    session without one gets a fresh temporary folder; on a cluster the
    setting is required, since a machine-local folder is not shared.  After
    the call ``DataFrame.checkpoint`` works too.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
