"""The build entry point: every model and metric in dependency order.

Order: fact, user dimension, repository dimension; the seven key checks on
the written core tables; then the mart and the four metrics, which depend on
all three core tables and are skipped when any check fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import calendar as C
from quarry.operators import tables as TB
from quarry.plans import metrics as MT
from quarry.plans import models as M
from quarry.plans import profiles as P
from quarry.schema import FACT_COLUMNS, MART_COLUMNS, REPO_COLUMNS, USER_COLUMNS
from quarry.session import new_work_dir
from quarry.sources.tables import landing_events, latest_run_ts

STATUS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])

CORE = ("fact", "dim_user", "dim_repo")
DEPENDENT = ("event_mart", "daily_events_by_type", "hourly_activity",
             "active_pushers", "popular_repos")


def _write(spark, root, name, df, partition, day_source=None, cluster=()):
    if day_source is not None:
        df = df.withColumn(partition, C.event_day(day_source))
    table = TB.table_for(df, f"{root}/{name}", partition, cluster)
    TB.write(df, table)
    return TB.read(spark, table)


def run_build(spark: SparkSession, landing: DataFrame, as_of: dt.datetime,
              root: str, corrected: bool = False) -> tuple[list[tuple], DataFrame, DataFrame | None]:
    """Build every table under ``root``; return the status rows, the check
    results and the mart, None if a check failed.  ``corrected`` takes the
    corrected rules of the models instead of the original ones."""
    status: list[tuple] = []
    fact = _write(spark, root, "fact", M.build_fact_all_types(landing) if corrected else M.build_fact(landing), "created_day",
                  "created_at", ("event_type", "id")).select(*FACT_COLUMNS)
    users = _write(spark, root, "dim_user", M.build_dim_user(landing, corrected), "updated_day",
                   "updated_at", ("user_id",)).select(*USER_COLUMNS)
    repos = _write(spark, root, "dim_repo", M.build_dim_repo(landing), "updated_day",
                   "updated_at", ("repo_id",)).select(*REPO_COLUMNS)
    for name, df in zip(CORE, (fact, users, repos)):
        status.append((name, "written", df.count()))

    checks = P.model_key_checks(fact, users, repos).cache()
    passed = checks.where(~F.col("passed")).limit(1).count() == 0
    if not passed:
        status += [(name, "skipped", None) for name in DEPENDENT]
        return status, checks, None

    mart = _write(spark, root, "event_mart", M.event_mart(fact, users, repos),
                  "event_day", "event_date", ("event_type", "id")).select(*MART_COLUMNS)
    status.append(("event_mart", "written", mart.count()))
    metrics = {
        "daily_events_by_type": MT.daily_events_by_type(mart),
        "hourly_activity": MT.hourly_activity(mart, F.lit(as_of)),
        "active_pushers": MT.active_pushers(mart),
        "popular_repos": MT.popular_repos(mart),
    }
    for name, df in metrics.items():
        written = _write(spark, root, name, df, "event_date")
        status.append((name, "written", written.count()))
    return status, checks, mart


def full_model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole build over an input folder; one status row per table."""
    status, *_ = run_build(spark, landing_events(spark, folder),
                          latest_run_ts(spark, folder), new_work_dir(spark, "build"))
    return spark.createDataFrame(status, STATUS)
