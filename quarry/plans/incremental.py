"""Incremental builds replayed over a build schedule.

A build run sees the landing rows loaded at or before its time and updates
the tables the previous run left.  Two rule sets exist:

*Original rules* (``original_run``), as the scheduled builds behave:

- fact: per event type, rows loaded after the fact's latest load of that
  type; one row per id (earliest copy); merged on id, whole rows replaced;
- user dimension: one load-time mark for all roles; latest observation per
  user id in the slice; merged on user id even when older, so a backfill can
  overwrite newer names; NULL ids never match and pile up;
- repository dimension: an event-time mark (created_at after the latest
  updated_at), so backfilled old events never enter;
- mart: fact rows at or after the mart's latest event_date are joined to
  the current dimensions and appended, so boundary rows repeat;
- daily counts, active pushers, popular repositories: recomputed from the
  mart for days on or after the table's last day and upserted on their key;
- hourly activity: replaced on every run from the mart.

*Corrected rules* (``corrected_run``): every run reads exactly the rows
loaded since the last run that ended, whatever their event time; the fact keeps
the earliest copy per id across stored and new rows (the earlier run wins
ties); the dimensions keep the latest observation across stored and new
rows; daily counts recount every day a run touches; the mart upserts the
fact's new slice on id.  The corrected tables end equal to full builds, also
if a run stops anywhere: the next one, in the same process or another,
first repeats what was begun.

Marks are read from a table before the run writes it.  Every write rewrites
only the partitions it touches (see ``quarry.operators.tables``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions import calendar as C
from quarry.operators import tables as TB
from quarry.operators.dedup import keep_one
from quarry.plans import metrics as MT
from quarry.plans import models as M
from quarry.schema import (FACT_COLUMNS, FACT_TYPES, MART_COLUMNS, REGISTERED_TYPES,
                           REPO_COLUMNS, USER_COLUMNS)
from quarry.session import new_work_dir

# Tables an incremental build can maintain, and the ones each depends on.
DEPENDS = {
    "fact": (), "dim_user": (), "dim_repo": (),
    "mart": ("fact", "dim_user", "dim_repo"),
    "daily_counts": ("mart",), "active_pushers": ("mart",),
    "popular_repos": ("mart",), "hourly_activity": ("mart",),
}
ORDER = ("fact", "dim_user", "dim_repo", "mart", "daily_counts", "active_pushers",
         "popular_repos", "hourly_activity")


# The column each table is partitioned by.
PARTITION = {
    "fact": "created_day", "dim_user": "updated_day", "dim_repo": "updated_day",
    "mart": "event_day", "daily_counts": "event_date", "active_pushers": "event_date",
    "popular_repos": "event_date", "hourly_activity": "event_date",
}

# Under the corrected rules daily counts are recounted from the fact.
DEPENDS_CORRECTED = dict(DEPENDS, daily_counts=("fact",))


def closure(wanted, corrected: bool = False) -> list[str]:
    depends = DEPENDS_CORRECTED if corrected else DEPENDS
    need: set[str] = set()
    todo = list(wanted)
    while todo:
        t = todo.pop()
        if t not in need:
            need.add(t)
            todo.extend(depends[t])
    return [t for t in ORDER if t in need]


@dataclass
class Run:
    run_id: int
    run_ts: dt.datetime
    previous_ts: dt.datetime | None


def schedule(build_runs: DataFrame) -> list[Run]:
    """Runs in order of run_ts, then run_id.  The schedule is a handful of
    rows (one per build), fetched to drive the loop."""
    rows = build_runs.select("run_id", "run_ts").orderBy("run_ts", "run_id").collect()
    runs, prev = [], None
    for r in rows:
        runs.append(Run(r.run_id, r.run_ts, prev))
        prev = r.run_ts
    return runs


@dataclass
class Progress:
    """How far a build has come: rows loaded until ``ended`` are in all its tables.
    The run until ``begun`` has stored the fact's changes in ``changes``, but may have
    stopped before all tables took them in."""

    ended: dt.datetime | None = None
    begun: dt.datetime | None = None
    changes: str | None = None


@dataclass
class Build:
    """The tables of one incremental build under ``root``."""

    spark: SparkSession
    root: str
    tables: dict[str, TB.Table] = field(default_factory=dict)
    known_progress: Progress | None = None
    # The largest mark that ``read_marks`` last found in a table.
    last_marks: dict[str, str] = field(default_factory=dict)

    def table(self, name: str, df: DataFrame, partition, cluster=()) -> TB.Table:
        if name not in self.tables:
            self.tables[name] = TB.table_for(df, f"{self.root}/{name}", partition, cluster)
        return self.tables[name]

    def read(self, name: str) -> DataFrame | None:
        """The stored rows of a table, which an earlier process may have written; None if there are none."""
        t = self.tables.get(name)
        if t is not None:
            return TB.read(self.spark, t) if TB.exists(self.spark, t) else None
        try:
            stored = self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
        if PARTITION[name] not in stored.columns:
            return None
        t = TB.table_for(stored, f"{self.root}/{name}", PARTITION[name])
        TB.finish(self.spark, t)
        return TB.read(self.spark, t)

    def progress(self) -> Progress:
        if self.known_progress is None:
            self.known_progress = Progress()
            try:
                row = self.spark.read.schema(PROGRESS).option(
                    "timestampFormat", EXACT_TIME).json(f"{self.root}/progress").orderBy(F.desc("step")).first()
            except AnalysisException:
                row = None
            if row is not None:
                self.known_progress = Progress(row["ended"], row["begun"], row["changes"])
        return self.known_progress

    def note(self, progress: Progress) -> None:
        """Add one line; the latest counts, so that a stop while writing loses nothing."""
        (self.spark.range(0, 1, 1, 1).select(
            F.unix_micros(F.current_timestamp()).alias("step"), F.lit(progress.ended).cast("timestamp").alias("ended"),
            F.lit(progress.begun).cast("timestamp").alias("begun"), F.lit(progress.changes).cast("string").alias("changes"))
         .write.mode("append").option("timestampFormat", EXACT_TIME).json(f"{self.root}/progress"))
        self.known_progress = progress


PROGRESS = "step bigint, ended timestamp, begun timestamp, changes string"
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _merge(b: Build, name: str, rows: DataFrame, key, partition, cluster=()) -> list:
    """Merge ``rows`` into table ``name`` on ``key``; returns the touched
    partitions (empty when the slice is empty)."""
    table = b.table(name, rows, partition, cluster)
    # The slice is read twice (touched partitions, then the rewrite): store
    # it once rather than recompute it from landing.
    slice_ = TB.materialize(rows.select(*[f.name for f in table.schema.fields]), f"{name}_slice")
    return TB.merge(b.spark, table, slice_, key)


# ---------------------------------------------------------------- original

# The mark of each table: (column, aggregate over it).
_MARKS = {
    "dim_user": "load_timestamp", "dim_repo": "updated_at", "mart": "event_date",
    "daily_counts": "event_date", "active_pushers": "event_date",
    "popular_repos": "event_date",
}
# Tables partitioned by the day of their mark.
_MARKED_BY_DAY = ("dim_repo", "mart", "daily_counts", "active_pushers", "popular_repos")


def read_marks(b: Build, tables: list[str]) -> dict:
    """Every table's high-water mark, read in one job before the run writes:
    the fact's latest load per event type, the other tables' largest mark
    column, and whether each table holds rows.  A table not yet written has
    no entry.  The marks over event times never fall, so only the days from the
    last mark on are opened for them."""
    parts = []
    for name in tables:
        stored = b.read(name)
        if stored is None:
            continue
        if name == "fact":
            parts.append(stored.groupBy("event_type").agg(
                F.lit(name).alias("t"), F.max("load_timestamp").cast("string").alias("m"),
                F.count(F.lit(1)).alias("n")).withColumnRenamed("event_type", "k"))
        elif name in _MARKS:
            if name in _MARKED_BY_DAY and name in b.last_marks:
                stored = stored.where(F.col(PARTITION[name]) >= F.lit(b.last_marks[name]).cast("date"))
            parts.append(stored.agg(
                F.lit(name).alias("t"), F.lit(None).cast("string").alias("k"),
                F.max(_MARKS[name]).cast("string").alias("m"), F.count(F.lit(1)).alias("n")))
    if not parts:
        return {}
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    marks: dict = {}
    for r in rows.collect():
        marks.setdefault(r.t, []).append((r.k, r.m, r.n))
        if r.t in _MARKED_BY_DAY and r.m is not None:
            b.last_marks[r.t] = r.m
    return marks


def _mark(marks: dict, name: str):
    """(value, has_rows) of a single-valued mark, or None for a new table."""
    if name not in marks:
        return None
    _, m, n = marks[name][0]
    return m, n > 0


def store_loads(b: Build, landing: DataFrame, until: dt.datetime, tables: list[str]) -> dict[str, DataFrame]:
    """What the fact and the dimensions read from the landing rows loaded until ``until``, by table.

    Landing is read and its payloads are parsed once for all runs.  Only the few
    columns the models use are stored, by load day, so that a run opens just the
    days it asks for."""
    landing = landing.where(F.col("load_timestamp") <= F.lit(until))
    found = {"fact": (M.fact_rows(landing, FACT_TYPES), "event_type"),
             "dim_user": (M.user_observations(landing, M.USER_ROLES), "load_timestamp"),
             "dim_repo": (M.repo_observations(landing), "updated_at")}
    loads = {}
    for name, (rows, order) in found.items():
        if name in tables:
            rows = rows.withColumn("load_day", C.event_day("load_timestamp"))
            table = TB.table_for(rows, new_work_dir(b.spark, f"{name}_loads"), "load_day", (order,))
            TB.write(rows, table)
            loads[name] = TB.read(b.spark, table)
    return loads


def _until(run_ts: dt.datetime):
    """Rows loaded at or before a time; the day alone decides which partitions are opened."""
    return (F.col("load_day") <= C.event_day(F.lit(run_ts))) & (F.col("load_timestamp") <= F.lit(run_ts))


def _after(mark: str):
    """Rows loaded later than a mark; the day alone decides which partitions are opened."""
    since = F.lit(mark).cast("timestamp")
    return (F.col("load_day") >= C.event_day(since)) & (F.col("load_timestamp") > since)


def fact_step(b: Build, rows: DataFrame, marks: dict) -> None:
    """Rows of each type loaded after the fact's latest load of that type
    (every row of a type the fact lacks); one row per id; merged on id."""
    if "fact" in marks:
        per_type = {k: m for k, m, _ in marks["fact"] if k is not None}
        lacking = [t for t in FACT_TYPES if t not in per_type]
        cond = F.col("event_type").isin(lacking) if lacking else F.lit(False)
        for event_type, m in per_type.items():
            if m is not None:
                cond = cond | ((F.col("event_type") == event_type) & _after(m))
        rows = rows.where(cond)
    fact = M.keep_first_copy(rows).withColumn("created_day", C.event_day("created_at"))
    _merge(b, "fact", fact, ["id"], "created_day", ("event_type", "id"))


def dim_user_step(b: Build, observations: DataFrame, marks: dict) -> None:
    mark = _mark(marks, "dim_user")
    if mark is not None and mark[0] is not None:
        observations = observations.where(_after(mark[0]))
    users = M.latest_users(observations)
    _merge(b, "dim_user", users.withColumn("updated_day", C.event_day("updated_at")),
           ["user_id"], "updated_day", ("user_id",))


def dim_repo_step(b: Build, observations: DataFrame, marks: dict) -> None:
    mark = _mark(marks, "dim_repo")
    if mark is not None and mark[0] is not None:
        observations = observations.where(F.col("updated_at") > F.lit(mark[0]).cast("timestamp"))
    repos = M.latest_repos(observations)
    _merge(b, "dim_repo", repos.withColumn("updated_day", C.event_day("updated_at")),
           ["repo_id"], "updated_day", ("repo_id",))


def _dims(b: Build, users: str, repos: str):
    return (b.read(users).select(*USER_COLUMNS), b.read(repos).select(*REPO_COLUMNS))


def mart_step(b: Build, marks: dict) -> None:
    fact = b.read("fact")
    if fact is None:
        return
    mark = _mark(marks, "mart")
    if mark is not None and mark[1]:
        # The day alone decides which partitions are opened.
        since = F.lit(mark[0]).cast("timestamp")
        fact = fact.where((F.col("created_day") >= C.event_day(since)) & (F.col("created_at") >= since))
    fact = fact.select(*FACT_COLUMNS)
    users, repos = _dims(b, "dim_user", "dim_repo")
    rows = M.event_mart(fact, users, repos).withColumn("event_day", C.event_day("event_date"))
    table = b.table("mart", rows, "event_day", ("event_type", "id"))
    TB.append(rows.select(*[f.name for f in table.schema.fields]), table)


def _reopened_mart(b: Build, name: str, marks: dict) -> DataFrame:
    """Mart rows on or after the table's last stored day (all on a first run)."""
    mart = b.read("mart")
    mark = _mark(marks, name)
    if mark is not None and mark[1]:
        # The mart's partitions are days, so earlier ones are not opened.
        mart = mart.where(F.col("event_day") >= F.lit(mark[0]).cast("date"))
    return mart.select(*MART_COLUMNS)


def metric_step(b: Build, name: str, marks: dict) -> None:
    if b.read("mart") is None:
        return
    mart = _reopened_mart(b, name, marks)
    if name == "daily_counts":
        rows, key = MT.daily_events_by_type(mart), ["event_date", "event_type"]
    elif name == "active_pushers":
        rows, key = MT.active_pushers(mart), ["event_date", "username"]
    else:
        rows, key = MT.popular_repos(mart), ["event_date", "repo_name"]
    _merge(b, name, rows, key, "event_date")


def hourly_step(b: Build, as_of: dt.datetime) -> None:
    if b.read("mart") is None:
        return
    rows = MT.hourly_activity(b.read("mart").select(*MART_COLUMNS), F.lit(as_of))
    path = f"{b.root}/hourly_activity"
    rows.write.mode("overwrite").partitionBy("event_date").parquet(path)
    b.tables["hourly_activity"] = TB.table_for(rows, path, "event_date")


def original_run(b: Build, loads: dict[str, DataFrame], run: Run, tables: list[str]) -> None:
    """One scheduled run; ``loads`` comes from ``store_loads``."""
    # Each table's mark only moves when that table is written, so all marks
    # are read together before the run writes anything.
    marks = read_marks(b, tables)
    # A retry sees exactly what the run before it saw: the fact and the
    # dimensions are left as they are.  The mart and the metrics still run,
    # since the mart appends its boundary rows on every run.
    retry = run.previous_ts is not None and run.previous_ts >= run.run_ts
    if "fact" in tables and not retry:
        fact_step(b, loads["fact"].where(_until(run.run_ts)), marks)
    if "dim_user" in tables and not retry:
        dim_user_step(b, loads["dim_user"].where(_until(run.run_ts)), marks)
    if "dim_repo" in tables and not retry:
        dim_repo_step(b, loads["dim_repo"].where(_until(run.run_ts)), marks)
    if "mart" in tables:
        mart_step(b, marks)
    for name in ("daily_counts", "active_pushers", "popular_repos"):
        if name in tables:
            metric_step(b, name, marks)
    if "hourly_activity" in tables:
        hourly_step(b, run.run_ts)


# --------------------------------------------------------------- corrected


def _precedes(new_ts, old_ts):
    """Null-first strict order of event times: new before old."""
    return ((new_ts.isNull() & old_ts.isNotNull())
            | (new_ts.isNotNull() & old_ts.isNotNull() & (new_ts < old_ts)))


def fact_changes(b: Build, new_rows: DataFrame) -> DataFrame:
    """The rows that enter the fact: the earliest copy per id across stored and
    new rows; the stored (earlier run's) copy wins ties.  ``old_day`` is the day
    a replaced row leaves."""
    rows = M.fact_rows(new_rows, REGISTERED_TYPES).where(F.col("id").isNotNull())
    slice_ = M.keep_first_copy(rows).withColumn("created_day", C.event_day("created_at"))
    stored = b.read("fact")
    if stored is not None:
        old = stored.select("id", F.col("created_at").alias("old_created"),
                            F.col("created_day").alias("old_day"), F.lit(True).alias("had"))
        slice_ = (slice_.join(old, "id", "left")
                  .where(F.col("had").isNull()
                         | _precedes(F.col("created_at"), F.col("old_created"))))
    else:
        slice_ = slice_.withColumn("old_day", F.lit(None).cast("date"))
    return slice_.select(*FACT_COLUMNS, "created_day", "old_day")


def daily_corrected_step(b: Build, winners: DataFrame) -> None:
    """Recount every day holding a row the run inserted or replaced (their new
    and old days) from the whole fact, replacing those days' counts.  The
    touched days are a short list (one value per calendar day), so the fact
    read is pruned to their partitions."""
    days = [r[0] for r in winners.select(F.col("created_day").alias("d"))
            .unionByName(winners.select(F.col("old_day").alias("d"))).distinct().collect()]
    fact = b.read("fact")
    known = [d for d in days if d is not None]
    keep = F.col("created_day").isin(known) if known else F.lit(False)
    if None in days:
        keep = keep | F.col("created_day").isNull()
    counts = (fact.where(keep).groupBy(F.col("created_day").alias("event_date"), "event_type")
              .agg(F.count(F.lit(1)).alias("total_events")))
    table = b.table("daily_counts", counts, "event_date")
    removed = b.spark.createDataFrame([(d,) for d in days], "event_date date")
    TB.replace_rows(b.spark, table, removed, counts, ["event_date"], null_keys_match=True)


def _latest_with_stored(b: Build, name: str, slice_: DataFrame, key: str, name_col: str,
                        columns) -> DataFrame:
    stored = b.read(name)
    cols = list(columns) + ["obs_id", "role"]
    if stored is not None:
        keys = slice_.select(key).distinct()
        slice_ = slice_.select(*cols).unionByName(
            stored.join(keys, key, "left_semi").select(*cols))
    ordered = slice_.withColumnRenamed("obs_id", "id")
    best = keep_one(ordered, [key], M.latest_order(name_col),
                    [c if c != "obs_id" else "id" for c in cols], pick="max")
    return best.withColumnRenamed("id", "obs_id")


def dim_corrected_step(b: Build, new_rows: DataFrame, name: str) -> None:
    if name == "dim_user":
        obs = M.user_observations(new_rows, M.USER_ROLES_CORRECTED).where(
            F.col("user_id").isNotNull())
        key, name_col, columns = "user_id", "username", USER_COLUMNS
    else:
        obs = M.repo_observations(new_rows)
        key, name_col, columns = "repo_id", "repo_name", REPO_COLUMNS
    # Both the keys to look up and the merge read them: payloads are parsed once.
    slice_ = TB.materialize(obs.withColumnRenamed("id", "obs_id"), f"{name}_seen")
    best = _latest_with_stored(b, name, slice_, key, name_col, columns)
    _merge(b, name, best.withColumn("updated_day", C.event_day("updated_at")),
           [key], "updated_day", (key,))


def mart_corrected_step(b: Build, winners: DataFrame) -> None:
    users, repos = _dims(b, "dim_user", "dim_repo")
    rows = (M.event_mart(winners.select(*FACT_COLUMNS), users, repos)
            .withColumn("event_day", C.event_day("event_date")))
    _merge(b, "mart", rows, ["id"], "event_day", ("event_type", "id"))


def corrected_run(b: Build, landing: DataFrame, run: Run, tables: list[str]) -> None:
    """Take in what was loaded since the last run that ended.  A run that stopped
    after it had stored the fact's changes is repeated with the same changes first,
    as the fact may hold them already.  All later steps may be repeated at will."""
    begun = b.progress().begun
    for until in ([begun] if begun else []) + [run.run_ts]:
        progress = b.progress()
        if progress.ended is not None and until <= progress.ended:
            continue
        loaded = F.col("load_timestamp") <= F.lit(until)
        if progress.ended is not None:
            loaded = loaded & (F.col("load_timestamp") > F.lit(progress.ended))
        new_rows = landing.where(loaded)
        winners = None
        if "fact" in tables:
            if progress.begun is None:
                # Computed from the fact before it is rewritten; the merge, the day
                # recount and the mart read them.
                changes = f"{b.root}/changes/{uuid.uuid4().hex}"
                fact_changes(b, new_rows).write.parquet(changes)
                b.note(Progress(progress.ended, until, changes))
            winners = b.spark.read.parquet(b.progress().changes)
            table = b.table("fact", winners.drop("old_day"), "created_day", ("event_type", "id"))
            if not TB.merge(b.spark, table, winners.drop("old_day"), ["id"]):
                winners = None
        for name in ("dim_user", "dim_repo"):
            if name in tables:
                dim_corrected_step(b, new_rows, name)
        if winners is not None and "daily_counts" in tables:
            daily_corrected_step(b, winners)
        if winners is not None and "mart" in tables:
            mart_corrected_step(b, winners)
        b.note(Progress(until))


def replay(spark: SparkSession, landing: DataFrame, build_runs: DataFrame,
           wanted, corrected: bool = False, root: str | None = None) -> Build:
    """Run the whole schedule, maintaining ``wanted`` tables and the tables
    they depend on; returns the build with its tables."""
    tables = closure(wanted, corrected)
    b = Build(spark, root or new_work_dir(spark, "incremental"))
    runs = schedule(build_runs)
    if runs and not corrected:
        loads = store_loads(b, landing, runs[-1].run_ts, tables)
    for run in runs:
        if corrected:
            corrected_run(b, landing, run, tables)
        else:
            original_run(b, loads, run, tables)
    return b
